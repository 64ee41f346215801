"""In-memory reference implementations of the models, using different solvers from the library."""

import numpy as np
import pandas as pd

from farebox.ml.features import CLASS_FEATURES, FARE_FEATURES

CLASSES = np.array(["long", "medium", "short"])


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_test = df.row_id % 5 == 0
    return df[~is_test], df[is_test]


def build_design_matrix(df: pd.DataFrame, features=FARE_FEATURES) -> np.ndarray:
    """Return the feature matrix with a leading intercept column of ones."""
    return np.column_stack([np.ones(len(df)), df[list(features)].to_numpy(float)])


def elastic_net(
    df: pd.DataFrame, reg_param: float = 0.1, l1_ratio: float = 0.0
) -> np.ndarray:
    """Fit the fare model by proximal gradient descent and return its intercept and coefficients."""
    features = build_design_matrix(df)[:, 1:]
    fares = df.fare_amount.to_numpy()
    feature_std = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    scaled = (features - features.mean(axis=0)) / feature_std
    l2_penalty = reg_param * (1 - l1_ratio) / fares.std()
    gram = scaled.T @ scaled / len(df)
    target_cov = scaled.T @ fares / len(df)
    step_size = 1 / (np.linalg.norm(gram, 2) + l2_penalty)
    weights = np.zeros(len(feature_std))
    for _ in range(200_000):
        new_weights = weights - step_size * (
            gram @ weights - target_cov + l2_penalty * weights
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * reg_param * l1_ratio, 0
        )
        max_delta = np.abs(new_weights - weights).max()
        weights = new_weights
        if max_delta < 1e-13:
            break
    coefficients = weights / feature_std
    return np.array(
        [fares.mean() - coefficients @ features.mean(axis=0), *coefficients]
    )


def fit_least_squares(df: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(df), df.fare_amount, rcond=None)[0]


def huber(
    design_matrix: np.ndarray, targets: np.ndarray, threshold: float
) -> np.ndarray:
    """Fit Huber regression coefficients by iteratively reweighted least squares."""
    sqrt_weights = np.ones(len(targets))
    for _ in range(500):
        weighted_matrix = design_matrix * sqrt_weights[:, None]
        coefficients = np.linalg.lstsq(
            weighted_matrix, targets * sqrt_weights, rcond=None
        )[0]
        sqrt_weights = np.sqrt(
            threshold
            / np.maximum(np.abs(design_matrix @ coefficients - targets), threshold)
        )
    return coefficients


def predict_class_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, reg_param: float = 0.05
) -> np.ndarray:
    """Fit softmax regression by gradient descent and return test probabilities for `CLASSES`."""
    features = train_df[list(CLASS_FEATURES)].astype(float)

    def build_scaled_matrix(df: pd.DataFrame) -> np.ndarray:
        return build_design_matrix(
            (df[features.columns] - features.mean()) / features.std(), CLASS_FEATURES
        )

    def predict_proba(design_matrix: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(design_matrix @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    design_matrix = build_scaled_matrix(train_df)
    one_hot_labels = train_df.trip_distance_bucket.to_numpy()[:, None] == CLASSES
    weights = np.zeros((design_matrix.shape[1], len(CLASSES)))
    for _ in range(1500):
        gradient = (
            design_matrix.T
            @ (predict_proba(design_matrix) - one_hot_labels)
            / len(train_df)
        )
        gradient[1:] += reg_param * weights[1:]
        weights -= 0.6 * gradient
    return predict_proba(build_scaled_matrix(test_df))


def scores(actual, predicted) -> tuple[float, float, float]:
    """Return RMSE, MAE and R2."""
    actual = np.asarray(actual, float)
    errors = np.asarray(predicted, float) - actual
    mse = np.mean(errors**2)
    r2 = 1 - mse / actual.var() if np.ptp(actual) else np.nan
    return np.sqrt(mse), np.mean(np.abs(errors)), r2


def score_linear_model(
    coefficients: np.ndarray, df: pd.DataFrame
) -> tuple[float, float, float]:
    return scores(df.fare_amount, build_design_matrix(df) @ coefficients)
