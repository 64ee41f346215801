"""Grid search, cross-validation, feature importance and backtesting for the fare regression.

Spark ML's tuners scan the data for every candidate and again for every evaluation. Here one scan
collects the moments of each split, and all candidates are fitted and evaluated from those.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.frames import join_lookup, create_small_dataframe
from farebox.functions.clock import month_start
from farebox.ml.fares import BASELINE_PENALTY
from farebox.ml.features import FARE_COLUMNS, FARE_FEATURES, FARE_TARGET
from farebox.ml.linear import LinearModel, Penalty, fit_linear
from farebox.ml.metrics import regression_metrics
from farebox.ml.moments import Moments, compute_moments, compute_moments_by_group
from farebox.operators.splits import fold, is_test, is_validation, split_train_test
from farebox.schemas import PICKUP_TIME

PENALTY_GRID = (
    Penalty(0.01, 0.0),
    Penalty(0.01, 0.5),
    Penalty(0.1, 0.0),
    Penalty(0.1, 0.5),
)


@dataclass(frozen=True)
class TuningResult:
    """Validation RMSE per penalty, the best penalty, and its model refitted on all training rows."""

    validation_rmse: dict[Penalty, float | None]
    best: Penalty
    model: LinearModel


def tune(train_df: DataFrame, grid: Sequence[Penalty] = PENALTY_GRID) -> TuningResult:
    """Select a penalty on a 20% validation split; ties go to the weaker penalty."""
    moments_by_split = compute_moments_by_group(train_df, FARE_COLUMNS, is_validation())
    empty_moments = Moments.total(FARE_COLUMNS)
    train = moments_by_split.get(False, empty_moments)
    validation = moments_by_split.get(True, empty_moments)
    validation_rmse = {
        penalty: fit_linear(train, penalty).rmse(validation) for penalty in grid
    }
    best = min(
        sorted(grid),
        key=lambda penalty: validation_rmse[penalty] if validation.count else math.inf,
    )
    return TuningResult(validation_rmse, best, fit_linear(train + validation, best))


def compute_grid_coefficients(
    df: DataFrame, grid: Sequence[Penalty] = PENALTY_GRID
) -> DataFrame:
    """Return each feature's coefficient per penalty, both raw and scaled by the feature's stddev."""
    train = compute_moments(split_train_test(df)[0], FARE_COLUMNS)
    stddev = dict(zip(FARE_COLUMNS, train.deviation.tolist()))
    return create_small_dataframe(
        df.sparkSession,
        [
            (*penalty, name, train.count, weight, weight * stddev[name])
            for penalty in grid
            for name, weight in fit_linear(train, penalty).coefficients.items()
        ],
        "reg_param double, elastic_net double, feature_name string, train_rows bigint, "
        "coefficient double, scaled_coefficient double",
    )


def cross_validate(df: DataFrame, grid: Sequence[Penalty] = PENALTY_GRID) -> DataFrame:
    """Return each penalty's held-out RMSE per fold and its mean RMSE across folds."""
    folds = dict(sorted(compute_moments_by_group(df, FARE_COLUMNS, fold()).items()))

    def compute_fold_rmse(fold_id: int, penalty: Penalty) -> float:
        train = Moments.total(
            FARE_COLUMNS, (folds[other_id] for other_id in folds if other_id != fold_id)
        )
        return fit_linear(train, penalty).rmse(folds[fold_id])

    result_rows = []
    for penalty in grid:
        rmse_by_fold = {
            fold_id: compute_fold_rmse(fold_id, penalty) for fold_id in folds
        }
        result_rows += [
            (
                *penalty,
                fold_id,
                folds[fold_id].count,
                rmse,
                fmean(rmse_by_fold.values()),
            )
            for fold_id, rmse in rmse_by_fold.items()
        ]
    return create_small_dataframe(
        df.sparkSession,
        result_rows,
        "reg_param double, elastic_net double, fold int, fold_rows bigint, "
        "rmse double, mean_rmse double",
    )


def compute_feature_importance(
    df: DataFrame, penalty: Penalty = BASELINE_PENALTY
) -> DataFrame:
    """Compute drop-column importance: the test RMSE increase after refitting without each feature.

    Unlike a coefficient, this is small for a feature that is redundant given the others.
    """
    moments_by_split = compute_moments_by_group(df, FARE_COLUMNS, is_test())
    empty_moments = Moments.total(FARE_COLUMNS)
    train = moments_by_split.get(False, empty_moments)
    test = moments_by_split.get(True, empty_moments)
    rmse_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, fit_linear(train.without(name), penalty).rmse(test.without(name)))
            for name in FARE_FEATURES
        ],
        "feature_name string, rmse_without double",
    )
    increase = F.col("rmse_without") - fit_linear(train, penalty).rmse(test)
    return rmse_df.withColumn("rmse_increase", increase).orderBy(
        F.desc("rmse_increase")
    )


def run_monthly_backtest(
    df: DataFrame, penalty: Penalty = BASELINE_PENALTY, min_train_rows: int = 100
) -> DataFrame:
    """Evaluate each month with a model fitted on all earlier months, using two scans in total."""
    dated_df = df.withColumn("month_start", month_start(F.col(PICKUP_TIME)))
    train = Moments.total(FARE_COLUMNS)
    model_rows = []
    for month, month_moments in sorted(
        compute_moments_by_group(dated_df, FARE_COLUMNS, F.col("month_start")).items()
    ):
        if train.count >= min_train_rows:
            model = fit_linear(train, penalty)
            model_rows.append(
                (month, train.count, model.intercept, list(model.coefficients.values()))
            )
        train += month_moments
    models_df = create_small_dataframe(
        df.sparkSession,
        model_rows,
        "month_start date, train_rows bigint, intercept double, weights array<double>",
    )
    terms = (
        F.col(name) * F.col("weights")[index]
        for index, name in enumerate(FARE_FEATURES)
    )
    predicted = sum(terms, F.col("intercept"))
    return (
        join_lookup(
            dated_df.select("month_start", *FARE_COLUMNS), models_df, ["month_start"]
        )
        .groupBy("month_start", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            *regression_metrics(F.col(FARE_TARGET), predicted, "rmse", "mae"),
        )
    )
