"""Classify trips as short, medium or long without using distance as a feature."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.frames import create_small_dataframe
from farebox.functions.estimates import estimate_miles
from farebox.functions.features import DISTANCE_CLASSES, classify_distance
from farebox.ml import estimators
from farebox.ml.features import CLASS_FEATURES, CLASS_TARGET
from farebox.ml.metrics import (
    compute_per_class_metrics,
    compute_classifier_metrics,
    compute_confusion_matrix,
)
from farebox.operators.splits import is_validation, split_train_test
from farebox.session import map_concurrently

# Columns that cause target leakage: the distance, and so the class, can be derived from them.
LEAKING_COLUMNS = frozenset({"trip_distance", "fare_per_mile", "average_speed_mph"})

BASELINE_REG_PARAM = 0.05
REG_PARAMS = (0.01, BASELINE_REG_PARAM, 0.25)


def build_class_index(df: DataFrame) -> DataFrame:
    """Index the classes in `StringIndexer` order: most frequent first, with ties broken by name."""
    return create_small_dataframe(
        df.sparkSession,
        rank_classes(dict(df.groupBy(CLASS_TARGET).count().collect())),
        f"{CLASS_TARGET} string, label_index int, trip_count bigint, class_share double",
    )


def rank_classes(counts: Mapping[str, int]) -> list[dict]:
    """Build the rows of `build_class_index` from precomputed class counts."""
    total = sum(counts.values())
    ranked = sorted(counts, key=lambda name: (-counts[name], name))
    return [
        {
            CLASS_TARGET: name,
            "label_index": index,
            "trip_count": counts[name],
            "class_share": counts[name] / total,
        }
        for index, name in enumerate(ranked)
    ]


def fit_classifier(
    train: DataFrame,
    features: Sequence[str] = CLASS_FEATURES,
    reg_param: float = BASELINE_REG_PARAM,
    class_counts: Mapping[str, int] | None = None,
) -> PipelineModel:
    """Fit an L2-regularised multinomial logistic regression that predicts the distance class.

    Pass the training set's `class_counts` to skip the scan that computes them.
    """
    if leaking_features := LEAKING_COLUMNS.intersection(features):
        raise SettingError(
            f"These features give the distance away: {', '.join(sorted(leaking_features))}"
        )
    indexer_params = {
        "inputCol": CLASS_TARGET,
        "outputCol": "label",
        "handleInvalid": "skip",
    }
    labels = [row[CLASS_TARGET] for row in rank_classes(class_counts or {})]
    stages = [
        (
            StringIndexerModel.from_labels(labels, **indexer_params)
            if labels
            else StringIndexer(**indexer_params)
        ),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(family="multinomial", regParam=reg_param),
    ]
    return estimators.fit(
        Pipeline(stages=stages), train.select(CLASS_TARGET, *features)
    )


def tune_classifier(
    df: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Return the weighted validation F1 for each `reg_param`, and test metrics for the best one.

    A fifth of the training rows is held out for validation. Candidates are fitted concurrently, and
    the best is refitted on the full training set. Ties go to the earlier value in `reg_params`.
    """
    train, test = split_train_test(df)

    def fit_and_evaluate(
        reg_param: float, fit_df: DataFrame, eval_df: DataFrame
    ) -> dict:
        model = fit_classifier(fit_df, reg_param=reg_param)
        return compute_classifier_metrics(compute_classifier_confusion(model, eval_df))

    split = train.filter(~is_validation()), train.filter(is_validation())
    validation_f1 = map_concurrently(
        df.sparkSession, lambda r: fit_and_evaluate(r, *split)["f1"], reg_params
    )
    best_reg_param, _ = max(
        zip(reg_params, validation_f1), key=lambda candidate: candidate[1] or 0
    )
    test_metrics = fit_and_evaluate(best_reg_param, train, test)
    best_result = (True, test_metrics["accuracy"], test_metrics["f1"])
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                reg_param,
                f1,
                *(best_result if reg_param == best_reg_param else (False, None, None)),
            )
            for reg_param, f1 in zip(reg_params, validation_f1)
        ],
        "reg_param double, validation_f1 double, is_best boolean, test_accuracy double, "
        "test_f1 double",
    )


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return each row's true class, its predicted class and the predicted class's probability."""
    # Skip the indexer stage, which would drop rows whose class was not seen in training.
    indexer, *prediction_stages = model.stages
    class_name = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    return (
        PipelineModel(prediction_stages)
        .transform(df)
        .select(
            "row_id",
            CLASS_TARGET,
            class_name.alias("predicted_bucket"),
            F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        )
    )


def compute_classifier_confusion(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute the trained classifier's confusion matrix on `df`."""
    class_columns = F.col(CLASS_TARGET), F.col("predicted_bucket")
    return compute_confusion_matrix(
        classify(model, df), *class_columns, DISTANCE_CLASSES
    )


def evaluate_duration_rule(trips: DataFrame) -> DataFrame:
    """Compute per-class metrics for the heuristic baseline that predicts the class from duration."""
    predicted = classify_distance(
        estimate_miles(F.col("trip_duration_minutes"), F.col("pickup_hour"))
    )
    return compute_per_class_metrics(
        compute_confusion_matrix(
            trips, F.col(CLASS_TARGET), predicted, DISTANCE_CLASSES
        )
    )
