"""Regression and classification metrics, computed in a single pass per model."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe

WEIGHTED = "weighted"


def regression_metrics(actual: Column, predicted: Column, *names: str) -> list[Column]:
    """Return the named aggregates: `rmse`, `mae`, `mean_error`, `r2` (null for constant `actual`)."""
    error = predicted - actual
    mse = F.avg(error * error)
    r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    metrics = {
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "mean_error": F.avg(error),
        "r2": F.when(F.min(actual) < F.max(actual), r2),
    }
    return [metrics[name].alias(name) for name in names]


def compute_fare_metrics(predictions_df: DataFrame) -> dict:
    """Return `row_count` and the `rmse`, `mae` and `r2` of `predicted_fare` against `fare_amount`."""
    metrics = regression_metrics(
        F.col("fare_amount"), F.col("predicted_fare"), "rmse", "mae", "r2"
    )
    return (
        predictions_df.agg(F.count("*").alias("row_count"), *metrics).first().asDict()
    )


def compute_confusion_matrix(
    df: DataFrame, actual: Column, predicted: Column, classes: Sequence[str]
) -> DataFrame:
    """Return the `trip_count` for every pair of `actual` and `predicted` class, including zeros."""
    count_rows = (
        df.groupBy(actual.alias("actual"), predicted.alias("predicted"))
        .count()
        .collect()
    )
    counts = {(label, prediction): count for label, prediction, count in count_rows}
    return create_small_dataframe(
        df.sparkSession,
        [(*cell, counts.get(cell, 0)) for cell in product(classes, repeat=2)],
        "actual string, predicted string, trip_count bigint",
    )


def compute_per_class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1 (0 if undefined), plus support-weighted averages."""
    count = F.col("trip_count")
    true_positives = F.expr("if(actual = predicted, trip_count, 0)")
    zero = F.lit(0).cast("bigint")
    # Count each cell once for its actual class and once for its predicted class.
    stacked_counts = F.stack(
        F.lit(2), "actual", count, zero, true_positives, "predicted", zero, count, zero
    )
    count_columns = ("true_rows", "guessed_rows", "correct_rows")
    sums = [F.sum(name).alias(name) for name in count_columns]
    class_counts_df = (
        confusion_df.select(stacked_counts.alias("name", *count_columns))
        .groupBy("name")
        .agg(*sums)
    )

    support, predicted_count, correct_count = map(F.col, count_columns)
    metrics = {
        "precision_score": _safe_divide(correct_count, predicted_count),
        "recall_score": _safe_divide(correct_count, support),
        "f1_score": _safe_divide(2 * correct_count, support + predicted_count),
    }
    averages = [
        _safe_divide(F.sum(metric * support), F.sum(support)).alias(name)
        for name, metric in metrics.items()
    ]
    return (
        class_counts_df.rollup("name")
        .agg(*sums, *averages)
        .select(
            F.coalesce("name", F.lit(WEIGHTED)).alias("class_name"),
            *count_columns,
            *metrics
        )
    )


def compute_classifier_metrics(confusion_df: DataFrame) -> dict:
    """Return `accuracy`, `f1`, `weighted_precision` and `weighted_recall` for a confusion matrix."""
    weighted = (
        compute_per_class_metrics(confusion_df)
        .filter(F.col("class_name") == WEIGHTED)
        .first()
    )
    return {
        "accuracy": weighted.recall_score,
        "f1": weighted.f1_score,
        "weighted_precision": weighted.precision_score,
        "weighted_recall": weighted.recall_score,
    }


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
