"""Exact medians for groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.sources.workspace import materialize

BINS = 2**16


def compute_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    low: float,
    high: float,
    num_bins: int = BINS,
) -> DataFrame:
    """Return each group's `group_size` and `median` (the lower middle value if the size is even).

    Values must lie between `low` and `high`. To avoid sorting a group in a single task, each pass
    builds a histogram with `num_bins` bins and narrows the search to the median's bin, until that
    bin holds one distinct value. Amounts in whole cents need only one pass.
    """
    values = df.select(*keys, F.col(column).alias("value"))
    candidates = values.withColumns(
        {
            "low": F.lit(float(low)),
            "high": F.lit(float(high)),
            "rows_below": F.lit(0),
            "group_size": F.lit(None).cast("bigint"),
        }
    )
    results = []
    while True:
        median_bins = materialize(
            _find_median_bins(candidates, keys, num_bins), "median_bins"
        )
        has_converged = F.col("low") == F.col("high")
        results.append(
            median_bins.filter(has_converged).select(
                *keys, "group_size", F.col("low").alias("median")
            )
        )
        pending_bins = median_bins.filter(~has_converged)
        if pending_bins.isEmpty():
            return reduce(DataFrame.unionByName, results)
        candidates = join_lookup(values, pending_bins, keys).filter(
            "value BETWEEN low AND high"
        )


def _find_median_bins(
    candidates: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the min and max value in each group's median bin, and the row count below that bin."""
    normalized_value = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    histogram = candidates.groupBy(
        *keys,
        "rows_below",
        "group_size",
        F.floor(normalized_value * num_bins).alias("bin")
    ).agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    group_window = Window.partitionBy(*keys).orderBy("bin")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "rows_below": F.col("rows_below")
            + F.sum("rows").over(cumulative_window)
            - F.col("rows"),
            "group_size": F.coalesce("group_size", F.sum("rows").over(full_window)),
        }
    )
    rank_in_bin = F.expr("(group_size + 1) div 2") - F.col("rows_below")
    return ranked.filter(rank_in_bin.between(1, F.col("rows"))).drop("bin", "rows")
