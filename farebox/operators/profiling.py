"""Single-pass profiling of raw trips before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.rules import REQUIRED_COLUMNS
from farebox.functions.values import non_finite_to_null, nan_to_null
from farebox.operators.cleaning import with_features
from farebox.schemas import CORE_COLUMNS, require_columns

RANGE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
QUANTILE_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_minutes",
)
PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99, 0.999)

_MERGE_GROUPS = 1024


def null_counts(raw: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return one row with each column's null count. NaN does not count as null."""
    return raw.agg(*_null_count_exprs(columns))


def numeric_ranges(raw: DataFrame, columns: Sequence[str] = RANGE_COLUMNS) -> DataFrame:
    """Return one row with each column's min and max, ignoring null and NaN."""
    return raw.agg(*_min_max_exprs(columns))


def profile_raw_data(raw: DataFrame) -> dict:
    """Compute the row count, null counts and numeric ranges in a single scan."""
    profile = raw.agg(
        F.count("*").alias("raw_rows"),
        F.struct(*_null_count_exprs(REQUIRED_COLUMNS)).alias("null_counts"),
        F.struct(*_min_max_exprs(RANGE_COLUMNS)).alias("numeric_ranges"),
    )
    return profile.first().asDict(recursive=True)


def build_schema_report(raw: DataFrame) -> DataFrame:
    """Report each column's position, type and non-null count. Raise if core columns are missing."""
    require_columns(raw.columns, CORE_COLUMNS, "The raw table")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(dtype).alias("dtype"),
            F.lit(name.lower() in CORE_COLUMNS).alias("is_core"),
            F.count("*").alias("row_count"),
            F.count(f"`{name}`").alias("filled_rows"),
        )
        for position, (name, dtype) in enumerate(raw.dtypes, start=1)
    ]
    return raw.agg(F.inline(F.array(*column_stats)))


def approximate_quantiles(
    raw: DataFrame,
    columns: Sequence[str] = QUANTILE_COLUMNS,
    probabilities: Sequence[float] = PROBABILITIES,
    sketch_size: int = 20_000,
) -> DataFrame:
    """Estimate quantiles of finite values with KLL sketches, without sorting or shuffling trips.

    The default size keeps the rank error within 0.00015 with 99% confidence. Per-task sketches are
    merged in two stages, because a large table produces too many for a single task.
    """
    finite_values = with_features(raw).select(
        [non_finite_to_null(F.col(name)).alias(name) for name in columns]
    )
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("values"),
            F.kll_sketch_agg_double(name, sketch_size).alias("sketch"),
        )
        for name in columns
    ]
    quantiles = (
        finite_values.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.inline(F.array(*sketches)))
        .filter(F.col("values") > 0)
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.kll_sketch_get_quantile_double(
                F.kll_merge_agg_double("sketch", sketch_size),
                F.lit(list(probabilities)),
            ).alias("quantiles"),
        )
    )
    return (
        create_small_dataframe(raw.sparkSession, zip(columns), "column_name string")
        .join(quantiles, "column_name", "left")
        .select(
            "*", F.posexplode(F.lit(list(probabilities))).alias("place", "probability")
        )
        .select(
            "column_name",
            "probability",
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
            F.get("quantiles", "place").alias("quantile_value"),
        )
    )


def _null_count_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.count_if(F.isnull(name)).alias(name) for name in columns]


def _min_max_exprs(columns: Sequence[str]) -> list[Column]:
    return [
        agg_func(nan_to_null(F.col(name))).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
