"""Data quality checks for trip files: duplicates, late and misdated rows, and version diffs.

Trips have no unique id, so rows are duplicates when all core columns match, with null equal to
null and NaN equal to NaN. `groupBy` has exactly these semantics, and its partial aggregation
collapses heavily duplicated trips before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.functions.clock import month_start
from farebox.functions.rules import (
    CLEANING_RULES,
    COMPLETENESS_RULES,
    passes_all_rules,
    fails_any_rule,
)
from farebox.functions.values import non_finite_to_null
from farebox.operators.cleaning import with_features
from farebox.schemas import CORE_COLUMNS, PICKUP_TIME, ROUTE_COLUMNS, require_columns
from farebox.sources.trip_files import file_key
from farebox.sources.workspace import materialize

FILE_VERSION_KEY = ("source_file", "issued_at")

# The charges that sum to a trip's total, and the largest difference attributed to rounding.
CHARGE_COLUMNS = ("fare_amount", "surcharge_amount", "tip_amount", "tolls_amount")
ROUNDING_TOLERANCE = 0.005

_FILE_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def repeated_trips(raw: DataFrame) -> DataFrame:
    """Return the first and last row id, row count and file count of each duplicated trip.

    Collecting a set of file keys avoids the second shuffle that a distinct count would need. The
    set's size is bounded by the number of files.
    """
    return (
        raw.groupBy(*CORE_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
            F.size(F.collect_set(file_key())).cast("bigint").alias("file_count"),
        )
        .filter(F.col("copies") > 1)
        .drop(*CORE_COLUMNS)
    )


def summarize_file_quality(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count incomplete, out-of-month, unknown-zone and duplicate rows per source file."""
    first_occurrence_counts = (
        raw.groupBy(*CORE_COLUMNS)
        .agg(F.min_by(file_key(), "row_id").alias("file_key"))
        .groupBy("file_key")
        .agg(F.count("*").alias("first_copies"))
    )
    invalid_counts = _count_invalid_rows(raw, zones)
    duplicate_count = F.col("raw_rows") - F.coalesce("first_copies", F.lit(0))
    return invalid_counts.join(
        first_occurrence_counts, file_key() == F.col("file_key"), "left"
    ).select(*invalid_counts.columns, duplicate_count.alias("repeated_rows"))


def summarize_vendor_quality(raw: DataFrame) -> DataFrame:
    """Count each vendor's rejected rows and clean trips whose charges don't sum to the total.

    A total is checked only if all its charges are present.
    """
    require_columns(raw.columns, ["vendor_code", *CHARGE_COLUMNS], "The raw table")
    is_clean, gap = F.col("is_clean"), F.col("gap")
    discrepancy = non_finite_to_null(
        F.col("total_amount") - sum(map(F.col, CHARGE_COLUMNS))
    )
    rejected_count = F.count("*") - F.count_if(is_clean)
    return (
        with_features(raw)
        .withColumn("is_clean", passes_all_rules(CLEANING_RULES))
        .withColumn("gap", F.when(is_clean, discrepancy))
        .groupBy("vendor_code")
        .agg(
            F.count("*").alias("raw_rows"),
            rejected_count.alias("rejected_rows"),
            (rejected_count / F.count("*")).alias("rejected_share"),
            F.count(gap).alias("checked_totals"),
            F.count_if(gap > ROUNDING_TOLERANCE).alias("totals_too_high"),
            F.count_if(gap < -ROUNDING_TOLERANCE).alias("totals_too_low"),
        )
    )


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Count each pickup month's trips by arrival delay, to show when the month can be finalized.

    `months_late` runs from the pickup month to the month in the file name, and is null if the name
    has none. `delivered_share` is the cumulative share of the month's trips received by then.
    """
    file_month = F.regexp_extract("source_file", _FILE_MONTH_PATTERN, 0).try_cast(
        "date"
    )
    years_late = F.year(file_month) - F.year("month_start")
    months_late = 12 * years_late + F.month(file_month) - F.month("month_start")
    month_window = Window.partitionBy("month_start")
    cumulative_window = month_window.orderBy(F.asc_nulls_last("months_late"))
    trip_total = F.sum("trip_count")
    return (
        trips.groupBy(
            "source_file", month_start(F.col(PICKUP_TIME)).alias("month_start")
        )
        .count()
        .groupBy("month_start", months_late.alias("months_late"))
        .agg(F.sum("count").alias("trip_count"))
        .withColumn(
            "delivered_share",
            trip_total.over(cumulative_window) / trip_total.over(month_window),
        )
    )


def diff_file_versions(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows between each file version and the previous one."""
    versions = materialize(_number_file_versions(reissued), "issues")
    first_versions = versions.filter(F.col("number") == 1).select("source_file")
    # The file name filter is pushed down to the scan, which skips files that were never reissued.
    file_names = [row.source_file for row in first_versions.collect()]
    original_rows = raw.filter(F.col("source_file").isin(file_names)).select(
        "source_file", *CORE_COLUMNS
    )

    # A version's rows are the new side of its own diff and the old side of the next one.
    diff_sides = F.when(F.col("is_replaced"), F.lit([0, 1])).otherwise(F.lit([0]))
    reissued_rows = (
        join_lookup(
            reissued.select(*FILE_VERSION_KEY, *CORE_COLUMNS),
            versions,
            FILE_VERSION_KEY,
        )
        .withColumn("old", F.explode(diff_sides))
        .withColumn("number", F.col("number") + F.col("old"))
        .drop("issued_at", "is_replaced")
    )
    diff_counts = (
        reissued_rows.unionByName(
            original_rows.withColumns({"number": F.lit(1), "old": F.lit(1)})
        )
        .groupBy("source_file", "number", *CORE_COLUMNS)
        .agg(F.sum("old").alias("before"), F.sum(1 - F.col("old")).alias("after"))
        .groupBy("source_file", "number")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(F.least("before", "after")).alias("unchanged_rows"),
        )
    )
    return versions.join(diff_counts, ["source_file", "number"]).select(
        *FILE_VERSION_KEY,
        "rows_before",
        "rows_after",
        "unchanged_rows",
        (F.col("rows_before") - F.col("unchanged_rows")).alias("removed_rows"),
        (F.col("rows_after") - F.col("unchanged_rows")).alias("added_rows"),
    )


def _count_invalid_rows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    joined = raw.select("row_id", "source_file", *CORE_COLUMNS)
    has_unknown_zone = F.lit(False)
    for join_key in ROUTE_COLUMNS:
        zone_lookup = zones.select(
            F.col("locationid").alias(join_key), F.lit(True).alias(f"{join_key}_listed")
        )
        joined = join_lookup(joined, zone_lookup, [join_key], "left")
        has_unknown_zone |= (
            F.col(join_key).isNotNull() & F.col(f"{join_key}_listed").isNull()
        )

    monthly_counts = joined.groupBy(
        "source_file", month_start(F.col(PICKUP_TIME)).alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(fails_any_rule(COMPLETENESS_RULES)).alias("incomplete"),
        F.count_if(has_unknown_zone).alias("unlisted"),
    )
    is_out_of_month = ~F.col("source_file").contains(F.date_format("month", "yyyy-MM"))
    return monthly_counts.groupBy("source_file").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.sum(F.when(is_out_of_month, F.col("rows")).otherwise(0)).alias(
            "out_of_month_rows"
        ),
        F.sum("unlisted").alias("unlisted_zone_rows"),
    )


def _number_file_versions(reissued: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("source_file").orderBy("issued_at")
    return (
        reissued.select(*FILE_VERSION_KEY)
        .distinct()
        .withColumns(
            {
                "number": F.row_number().over(version_window),
                "is_replaced": F.lead("issued_at").over(version_window).isNotNull(),
            }
        )
    )
