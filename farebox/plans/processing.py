"""Build the processed table, its summaries and the quarantine table from monthly trip files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import RowCountError
from farebox.frames import persisted
from farebox.functions.rules import CLEANING_RULES, PickupYearRule
from farebox.operators import summaries
from farebox.operators.cleaning import (
    clean_trips,
    get_rejected_trips,
    compute_retention_by_file,
)
from farebox.operators.profiling import profile_raw_data
from farebox.operators.repairs import MIN_ROUTE_TRIPS, impute_rejected_trips
from farebox.session import map_concurrently, run_concurrently
from farebox.sources import csv, parquet
from farebox.sources.processed import write_processed
from farebox.sources.records import mark_unfinished, save_record
from farebox.sources.trip_files import (
    get_file_sizes,
    read_trip_files,
    require_no_path_overlap,
    require_rows,
)
from farebox.sources.workspace import materialize

log = logging.getLogger(__name__)

RECORD_KIND = "processing"

PUBLISHED_SUMMARIES = {
    "trips_by_hour": summaries.BY_HOUR,
    "payment_type_summary": summaries.BY_PAYMENT_TYPE,
    "distance_bucket_summary": summaries.BY_DISTANCE_CLASS,
    "monthly_revenue": summaries.BY_MONTH,
    "weekend_bucket_summary": summaries.BY_WEEKEND_AND_CLASS,
}


def processed_path(output: str) -> str:
    """Return the path of the processed table within the `process_trips` output folder."""
    return f"{output}/clean_trips"


def process_trips(
    spark: SparkSession, source: str, output: str, year: int | None = None
) -> DataFrame:
    """Profile and clean the trip files, and publish the processed table with five summaries.

    Nothing is written if the input is empty or missing a core column. If `year` is given, pickups
    from other years are also filtered out. Returns the published table.
    """
    raw = read_trip_files(spark, source)
    table = processed_path(output)
    require_rows(raw, source)
    require_no_path_overlap(spark, source, table)
    input_metadata = {
        "input_files": get_file_sizes(spark, source),
        "raw_schema": dict(raw.dtypes),
    }
    log.info(
        "Input files with their bytes, and columns with their types: %s", input_metadata
    )

    mark_unfinished(spark, output, RECORD_KIND)
    rules = CLEANING_RULES if year is None else (*CLEANING_RULES, PickupYearRule(year))
    trips, profile = run_concurrently(
        spark,
        lambda: write_processed(clean_trips(raw, rules), table),
        lambda: profile_raw_data(raw),
    )
    log.info("Nulls before cleaning: %s", profile["null_counts"])
    log.info("Ranges before cleaning: %s", profile["numeric_ranges"])
    clean_count = publish_summaries(trips, f"{output}/summaries")

    raw_count = profile["raw_rows"]
    retention = {
        "raw_rows": raw_count,
        "clean_rows": clean_count,
        "removed_rows": raw_count - clean_count,
        "retention_rate": clean_count / raw_count,
    }
    log.info("Retention: %s", retention)
    save_record(spark, output, RECORD_KIND, retention | profile | input_metadata)
    return trips


def publish_summaries(trips: DataFrame, folder: str) -> int:
    """Overwrite the five CSV summaries from a single scan, and return the number of trips."""
    keys = sorted(
        {key for summary in PUBLISHED_SUMMARIES.values() for key in summary.keys}
    )
    # Aggregate in parallel, then cache the few thousand resulting rows as a single partition.
    with persisted(
        summaries.aggregate_trip_totals(trips, *keys).repartition(1)
    ) as totals:
        trip_count = totals.agg(*summaries.measures("trip_count")).first().trip_count

        def publish(name: str) -> None:
            summary = PUBLISHED_SUMMARIES[name].of_totals(totals)
            csv.overwrite_single_file(summary, f"{folder}/{name}")

        map_concurrently(trips.sparkSession, publish, PUBLISHED_SUMMARIES)
    return trip_count


def rebuild_processed(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Overwrite the processed table, and return row retention counts per file and in total."""
    raw = read_trip_files(spark, source)
    require_rows(raw, source)
    require_no_path_overlap(spark, source, table)
    written_count, retention = run_concurrently(
        spark,
        lambda: write_processed(clean_trips(raw), table).count(),
        lambda: materialize(compute_retention_by_file(raw), "retention"),
    )
    total = retention.filter(F.col("source_file").isNull()).first()
    if written_count != total.clean_rows:
        raise RowCountError(
            f"Counted {total.clean_rows} clean trips but wrote {written_count}"
        )
    log.info("Kept %d of %d trips in %s", written_count, total.raw_rows, table)
    return retention


def quarantine_trips(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Overwrite `table` with the rejected raw rows and their `failed_rules`, and return it."""
    raw = read_trip_files(spark, source)
    require_no_path_overlap(spark, source, table)
    quarantine, raw_count, clean_count = run_concurrently(
        spark,
        lambda: parquet.overwrite(get_rejected_trips(raw), table),
        raw.count,
        clean_trips(raw).count,
    )
    rejected_count = quarantine.count()
    if clean_count + rejected_count != raw_count:
        raise RowCountError(
            f"{clean_count} clean and {rejected_count} rejected of {raw_count} rows"
        )
    log.info("Quarantined %d of %d rows in %s", rejected_count, raw_count, table)
    return quarantine


def repair_trips(
    spark: SparkSession, source: str, table: str, min_route_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Overwrite `table` with rejected trips that pass cleaning after imputation, and return it."""
    raw = read_trip_files(spark, source)
    require_no_path_overlap(spark, source, table)
    repaired = parquet.overwrite(impute_rejected_trips(raw, min_route_trips), table)
    unrepaired = get_rejected_trips(raw).join(repaired, "row_id", "left_anti")
    raw_count, *counts = map_concurrently(
        spark, lambda df: df.count(), [raw, clean_trips(raw), repaired, unrepaired]
    )
    message = "{} clean, {} repaired and {} still rejected of {} rows".format(
        *counts, raw_count
    )
    if sum(counts) != raw_count:
        raise RowCountError(message)
    log.info("Found %s", message)
    return repaired
