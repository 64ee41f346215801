"""Export trips for users and external tools: CSV datasets, previews, listings and SQL results."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.frames import create_small_dataframe
from farebox.operators.summaries import register_trips_view
from farebox.schemas import CORE_SCHEMA, PICKUP_TIME
from farebox.session import run_concurrently
from farebox.sources import csv, files, parquet
from farebox.sources.named_outputs import write_named_outputs
from farebox.sources.trip_files import (
    get_file_sizes,
    find_trip_files,
    build_part_listing,
    read_trip_files,
    require_no_path_overlap,
    require_rows,
    read_with_part_metadata,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 1000


def export_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite `output` with one CSV dataset per source file, and read them all back."""
    raw = read_trip_files(spark, source)
    require_rows(raw, source)
    require_no_path_overlap(spark, source, output)
    name_col = _remove_suffix(F.col("source_file"), ".parquet")
    counts_by_name = raw.groupBy("source_file").count().groupBy(name_col).sum("count")
    outputs, row_counts = run_concurrently(
        spark,
        lambda: write_named_outputs(raw, name_col, output, csv.writer),
        lambda: dict(counts_by_name.collect()),
    )
    for name, path in outputs.items():
        size = files.size_bytes(spark, path)
        log.info("Exported %s rows, %d bytes, to %s", row_counts.get(name), size, path)
    return csv.read(spark, list(outputs.values()), raw.schema)


def split_into_files(raw: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one Parquet dataset per source file, named after that file."""
    write_named_outputs(raw, F.col("source_file"), folder, parquet.writer)


def list_trip_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List each matching file's row count, pickup time range and size, sorted by file name."""
    trip_files = find_trip_files(spark, pattern)
    sizes = get_file_sizes(spark, pattern).items()
    part_stats = (
        read_with_part_metadata(spark, trip_files, CORE_SCHEMA)
        .groupBy("part")
        .agg(
            F.count("*").alias("rows"),
            F.min(PICKUP_TIME).alias("earliest"),
            F.max(PICKUP_TIME).alias("latest"),
        )
    )
    return (
        build_part_listing(spark, trip_files)
        .join(part_stats, "part", "left")
        .groupBy("path", "file_name")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.min("earliest").alias("first_pickup"),
            F.max("latest").alias("last_pickup"),
        )
        .join(
            create_small_dataframe(spark, sizes, "path string, size_bytes bigint"),
            "path",
        )
        .drop("path")
        .orderBy("file_name")
    )


def preview_file(
    spark: SparkSession,
    source: str,
    file_name: str,
    output: str,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write one source file's first rows and its schema as CSV, and return those rows."""
    trips = read_trip_files(spark, source).filter(F.col("source_file") == file_name)
    schema_df = create_small_dataframe(
        spark, trips.dtypes, "column string, dtype string"
    )
    preview, _, row_count = run_concurrently(
        spark,
        lambda: csv.overwrite_single_file(
            trips.orderBy("row_id").limit(rows), f"{output}/preview"
        ),
        lambda: csv.overwrite_single_file(schema_df, f"{output}/columns"),
        trips.count,
    )
    log.info("%s has %d rows and %d columns", file_name, row_count, len(trips.columns))
    return preview


def export_query_results(
    trips: DataFrame, queries: Mapping[str, str], output: str
) -> dict[str, DataFrame]:
    """Run named SQL queries over the clean trips, and write each result as CSV under its name.

    Queries can use the `taxi_trips` view and the `pickup_period(hour)` function. Results can be
    arbitrarily large, so they are written without coalescing.
    """
    for name in queries:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise SettingError(
                f"A question's name must suit as a folder name, unlike {name!r}"
            )
    register_trips_view(trips)
    results = {name: trips.sparkSession.sql(query) for name, query in queries.items()}
    return {
        name: csv.overwrite(result, f"{output}/{name}")
        for name, result in results.items()
    }


def _remove_suffix(name: Column, suffix: str) -> Column:
    """Strip `suffix` unless it is the entire name. Much cheaper per row than a regex."""
    stem_length = F.length(name) - len(suffix)
    has_suffix = name.endswith(suffix) & (stem_length > 0)
    return F.when(has_suffix, F.left(name, stem_length)).otherwise(name)
