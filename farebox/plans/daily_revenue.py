"""Incrementally maintain a daily revenue table as source files are corrected or added.

Several files can contribute to one date, so partial aggregates per file version and date are stored
alongside the table. Merging a file version re-aggregates them for the affected months. No other
file's trips are read, and because nothing is subtracted, merges are idempotent.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.clock import month_start
from farebox.operators.cleaning import clean_trips
from farebox.schemas import PICKUP_TIME
from farebox.sources import parquet
from farebox.sources.issues import (
    FileVersion,
    FileVersionLog,
    read_file_versions,
    filter_by_versions,
)
from farebox.sources.trip_files import file_key, read_trip_files

log = logging.getLogger(__name__)

# Sentinel version for a file's initial load; it sorts before every later version.
_ORIGINAL_VERSION = -(2**63)

_FILE_VERSION_KEY = ("file_key", "version")
_DAILY_SCHEMA = (
    "pickup_date date, trip_count bigint, total_revenue double, avg_distance double"
)


def build_daily_revenue(spark: SparkSession, source: str, output: str) -> None:
    """Rebuild the daily revenue table from the original files."""
    partials_path, daily_path = _table_paths(output)
    keys = {"file_key": file_key(), "version": F.lit(_ORIGINAL_VERSION)}
    original_trips = read_trip_files(spark, source).withColumns(keys)
    partials = parquet.overwrite(
        _aggregate_by_file(original_trips), partials_path, *_FILE_VERSION_KEY
    )
    parquet.overwrite(_aggregate_daily(partials), daily_path, "month")
    FileVersionLog(spark, partials_path).start()


def merge_issues(spark: SparkSession, source: str, output: str) -> list[FileVersion]:
    """Merge pending file versions into the table, oldest first, and return them."""
    partials_path, daily_path = _table_paths(output)
    versioned_trips = read_file_versions(spark, source)
    version_log = FileVersionLog(spark, partials_path)
    pending = version_log.pending(versioned_trips)
    if not pending:
        return []
    new_partials = _aggregate_by_file(filter_by_versions(pending, versioned_trips))
    parquet.overwrite_partitions(new_partials, partials_path, *_FILE_VERSION_KEY)
    partials = parquet.read(spark, partials_path, new_partials.schema).withColumn(
        "month", _month()
    )
    coverage = partials.select(*_FILE_VERSION_KEY, "month").distinct().collect()

    for file_version in pending:
        versions = version_log.versions() | {
            file_version.file_key: file_version.version
        }
        affected_months = {
            month for key, _, month in coverage if key == file_version.file_key
        }
        nonempty_months = {
            month
            for key, version, month in coverage
            if version == versions.get(key, _ORIGINAL_VERSION)
        }
        daily = _aggregate_daily(
            partials.filter(
                _is_current(versions) & F.col("month").isin(affected_months)
            )
        )
        parquet.overwrite_partitions(daily, daily_path, "month")
        stale_partitions = [
            f"month={month}" for month in affected_months - nonempty_months
        ]
        parquet.truncate_partitions(daily.drop("month"), daily_path, stale_partitions)
        version_log.note(file_version)
        log.info("Merged an issue of %s into %s", file_version.source_file, daily_path)
    return pending


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read trip count, revenue and mean distance for each pickup date with current clean trips."""
    _, daily_path = _table_paths(output)
    return parquet.read(spark, daily_path, StructType.fromDDL(_DAILY_SCHEMA))


def _table_paths(output: str) -> tuple[str, str]:
    return f"{output}/by_file", f"{output}/daily"


def _aggregate_by_file(raw: DataFrame) -> DataFrame:
    return (
        clean_trips(raw)
        .groupBy(
            *_FILE_VERSION_KEY, F.col(PICKUP_TIME).cast("date").alias("pickup_date")
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("trip_distance").alias("total_distance"),
        )
    )


def _is_current(versions: dict[int, int]) -> Column:
    version_map = F.map_from_arrays(
        F.lit(list(versions)), F.lit(list(versions.values()))
    )
    current_version = F.try_element_at(
        version_map.cast("map<bigint, bigint>"), F.col("file_key")
    )
    return F.col("version") == F.coalesce(current_version, F.lit(_ORIGINAL_VERSION))


def _month() -> Column:
    return month_start(F.col("pickup_date"))


def _aggregate_daily(partials: DataFrame) -> DataFrame:
    daily = partials.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
        (F.sum("total_distance") / F.sum("trip_count")).alias("avg_distance"),
    )
    return daily.withColumn("month", _month())
