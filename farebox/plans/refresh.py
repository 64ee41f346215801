"""Incrementally refresh a processed table with corrected and added files.

The table is partitioned by pickup month and source file, so a new file version overwrites whole
partitions. Other files' rows are neither read nor rewritten, and an interrupted refresh cannot
lose them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.operators.cleaning import clean_trips
from farebox.schemas import PROCESSED_SCHEMA
from farebox.session import map_concurrently
from farebox.sources import parquet
from farebox.sources.issues import (
    FileVersion,
    FileVersionLog,
    read_file_versions,
    filter_by_versions,
)
from farebox.sources.trip_files import (
    file_key,
    read_trip_files,
    require_no_path_overlap,
)

log = logging.getLogger(__name__)

_PARTITION_BY = ("pickup_month", "file_key")
_SCHEMA = (
    StructType([*PROCESSED_SCHEMA]).add("source_file", "string").add("file_key", "long")
)


def build_refreshable(spark: SparkSession, source: str, table: str) -> None:
    """Overwrite the table with the original files' clean trips. The model jobs can read it."""
    trips = clean_trips(read_trip_files(spark, source)).withColumn(
        "file_key", file_key()
    )
    require_no_path_overlap(spark, source, table)
    parquet.overwrite(trips.select(*_SCHEMA.names), table, *_PARTITION_BY)
    FileVersionLog(spark, table).start()


def apply_issues(spark: SparkSession, source: str, table: str) -> list[FileVersion]:
    """Update the table to the latest version of each file, and return the versions applied.

    A version is recorded only after its rows are written, so an interrupted refresh can be rerun.
    """
    versioned_trips = read_file_versions(spark, source)
    version_log = FileVersionLog(spark, table)
    latest = list(
        {v.file_key: v for v in version_log.pending(versioned_trips)}.values()
    )
    if latest:
        _overwrite_file_partitions(
            table, latest, clean_trips(filter_by_versions(latest, versioned_trips))
        )
    for file_version in latest:
        version_log.note(file_version)
        log.info("Refreshed %s in %s", file_version.source_file, table)
    return latest


def read_current_trips(spark: SparkSession, table: str) -> DataFrame:
    """Read the current clean trips, including the `source_file` column."""
    return parquet.read(spark, table, _SCHEMA).drop("file_key")


def _overwrite_file_partitions(
    table: str, file_versions: list[FileVersion], trips: DataFrame
) -> None:
    """Overwrite the given files' partitions with `trips`, and truncate any that receive no rows."""
    spark = trips.sparkSession
    incoming = trips.select(*_SCHEMA.names)
    existing = parquet.read(spark, table, _SCHEMA)
    superseded = existing.filter(
        existing.file_key.isin([v.file_key for v in file_versions])
    )
    old_partitions, new_partitions = map_concurrently(
        spark,
        lambda df: parquet.get_partition_folders(df, *_PARTITION_BY),
        [superseded, incoming],
    )
    parquet.overwrite_partitions(incoming, table, *_PARTITION_BY)
    parquet.truncate_partitions(
        incoming.drop(*_PARTITION_BY), table, old_partitions - new_partitions
    )
