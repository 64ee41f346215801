"""Compact the small files left by appends to the processed table into fewer, time-ordered files.

Each month partition is first rewritten to a staging location and its row count is validated. A
recovery marker in the table points to the staged copy while the partition is overwritten, so the
next run can complete an interrupted swap. Nothing else may write to the table until a run
completes.
"""

import logging
import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import RowCountError, SettingError
from farebox.frames import create_small_dataframe
from farebox.functions.clock import epoch_micros
from farebox.schemas import PICKUP_TIME
from farebox.session import map_concurrently
from farebox.sources import files, parquet
from farebox.sources.processed import read_processed
from farebox.sources.records import load_record, save_record
from farebox.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Sorting changes the compression ratio, so the file count may need to be re-estimated.
_MAX_ATTEMPTS = 4
_FILE_SPLIT_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


@dataclass(frozen=True)
class _FileLayout:
    """A folder's row count, file sizes, and whether its files cover non-overlapping time ranges."""

    rows: int
    sizes: list[int]
    is_ordered: bool

    def is_compact(self, target_bytes: int) -> bool:
        within_file_limit = len(self.sizes) <= math.ceil(
            2 * sum(self.sizes) / target_bytes
        )
        return (
            self.is_ordered
            and within_file_limit
            and max(self.sizes, default=0) <= 2 * target_bytes
        )


def compact_processed(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each month partition of a processed table into files of about `target_bytes`.

    Rows are unchanged, and partitions that are already compact are skipped. Returns per-month
    statistics read back from the table, with file counts before and after compaction.
    """
    if target_bytes < 1:
        raise SettingError("The target file size must be at least one byte")
    marker_root = f"{table}/_compaction"
    for marker in files.list_children(spark, marker_root):
        if copy := (load_record(spark, marker.path, "swap") or {}).get("copy"):
            log.info(
                "Finishing the stopped compaction of %s from %s", marker.name, copy
            )
            _replace_partition(spark, copy, f"{table}/{marker.name}", marker.path)
    read_processed(spark, table)

    def compact_partition(month: files.FileEntry) -> tuple:
        before = _inspect_layout(spark, month.path)
        if not before.is_compact(target_bytes):
            with files.ScratchFolder(
                spark, get_shared_folder(spark), outlives_failure=True
            ) as staging:
                _write_compacted_copy(
                    spark, month.path, f"{staging}/trips", before, target_bytes
                )
                _replace_partition(
                    spark, f"{staging}/trips", month.path, f"{marker_root}/{month.name}"
                )
        sizes = _list_file_sizes(spark, month.path)
        return (
            int(month.name.partition("=")[2]),
            len(before.sizes),
            len(sizes),
            sum(sizes),
        )

    file_stats = create_small_dataframe(
        spark,
        map_concurrently(spark, compact_partition, files.list_children(spark, table)),
        "pickup_month int, files_before bigint, files_after bigint, size_bytes bigint",
    )
    trip_stats = (
        read_processed(spark, table)
        .groupBy("pickup_month")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )
    return trip_stats.join(file_stats, "pickup_month")


def _write_compacted_copy(
    spark: SparkSession, month: str, copy: str, before: _FileLayout, target_bytes: int
) -> None:
    """Write the month to `copy`, range-partitioned by pickup time with `row_id` as a tiebreaker."""
    trips = spark.read.option("mergeSchema", "true").parquet(files.literal(month))
    layout = before
    for _ in range(_MAX_ATTEMPTS):
        num_files = math.ceil(sum(layout.sizes) / target_bytes)
        repartitioned = trips.repartitionByRange(num_files, PICKUP_TIME, "row_id")
        parquet.overwrite(repartitioned.sortWithinPartitions(PICKUP_TIME), copy)
        layout = _inspect_layout(spark, copy)
        if layout.is_compact(target_bytes):
            break
    else:
        raise SettingError(
            f"{month} cannot be cut into files of about {target_bytes} bytes"
        )
    if layout.rows != before.rows:
        raise RowCountError(
            f"{month} has {before.rows} rows, but {layout.rows} were rewritten"
        )


def _replace_partition(spark: SparkSession, copy: str, month: str, note: str) -> None:
    """Overwrite the month partition with its staged copy, preserving file boundaries."""
    no_split_session = spark.newSession()
    for config_key in _FILE_SPLIT_CONFIG_KEYS:
        no_split_session.conf.set(config_key, "1t")
    trips = no_split_session.read.parquet(files.literal(copy))
    save_record(spark, note, "swap", {"copy": copy})
    parquet.overwrite(trips, month)
    save_record(spark, note, "swap", {"copy": None})


def _inspect_layout(spark: SparkSession, folder: str) -> _FileLayout:
    sizes = _list_file_sizes(spark, folder)
    pickup = epoch_micros(F.col(PICKUP_TIME))
    times = spark.read.schema(f"{PICKUP_TIME} timestamp_ntz").parquet(
        files.literal(folder)
    )
    by_file = times.groupBy("_metadata.file_path").agg(
        F.min(pickup), F.max(pickup), F.count("*")
    )
    file_stats = sorted(row[1:] for row in by_file.collect())
    is_ordered = all(earlier[1] <= later[0] for earlier, later in pairwise(file_stats))
    return _FileLayout(sum(stats[2] for stats in file_stats), sizes, is_ordered)


def _list_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    entries = files.list_children(spark, folder)
    if any("=" in entry.name for entry in entries):
        raise SettingError(
            f"{folder} is partitioned further, which compaction would undo"
        )
    return [files.size_bytes(spark, entry.path) for entry in entries]
