"""Replay an archived table through a streaming job in micro-batches to backfill its outputs."""

import math
import time
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.session import map_concurrently
from farebox.sources import files, parquet
from farebox.sources.tables import read_columns
from farebox.streaming.feed import Feed

MIN_BATCHES = 3
# Approximate cap on a batch's on-disk size, which bounds the work lost to an interruption.
MAX_BATCH_BYTES = 32 * 1024**3
MAX_ROWS_PER_FILE = 5_000_000


def replay_archive(
    spark: SparkSession,
    archive_path: str,
    columns: Sequence[str],
    staging_path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Feed:
    """Create a feed that replays the archive with no ordering guarantee.

    A folder with several files is streamed in place. The archive is only copied to `staging_path`
    first if it has too few files to split into batches or has partition columns in its paths.
    """
    return replay_table(
        read_columns(spark, archive_path, columns),
        archive_path,
        staging_path,
        max_batch_bytes,
    )


def replay_table(
    df: DataFrame,
    archive_path: str,
    staging_path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Feed:
    """Like `replay_archive`, but for a DataFrame already read from `archive_path`."""
    spark = df.sparkSession
    part_paths = df.inputFiles()
    is_flat = {PurePosixPath(path).parent.name for path in part_paths} == {
        PurePosixPath(archive_path).name
    }
    if len(part_paths) >= MIN_BATCHES and is_flat:
        return _build_replay_feed(
            spark, archive_path, df.schema, MIN_BATCHES, max_batch_bytes
        )
    if not parquet.is_write_complete(spark, staging_path):
        rows_per_file = min(math.ceil(df.count() / MIN_BATCHES), MAX_ROWS_PER_FILE)
        parquet.overwrite(df, staging_path, rows_per_file=rows_per_file)
    return _build_replay_feed(
        spark, staging_path, df.schema, MIN_BATCHES, max_batch_bytes
    )


def replay_in_order(
    df: DataFrame,
    sort_column: str,
    staging_path: str,
    min_batches: int = MIN_BATCHES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Feed:
    """A feed of the table by rising `column`, sorted in one job straight into its landing folder.

    Spark takes files by modification time, so these are stamped in order. An object store keeps
    the times at which the tasks ended, which follow the order only roughly; no job's totals depend
    on it.
    """
    spark = df.sparkSession
    if not parquet.is_write_complete(spark, staging_path):
        file_count = max(min_batches, math.ceil(df.count() / MAX_ROWS_PER_FILE))
        # The tiebreaker lets rows with the same sort value span range partitions.
        with_tiebreaker = df.withColumn("_tick", F.monotonically_increasing_id())
        partitioned_df = with_tiebreaker.repartitionByRange(
            file_count, sort_column, "_tick"
        ).drop("_tick")
        parquet.overwrite(partitioned_df, staging_path)
    staged_files = files.list_children(spark, staging_path)
    mtime_file_pairs = enumerate(
        staged_files, start=int(1000 * time.time()) - len(staged_files)
    )
    map_concurrently(
        spark,
        lambda pair: files.set_modification_time(spark, pair[1].path, pair[0]),
        mtime_file_pairs,
    )
    return _build_replay_feed(
        spark, staging_path, df.schema, min_batches, max_batch_bytes
    )


def _build_replay_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    min_batches: int,
    max_batch_bytes: int,
) -> Feed:
    batch_count = max(
        min_batches, math.ceil(files.size_bytes(spark, folder) / max_batch_bytes)
    )
    files_per_batch = max(1, len(files.list_children(spark, folder)) // batch_count)
    return Feed(spark, folder, schema, files_per_batch, is_replay=True)
