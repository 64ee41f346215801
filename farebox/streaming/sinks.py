"""Parquet sinks with exactly-once output, even when Spark retries a micro-batch.

A sink that writes to `path` stores its checkpoint in `<path>_checkpoint`.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebox.frames import persisted
from farebox.session import set_defaults
from farebox.sources import files, parquet

MAX_BROADCAST_IDS = 500_000

_MIN_ROWS_PER_WRITER = 100_000
_DEFAULT_ARRIVAL_DATE = date(1970, 1, 1)


def checkpoint_path(path: str) -> str:
    return f"{path}_checkpoint"


def append_sink(rows: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Create an append-only sink. Spark's metadata log hides files from failed batches."""
    set_defaults(rows.sparkSession, parquet.CONCURRENT_WRITER_SETTINGS)
    writer = rows.writeStream.format("parquet").option(
        "compression", parquet.COMPRESSION
    )
    return writer.partitionBy(*partition_by).options(
        path=path, checkpointLocation=checkpoint_path(path)
    )


def batch_sink(
    rows: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "update",
) -> DataStreamWriter:
    """Create a sink that passes each batch and its ID to `write_batch`, which must be idempotent."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", checkpoint_path(path))


def upsert(
    updates_df: DataFrame,
    batch_id: int,
    path: str,
    keys: Sequence[str],
    shard_expr: Column,
    merge_aggs: Sequence[Column],
) -> set[str]:
    """Upsert a batch into a table with one row per key and return the rewritten shard folders.

    `updates_df` has one row per key, and `shard_expr` maps each key to a number or date; one task
    writes each shard. `merge_aggs` combines a key's existing row with its update.

    Merged shards are staged in `<path>_pending`, then copied to the table. A retried batch reuses
    the staged output and only repeats the copy, so it never merges twice or reads a shard left
    partially written by an interruption.
    """
    spark = updates_df.sparkSession
    staging_path = f"{path}_pending"
    staged_batch_path = f"{staging_path}/batch_id={batch_id}"
    with persisted(updates_df.withColumn("shard", shard_expr)) as sharded_df:
        affected_partitions = parquet.get_partition_folders(sharded_df, "shard")
        existing_df = parquet.read_partitions(
            spark, path, sharded_df.schema, affected_partitions
        )
        combined_df = existing_df.unionByName(sharded_df).repartition("shard")
        merged_df = combined_df.groupBy("shard", *keys).agg(*merge_aggs)
        if not (
            parquet.is_write_complete(spark, staging_path)
            and files.exists(spark, staged_batch_path)
        ):
            parquet.overwrite(
                merged_df.withColumn("batch_id", F.lit(batch_id)),
                staging_path,
                "batch_id",
            )
    parquet.overwrite_partitions(
        parquet.read(spark, staged_batch_path, merged_df.schema), path, "shard"
    )
    return affected_partitions


def deduplicating_sink(rows: DataFrame, path: str) -> DataStreamWriter:
    """Create a sink that deduplicates on `event_id`, no matter how late a duplicate arrives."""
    return batch_sink(
        rows,
        path,
        lambda batch_df, batch_id: store_new_events(batch_df, batch_id, path),
    )


def store_new_events(batch_df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Deduplicate a batch, write the events not seen in earlier batches, and return those rows.

    Spark's stateful deduplication would have to retain every ID indefinitely, so this anti-joins
    against the output table instead. Duplicates share the same `received_at`, so only stored IDs in
    the batch's time range are checked. A typical live batch's IDs are broadcast to prefilter the
    stored IDs; only large batches shuffle both sides of the join.
    """
    spark = batch_df.sparkSession
    received_at = F.col("received_at")
    received_date = F.coalesce(received_at.cast("date"), F.lit(_DEFAULT_ARRIVAL_DATE))
    incoming_df = batch_df.withColumns(
        {"received_date": received_date, "batch_id": F.lit(batch_id)}
    )
    min_received_at = F.min(received_at).cast("string").alias("first_time")
    date_stats = (
        incoming_df.groupBy("received_date")
        .agg(F.count("*").alias("rows"), min_received_at)
        .collect()
    )
    date_partitions = [f"received_date={stats.received_date}" for stats in date_stats]
    first_arrival = min(
        (stats.first_time for stats in date_stats if stats.first_time), default=None
    )
    in_time_range = received_at.isNull() | (
        received_at >= F.lit(first_arrival).cast("timestamp_ntz")
    )
    existing_df = parquet.read_partitions(
        spark, path, incoming_df.schema, date_partitions
    )
    existing_ids = existing_df.filter(
        (F.col("batch_id") < batch_id) & in_time_range
    ).select("event_id")
    if sum(stats.rows for stats in date_stats) <= MAX_BROADCAST_IDS:
        incoming_ids = F.broadcast(batch_df.select("event_id"))
        existing_ids = F.broadcast(
            existing_ids.join(incoming_ids, "event_id", "left_semi")
        )
    new_events = incoming_df.dropDuplicates(["event_id"]).join(
        existing_ids, "event_id", "left_anti"
    )
    repartitioned_df = _repartition_by_date(
        new_events, max((stats.rows for stats in date_stats), default=0)
    )
    parquet.overwrite_partitions(repartitioned_df, path, "received_date", "batch_id")
    batch_partitions = [
        f"{partition}/batch_id={batch_id}" for partition in date_partitions
    ]
    return parquet.read_partitions(spark, path, batch_df.schema, batch_partitions)


def _repartition_by_date(events: DataFrame, max_rows_per_date: int) -> DataFrame:
    """Rebalance by date, salting only as much as the largest date needs, to avoid small files."""
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    writers_per_date = max(
        1, min(parallelism, max_rows_per_date // _MIN_ROWS_PER_WRITER)
    )
    salted_df = events.withColumn(
        "writer", F.pmod(F.hash("event_id"), F.lit(writers_per_date))
    )
    return salted_df.hint("rebalance", "received_date", "writer").drop("writer")
