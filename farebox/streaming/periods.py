"""The main streaming job: running totals by time of day, with per-batch metrics.

Spark keeps the totals in streaming state, five rows in all. Each batch's contribution is the delta
between consecutive states, and is recorded in a snapshot with a bounded batch history.
"""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.clock import epoch_micros, from_epoch_micros, seconds_between
from farebox.session import run_concurrently
from farebox.sources import csv
from farebox.sources.records import as_dicts, load_record, save_record
from farebox.streaming.events import (
    estimate_mean_aggs,
    estimate_sum_aggs,
    is_on_time,
    with_estimates,
)
from farebox.streaming.feed import Feed
from farebox.streaming.sinks import batch_sink

RECORD_KIND = "stream"

# Older batches are rolled up into the first entry, so the history always covers the whole feed.
MAX_LISTED_BATCHES = 1000

# Partial aggregation runs in the scan tasks, so this is enough partitions for five state rows.
_STATE_PARTITIONS = 2
_MICROS_PER_SECOND = 1_000_000

_TOTALS_COLUMN_TYPES = {"trip_count": "bigint"} | {
    f"{measure}_{suffix}": data_type
    for measure in ("estimated_fare", "distance", "duration_minutes", "delay")
    for suffix, data_type in (("sum", "double"), ("count", "bigint"))
}
_TOTALS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TOTALS_COLUMN_TYPES.items()
)
_EMPTY_SNAPSHOT = {"batch_id": -1, "periods": [], "batches": []}


def run_period_summary(feed: Feed, output: str) -> DataFrame:
    """Update the time-of-day summary after every batch and return it once the feed is drained.

    On completion, save a JSON run record with the feed's event count, duration and rate, the
    per-batch metrics and the final summary.
    """
    spark = feed.spark

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        periods = as_dicts(totals_df)
        csv.overwrite_single_file(_build_summary(spark, periods), f"{output}/summary")
        now_df = spark.range(1).select(epoch_micros(F.localtimestamp()))
        timing = {
            "batch_seconds": time.monotonic() - start_time,
            "finished_at": None if feed.is_replay else now_df.first()[0],
        }
        snapshot = _advance_snapshot(
            _load_snapshot(spark, output, batch_id - 1), periods, batch_id, timing
        )
        save_record(spark, f"{output}/totals", f"ledger{batch_id % 2}", snapshot)

    def save_durations(updates: list) -> None:
        durations = _load_durations(spark, output)
        durations |= {
            str(p.batchId): p.durationMs["triggerExecution"] / 1000 for p in updates
        }
        recent_durations = dict(list(durations.items())[-MAX_LISTED_BATCHES:])
        save_record(spark, f"{output}/totals", "durations", recent_durations)

    sink = batch_sink(
        _aggregate_running_totals(feed.read()),
        f"{output}/totals",
        write_batch,
        "complete",
    )
    replace(feed, state_partitions=_STATE_PARTITIONS).run(
        sink, on_progress=save_durations
    )
    return _save_run_record(feed, output)


def batch_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return per-batch row counts, throughput and latency for a running or finished job.

    `batch_seconds` is Spark's trigger execution time, including writes and the commit. `keeps_up`
    is true if that does not exceed the time the batch's events took to arrive. `lag_seconds` is the
    age of the newest event at batch completion. Replays use a simulated clock for this: a batch
    starts once its last event has arrived and the previous batch has finished.
    """
    durations = _load_durations(spark, output)
    batches = _load_latest_snapshot(spark, output)["batches"]
    replay_clock = None
    for batch in batches:
        batch["batch_seconds"] = durations.get(
            str(batch["batch_id"]), batch["batch_seconds"]
        )
        batch["batch_seconds"] += batch["earlier_seconds"]
        if (
            batch["finished_at"] is None
            and (last_arrival := batch["received_until"]) is not None
        ):
            duration_micros = round(batch["batch_seconds"] * _MICROS_PER_SECOND)
            batch["finished_at"] = replay_clock = (
                max(replay_clock or last_arrival, last_arrival) + duration_micros
            )
    schema = (
        "batch_id bigint, batch_seconds double, finished_at bigint, received_from bigint, "
        f"received_until bigint, {_TOTALS_SCHEMA}"
    )
    row_count = F.col("trip_count")
    received_until = F.col("received_until")
    finished_at = F.col("finished_at")
    arrival_seconds = (received_until - F.col("received_from")) / _MICROS_PER_SECOND
    return create_small_dataframe(spark, batches, schema).select(
        "batch_id",
        from_epoch_micros(finished_at).alias("finished_at"),
        row_count.alias("input_rows"),
        (row_count - F.col("delay_count")).alias("late_or_misdated_rows"),
        "batch_seconds",
        F.try_divide(row_count, F.col("batch_seconds")).alias(
            "processed_rows_per_second"
        ),
        F.try_divide(row_count, arrival_seconds).alias("arrived_rows_per_second"),
        F.try_divide("delay_sum", "delay_count").alias("avg_delivery_delay_seconds"),
        from_epoch_micros(received_until).alias("received_until"),
        ((finished_at - received_until) / _MICROS_PER_SECOND).alias("lag_seconds"),
        (F.col("batch_seconds") <= arrival_seconds).alias("keeps_up"),
    )


def _save_run_record(feed: Feed, output: str) -> DataFrame:
    """Save the JSON run record for all batches so far and return the latest summary.

    The duration is the number of clock seconds from the first arrival to the last, inclusive.
    """
    spark = feed.spark
    snapshot = _load_latest_snapshot(feed.spark, output)
    summary_df = _build_summary(spark, snapshot["periods"])
    batch_metrics_df = (
        create_small_dataframe(
            spark, snapshot["batches"], f"batch_id bigint, {_TOTALS_SCHEMA}"
        )
        .groupBy(F.col("batch_id").alias("micro_batch_id"))
        .agg(*estimate_mean_aggs("estimated_fare", "distance"))
    )
    batches, periods = run_concurrently(
        spark, lambda: as_dicts(batch_metrics_df), lambda: as_dicts(summary_df)
    )
    total_events = sum(period["trip_count"] for period in periods)
    first_arrival, last_arrival = _get_arrival_range(snapshot["periods"])
    duration_seconds = (
        0
        if first_arrival is None
        else last_arrival // _MICROS_PER_SECOND
        - first_arrival // _MICROS_PER_SECOND
        + 1
    )
    record = {
        "source": feed.folder,
        "files_per_batch": feed.files_per_batch,
        "rows_per_second": total_events / duration_seconds if duration_seconds else 0.0,
        "duration_seconds": duration_seconds,
        "total_events": total_events,
        "micro_batch_count": len(batches),
        "micro_batches": sorted(batches, key=lambda batch: batch["micro_batch_id"]),
        "summary": periods,
    }
    save_record(spark, output, RECORD_KIND, record)
    return summary_df


def _aggregate_running_totals(events: DataFrame) -> DataFrame:
    delay = seconds_between(F.col("event_timestamp"), F.col("received_at"))
    return (
        with_estimates(events)
        .groupBy("pickup_period")
        .agg(
            *estimate_sum_aggs(),
            F.sum(F.when(is_on_time(), delay)).alias("delay_sum"),
            F.count_if(is_on_time()).alias("delay_count"),
            epoch_micros(F.min("received_at")).alias("first_received"),
            epoch_micros(F.max("received_at")).alias("last_received"),
        )
    )


def _build_summary(spark: SparkSession, periods: list[dict]) -> DataFrame:
    totals_df = create_small_dataframe(
        spark, periods, f"pickup_period string, {_TOTALS_SCHEMA}"
    ).coalesce(1)
    mean_aggs = estimate_mean_aggs("estimated_fare", "distance", "duration_minutes")
    summary_df = totals_df.groupBy("pickup_period").agg(*mean_aggs)
    return summary_df.orderBy(F.desc("trip_count"), "pickup_period")


def _load_snapshot(spark: SparkSession, output: str, batch_id: int) -> dict:
    """Load a batch's snapshot. Two files alternate so a retry can still read the previous one."""
    snapshot = batch_id >= 0 and load_record(
        spark, f"{output}/totals", f"ledger{batch_id % 2}"
    )
    return snapshot or _EMPTY_SNAPSHOT


def _load_latest_snapshot(spark: SparkSession, output: str) -> dict:
    return max(
        (_load_snapshot(spark, output, slot) for slot in (0, 1)),
        key=lambda snapshot: snapshot["batch_id"],
    )


def _load_durations(spark: SparkSession, output: str) -> dict[str, float]:
    return load_record(spark, f"{output}/totals", "durations") or {}


def _advance_snapshot(
    snapshot: dict, periods: list[dict], batch_id: int, timing: dict
) -> dict:
    """Return the next snapshot, given the running totals in `periods` after this batch."""

    def sum_column(name: str, rows: list[dict]) -> float:
        return sum(row[name] or 0 for row in rows)

    (first_arrival, last_arrival), (_, prev_last_arrival) = _get_arrival_range(
        periods
    ), _get_arrival_range(snapshot["periods"])
    entry = {
        "batch_id": batch_id,
        **{
            name: sum_column(name, periods) - sum_column(name, snapshot["periods"])
            for name in _TOTALS_COLUMN_TYPES
        },
        "received_from": (
            first_arrival if prev_last_arrival is None else prev_last_arrival
        ),
        "received_until": last_arrival,
        "earlier_seconds": 0.0,
        **timing,
    }
    batches = [*snapshot["batches"], entry]
    if len(batches) > MAX_LISTED_BATCHES:
        oldest = batches.pop(0)
        batches[0] |= {
            name: oldest[name] + batches[0][name] for name in _TOTALS_COLUMN_TYPES
        }
        batches[0]["received_from"] = oldest["received_from"]
        batches[0]["earlier_seconds"] = (
            oldest["earlier_seconds"] + oldest["batch_seconds"]
        )
    return {"batch_id": batch_id, "periods": periods, "batches": batches}


def _get_arrival_range(periods: list[dict]) -> tuple[int | None, int | None]:
    """Return the earliest and latest arrival times in epoch microseconds."""
    timestamps = {
        period[key] for period in periods for key in ("first_received", "last_received")
    }
    return min(timestamps - {None}, default=None), max(
        timestamps - {None}, default=None
    )
