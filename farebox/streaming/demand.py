"""Streaming jobs that count pickups and expected dropoffs in event-time windows.

An event counts if it was received on time, however late its file arrives. A watermark would drop
the events in a late file, so seen event IDs and counts are stored in date-partitioned tables
instead of streaming state. Files can therefore arrive out of order or be delivered more than once.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farebox.frames import join_lookup
from farebox.functions.clock import (
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_micros,
    to_instant,
    to_timestamp_ntz,
)
from farebox.functions.estimates import rule_minutes
from farebox.functions.features import UNKNOWN
from farebox.sources import files, parquet
from farebox.sources.records import load_record, save_record
from farebox.streaming.events import ALLOWED_DELAY_SECONDS, is_on_time, plausible_miles
from farebox.streaming.feed import Feed
from farebox.streaming.sinks import append_sink, batch_sink, store_new_events, upsert

log = logging.getLogger(__name__)

# An hourly window closes once a window starting this much later has an event.
_WINDOW_CLOSE_DELAY = timedelta(hours=1, seconds=ALLOWED_DELAY_SECONDS)

_HOURLY_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, pulocationid bigint, trip_count bigint"
)


def run_hourly_zone_demand(
    feed: Feed, output: str, watermark: str | None = None
) -> DataFrame:
    """Aggregate pickups and miles by zone and hour, quarantining events that are not on time.

    If files are guaranteed to arrive in order, a `watermark` of over an hour, such as "2 hours", is
    cheaper: events are then deduplicated in bounded streaming state, and no IDs are stored. Events
    that arrive behind the watermark are dropped, and their count is logged as a warning.
    """
    table_path = f"{output}/hourly_demand"

    def aggregate(events_df: DataFrame) -> DataFrame:
        total_miles = F.coalesce(F.sum(plausible_miles()), F.lit(0.0)).alias(
            "total_distance"
        )
        return _aggregate_pickups(
            events_df, F.window(_event_time(), "1 hour"), "pulocationid", total_miles
        )

    pickups_df = _read_on_time_events(feed, "pulocationid", "trip_distance")
    feed.run(
        _incremental_count_sink(pickups_df, aggregate, table_path, watermark),
        append_sink(feed.read().filter(~is_on_time()), f"{output}/not_on_time"),
        on_progress=_warn_of_dropped_events if watermark else None,
    )
    return parquet.read(feed.spark, table_path, aggregate(pickups_df).schema)


def run_sliding_district_demand(feed: Feed, zones: DataFrame, output: str) -> DataFrame:
    """Count pickups per district in one-hour windows that slide every 15 minutes."""
    districts_df = zones.select(F.col("locationid").alias("pulocationid"), "district")
    pickups_df = _read_on_time_events(feed, "pulocationid")
    table_path = f"{output}/district_demand"

    def aggregate(events_df: DataFrame) -> DataFrame:
        return _aggregate_pickups(
            events_df, F.window(_event_time(), "1 hour", "15 minutes"), "district"
        )

    enriched_df = join_lookup(
        pickups_df, districts_df, ["pulocationid"], "left"
    ).fillna(UNKNOWN, ["district"])
    feed.run(_incremental_count_sink(enriched_df, aggregate, table_path))
    return parquet.read(feed.spark, table_path, aggregate(enriched_df).schema)


def run_surge_alerts(
    feed: Feed, output: str, min_trips: int = 5, factor: float = 3
) -> DataFrame:
    """Alert when a zone's hourly pickups reach `min_trips` and `factor` times the previous hour's.

    Returns the `alerts` table, which has one row per alerted hour and zone. An hour is evaluated
    once later events close its window, and the remaining hours are evaluated when a finite feed
    ends. If more events arrive for an evaluated hour, its alerts are updated in place.
    """
    alert_table = _AlertTable(feed.spark, output, min_trips, factor)

    def aggregate(events_df: DataFrame) -> DataFrame:
        return _aggregate_pickups(
            events_df, F.window(_event_time(), "1 hour"), "pulocationid"
        )

    pickups_df = _read_on_time_events(feed, "pulocationid").dropna(
        subset=["pulocationid"]
    )
    feed.run(
        _incremental_count_sink(
            pickups_df, aggregate, alert_table.counts, then=alert_table.judge
        )
    )
    if feed.trigger_interval is None:
        alert_table.judge(set(), open_for=timedelta(0))
    return alert_table.read()


def run_expected_dropoffs(
    feed: Feed, output: str, window_minutes: int = 15
) -> DataFrame:
    """Count the cabs expected to become available in each zone and window.

    A trip is expected to end after its estimated duration, so it needs a plausible distance and a
    dropoff zone.
    """
    event_time = F.col("event_timestamp")
    duration_micros = F.rint(
        rule_minutes(plausible_miles(), F.hour(event_time)) * MICROS_PER_MINUTE
    )
    eta_micros = epoch_micros(event_time) + duration_micros.cast("bigint")
    window_start = from_epoch_micros(
        eta_micros - F.pmod(eta_micros, F.lit(window_minutes * MICROS_PER_MINUTE))
    )
    trips_df = _read_on_time_events(feed, "dolocationid", "trip_distance")
    table_path = f"{output}/expected_dropoffs"

    def aggregate(events_df: DataFrame) -> DataFrame:
        dropoffs_df = events_df.select(
            window_start.alias("window_start"), "dolocationid"
        ).dropna()
        return dropoffs_df.groupBy(*dropoffs_df.columns).agg(
            F.count("*").alias("expected_cabs")
        )

    feed.run(_incremental_count_sink(trips_df, aggregate, table_path))
    return parquet.read(feed.spark, table_path, aggregate(trips_df).schema)


class _AlertTable:
    """Surge alerts, recomputed per day from the hourly counts so that updates are idempotent."""

    def __init__(self, spark: SparkSession, output: str, min_trips: int, factor: float):
        self._spark = spark
        self._output = output
        self._table = f"{output}/alerts"
        self.counts = f"{output}/hourly_counts"
        trip_count = F.col("trip_count")
        self._is_surge = (trip_count >= min_trips) & (
            trip_count >= factor * F.col("previous_count")
        )

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(f"{_HOURLY_COUNTS_SCHEMA}, previous_count bigint")
        return parquet.read(self._spark, self._table, schema)

    def judge(
        self, changed_shards: set[str], open_for: timedelta = _WINDOW_CLOSE_DELAY
    ) -> None:
        """Evaluate alerts for newly closed hours and recompute them for `changed_shards`."""
        available_days = self._days(self.counts)
        if not available_days:
            return
        latest_hour = (
            self._hours({max(available_days)}).agg(F.max("window_start")).first()[0]
        )
        state = load_record(self._spark, self._output, "judged")
        last_evaluated_hour = (
            datetime.fromisoformat(state["last_hour"]) if state else datetime.min
        )
        last_closed_hour = max(last_evaluated_hour, latest_hour - open_for)
        affected_days = {
            _parse_shard_date(shard) + timedelta(offset)
            for shard in changed_shards
            for offset in (0, 1)
        }
        days = {
            day
            for day in available_days
            if day in affected_days or day >= last_evaluated_hour.date()
        }

        hour = F.col("window_start")
        zone_window = Window.partitionBy("pulocationid").orderBy(hour)
        is_consecutive = F.lag(hour).over(zone_window) == hour - F.expr(
            "INTERVAL 1 HOUR"
        )
        previous_count = F.when(
            is_consecutive, F.lag("trip_count").over(zone_window)
        ).otherwise(0)
        is_closed = hour <= F.lit(last_closed_hour.isoformat()).cast("timestamp_ntz")
        alerts_df = (
            self._hours(days | {day - timedelta(1) for day in days})
            .withColumn("previous_count", previous_count)
            .filter(F.col("shard").isin(days) & is_closed & self._is_surge)
        )
        parquet.overwrite_partitions(
            alerts_df.repartition("shard"), self._table, "shard"
        )
        existing_shards = {f"shard={day}" for day in days & self._days(self._table)}
        stale_shards = existing_shards - parquet.get_partition_folders(
            alerts_df, "shard"
        )
        parquet.truncate_partitions(alerts_df.drop("shard"), self._table, stale_shards)
        save_record(
            self._spark,
            self._output,
            "judged",
            {"last_hour": last_closed_hour.isoformat()},
        )

    def _days(self, table_path: str) -> set[date]:
        return {
            _parse_shard_date(entry.name)
            for entry in files.list_children(self._spark, table_path)
        }

    def _hours(self, days: set[date]) -> DataFrame:
        schema = StructType.fromDDL(f"{_HOURLY_COUNTS_SCHEMA}, shard date")
        folders = [f"shard={day}" for day in days]
        return parquet.read_partitions(self._spark, self.counts, schema, folders)


def _parse_shard_date(shard: str) -> date:
    return date.fromisoformat(shard.removeprefix("shard="))


def _event_time() -> Column:
    return to_instant(F.col("event_timestamp"))


def _read_on_time_events(feed: Feed, *columns: str) -> DataFrame:
    events_df = feed.read().filter(is_on_time())
    return events_df.select("event_id", "event_timestamp", "received_at", *columns)


def _aggregate_pickups(
    events_df: DataFrame, window: Column, location_col: str, *aggs: Column
) -> DataFrame:
    counts_df = events_df.groupBy(window, location_col).agg(
        F.count("*").alias("trip_count"), *aggs
    )
    window_start = to_timestamp_ntz(F.col("window.start")).alias("window_start")
    return counts_df.select(window_start, *counts_df.drop("window").columns)


def _incremental_count_sink(
    events_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table_path: str,
    watermark: str | None = None,
    then: Callable[[set[str]], None] = lambda shards: None,
) -> DataStreamWriter:
    """Build a sink that upserts aggregates of each batch's new events into a table sharded by day.

    `aggregate` must return the window start, a location key and additive metrics, in that order.
    The `then` callback receives the shards that changed.
    """
    if watermark:
        watermarked_df = events_df.withColumn("instant", _event_time()).withWatermark(
            "instant", watermark
        )
        events_df = watermarked_df.dropDuplicates(["event_id", "instant"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = aggregate(
            batch_df
            if watermark
            else store_new_events(batch_df, batch_id, f"{table_path}_events")
        )
        key_columns = counts_df.columns[:2]
        metric_columns = counts_df.columns[2:]
        day = F.col("window_start").cast("date")
        sums = [F.sum(c).alias(c) for c in metric_columns]
        then(upsert(counts_df, batch_id, table_path, key_columns, day, sums))

    return batch_sink(events_df, table_path, write_batch)


def _warn_of_dropped_events(reports: list) -> None:
    for report in reports:
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in report.stateOperators
        ):
            log.warning(
                "Batch %d lost %d events behind the watermark",
                report.batchId,
                dropped_count,
            )
