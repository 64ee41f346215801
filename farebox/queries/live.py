"""Queries that run a streaming job on a replay of the archived feed and return its final table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.queries.inputs import PERIOD_SQL, WITH_TRIPS_SQL, load_clean_trips
from farebox.schemas import EVENT_SCHEMA
from farebox.sources import tables
from farebox.sources.records import load_record
from farebox.sources.workspace import new_run_folder, scratch_folder
from farebox.streaming import demand, ingest, periods, quotes, replay
from farebox.streaming.feed import Feed

# Cast the double to a string first so half-up rounding uses its shortest decimal representation.
_ROUND_TO_CENTS_SQL = "round(({})::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE"

WITH_ESTIMATES_SQL = f"""
WITH dated AS (
    SELECT *, if(trip_distance > 0 AND trip_distance <= 100, trip_distance, NULL) AS miles,
        hour(event_timestamp)::INT AS pickup_hour,
        (dayofweek(event_timestamp) + 1)::INT AS pickup_day_of_week,
        month(event_timestamp)::INT AS pickup_month,
        (isodow(event_timestamp) > 5)::INT AS is_weekend
    FROM trip_events
), timed AS (
    SELECT *, {PERIOD_SQL} AS pickup_period,
        {_ROUND_TO_CENTS_SQL.format("4 * miles + pickup_hour % 5 + 3")} AS minutes
    FROM dated
), estimated AS (
    SELECT *,
        {_ROUND_TO_CENTS_SQL.format("3 + 2.65e0 * miles + 0.35e0 * minutes + 1.25e0 * is_weekend")} AS fare
    FROM timed
)"""

WITH_ON_TIME_SQL = """
WITH on_time AS (
    SELECT DISTINCT *, date_trunc('hour', event_timestamp) AS hour_start FROM trip_events
    WHERE received_at BETWEEN event_timestamp AND event_timestamp + INTERVAL 1 HOUR
)"""


def stream_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running event counts and average trip estimates by time of day."""
    with _replay_in_stored_order(spark, data_dir) as feed:
        return periods.run_period_summary(feed, new_run_folder(spark, "live_periods"))


EVENT_PERIOD_SUMMARY_SQL = f"""{WITH_ESTIMATES_SQL}
SELECT pickup_period, count(*) AS trip_count, round(avg(fare), 2) AS avg_estimated_fare,
    round(avg(miles), 2) AS avg_distance, round(avg(minutes), 2) AS avg_duration_minutes
FROM estimated GROUP BY pickup_period ORDER BY trip_count DESC, pickup_period
"""


def stream_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming summary and return counts, duration and throughput from its run record."""
    output = new_run_folder(spark, "live_periods")
    with _replay_in_stored_order(spark, data_dir) as feed:
        periods.run_period_summary(feed, output)
    record = load_record(spark, output, periods.RECORD_KIND)
    breakdowns = {
        "batch_events": record["micro_batches"],
        "summary_events": record["summary"],
    }
    totals = {
        name: sum(row["trip_count"] for row in rows)
        for name, rows in breakdowns.items()
    }
    return create_small_dataframe(
        spark,
        [record | totals],
        "total_events bigint, duration_seconds bigint, rows_per_second double, "
        "micro_batch_count bigint, batch_events bigint, summary_events bigint",
    )


def stream_progress_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's size, rates and latency, and whether it kept up with the input."""
    output = new_run_folder(spark, "live_periods")
    with _replay_in_arrival_order(spark, data_dir) as feed:
        periods.run_period_summary(feed, output)
    return periods.batch_progress(spark, output).orderBy("batch_id")


def stream_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with calendar fields, time of day, and estimated duration and fare."""
    with _replay_in_stored_order(spark, data_dir) as feed:
        return quotes.run_fare_estimates(feed, new_run_folder(spark, "live_estimates"))


EVENT_ESTIMATES_SQL = f"""{WITH_ESTIMATES_SQL}
SELECT event_id, event_timestamp, passenger_count, trip_distance, pulocationid, dolocationid,
    pickup_hour, pickup_day_of_week, pickup_month, is_weekend, pickup_period,
    minutes AS trip_duration_minutes, fare AS estimated_fare
FROM estimated
"""


def stream_micro_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, estimated fare and distance in buckets of 1,000 event IDs."""
    with _replay_in_stored_order(spark, data_dir) as feed:
        return quotes.run_slice_summary(feed, new_run_folder(spark, "live_slices"))


EVENT_SLICE_SUMMARY_SQL = f"""{WITH_ESTIMATES_SQL}
SELECT event_id // 1000 AS micro_batch_id, count(*) AS trip_count,
    round(avg(fare), 2) AS avg_estimated_fare, round(avg(miles), 2) AS avg_distance
FROM estimated GROUP BY micro_batch_id ORDER BY micro_batch_id
"""


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fare for each event using a regression model trained on historical trips."""
    trips = load_clean_trips(spark, data_dir)
    with _replay_in_stored_order(spark, data_dir) as feed:
        return quotes.run_model_quotes(
            feed, trips, new_run_folder(spark, "live_quotes")
        )


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream into a table that contains each event exactly once."""
    with _replay_in_stored_order(spark, data_dir) as feed:
        return ingest.run_unique_events(feed, new_run_folder(spark, "live_events"))


UNIQUE_EVENTS_SQL = "SELECT DISTINCT * FROM trip_events"


def stream_clean_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and ingest trips as they arrive, and return counts and revenue by file and month."""
    archive_path = tables.table_path(data_dir, "raw_trips")
    trips = tables.raw_trips(spark, data_dir).select(*ingest.TRIP_COLUMNS)
    with scratch_folder(spark) as staging_dir:
        feed = replay.replay_table(trips, archive_path, staging_dir)
        ingested_trips = ingest.run_trip_ingest(
            feed, new_run_folder(spark, "live_trips")
        )
    return ingested_trips.groupBy("source_file", "pickup_month").agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )


TRIPS_BY_FILE_AND_MONTH_SQL = f"""{WITH_TRIPS_SQL}
SELECT source_file, pickup_month, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM clean GROUP BY source_file, pickup_month
"""


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in hourly event-time windows, dropping late or future-dated events."""
    with _replay_in_arrival_order(spark, data_dir) as feed:
        return demand.run_hourly_zone_demand(feed, new_run_folder(spark, "live_zones"))


HOURLY_ZONE_DEMAND_SQL = f"""{WITH_ON_TIME_SQL}
SELECT hour_start AS window_start, pulocationid, count(*) AS trip_count,
    sum(if(trip_distance > 0 AND trip_distance <= 100, trip_distance, 0)) AS total_distance
FROM on_time GROUP BY hour_start, pulocationid
"""


def stream_sliding_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per district in one-hour windows that slide every 15 minutes."""
    zones = tables.taxi_zones(spark, data_dir)
    with _replay_in_arrival_order(spark, data_dir) as feed:
        return demand.run_sliding_district_demand(
            feed, zones, new_run_folder(spark, "live_districts")
        )


SLIDING_DISTRICT_DEMAND_SQL = f"""{WITH_ON_TIME_SQL}
SELECT time_bucket(INTERVAL 15 MINUTES, event_timestamp) - to_minutes(earlier) AS window_start,
    coalesce(district, 'unknown') AS district, count(*) AS trip_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM on_time)
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY 1, 2
"""


def stream_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a zone had at least 5 pickups and at least 3x the previous hour's count."""
    with _replay_in_arrival_order(spark, data_dir) as feed:
        return demand.run_surge_alerts(feed, new_run_folder(spark, "live_surges"))


DEMAND_SURGES_SQL = f"""{WITH_ON_TIME_SQL}, hours AS (
    SELECT hour_start, pulocationid, count(*) AS trips
    FROM on_time WHERE pulocationid IS NOT NULL GROUP BY hour_start, pulocationid
)
SELECT judged.hour_start AS window_start, judged.pulocationid, judged.trips AS trip_count,
    coalesce(earlier.trips, 0) AS previous_count
FROM hours AS judged LEFT JOIN hours AS earlier
    ON earlier.pulocationid = judged.pulocationid
    AND earlier.hour_start = judged.hour_start - INTERVAL 1 HOUR
WHERE judged.trips >= 5 AND judged.trips >= 3 * coalesce(earlier.trips, 0)
"""


def stream_expected_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected drop-offs per zone in 15-minute windows."""
    with _replay_in_arrival_order(spark, data_dir) as feed:
        return demand.run_expected_dropoffs(
            feed, new_run_folder(spark, "live_dropoffs")
        )


EXPECTED_DROPOFFS_SQL = f"""{WITH_ON_TIME_SQL}
SELECT time_bucket(INTERVAL 15 MINUTES, event_timestamp + to_microseconds(
        ((4 * trip_distance + hour(event_timestamp) % 5 + 3) * 6e7)::BIGINT
    )) AS window_start,
    dolocationid, count(*) AS expected_cabs
FROM on_time WHERE trip_distance > 0 AND trip_distance <= 100 AND dolocationid IS NOT NULL
GROUP BY window_start, dolocationid
"""


@contextmanager
def _replay_in_stored_order(spark: SparkSession, data_dir: str) -> Iterator[Feed]:
    archive_path = tables.table_path(data_dir, "trip_events")
    with scratch_folder(spark) as staging_dir:
        yield replay.replay_archive(
            spark, archive_path, EVENT_SCHEMA.names, staging_dir
        )


@contextmanager
def _replay_in_arrival_order(spark: SparkSession, data_dir: str) -> Iterator[Feed]:
    with scratch_folder(spark) as staging_dir:
        yield replay.replay_in_order(
            tables.trip_events(spark, data_dir), "received_at", staging_dir
        )
