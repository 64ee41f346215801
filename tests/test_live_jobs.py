"""Tests for streaming jobs across different batch boundaries, restarts and batch replays."""

import json
import os
import threading
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from farebox.errors import MissingColumnsError
from farebox.operators.cleaning import clean_trips
from farebox.queries import live
from farebox.sources import parquet, tables
from farebox.sources.processed import read_processed
from farebox.sources.records import save_record
from farebox.streaming import demand, ingest, periods, quotes, replay, sinks
from farebox.streaming.feed import Feed
from tests.building import (
    EVENTS_SCHEMA,
    MONDAY,
    TRIPS_SCHEMA,
    make_event,
    make_dataframe,
    write_parquet_file,
    make_trip,
    without,
)
from tests.comparing import (
    assert_matches_sql,
    connect_duckdb,
    get_parquet_mtimes,
    read_single_csv,
)
from tests.stopping import crash_after

HOUR = timedelta(hours=1)

JOBS = {
    periods.run_period_summary: live.EVENT_PERIOD_SUMMARY_SQL,
    quotes.run_fare_estimates: live.EVENT_ESTIMATES_SQL,
    quotes.run_slice_summary: live.EVENT_SLICE_SUMMARY_SQL,
    ingest.run_unique_events: live.UNIQUE_EVENTS_SQL,
    demand.run_hourly_zone_demand: live.HOURLY_ZONE_DEMAND_SQL,
    demand.run_sliding_district_demand: live.SLIDING_DISTRICT_DEMAND_SQL,
    demand.run_surge_alerts: live.DEMAND_SURGES_SQL,
    demand.run_expected_dropoffs: live.EXPECTED_DROPOFFS_SQL,
}


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    (tmp_path / "landing").mkdir()
    return Feed(spark, f"{tmp_path}/landing", files_per_batch=1, state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/out"


def write_landing_files(
    landing_dir: str, *batches: list[dict], schema=EVENTS_SCHEMA
) -> None:
    """Write one Parquet file per batch, with modification times increasing by one second."""
    for rows in batches:
        file_index = len(list(Path(landing_dir).glob("*.parquet")))
        path = write_parquet_file(
            Path(landing_dir, f"{file_index}.parquet"), rows, schema
        )
        os.utime(path, (1.7e9 + file_index, 1.7e9 + file_index))


def run(job, feed: Feed, output: str, data_dir: str):
    if job is demand.run_sliding_district_demand:
        return job(feed, tables.taxi_zones(feed.spark, data_dir), output)
    return job(feed, output)


def delete_last_commits(output: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
    for commits_dir in Path(output).glob("*_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_batch_replay_after_restart_is_idempotent(feed, output, awkward_dir, job):
    rows = (
        connect_duckdb(awkward_dir)
        .sql("FROM trip_events ORDER BY received_at")
        .fetchall()
    )
    events = [dict(zip(EVENTS_SCHEMA.names, row)) for row in rows]
    write_landing_files(feed.folder, events[:90], events[90:500])
    run(job, feed, output, awkward_dir)
    delete_last_commits(output)
    write_landing_files(feed.folder, events[500:1100], events[1100:])
    assert_matches_sql(run(job, feed, output, awkward_dir), JOBS[job], awkward_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_feed_returns_empty_table(feed, output, awkward_dir, job):
    assert run(job, feed, output, awkward_dir).collect() == []


@pytest.mark.parametrize("last_step", ["overwrite", "overwrite_partitions"])
def test_recovers_from_crash_during_upsert(feed, output, last_step):
    write_landing_files(
        feed.folder, [make_event(1), make_event(10**9)], [make_event(2)]
    )
    with pytest.raises(StreamingQueryException), crash_after(
        parquet, last_step, calls=2
    ):
        quotes.run_slice_summary(feed, output)
    for partial_file in get_parquet_mtimes(Path(output, "slices/shard=0")):
        partial_file.unlink()
    unaffected_mtimes = get_parquet_mtimes(Path(output, "slices/shard=10"))
    slices = quotes.run_slice_summary(feed, output).collect()
    assert [row[:2] for row in slices] == [(0, 2), (10**6, 1)]
    assert (
        unaffected_mtimes
        and get_parquet_mtimes(Path(output, "slices/shard=10")) == unaffected_mtimes
    )


def test_shard_count_is_bounded_for_sparse_ids(feed, output):
    write_landing_files(
        feed.folder, [make_event(gateway * 10**12) for gateway in range(-150, 150)]
    )
    assert quotes.run_slice_summary(feed, output).count() == 300
    assert len(list(Path(output, "slices").glob("shard=*"))) == 127


def test_period_summary_records_metrics_for_every_batch(feed, output):
    midday = MONDAY + 4 * HOUR
    write_landing_files(
        feed.folder,
        [make_event(1), make_event(2, delay=25, trip_distance=1.0)],
        [make_event(3, midday, event_timestamp=None, trip_distance=None)],
        [make_event(4, midday, delay=105)],
    )
    periods.run_period_summary(feed, output)
    record = json.loads(Path(output, "stream_record.json").read_text())
    assert (record["total_events"], record["micro_batch_count"]) == (4, 3)
    assert (record["duration_seconds"], record["rows_per_second"]) == (
        14_501,
        4 / 14_501,
    )
    assert [tuple(batch.values()) for batch in record["micro_batches"]] == [
        (0, 2, 13.2, 2.0),
        (1, 1, None, None),
        (2, 1, 16.9, 3.0),
    ]
    summary = [row[:2] for row in read_single_csv(Path(output, "summary"))[1:]]
    assert summary == [["morning", "2"], ["midday", "1"], ["unknown", "1"]]

    progress = periods.batch_progress(feed.spark, output).orderBy("batch_id").collect()
    assert [row.input_rows for row in progress] == [2, 1, 1]
    assert [row.late_or_misdated_rows for row in progress] == [0, 1, 0]
    assert [row.avg_delivery_delay_seconds for row in progress] == [15, None, 105]
    assert progress[2].arrived_rows_per_second == 0.01
    assert all(
        row.processed_rows_per_second > 0 and row.lag_seconds > 0 for row in progress
    )


def test_progress_record_counts_all_events_in_arrival_order(spark, awkward_dir):
    batches = live.stream_progress_record(spark, awkward_dir).collect()
    assert [batch.batch_id for batch in batches] == list(range(replay.MIN_BATCHES))
    total_events = tables.trip_events(spark, awkward_dir).count()
    assert sum(batch.input_rows for batch in batches) == total_events
    assert batches == sorted(batches, key=lambda batch: batch.received_until)
    total_seconds = sum(batch.batch_seconds for batch in batches)
    assert all(
        batch.batch_seconds <= batch.lag_seconds <= total_seconds + 1e-6
        for batch in batches
    )


def test_progress_rolls_up_old_batches_and_reports_full_trigger_duration(
    feed, output, monkeypatch
):
    def save_with_delay(*args):
        time.sleep(1)
        return save_record(*args)

    monkeypatch.setattr(periods, "MAX_LISTED_BATCHES", 2)
    monkeypatch.setattr(periods, "save_record", save_with_delay)
    write_landing_files(
        feed.folder, [make_event(1)], [make_event(2), make_event(3)], [make_event(4)]
    )
    periods.run_period_summary(feed, output)
    progress = periods.batch_progress(feed.spark, output).collect()
    assert [(row.batch_id, row.input_rows) for row in progress] == [(1, 3), (2, 1)]
    assert progress[-1].batch_seconds > 1


def test_run_record_covers_entire_feed(spark, data_dir):
    duration_sql = "date_diff('second', min(received_at), max(received_at)) + 1"
    expected = connect_duckdb(data_dir).execute(
        f"SELECT count(*), {duration_sql} FROM trip_events"
    )
    total, seconds = expected.fetchone()
    record = live.stream_run_record(spark, data_dir).drop("micro_batch_count").first()
    assert record == (total, seconds, total / seconds, total, total)


def test_interval_trigger_processes_new_files_until_timeout(feed, output, tmp_path):
    write_landing_files(feed.folder, [make_event(1)])
    new_file = Path(
        write_parquet_file(
            tmp_path / "later.parquet", [make_event(2), make_event(3)], EVENTS_SCHEMA
        )
    )
    threading.Timer(3, new_file.rename, [Path(feed.folder, new_file.name)]).start()
    periods.run_period_summary(
        replace(feed, trigger_interval="1 second", run_seconds=15), output
    )
    assert (
        json.loads(Path(output, "stream_record.json").read_text())["total_events"] == 3
    )


def test_reads_late_arriving_file_with_old_mtime(feed, output):
    write_landing_files(feed.folder, [make_event(1)])
    quotes.run_fare_estimates(feed, output)
    os.utime(
        write_parquet_file(
            Path(feed.folder, "restored.parquet"), [make_event(2)], EVENTS_SCHEMA
        ),
        (1.6e9, 1.6e9),
    )
    assert quotes.run_fare_estimates(feed, output).count() == 2


def test_quarantines_future_dated_event_without_dropping_on_time_events(feed, output):
    future_event = make_event(2, event_timestamp=MONDAY + 9000 * HOUR)
    boundary_event = make_event(4, MONDAY, delay=3600)
    write_landing_files(
        feed.folder,
        [make_event(1), future_event],
        [make_event(3, MONDAY + HOUR, 0)],
        [make_event(1)],
        [boundary_event],
    )
    counts_df = demand.run_hourly_zone_demand(feed, output)
    assert sorted(counts_df.collect()) == [
        (MONDAY, 1, 2, 6.0),
        (MONDAY + HOUR, 1, 1, 3.0),
    ]
    quarantined_df = feed.spark.read.parquet(f"{output}/not_on_time")
    assert [row.asDict() for row in quarantined_df.collect()] == [future_event]


@pytest.mark.parametrize(
    "job", [ingest.run_unique_events, demand.run_hourly_zone_demand]
)
def test_drops_duplicates_regardless_of_lateness(feed, output, job):
    later_batches = [[make_event(n, MONDAY + 1000 * n * HOUR)] for n in (2, 3)]
    write_landing_files(feed.folder, [make_event(1)], *later_batches)
    rows_before = sorted(job(feed, output).collect())
    write_landing_files(feed.folder, [make_event(1)])
    assert sorted(job(feed, output).collect()) == rows_before and len(rows_before) == 3


@pytest.mark.parametrize("broadcast_limit", [0, sinks.MAX_BROADCAST_IDS])
def test_deduplicates_batches_above_and_below_broadcast_limit(
    feed, output, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_IDS", broadcast_limit)
    undated_event = make_event(2, received_at=None)
    write_landing_files(
        feed.folder,
        [make_event(1), undated_event],
        [make_event(1), undated_event, make_event(3), make_event(3)],
    )
    ingested_df = ingest.run_unique_events(feed, output)
    assert sorted(row.event_id for row in ingested_df.collect()) == [1, 2, 3]


def test_stored_alerts_are_updated_and_retracted_without_duplicates(feed, output):
    def run_and_read_alerts() -> list:
        demand.run_surge_alerts(feed, output)
        return feed.spark.read.parquet(f"{output}/alerts").drop("shard").collect()

    midnight = MONDAY - 8 * HOUR
    write_landing_files(feed.folder, [make_event(n, midnight) for n in range(5)])
    assert run_and_read_alerts() == [(midnight, 1, 5, 0)]
    write_landing_files(
        feed.folder,
        [make_event(5, midnight, delay=900), make_event(6, MONDAY + 500 * HOUR)],
    )
    assert run_and_read_alerts() == [(midnight, 1, 6, 0)]
    write_landing_files(
        feed.folder, [make_event(n, midnight - HOUR) for n in (7, 8, 9)]
    )
    assert run_and_read_alerts() == []


def test_interval_trigger_alerts_only_on_closed_hourly_windows(
    feed, output, monkeypatch
):
    write_landing_files(
        feed.folder, [make_event(n, MONDAY + 2 * (n % 2) * HOUR) for n in range(10)]
    )
    original_run = feed.run
    monkeypatch.setattr(Feed, "run", lambda self, *sinks: original_run(*sinks))
    alerts_df = demand.run_surge_alerts(
        replace(feed, trigger_interval="1 second"), output
    )
    assert alerts_df.collect() == [(MONDAY, 1, 5, 0)]


@pytest.mark.parametrize("job", list(JOBS)[4:])
def test_windowed_aggregations_handle_out_of_order_files(
    feed, output, awkward_dir, job
):
    rows = (
        connect_duckdb(awkward_dir)
        .sql("FROM trip_events ORDER BY received_at")
        .fetchall()
    )
    events = [dict(zip(EVENTS_SCHEMA.names, row)) for row in rows]
    write_landing_files(feed.folder, events[700:], events[:800])
    assert_matches_sql(run(job, feed, output, awkward_dir), JOBS[job], awkward_dir)


def test_watermark_deduplicates_and_logs_dropped_late_events(feed, output, caplog):
    later_batches = [[make_event(2, MONDAY + 9 * HOUR)]] * 2
    write_landing_files(
        feed.folder, [make_event(1), make_event(1)], *later_batches, [make_event(3)]
    )
    counts_df = demand.run_hourly_zone_demand(feed, output, watermark="2 hours")
    assert sorted(counts_df.collect()) == [
        (MONDAY, 1, 1, 3.0),
        (MONDAY + 9 * HOUR, 1, 1, 3.0),
    ]
    assert "Batch 3 lost 1 events" in caplog.text


def test_quotes_reuse_saved_model_after_restart(spark, feed, output):
    def make_training_data(fare: float):
        return clean_trips(make_dataframe(spark, [make_trip(fare_amount=fare)] * 3))

    write_landing_files(feed.folder, [make_event(1)])
    quotes.run_model_quotes(feed, make_training_data(20.0), output)
    delete_last_commits(output)
    write_landing_files(
        feed.folder, [make_event(1), make_event(2), make_event(3, dolocationid=None)]
    )
    quotes_df = quotes.run_model_quotes(feed, make_training_data(99.0), output)
    assert sorted(quotes_df.collect()) == [(1, 20.0), (2, 20.0), (3, None)]


def test_trip_ingest_is_idempotent_and_validates_required_columns(
    spark, tmp_path, output
):
    landing_dir = f"{tmp_path}/trips"
    write_landing_files(
        landing_dir,
        [make_trip(row_id=1), make_trip(row_id=2, minutes=0)],
        schema=TRIPS_SCHEMA,
    )
    ingest.run_trip_ingest(ingest.trip_feed(spark, landing_dir), output)
    january_mtimes = get_parquet_mtimes(Path(output, "clean_trips/pickup_month=1"))
    delete_last_commits(output)

    write_landing_files(
        landing_dir,
        [make_trip(MONDAY + 800 * HOUR, row_id=3), make_trip(row_id=4)],
        schema=TRIPS_SCHEMA,
    )
    ingested_df = ingest.run_trip_ingest(ingest.trip_feed(spark, landing_dir), output)
    assert sorted(ingested_df.select("row_id", "pickup_month").collect()) == [
        (1, 1),
        (3, 2),
        (4, 1),
    ]
    assert (
        january_mtimes
        and january_mtimes.items() < get_parquet_mtimes(Path(output)).items()
    )

    write_landing_files(
        landing_dir, [make_trip()], schema=without(TRIPS_SCHEMA, "payment_type")
    )
    with pytest.raises(MissingColumnsError, match="payment_type"):
        ingest.trip_feed(spark, landing_dir)


def test_ingests_files_with_published_schema_into_processed_table(
    spark, tmp_path, output
):
    published_schema = without(TRIPS_SCHEMA, "row_id", "source_file")
    int32_schema = pa.schema(
        [*without(published_schema, "pulocationid"), ("PULocationID", pa.int32())]
    )
    landing_dir = tmp_path / "new trips"
    for part in (0, 1):
        write_parquet_file(
            landing_dir / f"a+b 100%.parquet/part-{part}.parquet",
            [make_trip(), make_trip()],
            published_schema,
        )
    write_parquet_file(
        landing_dir / "c.parquet", [make_trip(PULocationID=7)], int32_schema
    )

    ingested_df = ingest.run_trip_ingest(
        ingest.trip_feed(spark, str(landing_dir)), output
    )
    actual = sorted(ingested_df.select("source_file", "pulocationid").collect())
    assert actual == [*[("a+b 100%.parquet", 1)] * 4, ("c.parquet", 7)]
    assert (
        read_processed(spark, f"{output}/clean_trips")
        .select("row_id")
        .distinct()
        .count()
        == 5
    )


def test_ordered_replay_balances_batches_despite_tied_sort_keys(
    spark, awkward_dir, tmp_path
):
    events_df = tables.trip_events(spark, awkward_dir)
    feed = replay.replay_in_order(
        events_df, "received_at", str(tmp_path), min_batches=12
    )
    by_mtime = spark.read.parquet(feed.folder).groupBy(
        "_metadata.file_modification_time"
    )
    batches = sorted(
        by_mtime.agg(F.min("received_at"), F.max("received_at"), F.count("*")).collect()
    )
    assert (
        len(batches) == 12 and sum(batch[3] for batch in batches) == events_df.count()
    )
    assert all(earlier[2] <= later[1] for earlier, later in zip(batches, batches[1:]))
    assert max(batch[3] for batch in batches) < events_df.count() / 8


def test_replay_resumes_after_crash(spark, awkward_dir, tmp_path, output):
    def replay_surge_alerts():
        events_df = tables.trip_events(spark, awkward_dir)
        feed = replay.replay_in_order(events_df, "received_at", f"{tmp_path}/replay")
        return demand.run_surge_alerts(feed, output)

    with pytest.raises(StreamingQueryException), crash_after(demand, "upsert", calls=2):
        replay_surge_alerts()
    assert_matches_sql(replay_surge_alerts(), live.DEMAND_SURGES_SQL, awkward_dir)
    assert not spark.streams.active


def test_archive_replay_limits_files_per_batch(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    write_landing_files(archive_dir, *[[make_event(1)]] * 12)
    file_size = Path(archive_dir, "0.parquet").stat().st_size
    feeds = [
        replay.replay_archive(
            spark, archive_dir, EVENTS_SCHEMA.names, "", n * file_size
        )
        for n in (2, 100)
    ]
    assert [feed.files_per_batch for feed in feeds] == [2, 4]


def test_trip_ingest_validates_each_file_handles_type_drift_and_deduplicates(
    spark, tmp_path, output
):
    landing_dir = f"{tmp_path}/trips"
    int64_schema = pa.schema(
        [*without(TRIPS_SCHEMA, "passenger_count"), ("passenger_count", pa.int64())]
    )
    write_landing_files(landing_dir, [make_trip(row_id=1)], schema=TRIPS_SCHEMA)
    feed = ingest.trip_feed(spark, landing_dir, files_per_batch=2)
    write_landing_files(
        landing_dir, [make_trip(row_id=2, passenger_count=3)] * 2, schema=int64_schema
    )
    write_landing_files(landing_dir, [make_trip(row_id=1)], schema=TRIPS_SCHEMA)
    ingested_df = ingest.run_trip_ingest(feed, output)
    assert sorted(ingested_df.select("row_id", "passenger_count").collect()) == [
        (1, 1.0),
        (2, 3.0),
    ]

    write_landing_files(
        landing_dir, [make_trip(row_id=3)], schema=without(TRIPS_SCHEMA, "fare_amount")
    )
    with pytest.raises(
        MissingColumnsError, match="3.parquet lacks the columns: fare_amount"
    ):
        ingest.run_trip_ingest(feed, output)
