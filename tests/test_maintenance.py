"""Tests for trip repair, schema unification, file compaction and model promotion."""

import json
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from farebox.errors import NoInputError, SettingError
from farebox.operators.run_history import extract_model_metrics
from farebox.plans import (
    compaction,
    processing,
    promotion,
    refresh,
    scoring,
    training,
    unification,
)
from farebox.queries.inputs import load_clean_trips
from farebox.schemas import RAW_SCHEMA
from farebox.sources.processed import read_processed, write_processed
from tests.building import (
    REISSUED_TRIPS_SCHEMA,
    MONDAY,
    RECORDS_SCHEMA,
    TRIPS_SCHEMA,
    make_dataframe,
    write_parquet_file,
    table,
    make_trip,
    without,
)
from tests.comparing import as_tuples, assert_same_rows, get_parquet_mtimes
from tests.stopping import SimulatedCrash, crash_after


def test_repair_imputes_lower_medians_for_routes_with_enough_trips(spark, tmp_path):
    rows = [
        make_trip(minutes=10 * n, trip_distance=n, passenger_count=n)
        for n in (1, 2, 3, 4)
    ]
    rows += [make_trip(minutes=0, trip_distance=float("nan"), passenger_count=None)]
    rows += [make_trip(passenger_count=0, pulocationid=None)]
    rows += [
        make_trip(trip_distance=0, pulocationid=9),
        make_trip(passenger_count=0, fare_amount=-1),
    ]
    source_path = write_parquet_file(tmp_path / "raw.parquet", rows)
    repaired_df = processing.repair_trips(
        spark, source_path, f"{tmp_path}/out", min_route_trips=4
    )
    columns = ("row_id", "passenger_count", "trip_distance", "trip_duration_minutes")
    assert sorted(repaired_df.select(*columns, "filled_columns").collect()) == [
        (4, 2, 2, 20, ["passenger_count", "trip_distance", "tpep_dropoff_datetime"]),
        (5, 2, 3, 20, ["passenger_count"]),
    ]


def test_unification_rejects_only_files_missing_required_columns(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    with pytest.raises(NoInputError):
        unification.unify_trips(spark, str(landing_dir), output_dir)
    write_parquet_file(
        landing_dir / "a/0.parquet",
        [make_trip(row_id=1)],
        without(TRIPS_SCHEMA, "surcharge_amount"),
    )
    write_parquet_file(
        landing_dir / "a/1.parquet",
        [make_trip(row_id=2)],
        without(TRIPS_SCHEMA, "fare_amount"),
    )
    uppercase_table = table(
        [make_trip(row_id=3, fee=1)], TRIPS_SCHEMA.append(pa.field("fee", pa.int8()))
    )
    uppercase_table = uppercase_table.rename_columns(
        [name.upper() for name in uppercase_table.column_names]
    )
    pq.write_table(uppercase_table, landing_dir / "b.parquet")

    schema_report = sorted(
        unification.unify_trips(spark, str(landing_dir), output_dir).collect()
    )

    assert [row.missing_columns for row in schema_report] == [[], ["fare_amount"], []]
    assert schema_report[2].raw_schema[::17] == ["ROW_ID:bigint", "FEE:tinyint"]
    unified_df = spark.read.parquet(unification.unified_path(output_dir))
    assert unified_df.schema == RAW_SCHEMA
    assert sorted(unified_df.select("row_id", "surcharge_amount").collect()) == [
        (1, None),
        (3, 1.0),
    ]
    record = json.loads((tmp_path / "out/processing_record.json").read_text())
    assert record["clean_rows"] == 2 and record["raw_schema"] == dict(unified_df.dtypes)


def test_compaction_resumes_after_crash_and_skips_compacted_partitions(
    spark, sample_dir, tmp_path
):
    processed_dir = str(tmp_path)
    march_dir = tmp_path / "pickup_month=3"
    trips_df = (
        load_clean_trips(spark, sample_dir).filter("pickup_month = 3").repartition(30)
    )
    rows_before = as_tuples(write_processed(trips_df, processed_dir))
    with pytest.raises(SimulatedCrash), crash_after(compaction, "save_record", calls=1):
        compaction.compact_processed(spark, processed_dir, 40_000)
    for old_file in list(get_parquet_mtimes(march_dir))[:10]:
        old_file.unlink()

    (partition_stats,) = compaction.compact_processed(
        spark, processed_dir, 40_000
    ).collect()

    assert_same_rows(as_tuples(read_processed(spark, processed_dir)), rows_before)
    compacted_mtimes = get_parquet_mtimes(march_dir)
    assert (
        1
        < len(compacted_mtimes)
        == partition_stats.files_after
        <= 2 * partition_stats.size_bytes / 40_000
    )
    pickups_by_file = sorted(
        pq.ParquetFile(path).read().column(1).to_pylist() for path in compacted_mtimes
    )
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(pickups_by_file)
    )
    compaction.compact_processed(spark, processed_dir, 40_000)
    assert get_parquet_mtimes(march_dir) == compacted_mtimes


def test_compaction_rejects_subpartitioned_table(spark, tmp_path):
    refresh.build_refreshable(
        spark,
        write_parquet_file(tmp_path / "raw.parquet", [make_trip()]),
        f"{tmp_path}/table",
    )
    with pytest.raises(SettingError, match="partitioned further"):
        compaction.compact_processed(spark, f"{tmp_path}/table")


def test_promotion_requires_better_model_and_is_idempotent(spark, tmp_path):
    def make_file_rows(
        source_file: str, fares_by_day: dict[int, float], offset_days: int = 0
    ) -> list[dict]:
        metadata = {
            "source_file": source_file,
            "issued_at": MONDAY + timedelta(offset_days),
        }
        return [
            make_trip(datetime(2025, 1, day), fare_amount=fare, **metadata)
            for day, fare in fares_by_day.items()
        ]

    # January 2 is in the training split and January 30 is in the test split. Both are Thursdays.
    trips_path = write_parquet_file(
        tmp_path / "trips.parquet", make_file_rows("a", {2: 10, 30: 10})
    )
    reissued_rows = make_file_rows("a", {2: 20, 30: 21}, 1) + make_file_rows(
        "b", {2: 40, 30: 22}, 1
    )
    reissues_path = write_parquet_file(
        tmp_path / "issues.parquet",
        reissued_rows + make_file_rows("b", {2: -1}, 2),
        REISSUED_TRIPS_SCHEMA,
    )
    models_dir = f"{tmp_path}/models"
    with pytest.raises(SimulatedCrash), crash_after(promotion, "save_record", calls=2):
        promotion.promote_fare_model(spark, trips_path, reissues_path, models_dir)
    v1_record_path = tmp_path / "models/version-1/version_record.json"
    mtime_before = v1_record_path.stat().st_mtime_ns

    for _ in range(2):
        decisions_df = promotion.promote_fare_model(
            spark, trips_path, reissues_path, models_dir
        ).drop("issued_at")
        assert decisions_df.collect() == [
            ("a", 1, 1, 1, 11, 1, True, 1),
            ("b", 2, 2, 1, 2, 8, False, 1),
            ("b", 3, 1, 0, None, None, False, 1),
        ]
    assert v1_record_path.stat().st_mtime_ns == mtime_before
    assert (
        scoring.score_trip_files(spark, models_dir, trips_path, f"{tmp_path}/scored")
        .first()
        .rmse
        == 10
    )


def test_tuned_model_scores_new_files(spark, small_dir, tmp_path):
    processed_dir, tuned_dir, scored_dir = (
        f"{tmp_path}/{name}" for name in ("processed", "tuned", "scored")
    )
    write_processed(load_clean_trips(spark, small_dir), processed_dir)
    with pytest.raises(NoInputError):
        scoring.score_held_out(spark, tuned_dir, processed_dir, scored_dir)
    best_trial = (
        training.tune_penalties(spark, processed_dir, tuned_dir)
        .filter("is_best")
        .first()
    )
    metrics_df = scoring.score_trip_files(
        spark, tuned_dir, f"{small_dir}/reissued_trips.parquet", scored_dir
    )
    assert metrics_df.first().held_out_rmse == approx(best_trial.test_rmse)


def test_record_parsing_allows_duplicate_keys_but_rejects_trailing_content(spark):
    valid_json = '{"rows_used":5,"rmse":1.5,"note":"a","note":"b"}'
    # The last two payloads are corrupted on purpose.
    payloads = [
        valid_json,
        f'{valid_json},"end of document"',
        f'{valid_json},"end of document"]',
    ]
    rows = [
        {"run_id": run_id, "job_kind": "scaled", "saved_at": MONDAY, "payload": payload}
        for run_id, payload in enumerate(payloads)
    ]
    metrics_df = extract_model_metrics(
        make_dataframe(spark, rows, RECORDS_SCHEMA)
    ).select("run_id", "rmse")
    assert metrics_df.collect() == [(0, 1.5)]
