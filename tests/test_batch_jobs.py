"""Test batch job outputs, reporting and input validation."""

import csv
import json
import logging
import math
from datetime import datetime
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader

from farebox.errors import MissingColumnsError, NoInputError, UnsafeOutputError
from farebox.operators.cleaning import clean_trips
from farebox.operators.profiling import build_schema_report
from farebox.plans import exports, processing, refresh
from farebox.queries.publishing import load_files_by_pattern
from farebox.schemas import CORE_SCHEMA
from farebox.sources import files
from farebox.sources.processed import read_processed
from farebox.sources.trip_files import read_trip_files
from tests.awkward_tables import EDGE_CASE_NOTES
from tests.building import (
    REISSUED_TRIPS_SCHEMA,
    JANUARY_FILE,
    TRIPS_SCHEMA,
    make_dataframe,
    write_parquet_file,
    table,
    make_trip,
    without,
)
from tests.comparing import (
    as_tuples,
    connect_duckdb,
    get_parquet_mtimes,
    read_single_csv,
)

PUBLISHING_JOBS = [
    processing.process_trips,
    processing.rebuild_processed,
    exports.export_csv,
]


def test_processing_writes_table_summaries_and_run_metadata(spark, tmp_path):
    rows = [make_trip(), make_trip(datetime(2025, 2, 1, 23))]
    rows += [make_trip(fare_amount=None), make_trip(total_amount=math.inf)]
    processing.process_trips(
        spark, write_parquet_file(tmp_path / "in.parquet", rows), f"{tmp_path}/out"
    )

    parquet_mtimes = get_parquet_mtimes(tmp_path / "out/clean_trips")
    assert {path.parent.name for path in parquet_mtimes} == {
        "pickup_month=1",
        "pickup_month=2",
    }
    assert all(path.name.endswith(".snappy.parquet") for path in parquet_mtimes)
    summaries = {
        path.name: read_single_csv(path)
        for path in (tmp_path / "out/summaries").iterdir()
    }
    assert summaries.keys() == processing.PUBLISHED_SUMMARIES.keys()
    assert summaries["trips_by_hour"] == [
        [
            "pickup_hour",
            "trip_count",
            "avg_fare",
            "avg_duration_minutes",
            "avg_distance",
        ],
        ["8", "1", "15.0", "20.0", "3.0"],
        ["23", "1", "15.0", "20.0", "3.0"],
    ]
    run_metadata = json.loads((tmp_path / "out/processing_record.json").read_text())
    assert (
        run_metadata["raw_rows"],
        run_metadata["clean_rows"],
        run_metadata["retention_rate"],
    ) == (4, 2, 0.5)
    assert run_metadata["null_counts"]["fare_amount"] == 1
    assert run_metadata["numeric_ranges"]["min_total_amount"] == 18
    assert list(run_metadata["input_files"].values()) == [
        (tmp_path / "in.parquet").stat().st_size
    ]


def test_processing_filters_by_year(spark, tmp_path):
    pickup_times = [
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(2026, 1, 1),
    ]
    input_path = write_parquet_file(
        tmp_path / "in.parquet",
        [make_trip(pickup_time) for pickup_time in pickup_times],
    )
    trips_df = processing.process_trips(
        spark, input_path, f"{tmp_path}/out [2025]", year=2025
    )
    assert [row.tpep_pickup_datetime for row in trips_df.collect()] == [
        datetime(2025, 1, 1)
    ]


def test_rebuild_overwrites_existing_or_partially_written_table(spark, tmp_path):
    write_parquet_file(tmp_path / "table/pickup_month=9/part-0.parquet", [make_trip()])
    with pytest.raises(NoInputError, match="No finished processed table"):
        read_processed(spark, f"{tmp_path}/table")
    input_path = write_parquet_file(tmp_path / "in.parquet", [make_trip()])
    processing.rebuild_processed(spark, input_path, f"{tmp_path}/table")
    assert read_processed(spark, f"{tmp_path}/table").select(
        "pickup_month"
    ).collect() == [(1,)]


def test_input_without_valid_trips_produces_empty_table(spark, tmp_path):
    input_path = write_parquet_file(tmp_path / "in.parquet", [make_trip(minutes=0)])
    assert processing.process_trips(spark, input_path, f"{tmp_path}/out").isEmpty()
    assert len(read_single_csv(tmp_path / "out/summaries/monthly_revenue")) == 1


@pytest.mark.parametrize("job", [*PUBLISHING_JOBS, processing.quarantine_trips])
def test_job_fails_before_writing_when_any_file_lacks_core_columns(
    spark, tmp_path, job
):
    write_parquet_file(tmp_path / "in/a.parquet", [make_trip()])
    write_parquet_file(
        tmp_path / "in/b.parquet",
        [make_trip()],
        without(TRIPS_SCHEMA, "trip_distance", "tip_amount"),
    )
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks .*: trip_distance, tip_amount"
    ):
        job(spark, f"{tmp_path}/in/*.parquet", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", PUBLISHING_JOBS)
def test_job_fails_before_writing_when_input_is_missing_or_empty(spark, tmp_path, job):
    (tmp_path / "empty_folder").mkdir()
    write_parquet_file(tmp_path / "no_rows.parquet", [])
    for input_path in (
        "absent.parquet",
        "2031-*.parquet",
        "empty_folder",
        "no_rows.parquet",
    ):
        with pytest.raises(NoInputError):
            job(spark, f"{tmp_path}/{input_path}", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [*PUBLISHING_JOBS, processing.quarantine_trips, refresh.build_refreshable]
)
@pytest.mark.parametrize("output", ["data", "data/clean_trips/month.parquet/inside"])
def test_job_rejects_output_path_overlapping_input(spark, tmp_path, job, output):
    write_parquet_file(
        tmp_path / "data/clean_trips/month.parquet/part-0.parquet", [make_trip()]
    )
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(UnsafeOutputError, match="overlaps the input"):
        job(spark, f"{tmp_path}/data/clean_trips/*.parquet", f"{tmp_path}/{output}")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_quarantine_preserves_raw_columns(spark, tmp_path):
    input_path = write_parquet_file(
        tmp_path / "in.parquet", [make_trip(), make_trip(minutes=0, meter_note="stuck")]
    )
    (row,) = processing.quarantine_trips(spark, input_path, f"{tmp_path}/out").collect()
    assert list(row.asDict()) == [*TRIPS_SCHEMA.names, "failed_rules"]
    assert (row.meter_note, row.failed_rules) == ("stuck", "duration")


def test_empty_file_produces_empty_quarantine(spark, tmp_path):
    input_path = write_parquet_file(tmp_path / "in.parquet", [])
    assert processing.quarantine_trips(spark, input_path, f"{tmp_path}/out").isEmpty()


def test_reader_aligns_schemas_and_adds_row_id_and_source_file(spark, tmp_path):
    source_schema = without(TRIPS_SCHEMA, "row_id", "source_file")
    drifted_schema = pa.schema(
        [
            *without(source_schema, "pulocationid", "passenger_count", "meter_note"),
            ("PULocationID", pa.int32()),
            ("passenger_count", pa.int64()),
        ]
    )
    drifted_rows = [
        make_trip(PULocationID=zone_id, passenger_count=2) for zone_id in (4, 5)
    ]
    write_parquet_file(tmp_path / "b.parquet", drifted_rows, drifted_schema)
    write_parquet_file(
        tmp_path / "a.parquet/part-1.parquet",
        [make_trip(pulocationid=3)],
        source_schema,
    )
    write_parquet_file(
        tmp_path / "a.parquet/part-0.parquet",
        [make_trip(pulocationid=zone_id) for zone_id in (1, 2)],
        source_schema,
    )

    trips_df = read_trip_files(spark, f"{tmp_path}/*.parquet")
    assert trips_df.select(*CORE_SCHEMA.names).schema == CORE_SCHEMA
    assert trips_df.select("row_id").distinct().count() == 5
    sorted_rows = (
        trips_df.orderBy("row_id").select("source_file", "pulocationid").collect()
    )
    assert sorted_rows == [
        (f"{name}.parquet", zone_id) for zone_id, name in enumerate("aaabb", start=1)
    ]


def test_only_matching_files_are_listed_in_name_order(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(
        """SELECT source_file, count(*), min(tpep_pickup_datetime), max(tpep_pickup_datetime)
        FROM raw_trips WHERE source_file GLOB 'tripdata_2025-*.parquet' GROUP BY 1 ORDER BY 1"""
    )
    file_stats = load_files_by_pattern(spark, data_dir).collect()
    assert [row[:4] for row in file_stats] == expected.fetchall()
    assert all(row.size_bytes > 0 for row in file_stats)


def test_export_names_outputs_by_source_file_and_removes_stale_outputs(
    spark, tmp_path, caplog
):
    first_input = write_parquet_file(
        tmp_path / "earlier.parquet",
        [make_trip(source_file="old.parquet"), make_trip()],
    )
    second_input = write_parquet_file(
        tmp_path / "later.parquet",
        [make_trip(), make_trip(), make_trip(source_file="../up")],
    )
    exports.export_csv(spark, first_input, f"{tmp_path}/csv")
    with caplog.at_level(logging.INFO, "farebox"):
        assert exports.export_csv(spark, second_input, f"{tmp_path}/csv").count() == 3
    dir_names = {path.name for path in (tmp_path / "csv").iterdir() if path.is_dir()}
    assert dir_names == {"tripdata_2025-01", "%2E.%2Fup"}
    assert "Exported 2 rows" in caplog.text and "Exported 1 rows" in caplog.text


def test_special_characters_in_file_names_are_preserved_when_valid_in_paths(
    spark, tmp_path
):
    names = sorted(
        f"tripdata_2025-{suffix}"
        for suffix in ("[1]*?", "{a,b}=c", "März 忘", "it's #1+2")
    )
    write_parquet_file(
        tmp_path / "raw_trips.parquet",
        [make_trip(source_file=f"{name}.parquet") for name in names],
    )
    file_stats = load_files_by_pattern(spark, str(tmp_path)).collect()
    assert [row[:2] for row in file_stats] == [(f"{name}.parquet", 1) for name in names]

    exported_df = exports.export_csv(
        spark, f"{tmp_path}/raw_trips.parquet", f"{tmp_path}/csv"
    )
    assert (exported_df.columns, exported_df.count()) == (
        TRIPS_SCHEMA.names,
        len(names),
    )
    assert (
        sorted(path.name for path in (tmp_path / "csv").iterdir() if path.is_dir())
        == names
    )


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    input_path = write_parquet_file(
        tmp_path / "in.parquet",
        [make_trip(meter_note=note) for note in EDGE_CASE_NOTES],
    )
    exports.export_csv(spark, input_path, f"{tmp_path}/csv")
    csv.field_size_limit(10**6)
    header, *rows = read_single_csv(tmp_path / "csv/tripdata_2025-01")
    assert header == TRIPS_SCHEMA.names
    assert [row[-1] for row in rows] == list(EDGE_CASE_NOTES)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "vendor_code": st.none() | st.text(',"\\\r\n #\0\ufeff'),
                "meter_note": st.none() | st.text(),
                "fare_amount": st.none() | st.floats(),
                "tpep_pickup_datetime": st.none() | st.datetimes(),
            }
        ),
        min_size=60,
        max_size=60,
    )
)
def test_export_round_trips_arbitrary_values(spark, tmp_path_factory, values):
    tmp_dir = tmp_path_factory.mktemp("export")
    rows = [make_trip(**overrides) for overrides in values]
    exported_df = exports.export_csv(
        spark, write_parquet_file(tmp_dir / "in.parquet", rows), f"{tmp_dir}/csv"
    )
    expected = [tuple(row.values()) for row in table(rows).to_pylist()]
    assert list(map(repr, as_tuples(exported_df.orderBy("row_id")))) == list(
        map(repr, expected)
    )


def test_preview_writes_first_rows_and_schema(spark, tmp_path, caplog):
    rows = [
        make_trip(row_id=9),
        make_trip(row_id=2),
        make_trip(row_id=5),
        make_trip(row_id=1, source_file="other"),
    ]
    input_path = write_parquet_file(tmp_path / "in.parquet", rows)
    with caplog.at_level(logging.INFO, "farebox"):
        exports.preview_file(spark, input_path, JANUARY_FILE, f"{tmp_path}/out", rows=2)
    assert [row[0] for row in read_single_csv(tmp_path / "out/preview")] == [
        "row_id",
        "2",
        "5",
    ]
    assert read_single_csv(tmp_path / "out/columns")[:2] == [
        ["column", "dtype"],
        ["row_id", "bigint"],
    ]
    assert "has 3 rows and 17 columns" in caplog.text


def test_schema_report_error_lists_all_missing_core_columns(spark):
    with pytest.raises(MissingColumnsError, match="payment_type, total_amount"):
        build_schema_report(
            make_dataframe(spark, [make_trip()]).drop("payment_type", "total_amount")
        )


def test_each_query_result_is_exported_to_its_own_directory(spark, tmp_path):
    trips_df = clean_trips(make_dataframe(spark, [make_trip(), make_trip(minutes=0)]))
    queries = {
        "how_many": "SELECT count(*) AS trips FROM taxi_trips",
        "when": "SELECT pickup_period(pickup_hour) AS period FROM taxi_trips",
    }
    exports.export_query_results(trips_df, queries, str(tmp_path))
    assert read_single_csv(tmp_path / "how_many") == [["trips"], ["1"]]
    assert read_single_csv(tmp_path / "when") == [["period"], ["morning"]]
    with pytest.raises(ValueError, match="folder name"):
        exports.export_query_results(
            trips_df, {"../elsewhere": "SELECT 1"}, f"{tmp_path}/answers"
        )


@pytest.mark.parametrize("parts", [3, 20])
@pytest.mark.parametrize("job", [processing.process_trips, refresh.apply_issues])
def test_job_fails_before_writing_when_any_part_file_lacks_columns(
    spark, tmp_path, job, parts
):
    for part in range(parts - 1):
        write_parquet_file(
            tmp_path / f"in/{part}.parquet", [make_trip()], REISSUED_TRIPS_SCHEMA
        )
    write_parquet_file(
        tmp_path / "in/last.parquet",
        [make_trip()],
        without(REISSUED_TRIPS_SCHEMA, "fare_amount"),
    )
    with pytest.raises(
        MissingColumnsError, match="last.parquet lacks the columns: fare_amount"
    ):
        job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_part_files_with_mixed_column_types_are_read_in_batches(spark, tmp_path):
    int64_schema = pa.schema(
        [*without(TRIPS_SCHEMA, "passenger_count"), ("passenger_count", pa.int64())]
    )
    for part in range(20):
        rows = [make_trip(passenger_count=part)]
        write_parquet_file(
            tmp_path / f"in 5%/{part}.parquet",
            rows,
            int64_schema if part % 2 else TRIPS_SCHEMA,
        )
    original_read = DataFrameReader.parquet
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=original_read
    ) as mock_read:
        raw_df = read_trip_files(spark, f"{tmp_path}/in 5%")
    assert sorted(row.passenger_count for row in raw_df.collect()) == list(range(20))
    assert mock_read.call_count == 5


@pytest.mark.parametrize("cheap_renames", [True, False])
def test_output_names_are_preserved_with_or_without_atomic_rename(
    spark, tmp_path, monkeypatch, cheap_renames
):
    names = sorted(
        f"tripdata_2025-{suffix}.parquet"
        for suffix in ("01 50%", "a/b", "a%2Fb", "1+%20")
    )
    write_parquet_file(
        tmp_path / "raw_trips.parquet", [make_trip(source_file=name) for name in names]
    )
    monkeypatch.setattr(files, "moves_atomically", lambda spark, path: cheap_renames)
    with mock.patch.object(files, "move", side_effect=files.move) as mock_move:
        file_stats = load_files_by_pattern(spark, str(tmp_path)).collect()
        (tmp_path / "csv/stale").mkdir(parents=True)
        exports.export_csv(spark, f"{tmp_path}/raw_trips.parquet", f"{tmp_path}/csv")
    assert [row[:2] for row in file_stats] == [(name, 1) for name in names]
    assert len(read_single_csv(tmp_path / "csv/tripdata_2025-01 50%")) == 2
    assert mock_move.called == cheap_renames and not (tmp_path / "csv/stale").exists()
