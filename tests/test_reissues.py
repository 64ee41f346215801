"""Tests for applying reissued files: partition overwrites, idempotency and crash recovery."""

from datetime import date, datetime

import pytest

from farebox.errors import MissingColumnsError, NoInputError
from farebox.plans import daily_revenue, refresh
from farebox.sources import parquet
from farebox.sources.issues import FileVersionLog
from farebox.sources.processed import read_processed
from tests.building import REISSUED_TRIPS_SCHEMA, write_parquet_file, make_trip, without
from tests.comparing import get_parquet_mtimes
from tests.stopping import SimulatedCrash, crash_after


def make_paid_trip(
    source_file: str, month: int, total_amount: float, **overrides
) -> dict:
    return make_trip(
        datetime(2025, month, 1),
        source_file=source_file,
        total_amount=total_amount,
        **overrides,
    )


ORIGINAL_TRIPS = [
    make_paid_trip("jan", 1, 10),
    make_paid_trip("feb", 2, 20),
    make_paid_trip("mar", 3, 30),
]
ORIGINAL_TRIPS += [make_paid_trip("mar", 2, 31), make_paid_trip("mar", 7, 32)]
OLDER_REISSUE = [
    make_paid_trip("mar", month, 40, issued_at=datetime(2026, 1, 1)) for month in (3, 8)
]
NEWER_REISSUE = [
    make_paid_trip("mar", month, 50, issued_at=datetime(2026, 2, 1))
    for month in (2, 3, 4)
]


class TripsTable:
    build, apply = staticmethod(refresh.build_refreshable), staticmethod(
        refresh.apply_issues
    )
    after_newer = [
        ("feb", 2, 20),
        ("jan", 1, 10),
        ("mar", 2, 50),
        ("mar", 3, 50),
        ("mar", 4, 50),
    ]

    @staticmethod
    def read(spark, path: str) -> list:
        trips_df = refresh.read_current_trips(spark, path)
        return sorted(
            trips_df.select("source_file", "pickup_month", "total_amount").collect()
        )


class DailyRevenueTable:
    build = staticmethod(daily_revenue.build_daily_revenue)
    apply = staticmethod(daily_revenue.merge_issues)
    after_newer = [
        (date(2025, month, 1), trip_count, revenue, 3)
        for month, trip_count, revenue in [
            (1, 1, 10),
            (2, 2, 70),
            (3, 1, 50),
            (4, 1, 50),
        ]
    ]

    @staticmethod
    def read(spark, path: str) -> list:
        return sorted(daily_revenue.read_daily_revenue(spark, path).collect())


@pytest.fixture(params=[TripsTable, DailyRevenueTable])
def kind(request):
    return request.param


@pytest.fixture
def built(spark, tmp_path, kind) -> str:
    kind.build(
        spark,
        write_parquet_file(tmp_path / "raw.parquet", ORIGINAL_TRIPS),
        f"{tmp_path}/table",
    )
    return f"{tmp_path}/table"


@pytest.fixture
def older(tmp_path) -> str:
    return write_parquet_file(
        tmp_path / "issues/older.parquet", OLDER_REISSUE, REISSUED_TRIPS_SCHEMA
    )


@pytest.fixture
def newer(tmp_path) -> str:
    return write_parquet_file(
        tmp_path / "issues/newer.parquet", NEWER_REISSUE, REISSUED_TRIPS_SCHEMA
    )


def test_reissue_replaces_source_file_without_rewriting_other_partitions(
    spark, tmp_path, kind, built, older, newer
):
    def get_january_mtimes() -> dict:
        partitions = {"pickup_month=1", "month=2025-01-01"}
        return {
            path: mtime
            for path, mtime in get_parquet_mtimes(tmp_path).items()
            if partitions & {*path.parts}
        }

    mtimes_before = get_january_mtimes()
    kind.apply(spark, older, built)
    kind.apply(spark, newer, built)
    assert kind.read(spark, built) == kind.after_newer
    assert mtimes_before and get_january_mtimes() == mtimes_before


def test_duplicate_or_stale_reissue_is_noop(spark, tmp_path, kind, built, older, newer):
    assert [version.source_file for version in kind.apply(spark, newer, built)] == [
        "mar"
    ]
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert kind.apply(spark, newer, built) == kind.apply(spark, older, built) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert kind.read(spark, built) == kind.after_newer


def test_retry_recovers_from_crashes_across_multiple_reissues(
    spark, kind, built, older, newer
):
    with pytest.raises(SimulatedCrash), crash_after(
        parquet, "overwrite_partitions", calls=1
    ):
        kind.apply(spark, older, built)
    with pytest.raises(SimulatedCrash), crash_after(FileVersionLog, "note", calls=0):
        kind.apply(spark, older, built)
    with pytest.raises(SimulatedCrash), crash_after(FileVersionLog, "note", calls=0):
        kind.apply(spark, newer, built)
    kind.apply(spark, newer, built)
    assert kind.read(spark, built) == kind.after_newer


def test_reissue_missing_required_columns_leaves_table_unchanged(
    spark, tmp_path, kind, built, older
):
    write_parquet_file(
        tmp_path / "issues/broken.parquet",
        NEWER_REISSUE,
        without(REISSUED_TRIPS_SCHEMA, "fare_amount"),
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(
        MissingColumnsError, match="broken.parquet lacks the columns: fare_amount"
    ):
        kind.apply(spark, f"{tmp_path}/issues/*.parquet", built)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_rebuild_resets_applied_reissues(spark, tmp_path, kind, built, newer):
    kind.apply(spark, newer, built)
    kind.build(spark, f"{tmp_path}/raw.parquet", built)
    assert kind.read(spark, built) != kind.after_newer
    kind.apply(spark, newer, built)
    assert kind.read(spark, built) == kind.after_newer


def test_applying_reissue_requires_existing_table(spark, tmp_path, kind, newer):
    with pytest.raises(NoInputError, match="build the table"):
        kind.apply(spark, newer, f"{tmp_path}/table")


def test_refreshed_table_is_readable_as_processed_table(spark, tmp_path, newer):
    refresh.build_refreshable(
        spark,
        write_parquet_file(tmp_path / "raw.parquet", ORIGINAL_TRIPS),
        f"{tmp_path}/table",
    )
    refresh.apply_issues(spark, newer, f"{tmp_path}/table")
    assert read_processed(spark, f"{tmp_path}/table").dropna().count() == 5
