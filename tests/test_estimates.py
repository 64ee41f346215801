"""Tests for the heuristic estimates, using a synthetic feed with known aggregates."""

from datetime import datetime, timedelta

import pytest

from farebox.streaming.feed import Feed
from farebox.streaming.periods import run_period_summary
from farebox.streaming.quotes import run_slice_summary
from tests.building import EVENTS_SCHEMA, make_event, write_parquet_file

SUNDAY = datetime(2025, 1, 5)

# Expected aggregates per group: event count, mean fare, mean miles and (periods only) mean minutes.
EXPECTED_SLICES = [
    (0, 1000, 35.35, 7.48),
    (1, 1000, 37.38, 7.98),
    (2, 1000, 39.40, 8.48),
    (3, 1000, 35.35, 7.48),
    (4, 1000, 37.38, 7.98),
]
EXPECTED_PERIODS = [
    ("night", 1669, 36.90, 7.85, 36.40),
    ("morning", 1251, 37.25, 7.97, 36.53),
    ("evening_peak", 1040, 37.13, 7.91, 36.63),
    ("midday", 1040, 36.59, 7.77, 36.09),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [(run_slice_summary, EXPECTED_SLICES), (run_period_summary, EXPECTED_PERIODS)],
)
def test_synthetic_feed_summary_matches_expected_aggregates(
    spark, tmp_path, job, expected
):
    events = [
        make_event(
            n,
            SUNDAY + timedelta(days=n % 7, hours=n % 24),
            trip_distance=(10 + n % 300) / 20,
        )
        for n in range(5000)
    ]
    write_parquet_file(tmp_path / "landing/events.parquet", events, EVENTS_SCHEMA)
    assert (
        job(Feed(spark, f"{tmp_path}/landing"), f"{tmp_path}/out").collect() == expected
    )
