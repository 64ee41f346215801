"""Tests for derived features and cleaning rules, including boundary values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.functions import clock, rules
from farebox.functions.features import pickup_period, register_pickup_period
from farebox.operators.cleaning import (
    clean_trips,
    get_rejected_trips,
    audit_rules,
    with_features,
)
from farebox.operators.profiling import null_counts, numeric_ranges
from tests.awkward_tables import DST_OVERLAP_TIME, DST_GAP_TIME
from tests.building import make_dataframe, make_trip

# Pairs of (trip, comma-separated names of the rules it should fail).
CLEANING_RULE_CASES = [
    (make_trip(), ""),
    (
        make_trip(
            tip_amount=None, tolls_amount=math.nan, pulocationid=None, dolocationid=None
        ),
        "",
    ),
    *[
        (make_trip(**{name: None}), f"missing_{name}")
        for name in rules.REQUIRED_COLUMNS
    ],
    (make_trip(passenger_count=math.nan), "missing_passenger_count"),
    (
        make_trip(trip_distance=math.nan, total_amount=-1.0),
        "missing_trip_distance,total",
    ),
    (make_trip(minutes=0), "duration"),
    (make_trip(minutes=-20), "duration,speed"),
    (make_trip(minutes=180), ""),
    (make_trip(minutes=180.00001, trip_distance=4.0), "duration"),
    (make_trip(trip_distance=0.0), "distance,speed"),
    (make_trip(minutes=60, trip_distance=100.0, fare_amount=100.0), ""),
    (make_trip(minutes=90, trip_distance=100.01, fare_amount=200.0), "distance"),
    (make_trip(trip_distance=math.inf), "distance,speed,fare_per_mile"),
    (make_trip(passenger_count=0.99), "passengers"),
    (make_trip(passenger_count=6.0), ""),
    (make_trip(passenger_count=6.01), "passengers"),
    (make_trip(fare_amount=0.0), "fare,fare_per_mile"),
    (make_trip(trip_distance=5.0, fare_amount=500.0), ""),
    (make_trip(trip_distance=6.0, fare_amount=500.01), "fare"),
    (make_trip(total_amount=0.0), "total"),
    (make_trip(total_amount=1000.0), ""),
    (make_trip(total_amount=1000.01), "total"),
    (make_trip(minutes=180, trip_distance=2.99), "speed"),
    (make_trip(minutes=1.79), "speed"),
    (make_trip(fare_amount=2.99), "fare_per_mile"),
    (make_trip(fare_amount=300.01), "fare_per_mile"),
]


@pytest.fixture(scope="module")
def judged(spark):
    return make_dataframe(spark, [row for row, _ in CLEANING_RULE_CASES])


def test_clean_trips_keeps_only_valid_trips(judged):
    valid_ids = sorted(row.row_id for row in clean_trips(judged).collect())
    assert valid_ids == [
        row_id for row_id, (_, failed) in enumerate(CLEANING_RULE_CASES) if not failed
    ]


def test_rejected_trips_list_all_failed_rules(judged):
    actual = {
        row.row_id: row.failed_rules for row in get_rejected_trips(judged).collect()
    }
    assert actual == {
        row_id: failed
        for row_id, (_, failed) in enumerate(CLEANING_RULE_CASES)
        if failed
    }


def test_clean_trips_is_idempotent(judged):
    cleaned_df = clean_trips(judged)
    assert clean_trips(cleaned_df).exceptAll(cleaned_df).isEmpty()
    assert clean_trips(cleaned_df).count() == cleaned_df.count()


def test_custom_rule_applies_to_cleaning_and_audit(spark):
    raw_df = make_dataframe(spark, [make_trip(), make_trip(tip_amount=90.0)])
    custom_rules = (*rules.CLEANING_RULES, rules.RangeRule("tip", "tip_amount", 0, 50))
    assert clean_trips(raw_df, custom_rules).count() == 1
    assert audit_rules(raw_df, custom_rules).collect()[-1] == ("tip", 1, 1)


def test_profiling_and_audit_handle_empty_input(spark):
    empty_df = make_dataframe(spark, [])
    assert null_counts(empty_df).collect() == [(0,) * 7]
    assert numeric_ranges(empty_df).collect() == [(None,) * 8]
    assert [row[1:] for row in audit_rules(empty_df).collect()] == [(0, 0)] * 14


def test_day_of_week_starts_on_sunday(spark):
    trips_df = with_features(
        make_dataframe(
            spark, [make_trip(datetime(2025, 1, day)) for day in (3, 4, 5, 6)]
        )
    )
    actual = trips_df.select("pickup_day_of_week", "is_weekend").collect()
    assert actual == [(6, 0), (7, 1), (1, 1), (2, 0)]


def test_distance_bucket_lower_bounds_are_inclusive(spark):
    distances = (-1.0, 1.99, 2.0, 7.99, 8.0, math.nan, None)
    trips_df = with_features(
        make_dataframe(spark, [make_trip(trip_distance=value) for value in distances])
    )
    actual = [row.trip_distance_bucket for row in trips_df.collect()]
    assert actual == ["short", "short", "medium", "medium", "long", None, None]


def test_pickup_period_matches_in_python_and_sql(spark):
    expected = ["night"] * 5 + ["morning"] * 6 + ["midday"] * 5 + ["evening_peak"] * 5
    expected += ["night"] * 3 + ["unknown"]
    hours_df = spark.createDataFrame(
        [(hour,) for hour in [*range(24), None]], "pickup_hour int"
    )
    register_pickup_period(spark)
    actual = hours_df.select(
        pickup_period(), F.expr("pickup_period(pickup_hour)")
    ).collect()
    assert actual == list(zip(expected, expected))


@pytest.mark.parametrize("start", [DST_GAP_TIME, DST_OVERLAP_TIME])
def test_session_time_zone_dst_does_not_affect_trip_times(spark, start):
    trips_df = with_features(make_dataframe(spark, [make_trip(start, minutes=90.0125)]))
    assert trips_df.select("trip_duration_minutes", "pickup_hour").first() == (
        90.0125,
        start.hour,
    )
    round_tripped = clock.to_timestamp_ntz(
        clock.to_instant(F.col("tpep_pickup_datetime"))
    )
    assert trips_df.select(round_tripped).first()[0] == start
