"""Tests for refunds, tariff changes, late-arriving files and fleet load on hand-checkable data."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from farebox.errors import MissingColumnsError
from farebox.operators import deliveries, fleet, revenue
from farebox.operators.cleaning import clean_trips
from farebox.queries.inputs import load_clean_trips
from farebox.queries.summaries import tariff_change_dates
from tests.building import MONDAY, ZONES_SCHEMA, make_dataframe, make_refund, make_trip

JANUARY = date(2025, 1, 1)


def test_net_revenue_deduplicates_trips_and_applies_each_refund_once(spark):
    refunded_trip = make_trip(pulocationid=None)
    duplicate_trip = make_trip(total_amount=30.0)
    rows = [
        refunded_trip,
        refunded_trip,
        make_refund(refunded_trip),
        make_refund(refunded_trip),
        *[duplicate_trip] * 3,
    ]
    rows += [
        make_refund(make_trip(minutes=21)),
        make_trip(fare_amount=-15.0),
        make_trip(total_amount=-30.0),
    ]
    (result,) = revenue.compute_net_monthly_revenue(
        make_dataframe(spark, rows)
    ).collect()
    assert result.asDict() == {
        "month_start": JANUARY,
        "clean_trips": 5,
        "repeated_trips": 3,
        "refunded_trips": 1,
        "gross_revenue": 126,
        "repeated_revenue": 78,
        "refunded_revenue": 18,
        "net_revenue": 30,
    }


def test_payment_type_is_required_for_charges_but_not_refunds(spark):
    rows = [
        make_trip(),
        make_trip(payment_type=None),
        make_refund(make_trip()) | {"payment_type": None},
    ]
    (result,) = revenue.compute_net_monthly_revenue(
        make_dataframe(spark, rows)
    ).collect()
    assert (result.clean_trips, result.refunded_trips, result.net_revenue) == (1, 1, 0)


def test_tariff_change_requires_large_and_significant_level_shift(spark):
    fares_by_rate_code = {
        1: [10.0] * 25 + [11.0] * 15,
        2: [10.0] * 20 + [10.1] * 20,
        3: [10.0, 20.0],
        4: [10.0] * 40,
        5: [10.0],
    }
    rows = [
        make_trip(MONDAY + timedelta(weeks=week), rate_code=rate_code, fare_amount=fare)
        for rate_code, weekly_fares in fares_by_rate_code.items()
        for week, fare in enumerate(weekly_fares)
    ]
    results = (
        revenue.tariff_changes(clean_trips(make_dataframe(spark, rows)))
        .orderBy("rate_code")
        .collect()
    )
    assert {row[0]: row.is_change for row in results} == {
        1: True,
        2: False,
        3: False,
        4: False,
    }
    assert results[0][1:4] == ((MONDAY + timedelta(weeks=25)).date(), 25, 15)
    assert results[0].level_after / results[0].level_before == approx(1.1)


def test_each_change_point_compares_adjacent_segments(spark):
    weekly_fares = [10.0] * 60 + [12.0] * 50 + [13.0] * 40 + [11.0] * 70
    rows = [
        make_trip(MONDAY + timedelta(weeks=week), fare_amount=fare)
        for week, fare in enumerate(weekly_fares)
    ]
    change_points = sorted(
        revenue.tariff_changes(clean_trips(make_dataframe(spark, rows))).collect()
    )
    assert [(row.change_date - MONDAY.date()).days / 7 for row in change_points] == [
        60,
        110,
        150,
    ]
    assert [row[2:4] for row in change_points] == [(60, 50), (50, 40), (40, 70)]
    ratios = [
        row.level_after / row.level_before for row in change_points if row.is_change
    ]
    assert ratios == approx([12 / 10, 13 / 12, 11 / 13])


def test_larger_april_fare_increase_does_not_mask_september_increase(
    spark, scattered_dir
):
    multiplier = F.when(F.col("tpep_pickup_datetime") >= "2025-04-01", 1.2).otherwise(1)
    trips_df = load_clean_trips(spark, scattered_dir).withColumn(
        "fare_amount", multiplier * F.col("fare_amount")
    )
    change_points = (
        revenue.tariff_changes(trips_df).filter("rate_code = 1 AND is_change").collect()
    )
    assert sorted(row.change_date for row in change_points) == [
        date(2025, 4, 1),
        date(2025, 9, 1),
    ]


def test_detects_september_increase_for_metered_but_not_flat_fares(spark, sample_dir):
    by_rate_code = {
        row.rate_code: row for row in tariff_change_dates(spark, sample_dir).collect()
    }
    assert (by_rate_code[1].change_date, by_rate_code[1].is_change) == (
        date(2025, 9, 1),
        True,
    )
    assert not by_rate_code[2].is_change


def test_error_lists_missing_report_specific_columns(spark):
    raw_df = make_dataframe(spark, [make_trip()]).drop(
        "rate_code", "vendor_code", "surcharge_amount"
    )
    with pytest.raises(MissingColumnsError, match="rate_code"):
        revenue.tariff_changes(clean_trips(raw_df))
    with pytest.raises(MissingColumnsError, match="vendor_code, surcharge_amount"):
        deliveries.summarize_vendor_quality(raw_df)


def test_totals_are_reconciled_only_for_clean_trips_with_finite_charges(spark):
    rows = [
        make_trip(total_amount=total) for total in (18.004, 18.01, 17.0, 16.0, -1.0)
    ]
    rows += [
        make_trip(surcharge_amount=None),
        make_trip(tip_amount=math.nan),
        make_trip(tolls_amount=math.inf),
    ]
    assert deliveries.summarize_vendor_quality(
        make_dataframe(spark, rows)
    ).collect() == [("A", 8, 1, 0.125, 4, 1, 2)]


def test_late_arrivals_reports_cumulative_share_by_month_lag(spark):
    file_names = ["x_2024-12", "x_2025-01", "y_2025-01", "x_2025-03", "x_2025-13"]
    trips_df = clean_trips(
        make_dataframe(spark, [make_trip(source_file=name) for name in file_names])
    )
    results = deliveries.late_arrivals(trips_df).orderBy("delivered_share").collect()
    assert [row[1:] for row in results] == [
        (-1, 1, 0.2),
        (0, 2, 0.6),
        (2, 1, 0.8),
        (None, 1, 1.0),
    ]


def test_back_to_back_trips_are_not_concurrent(spark):
    rows = [make_trip(MONDAY + timedelta(minutes=start), 30) for start in (0, 30, 45)]
    (daily_load,) = fleet.daily_peak_load(
        clean_trips(make_dataframe(spark, rows))
    ).collect()
    assert daily_load == (MONDAY.date(), 2, MONDAY + timedelta(minutes=45), 1.5)


@pytest.mark.parametrize("midnight", [datetime(2025, 3, 9), datetime(1969, 5, 5)])
def test_trips_spanning_midnight_count_toward_both_days(spark, midnight):
    evening = midnight - timedelta(minutes=30)
    short_trip = make_trip(
        midnight + timedelta(days=3, seconds=5), 0.5, trip_distance=0.2
    )
    rows = [
        make_trip(evening, 30),
        make_trip(evening - timedelta(seconds=36), 90),
        short_trip,
    ]
    assert sorted(
        fleet.daily_peak_load(clean_trips(make_dataframe(spark, rows))).collect()
    ) == [
        (evening.date(), 2, evening, 1.01),
        (midnight.date(), 1, midnight, 0.99),
        (
            (midnight + timedelta(3)).date(),
            1,
            short_trip["tpep_pickup_datetime"],
            1 / 120,
        ),
    ]


def test_peak_load_counts_brief_overlaps_and_ignores_duplicates(spark):
    overlap_start = MONDAY + timedelta(minutes=20, seconds=10)
    rows = [*[make_trip(MONDAY, 20.25)] * 9, make_trip(overlap_start, 9.75)]
    (daily_load,) = fleet.daily_peak_load(
        clean_trips(make_dataframe(spark, rows))
    ).collect()
    assert daily_load == (MONDAY.date(), 2, overlap_start, 0.5)


def test_zone_balance_assigns_pickup_and_dropoff_periods_independently(spark):
    rows = [
        make_trip(MONDAY.replace(hour=10, minute=50)),
        make_trip(pulocationid=None, dolocationid=1),
    ]
    zones_df = make_dataframe(
        spark, [{"locationid": 1, "zone_name": "Mill"}], ZONES_SCHEMA
    )
    assert sorted(
        fleet.zone_balance(clean_trips(make_dataframe(spark, rows)), zones_df).collect()
    ) == [
        (1, "Mill", "morning", 1, 1, 0),
        (2, None, "midday", 0, 1, 1),
    ]
