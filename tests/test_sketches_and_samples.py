"""Tests that approximate and sampled results are within tolerance of the exact results."""

import numpy as np
import pytest
from pytest import approx

from farebox.operators import profiling, splits, summaries
from farebox.operators.cleaning import clean_trips
from farebox.queries import model_table, places, quality
from farebox.queries.inputs import WITH_TRIPS_SQL, load_model_rows, load_clean_trips
from farebox.queries.summaries import sampled_period_summary
from tests.building import make_dataframe, make_trip
from tests.comparing import as_pandas, connect_duckdb


def assert_near_rank(
    value: float, values, probability: float, relative_error: float
) -> None:
    """Assert that `value` has an ascending rank within `relative_error` * n + 1 of `probability` * n."""
    ranks = 1 + np.flatnonzero(np.sort(values) == value)
    assert (
        np.abs(ranks - probability * len(values)).min()
        <= relative_error * len(values) + 1
    )


def test_raw_quantiles_are_within_rank_error(spark, data_dir):
    raw_pdf = connect_duckdb(data_dir).execute(f"{WITH_TRIPS_SQL} FROM featured").df()
    rows = quality.approx_raw_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == 24
    for column, probability, count, quantile in rows:
        values = raw_pdf[column][np.isfinite(raw_pdf[column])]
        assert count == len(values)
        assert_near_rank(quantile, values, probability, 0.0005)


def test_quantiles_are_null_without_finite_values(spark):
    raw_df = make_dataframe(
        spark,
        [
            make_trip(fare_amount=None),
            make_trip(fare_amount=np.nan),
            make_trip(fare_amount=np.inf),
        ],
    )
    rows = profiling.approximate_quantiles(raw_df, ["fare_amount"]).collect()
    assert [row[2:] for row in rows] == [(0, None)] * 6


def test_route_travel_times_are_within_rank_error(spark, data_dir, model):
    groups = model.groupby(
        ["pulocationid", "dolocationid", "pickup_period"]
    ).minutes.agg(list)
    rows = places.approx_route_travel_times(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == list(groups.index)
    minutes_by_group = groups.to_dict()
    for row in rows:
        assert row.trip_count == len(minutes_by_group[row[:3]])
        assert row.median_minutes <= row.p90_minutes
        assert_near_rank(row.median_minutes, minutes_by_group[row[:3]], 0.5, 0.01)
        assert_near_rank(row.p90_minutes, minutes_by_group[row[:3]], 0.9, 0.01)


def test_distinct_route_counts_are_within_tolerance_for_each_span(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""{WITH_TRIPS_SQL}
        SELECT span, count(*), count(DISTINCT (pulocationid, dolocationid)) FROM (
            SELECT *, unnest([pickup_date::VARCHAR, strftime(pickup_date, '%Y-%m'), 'all']) AS span
            FROM model
        ) GROUP BY span ORDER BY span""")
    expected = [
        (span, n, approx(routes, rel=0.05, abs=2))
        for span, n, routes in exact.fetchall()
    ]
    assert sorted(places.approx_distinct_routes(spark, data_dir).collect()) == expected


def test_sample_contains_expected_fraction_of_each_month(spark, data_dir, model):
    sample_pdf = as_pandas(model_table.model_row_sample(spark, data_dir), "row_id")
    is_sampled = model.row_id.isin(sample_pdf.row_id)
    assert (
        sample_pdf.to_numpy().tolist()
        == model[is_sampled][sample_pdf.columns].to_numpy().tolist()
    )
    for mask in [
        is_sampled,
        *dict(iter(is_sampled.groupby(model.pickup_month))).values(),
    ]:
        assert mask.sum() == approx(0.03 * len(mask), abs=np.sqrt(len(mask)) + 1)


def test_random_split_holds_out_20_percent_of_each_month(spark, data_dir, model):
    split_pdf = as_pandas(
        model_table.random_train_test_split(spark, data_dir), "row_id"
    )
    assert list(split_pdf.row_id) == list(model.row_id)
    assert set(split_pdf.split_name) == {"train", "test"}
    is_test = split_pdf.split_name == "test"
    for mask in [
        is_test,
        *dict(iter(is_test.groupby(split_pdf.pickup_month))).values(),
    ]:
        assert mask.sum() == approx(0.2 * len(mask), abs=2 * np.sqrt(len(mask)) + 1)


@pytest.mark.parametrize("draw", [splits.sample_rows, splits.random_split])
def test_sampling_depends_on_seed_not_partitioning(spark, small_dir, draw):
    df = load_model_rows(spark, small_dir).select("row_id")
    baseline = sorted(draw(df).collect())
    assert baseline == sorted(draw(df.repartition(7)).collect())
    assert baseline != sorted(draw(df, seed=43).collect())


def test_sample_and_split_with_same_seed_are_independent(spark):
    sample_df = splits.sample_rows(spark.range(200_000).toDF("row_id"))
    counts = dict(
        splits.random_split(sample_df).groupBy("split_name").count().collect()
    )
    assert counts["test"] / counts["train"] == approx(0.25, abs=0.03)


def test_sample_fraction_accepts_one_and_rejects_zero(spark):
    df = spark.range(100).toDF("row_id")
    assert splits.sample_rows(df, 1).count() == 100
    with pytest.raises(ValueError, match="fraction"):
        splits.sample_rows(df, 0)


def test_sampled_summary_matches_sample_statistics(spark, data_dir, clean):
    sampled_ids = as_pandas(
        splits.sample_rows(load_clean_trips(spark, data_dir)), "row_id"
    ).row_id
    fares = clean[clean.row_id.isin(sampled_ids)].groupby("pickup_period").fare_amount
    summary_pdf = as_pandas(sampled_period_summary(spark, data_dir), "pickup_period")
    assert list(summary_pdf.sample_rows) == list(fares.size())
    assert list(summary_pdf.estimated_trips) == approx(list(fares.size() / 0.03))
    assert list(summary_pdf.avg_fare) == approx(list(fares.mean()))
    assert list(summary_pdf.fare_std_error) == approx(list(fares.sem()), nan_ok=True)


def test_sampled_summary_includes_empty_and_single_trip_periods(spark):
    rows = summaries.estimate_period_summary(
        clean_trips(make_dataframe(spark, [make_trip()])), 1
    ).collect()
    empty_periods = [
        (period, 0, 0.0, None, None) for period in ("evening_peak", "midday", "night")
    ]
    assert sorted(rows) == sorted([("morning", 1, 1.0, 15.0, None), *empty_periods])
