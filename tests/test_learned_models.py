"""Tests for models with no closed-form solution, evaluated on held-out data."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from farebox.ml import network, perceptron
from farebox.ml.clusters import cluster_zones
from farebox.ml.durations import predict_test_durations
from farebox.ml.forecast import forecast_zone_trips
from farebox.ml.network import Schedule, train_network
from farebox.operators.cleaning import clean_trips
from farebox.operators.splits import is_test
from farebox.queries import models, places
from farebox.queries.inputs import load_model_rows, load_clean_trips
from farebox.sources.tables import taxi_zones
from tests.brute_force import (
    build_design_matrix,
    elastic_net,
    huber,
    fit_least_squares,
    score_linear_model,
    scores,
    split,
)
from tests.building import MONDAY, make_dataframe, make_trip
from tests.comparing import as_pandas, assert_same_rows

sample_data_only = pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)

CUTOFF = date(2025, 12, 4)


@sample_data_only
@pytest.mark.parametrize(
    "query", [models.train_neural_fare_model, models.tree_fare_model]
)
def test_nonlinear_models_outperform_least_squares(spark, data_dir, model, query):
    train, test = split(model)
    actual = as_pandas(query(spark, data_dir), "row_id")
    assert list(actual.row_id) == list(test.row_id)
    assert list(actual.fare_amount) == list(test.fare_amount)
    _, mae, _ = scores(actual.fare_amount, actual.predicted_fare)
    assert mae < 0.9 * score_linear_model(fit_least_squares(train), test)[1]


@pytest.mark.parametrize(
    "query", [models.train_neural_fare_model, models.tree_fare_model]
)
def test_nonlinear_predictions_are_finite_on_edge_cases(spark, awkward_dir, query):
    assert np.isfinite(
        as_pandas(query(spark, awkward_dir), "row_id").predicted_fare
    ).all()


def test_model_comparison_uses_same_test_set_for_all_models(spark, data_dir, model):
    train, test = split(model)
    rows = models.fare_model_comparison(spark, data_dir).collect()
    sorted_by_rmse = sorted(rows, key=lambda row: (row.rmse, row.model_name))
    assert [row.rmse_rank for row in sorted_by_rmse] == [*range(1, 7)]
    assert {row.test_rows for row in rows} == {len(test)}

    actual = {row.model_name: (row.rmse, row.mae, row.r2) for row in rows}
    fares = train.fare_amount.to_numpy()
    formula_fares = (
        3 + 2.65 * test.trip_distance + 0.35 * test.minutes + 1.25 * test.is_weekend
    )
    assert set(actual) == {"formula", "ridge", "tuned", "huber", "tree", "neural"}
    assert actual["formula"] == approx(scores(test.fare_amount, formula_fares))
    assert actual["ridge"] == approx(score_linear_model(elastic_net(train), test))
    assert actual["huber"] == approx(
        score_linear_model(huber(build_design_matrix(train), fares, fares.std()), test)
    )


def test_network_gradient_matches_finite_differences():
    layer_sizes = (3, 5, 4, 1)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=perceptron.init_weights(layer_sizes, seed=0).shape)
    batch = rng.normal(size=(40, 4))

    def compute_loss(params: np.ndarray) -> float:
        errors = perceptron.predict(params, layer_sizes, batch[:, :-1]) - batch[:, -1]
        return perceptron.huber_loss(errors).mean()

    deltas = 1e-6 * np.eye(len(weights))
    expected = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert perceptron.gradient(weights, layer_sizes, batch)[0] == approx(
        expected, abs=1e-6
    )


def test_network_is_independent_of_partitioning(spark, small_dir):
    trips_df = load_model_rows(spark, small_dir)
    first, second = (
        train_network(df, epochs=2, batch_size=32)
        for df in (trips_df, trips_df.repartition(5))
    )
    assert first.network.weights == approx(second.network.weights, abs=1e-4)
    assert first.schedule.batch_size == 32
    assert first.history["loss"][1] < first.history["loss"][0]


def test_schedule_changes_only_sharding_for_larger_tables():
    small = Schedule.for_rows(10**4)
    large = Schedule.for_rows(10**12)
    assert (
        replace(large, shards=small.shards, steps_per_shard=small.steps_per_shard)
        == small
    )
    assert large.steps_per_shard <= network.MAX_STEPS_PER_SHARD


def test_each_epoch_trains_on_all_rows_with_multiple_shards_per_task(
    spark, small_dir, monkeypatch
):
    limits = {
        "MAX_STEPS_PER_SHARD": 25,
        "_PLANNED_STEPS_PER_SHARD": 20,
        "_MAX_TASKS": 2,
    }
    for name, value in (limits | {"_MAX_COLLECTED_TASKS": 1}).items():
        monkeypatch.setattr(network, name, value)
    result = train_network(load_model_rows(spark, small_dir), epochs=2, batch_size=8)
    assert result.schedule.shards > 4 and result.schedule.phases_per_epoch > 1
    assert result.history["rows"] == [result.train_rows] * 2
    assert result.history["loss"][1] < result.history["loss"][0] / 2


@sample_data_only
def test_network_outperforms_least_squares_with_10k_training_rows(
    spark, data_dir, model
):
    train, test = split(model.head(12_600))
    trips_df = load_model_rows(spark, data_dir).where(
        F.col("row_id") <= int(model.row_id[12_599])
    )
    abs_error = F.abs(
        train_network(trips_df).network.prediction() - F.col("fare_amount")
    )
    mae = (
        trips_df.where(is_test())
        .select(abs_error.alias("error"))
        .agg(F.avg("error"))
        .first()[0]
    )
    assert mae < 0.95 * score_linear_model(fit_least_squares(train), test)[1]


def test_forest_is_independent_of_file_layout(spark, sample_dir, scattered_dir):
    first_df, second_df = (
        models.tree_fare_model(spark, path) for path in (sample_dir, scattered_dir)
    )
    assert_same_rows(first_df.collect(), second_df.collect())


def test_network_trains_on_fewer_rows_than_shards(spark):
    trips_df = clean_trips(
        make_dataframe(spark, [make_trip(minutes=minutes) for minutes in (10, 20, 30)])
    )
    result = train_network(trips_df, epochs=1)
    assert result.train_rows == 2
    assert trips_df.select(result.network.prediction()).first()[0] == approx(
        15, abs=1e-3
    )


@sample_data_only
def test_duration_model_outperforms_heuristic(spark, data_dir, model):
    _, test = split(model)
    actual = as_pandas(models.trip_duration_model(spark, data_dir), "row_id")
    heuristic_minutes = 4 * test.trip_distance + test.pickup_hour % 5 + 3
    assert list(actual.trip_duration_minutes) == list(test.minutes)
    assert list(actual.rule_minutes) == list(heuristic_minutes)
    assert (
        scores(test.minutes, actual.predicted_minutes)[1]
        < 0.6 * scores(test.minutes, heuristic_minutes)[1]
    )


def test_duration_predictions_are_positive_and_free_of_data_leakage(spark, awkward_dir):
    trips_df = load_model_rows(spark, awkward_dir)
    masked_minutes = F.when(is_test(), 1.0).otherwise(F.col("trip_duration_minutes"))
    masked_df = trips_df.withColumn("trip_duration_minutes", masked_minutes).drop(
        "tpep_dropoff_datetime",
        "fare_amount",
        "total_amount",
        "average_speed_mph",
        "fare_per_mile",
    )
    baseline, with_masking = (
        as_pandas(predict_test_durations(df), "row_id") for df in (trips_df, masked_df)
    )
    assert baseline.predicted_minutes.between(0, np.inf, inclusive="neither").all()
    assert list(with_masking.predicted_minutes) == approx(
        list(baseline.predicted_minutes)
    )


@sample_data_only
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, clean):
    demand = clean.groupby(["pulocationid", clean.pickup_date.dt.date]).size().to_dict()
    rows = places.zone_demand_forecast(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 260 * 28
    observed = [demand.get(row[:2], 0) for row in rows]
    assert [row.actual_trips for row in rows] == observed

    naive_forecast = [
        demand.get((zone, CUTOFF + timedelta((day - CUTOFF).days % 7 - 7)), 0)
        for zone, day, *_ in rows
    ]
    forecast = [row.forecast_trips for row in rows]
    assert min(forecast) >= 0
    assert scores(observed, forecast)[0] < 0.85 * scores(observed, naive_forecast)[0]


@pytest.mark.parametrize("zone", [88, 999])
def test_forecast_is_robust_to_heavily_duplicated_record(spark, sample_dir, zone):
    trips_df = load_clean_trips(spark, sample_dir)
    zones_df = taxi_zones(spark, sample_dir)
    duplicates_df = clean_trips(
        make_dataframe(
            spark, [make_trip(datetime(2025, 11, 20), pulocationid=zone)] * 12_000
        )
    )
    baseline, with_duplicates = (
        as_pandas(
            forecast_zone_trips(df, zones_df, CUTOFF), "locationid", "forecast_date"
        ).forecast_trips
        for df in (trips_df, trips_df.unionByName(duplicates_df))
    )
    assert with_duplicates.to_numpy() == approx(baseline.to_numpy(), rel=0.25)


def test_forecast_adapts_to_new_zone_with_two_weeks_of_history(spark, sample_dir):
    trips_df = load_clean_trips(spark, sample_dir)
    zones_df = taxi_zones(spark, sample_dir)
    opened_at = datetime(2025, 11, 20)
    pickup_times = [
        opened_at + timedelta(day, minutes=10 * n)
        for day in range(42)
        for n in range(100)
    ]
    new_zone_df = clean_trips(
        make_dataframe(
            spark, [make_trip(time, pulocationid=1) for time in pickup_times]
        )
    )
    other_trips_df = trips_df.where("pulocationid != 1")
    baseline, with_new_zone = (
        as_pandas(
            forecast_zone_trips(df, zones_df, CUTOFF), "locationid", "forecast_date"
        ).forecast_trips
        for df in (other_trips_df, other_trips_df.unionByName(new_zone_df))
    )
    assert with_new_zone[:28].to_numpy() == approx(100, rel=0.05)
    assert with_new_zone[28:].to_numpy() == approx(baseline[28:].to_numpy())


def test_forecast_ignores_trips_on_or_after_cutoff(spark, awkward_dir):
    trips_df = load_clean_trips(spark, awkward_dir)
    zones_df = taxi_zones(spark, awkward_dir)
    cutoff = date(2025, 3, 1)
    with_future, without_future = (
        forecast_zone_trips(df, zones_df, cutoff).drop("actual_trips").collect()
        for df in (
            trips_df,
            trips_df.where(F.col("tpep_pickup_datetime").cast("date") < cutoff),
        )
    )
    assert_same_rows(with_future, without_future)
    without_history = forecast_zone_trips(
        trips_df, zones_df, date(2001, 1, 1), days=3
    ).collect()
    assert [row.forecast_trips for row in without_history] == [
        0.0
    ] * 3 * zones_df.count()


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir, clean):
    counts = pd.crosstab(clean.pulocationid, clean.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = as_pandas(places.zone_profile_clusters(spark, data_dir), "pulocationid")
    assert list(actual.pulocationid) == list(counts.index)
    assert list(actual.trip_count) == list(counts.sum(axis=1))

    centroids = profiles.groupby(actual.cluster_id.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 4
    assert list(centroids.index) == list(
        actual.groupby("cluster_id").pulocationid.min()
    )
    assert actual.centre_distance.to_numpy() == approx(distances.min(axis=1), abs=1e-9)

    repartitioned = as_pandas(
        cluster_zones(load_clean_trips(spark, data_dir).repartition(3)), "pulocationid"
    )
    assert list(repartitioned.cluster_id) == list(actual.cluster_id)


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    hour_by_zone = {7: 8, 3: 8, 5: 22}
    rows = [
        make_trip(MONDAY.replace(hour=hour), pulocationid=zone)
        for zone, hour in hour_by_zone.items()
    ]
    clusters_df = cluster_zones(clean_trips(make_dataframe(spark, rows)), min_trips=1)
    assert sorted(clusters_df.collect()) == [
        (3, 1, 3, 0.0),
        (5, 1, 5, 0.0),
        (7, 1, 3, 0.0),
    ]
