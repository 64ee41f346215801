"""Tests that training uses few tasks and scans while matching the unoptimized results."""

from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from farebox.ml import comparison, estimators, network, perceptron
from farebox.operators.cleaning import clean_trips
from tests.building import MONDAY, make_dataframe, make_trip


def make_varied_trips(spark, count: int, **overrides):
    """Build clean synthetic trips with random times, distances and fares but fixed passengers and zones."""
    random_fractions = np.random.default_rng(0).uniform(size=(count, 4)).tolist()
    trips = [
        make_trip(
            MONDAY + timedelta(days=300 * day_frac),
            minutes=15 + 30 * duration_frac,
            **{
                "trip_distance": 1 + 9 * distance_frac,
                "fare_amount": 5 + 25 * distance_frac + 4 * noise,
            }
            | overrides,
        )
        for day_frac, duration_frac, distance_frac, noise in random_fractions
    ]
    return clean_trips(make_dataframe(spark, trips))


def test_training_shards_together_matches_training_individually():
    layer_sizes = (3, 5, 4, 1)
    rng = np.random.default_rng(0)
    learning_rates = [0.03, 0.02, 0.01]
    initial_weights = perceptron.init_weights(layer_sizes, seed=0)
    shards = [
        rng.normal(size=(num_rows, 4)).astype(np.float32) for num_rows in (17, 24, 43)
    ]
    weights, sums = perceptron.train_shards(
        initial_weights, layer_sizes, shards, 8, learning_rates
    )
    assert list(sums[:, 0]) == [17, 24, 43]
    for i, shard in enumerate(shards):
        (expected_weights,), (expected_sums,) = perceptron.train_shards(
            initial_weights, layer_sizes, [shard], 8, learning_rates
        )
        assert weights[i] == approx(expected_weights)
        assert sums[i] == approx(expected_sums)


def test_sharding_preserves_row_order_within_each_group():
    blocks = [(rows % 2, rows) for rows in np.split(np.arange(11), [3, 4])]
    shards = [shard.tolist() for shard in perceptron.split_into_shards(blocks, 3)]
    assert sorted(shards) == [[0, 2, 4], [1, 3, 5], [6, 8, 10], [7, 9]]


def test_shards_per_task_stay_bounded_as_table_grows():
    for num_rows in (10**7, 10**8, 10**9):
        schedule = network.Schedule.for_rows(num_rows)
        assert 16 <= schedule.shards / network._task_count(schedule, cores=12) <= 32


def test_network_weights_are_independent_of_task_count(spark, monkeypatch):
    monkeypatch.setattr(network, "_PLANNED_STEPS_PER_SHARD", 4)

    def train_with_tasks(num_tasks: int) -> network.TrainingResult:
        monkeypatch.setattr(network, "_task_count", lambda *_: num_tasks)
        return network.train_network(
            make_varied_trips(spark, 400), epochs=1, batch_size=4
        )

    single_task = train_with_tasks(1)
    multi_task = train_with_tasks(10)
    assert single_task.schedule.shards == 10
    assert single_task.history["rows"] == [320]
    assert single_task.network.weights == approx(multi_task.network.weights, abs=1e-6)


@pytest.mark.parametrize(
    ("count", "changes"), [(60, {}), (3, {}), (1, {}), (9, {"fare_amount": 15.0})]
)
def test_single_aggregation_fit_matches_standard_pipeline_fit(spark, count, changes):
    train_df = make_varied_trips(spark, count, **changes)
    pipeline = estimators.build_scaled_regression()
    _, scaler, regression = estimators.fit_scaled_regression(pipeline, train_df).stages
    _, expected_scaler, expected_regression = pipeline.fit(train_df).stages
    assert list(scaler.std) == approx(list(expected_scaler.std), rel=1e-9)
    assert list(scaler.mean) == approx(list(expected_scaler.mean), rel=1e-9)
    assert list(regression.coefficients) == approx(
        list(expected_regression.coefficients), abs=1e-8
    )
    assert regression.intercept == approx(expected_regression.intercept, abs=1e-8)


def test_model_comparison_materializes_rows_to_storage_without_caching(
    spark, monkeypatch
):
    calls = []

    def spy_train_network(df) -> network.TrainingResult:
        calls.append((df.is_cached, bool(df.inputFiles()), df.count()))
        return network.train_network(df)

    monkeypatch.setattr(comparison, "train_network", spy_train_network)
    rows = comparison.compare_fare_models(make_varied_trips(spark, 60)).collect()
    assert calls == [(False, True, 60)]
    assert [row.test_rows for row in rows] == [12] * 6
