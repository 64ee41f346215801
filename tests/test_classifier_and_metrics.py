"""Test the distance classifier against a brute-force fit, and metrics against Spark ML evaluators."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pytest import approx

from farebox.ml import features, metrics
from farebox.ml.distance_classes import build_class_index, classify, fit_classifier
from farebox.operators.cleaning import clean_trips
from farebox.queries import models
from tests.brute_force import (
    CLASSES,
    predict_class_probabilities,
    elastic_net,
    score_linear_model,
    split,
)
from tests.building import make_dataframe, make_trip
from tests.comparing import as_pandas


@pytest.fixture(scope="module")
def exact_probabilities(model) -> np.ndarray:
    return predict_class_probabilities(*split(model))


def test_predictions_match_exact_solution(spark, data_dir, model, exact_probabilities):
    predictions = as_pandas(
        models.distance_class_predictions(spark, data_dir), "row_id"
    )
    assert list(predictions.trip_distance_bucket) == list(
        split(model)[1].trip_distance_bucket
    )
    assert (
        np.mean(
            predictions.predicted_bucket == CLASSES[exact_probabilities.argmax(axis=1)]
        )
        > 0.995
    )
    assert predictions.probability.to_numpy() == approx(
        exact_probabilities.max(axis=1), abs=0.005
    )


def test_confusion_matrix_has_all_nine_cells(
    spark, data_dir, model, exact_probabilities
):
    true_labels = split(model)[1].trip_distance_bucket
    expected = Counter(zip(true_labels, CLASSES[exact_probabilities.argmax(axis=1)]))
    cells = models.distance_class_confusion(spark, data_dir).collect()
    assert len({cell[:2] for cell in cells}) == 9
    for cell in cells:
        assert cell.trip_count == approx(
            expected[cell[:2]], abs=0.005 * len(true_labels)
        )
        assert cell.class_rows == (true_labels == cell.trip_distance_bucket).sum()


def test_baseline_job_evaluates_both_models(
    spark, data_dir, clean, model, exact_probabilities
):
    train, test = split(model)
    (row,) = models.train_baseline_models(spark, data_dir).collect()
    assert row[:3] == (len(clean), len(model), len(test))
    assert row[3:6] == approx(score_linear_model(elastic_net(train), test))
    accuracy = np.mean(
        test.trip_distance_bucket == CLASSES[exact_probabilities.argmax(axis=1)]
    )
    assert row.accuracy == row.weighted_recall == approx(accuracy, abs=0.005)


def test_tuning_refits_best_classifier_on_full_training_set(spark, data_dir, model):
    train, test = split(model)
    tuning_results = models.tune_distance_classifier(spark, data_dir).collect()
    best_result = max(tuning_results, key=lambda row: row.validation_f1)
    assert [
        row for row in tuning_results if row.is_best or row.test_f1 is not None
    ] == [best_result]
    expected_predictions = CLASSES[
        predict_class_probabilities(train, test, best_result.reg_param).argmax(axis=1)
    ]
    assert best_result.test_accuracy == approx(
        np.mean(test.trip_distance_bucket == expected_predictions), abs=0.005
    )


def test_rejects_features_with_target_leakage(spark):
    with pytest.raises(ValueError, match="fare_per_mile, trip_distance"):
        fit_classifier(
            make_dataframe(spark, []), ["fare_amount", "trip_distance", "fare_per_mile"]
        )


def test_classifies_rows_with_labels_unseen_in_training(spark):
    trips_df = clean_trips(
        make_dataframe(
            spark,
            [
                make_trip(minutes=10),
                make_trip(minutes=30),
                make_trip(trip_distance=9.0),
            ],
        )
    )
    classifier = fit_classifier(trips_df.where("trip_distance < 8"))
    actual = [row[1:3] for row in sorted(classify(classifier, trips_df).collect())]
    assert actual == [("medium", "medium"), ("medium", "medium"), ("long", "medium")]


def test_class_index_matches_string_indexer(spark):
    trips_df = clean_trips(
        make_dataframe(
            spark, [make_trip(trip_distance=miles) for miles in (1.0, 9.0, 3.0, 4.0)]
        )
    )
    indexer = StringIndexer(inputCol="trip_distance_bucket", outputCol="label").fit(
        trips_df
    )
    assert [row[0] for row in build_class_index(trips_df).collect()] == indexer.labels
    assert indexer.labels == ["medium", "long", "short"]


def test_fare_metrics_match_regression_evaluator(spark):
    pairs = [(10.0, 12.5), (20.0, 18.0), (7.0, 7.0), (90.0, -3.0)]
    predictions_df = spark.createDataFrame(pairs, ["fare_amount", "predicted_fare"])
    evaluator = RegressionEvaluator(
        labelCol="fare_amount", predictionCol="predicted_fare"
    )
    metric_names = ("rmse", "mae", "r2")
    expected = {
        name: evaluator.setMetricName(name).evaluate(predictions_df)
        for name in metric_names
    }
    assert metrics.compute_fare_metrics(predictions_df) == approx(
        {"row_count": 4, **expected}
    )
    assert (
        metrics.compute_fare_metrics(
            predictions_df.withColumn("fare_amount", F.lit(0.1))
        )["r2"]
        is None
    )


def test_classifier_metrics_match_multiclass_evaluator(spark):
    pairs = (
        [(0.0, 0.0)] * 5
        + [(0.0, 1.0)] * 2
        + [(1.0, 1.0)] * 3
        + [(2.0, 1.0), (1.0, 3.0)]
    )
    predictions_df = spark.createDataFrame(pairs, ["label", "prediction"])
    class_columns = [
        F.col(name).cast("int").cast("string") for name in predictions_df.columns
    ]
    actual = metrics.compute_classifier_metrics(
        metrics.compute_confusion_matrix(predictions_df, *class_columns, list("0123"))
    )
    metric_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in metric_names
    ]
    assert list(actual.values()) == approx(expected)


def test_feature_statistics_handle_constant_columns_and_empty_input(spark):
    trips_df = clean_trips(
        make_dataframe(
            spark, [make_trip(minutes=m, fare_amount=15.1) for m in (9, 14, 31)]
        )
    )
    statistics = {
        row[0]: row[1:]
        for row in features.compute_feature_statistics(trips_df).collect()
    }
    assert statistics["fare_amount"] == (3, 15.1, 1e-6)
    assert {
        row.correlation for row in features.compute_correlations(trips_df).collect()
    } == {None}

    empty_df = trips_df.limit(0)
    empty_statistics = features.compute_feature_statistics(empty_df).collect()
    assert {row[1:] for row in empty_statistics} == {(0, None, None)}
    assert [
        row.correlation for row in features.compute_correlations(empty_df).collect()
    ] == [None] * 45
    assert features.standardize_features(empty_df).isEmpty()
    assert features.scale_features(empty_df).isEmpty()
    assert features.compute_monthly_drift(empty_df).isEmpty()
