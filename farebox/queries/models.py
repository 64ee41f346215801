"""Training, tuning and evaluation queries for the fare, duration and distance-class models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.ml import (
    comparison,
    distance_classes,
    durations,
    estimators,
    fares,
    ranges,
    tuning,
)
from farebox.operators.splits import split_train_test
from farebox.plans import promotion, scoring, training
from farebox.queries.inputs import (
    WITH_TRIPS_SQL,
    load_model_rows,
    processed_table_of,
    load_clean_trips,
)
from farebox.sources.tables import table_path
from farebox.sources.workspace import materialize, new_run_folder


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline fare regression and distance classifier and return their test metrics."""
    with processed_table_of(spark, data_dir) as processed_path:
        return training.train_baselines(
            spark, processed_path, new_run_folder(spark, "baselines")
        )


def train_scaled_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaling and regression pipeline and return its test set predictions."""
    with processed_table_of(spark, data_dir) as processed_path:
        return training.train_scaled_model(
            spark, processed_path, new_run_folder(spark, "scaled_model")
        )


def tune_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error per penalty and the refitted best model's test metrics."""
    with processed_table_of(spark, data_dir) as processed_path:
        return training.tune_penalties(
            spark, processed_path, new_run_folder(spark, "tuning")
        )


def tuned_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best tuned model, then reload it in a separate job to score the test set."""
    output_dir = new_run_folder(spark, "tuning")
    with processed_table_of(spark, data_dir) as processed_path:
        training.tune_penalties(spark, processed_path, output_dir)
        return scoring.score_held_out(
            spark, output_dir, processed_path, f"{output_dir}/predictions"
        )


def promote_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with each reissue and report whether the new model was promoted to serving."""
    trips_path = table_path(data_dir, "raw_trips")
    reissues_path = table_path(data_dir, "reissued_trips")
    return promotion.promote_fare_model(
        spark, trips_path, reissues_path, new_run_folder(spark, "model_store")
    )


def train_neural_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural network fare model and return its test set predictions."""
    with processed_table_of(spark, data_dir) as processed_path:
        return training.train_fare_network(
            spark, processed_path, new_run_folder(spark, "network")
        )


def new_file_fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a regression on the original files, then evaluate it on each reissue."""
    output_dir = new_run_folder(spark, "scoring")
    with processed_table_of(spark, data_dir) as processed_path:
        training.train_scaled_model(spark, processed_path, f"{output_dir}/kept")
    reissues_path = table_path(data_dir, "reissued_trips")
    return scoring.score_trip_files(
        spark, f"{output_dir}/kept", reissues_path, f"{output_dir}/predictions"
    )


def ridge_fare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline fare regression's coefficients per mile, minute or other feature unit."""
    return fares.compute_baseline_coefficients(load_model_rows(spark, data_dir))


def elastic_net_fare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients across the tuning grid to show shrinkage and eliminated features."""
    return tuning.compute_grid_coefficients(load_model_rows(spark, data_dir))


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the baseline regression's error when each feature is dropped."""
    return tuning.compute_feature_importance(load_model_rows(spark, data_dir))


def cross_validated_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuning grid with five-fold cross-validation."""
    return tuning.cross_validate(load_model_rows(spark, data_dir))


def monthly_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fare model on each month, training only on the preceding months."""
    return tuning.run_monthly_backtest(load_model_rows(spark, data_dir))


def huber_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust Huber regression and return its test set predictions."""
    train_df, test_df = split_train_test(load_model_rows(spark, data_dir))
    return _predict_and_log_metrics(
        "Huber regression", test_df, fares.fit_robust(train_df).prediction()
    )


def tree_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its test set predictions."""
    train_df, test_df = split_train_test(load_model_rows(spark, data_dir))
    forest = estimators.fit_forest(train_df)
    return _predict_and_log_metrics(
        "random forest", forest.transform(test_df), F.col("predicted_fare")
    )


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five fare models and the fixed formula on the same test set."""
    return comparison.compare_fare_models(load_model_rows(spark, data_dir))


def fare_error_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup zones where the baseline fare model has the highest error."""
    return fares.evaluate_baseline_by_zone(load_model_rows(spark, data_dir))


def fare_quote_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup-time fare quotes with 90% prediction intervals for the test set."""
    return ranges.predict_test_ranges(load_model_rows(spark, data_dir))


def fare_estimate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the streaming job's fixed fare formula against actual fares."""
    return fares.evaluate_fare_formula(load_clean_trips(spark, data_dir))


FARE_ESTIMATE_METRICS_SQL = f"""{WITH_TRIPS_SQL}, errors AS (
    SELECT unnest([trip_distance_bucket, 'all']) AS segment, fare_amount,
        3 + 2.65 * miles + 0.35 * minutes + 1.25 * is_weekend - fare_amount AS miss
    FROM clean
)
SELECT segment, count(*) AS trip_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    avg(miss) AS mean_error, 1 - avg(miss * miss) / nullif(var_pop(fare_amount), 0) AS r2
FROM errors GROUP BY segment
"""


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set durations from pickup-time features, alongside the heuristic baseline."""
    return durations.predict_test_durations(load_model_rows(spark, data_dir))


def distance_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test trips as short, medium or long without using distance as a feature."""
    train_df, test_df = split_train_test(load_model_rows(spark, data_dir))
    return distance_classes.classify(distance_classes.fit_classifier(train_df), test_df)


def distance_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance classifier's confusion matrix on the test set."""
    train_df, test_df = split_train_test(load_model_rows(spark, data_dir))
    confusion_df = distance_classes.compute_classifier_confusion(
        distance_classes.fit_classifier(train_df), test_df
    )
    return confusion_df.select(
        F.col("actual").alias("trip_distance_bucket"),
        F.col("predicted").alias("predicted_bucket"),
        "trip_count",
        F.sum("trip_count").over(Window.partitionBy("actual")).alias("class_rows"),
    )


def tune_distance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation score per penalty and the refitted best classifier's test metrics."""
    return distance_classes.tune_classifier(load_model_rows(spark, data_dir))


def distance_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline rule that predicts the distance class from duration alone."""
    return distance_classes.evaluate_duration_rule(load_clean_trips(spark, data_dir))


DISTANCE_RULE_METRICS_SQL = f"""{WITH_TRIPS_SQL}, guesses AS (
    SELECT trip_distance_bucket AS truth,
        CASE WHEN guessed < 2 THEN 'short' WHEN guessed < 8 THEN 'medium' ELSE 'long' END AS guess
    FROM (SELECT *, (minutes - pickup_hour % 5 - 3) / 4 AS guessed FROM clean)
), tallies AS (
    SELECT class_name, count(*) FILTER (truth = class_name) AS true_rows,
        count(*) FILTER (guess = class_name) AS guessed_rows,
        count(*) FILTER (truth = guess) AS correct_rows
    FROM (VALUES ('short'), ('medium'), ('long')) AS classes (class_name)
    LEFT JOIN guesses ON class_name IN (truth, guess) GROUP BY class_name
), scores AS (
    SELECT *, correct_rows / greatest(guessed_rows, 1) AS precision_score,
        correct_rows / greatest(true_rows, 1) AS recall_score,
        2 * correct_rows / greatest(true_rows + guessed_rows, 1) AS f1_score
    FROM tallies
)
FROM scores
UNION ALL
SELECT 'weighted', sum(true_rows)::BIGINT, sum(guessed_rows)::BIGINT, sum(correct_rows)::BIGINT,
    sum(precision_score * true_rows) / greatest(sum(true_rows), 1),
    sum(recall_score * true_rows) / greatest(sum(true_rows), 1),
    sum(f1_score * true_rows) / greatest(sum(true_rows), 1)
FROM scores
"""


def _predict_and_log_metrics(
    model_name: str, test_df: DataFrame, prediction_col: Column
) -> DataFrame:
    """Log metrics and return the predictions, materializing them to avoid scoring twice."""
    predictions_df = materialize(
        fares.select_fare_predictions(test_df, prediction_col), "predictions"
    )
    training.report_fare_scores(model_name, predictions_df)
    return predictions_df
