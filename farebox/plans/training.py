"""The four training jobs. Each reads the processed table and saves its metrics as a JSON record."""

import logging
from collections import Counter
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import NoInputError
from farebox.frames import persisted, create_small_dataframe
from farebox.ml import estimators
from farebox.ml.distance_classes import (
    compute_classifier_confusion,
    fit_classifier,
    rank_classes,
)
from farebox.ml.fares import select_fare_predictions, fit_baseline
from farebox.ml.features import (
    CLASS_FEATURES,
    CLASS_TARGET,
    FARE_FEATURES,
    FARE_TARGET,
    Standardizer,
    select_model_rows,
)
from farebox.ml.linear import LinearModel, Penalty
from farebox.ml.metrics import compute_classifier_metrics, compute_fare_metrics
from farebox.ml.network import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_EPOCHS,
    LAYER_SIZES,
    FareNetwork,
    TrainingResult,
    train_network,
)
from farebox.ml.tuning import TuningResult, tune
from farebox.operators.splits import (
    FOLDS,
    sample_at_most,
    is_test,
    sample_rows,
    split_train_test,
)
from farebox.operators.summaries import period_summary
from farebox.session import run_concurrently
from farebox.sources import parquet
from farebox.sources.processed import read_processed
from farebox.sources.records import as_dicts, load_record, mark_unfinished, save_record

log = logging.getLogger(__name__)

_FARE_TASK = {"target": FARE_TARGET, "features": FARE_FEATURES}


def train_baselines(
    spark: SparkSession, processed: str, output: str, sample_fraction: float = 1.0
) -> DataFrame:
    """Train the fare regression and distance classifier, and return their metrics as one row.

    These two simple models are the baselines for evaluating other models. Set `sample_fraction`
    to a value such as 0.03 for a quick run on a reproducible sample.
    """
    trips = read_processed(spark, processed)
    with _sample_model_rows(trips, sample_fraction) as rows:
        (classifier_report, rows_used), regression_report, input_rows = (
            run_concurrently(
                spark,
                lambda: _train_baseline_classifier(rows),
                lambda: _train_baseline_regression(rows),
                trips.count,
            )
        )
    record = {
        "input_rows": input_rows,
        "rows_used": rows_used,
        "sample_fraction": sample_fraction,
        "sample_rows": rows_used,
        "test_rows": regression_report.pop("row_count"),
        "linear_regression": regression_report,
        "logistic_regression": classifier_report,
    }
    saved_record = save_record(spark, output, "models", record)
    return create_small_dataframe(
        spark,
        [
            saved_record
            | saved_record["linear_regression"]
            | saved_record["logistic_regression"]
        ],
        "input_rows bigint, rows_used bigint, test_rows bigint, rmse double, mae double, "
        "r2 double, accuracy double, f1 double, weighted_precision double, weighted_recall double",
    )


def train_scaled_model(
    spark: SparkSession, processed: str, output: str, sample_fraction: float = 1.0
) -> DataFrame:
    """Fit and save a scaling and regression pipeline, and return its saved test predictions.

    The Spark ML pipeline is written to `<output>/model`. It includes feature preparation, so it
    can be applied directly to processed trips.
    """
    trips = read_processed(spark, processed)
    pipeline = estimators.build_scaled_regression()
    with _sample_model_rows(trips, sample_fraction) as rows:
        train_df, test_df = split_train_test(rows)
        model = estimators.fit_scaled_regression(pipeline, train_df)
        test_predictions = select_fare_predictions(
            model.transform(test_df), F.col("predicted_fare")
        )
        mark_unfinished(spark, output, "scaled")
        predictions, counts, _ = run_concurrently(
            spark,
            lambda: parquet.overwrite(test_predictions, f"{output}/predictions"),
            lambda: _count_rows(trips, rows, sample_fraction),
            lambda: model.write().overwrite().save(f"{output}/model"),
        )
    metrics = report_fare_scores("scaled regression", predictions)
    stage_names = [type(stage).__name__ for stage in pipeline.getStages()]
    record = {
        **counts,
        "test_rows": metrics.pop("row_count"),
        **_FARE_TASK,
        "stages": stage_names,
    }
    save_record(spark, output, "scaled", record | metrics)
    return predictions


def load_scaled_model(output: str) -> PipelineModel:
    """Load the model saved by `train_scaled_model`. It adds `predicted_fare` to unscaled rows."""
    return PipelineModel.load(f"{output}/model")


def tune_penalties(
    spark: SparkSession, processed: str, output: str, sample_fraction: float = 1.0
) -> DataFrame:
    """Tune fare model regularization, evaluate the best model, and return one row per grid point.

    Model selection uses only the training set, so it does not bias the test metrics. The run
    record stores the refitted best model for `load_tuned_model`, along with a summary of all
    processed trips by time of day.
    """
    trips = read_processed(spark, processed)
    with _sample_model_rows(trips, sample_fraction) as rows:
        (result, metrics), summary, counts = run_concurrently(
            spark,
            lambda: _tune_regression(rows),
            lambda: as_dicts(period_summary(trips)),
            lambda: _count_rows(trips, rows, sample_fraction),
        )
    period_report = {
        "name": "pickup_period",
        "input_column": "pickup_hour",
        "output_column": "pickup_period",
        "summary": summary,
    }
    grid_search = {
        "train_ratio": 1 - 1 / FOLDS,
        "param_grid": [
            {**_to_spark_params(penalty), "validation_rmse": rmse}
            for penalty, rmse in result.validation_rmse.items()
        ],
        "best_params": _to_spark_params(result.best),
        "best_model": asdict(result.model),
        "test_metrics": metrics,
        **_FARE_TASK,
    }
    save_record(
        spark, output, "tuning", {**counts, "udf": period_report, "tuning": grid_search}
    )

    best_values = (True, metrics["rmse"], metrics["mae"], metrics["r2"])
    return create_small_dataframe(
        spark,
        [
            (
                *penalty,
                rmse,
                *(best_values if penalty == result.best else (False, None, None, None)),
            )
            for penalty, rmse in result.validation_rmse.items()
        ],
        "reg_param double, elastic_net double, validation_rmse double, is_best boolean, "
        "test_rmse double, test_mae double, test_r2 double",
    )


def load_tuned_model(spark: SparkSession, output: str) -> tuple[LinearModel, Penalty]:
    """Load the best model and penalty saved by `tune_penalties`. Coefficients include scaling."""
    record = load_record(spark, output, "tuning")
    if record is None:
        raise NoInputError(f"No tuned fare model has been saved in {output}")
    grid_search = record["tuning"]
    penalty = Penalty(
        grid_search["best_params"]["regParam"],
        grid_search["best_params"]["elasticNetParam"],
    )
    return LinearModel(**grid_search["best_model"]), penalty


def train_fare_network(
    spark: SparkSession,
    processed: str,
    output: str,
    epochs: int = DEFAULT_EPOCHS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_rows: int | None = None,
) -> DataFrame:
    """Train and save the fare neural network, and return its saved test predictions.

    For a quick run, set `max_rows` to sample at most that many model rows from the whole table.
    """
    trips = read_processed(spark, processed)
    rows = select_model_rows(trips)
    if max_rows is not None:
        rows = sample_at_most(rows, max_rows)
    result, input_rows = run_concurrently(
        spark, lambda: train_network(rows, epochs, batch_size), trips.count
    )
    mark_unfinished(spark, output, "neural")
    save_record(spark, output, "network", asdict(result.network))

    _, test_df = split_train_test(rows)
    test_predictions = select_fare_predictions(test_df, result.network.prediction())
    predictions = parquet.overwrite(test_predictions, f"{output}/predictions")
    metrics = report_fare_scores("network", predictions)
    record = {
        "input_rows": input_rows,
        "max_rows": max_rows,
        **_summarize_training(result),
        "test_rows": metrics["row_count"],
        "test_metrics": metrics,
    }
    save_record(spark, output, "neural", record)
    return predictions


def load_fare_network(spark: SparkSession, output: str) -> FareNetwork:
    """Load the neural network saved by `train_fare_network`."""
    record = load_record(spark, output, "network")
    if record is None:
        raise NoInputError(f"No fare network has been saved in {output}")
    return FareNetwork(Standardizer(**record["scaler"]), record["weights"])


def report_fare_scores(model_name: str, predictions: DataFrame) -> dict:
    """Log and return the evaluation metrics for a model's `predicted_fare`."""
    metrics = compute_fare_metrics(predictions)
    log.info("Held-out scores of the %s: %s", model_name, metrics)
    return metrics


def _sample_model_rows(
    trips: DataFrame, fraction: float
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for the model rows. Samples are cached to avoid repeated scans."""
    sample = sample_rows(select_model_rows(trips), fraction)
    return (
        persisted(sample, StorageLevel.DISK_ONLY)
        if fraction < 1
        else nullcontext(sample)
    )


def _count_rows(trips: DataFrame, rows: DataFrame, fraction: float) -> dict:
    return {
        "input_rows": trips.count(),
        "rows_used": rows.count(),
        "sample_fraction": fraction,
    }


def _tune_regression(rows: DataFrame) -> tuple[TuningResult, dict]:
    train_df, test_df = split_train_test(rows)
    result = tune(train_df)
    predictions = select_fare_predictions(test_df, result.model.prediction())
    return result, report_fare_scores(f"regression with {result.best}", predictions)


def _train_baseline_regression(rows: DataFrame) -> dict:
    train_df, test_df = split_train_test(rows)
    model = fit_baseline(train_df)
    metrics = report_fare_scores(
        "baseline regression", select_fare_predictions(test_df, model.prediction())
    )
    return {**_FARE_TASK, **metrics, **asdict(model)}


def _train_baseline_classifier(rows: DataFrame) -> tuple[dict, int]:
    """Train the classifier and return its report and the total row count.

    A single aggregation provides both the row count and the class labels.
    """
    train_df, test_df = split_train_test(rows)
    counts = rows.groupBy(CLASS_TARGET, is_test()).count().collect()
    train_counts, test_counts = (
        Counter(
            {
                label: count
                for label, test_flag, count in counts
                if test_flag == is_test_split
            }
        )
        for is_test_split in (False, True)
    )
    confusion_matrix = compute_classifier_confusion(
        fit_classifier(train_df, class_counts=train_counts), test_df
    )
    report = {
        **compute_classifier_metrics(confusion_matrix),
        "class_distribution": rank_classes(train_counts + test_counts),
        "confusion": as_dicts(confusion_matrix),
    }
    log.info("Distance classifier: %s", report)
    task = {"target": CLASS_TARGET, "features": CLASS_FEATURES}
    return task | report, train_counts.total() + test_counts.total()


def _summarize_training(result: TrainingResult) -> dict:
    scaler = result.network.scaler
    *hidden_layers, output_units = LAYER_SIZES[1:]
    return {
        "rows_used": scaler.row_count,
        "train_rows": result.train_rows,
        **asdict(result.schedule),
        **_FARE_TASK,
        "feature_mean": [scaler.mean[name] for name in FARE_FEATURES],
        "feature_std": [scaler.deviation[name] for name in FARE_FEATURES],
        "target_mean": scaler.mean[FARE_TARGET],
        "target_std": scaler.deviation[FARE_TARGET],
        "architecture": [
            *[f"{units} rectified" for units in hidden_layers],
            f"{output_units} linear",
        ],
        "training_history": result.history,
    }


def _to_spark_params(penalty: Penalty) -> dict:
    return {"regParam": penalty.reg_param, "elasticNetParam": penalty.elastic_net}
