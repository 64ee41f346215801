"""Batch-score trip files that arrived after training, using a saved fare model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import NoInputError
from farebox.ml.fares import select_fare_predictions
from farebox.ml.features import FARE_TARGET, select_model_rows
from farebox.ml.metrics import regression_metrics
from farebox.operators.cleaning import clean_trips
from farebox.operators.deliveries import FILE_VERSION_KEY
from farebox.operators.splits import split_train_test
from farebox.plans.promotion import load_serving_model
from farebox.plans.training import (
    load_fare_network,
    load_scaled_model,
    load_tuned_model,
)
from farebox.sources import parquet
from farebox.sources.processed import read_processed
from farebox.sources.records import load_record
from farebox.sources.trip_files import read_trip_files, require_no_path_overlap


def score_trip_files(
    spark: SparkSession, model: str, source: str, table: str, tolerance: float = 0.1
) -> DataFrame:
    """Predict fares for new trip files with a saved model, and return error metrics per file.

    `model` is the output folder of the scaled, tuned, neural or promotion job. The predictions
    overwrite `table`. A file is flagged `is_degraded` if its RMSE exceeds the model's held-out RMSE
    by more than the relative `tolerance`. Each version of a file is evaluated separately.
    """
    model_input = select_model_rows(clean_trips(read_trip_files(spark, source)))
    require_no_path_overlap(spark, source, table)
    scored, held_out_rmse = _apply_saved_model(model, model_input)
    group_keys = [name for name in FILE_VERSION_KEY if name in model_input.columns]
    fare = F.col(FARE_TARGET)
    prediction = F.col("predicted_fare")
    return (
        parquet.overwrite(scored.select(*group_keys, "row_id", fare, prediction), table)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trip_count"),
            *regression_metrics(fare, prediction, "rmse", "mae", "mean_error"),
        )
        .withColumn("held_out_rmse", F.lit(held_out_rmse).cast("double"))
        .withColumn(
            "is_degraded", F.col("rmse") > (1 + tolerance) * F.col("held_out_rmse")
        )
    )


def score_held_out(
    spark: SparkSession, model: str, processed: str, table: str
) -> DataFrame:
    """Overwrite `table` with the tuned model's predictions for the held-out trips, and return it.

    `model` is the output folder of the tuning job. Each row includes the selected regularization
    parameters.
    """
    best_model, penalty = load_tuned_model(spark, model)
    _, test = split_train_test(select_model_rows(read_processed(spark, processed)))
    require_no_path_overlap(spark, processed, table)
    penalty_cols = {name: F.lit(value) for name, value in penalty._asdict().items()}
    return parquet.overwrite(
        select_fare_predictions(test, best_model.prediction()).withColumns(
            penalty_cols
        ),
        table,
    )


def _apply_saved_model(folder: str, df: DataFrame) -> tuple[DataFrame, float | None]:
    """Return `df` with a `predicted_fare` column, and the model's recorded held-out RMSE."""
    spark = df.sparkSession
    if record := load_record(spark, folder, "scaled"):
        return load_scaled_model(folder).transform(df), record["rmse"]
    if record := load_record(spark, folder, "neural"):
        model = load_fare_network(spark, folder)
        rmse = record["test_metrics"]["rmse"]
    elif record := load_record(spark, folder, "tuning"):
        model = load_tuned_model(spark, folder)[0]
        rmse = record["tuning"]["test_metrics"]["rmse"]
    elif load_record(spark, folder, "serving"):
        model, rmse = load_serving_model(spark, folder)
    else:
        raise NoInputError(
            f"No finished fare model is kept in {folder}; train one first"
        )
    return df.withColumn("predicted_fare", model.prediction()), rmse
