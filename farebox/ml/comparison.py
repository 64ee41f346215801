"""Compare all fare models on the same train/test split."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.estimates import estimate_completed_trip_fare
from farebox.ml import estimators
from farebox.ml.fares import fit_baseline, fit_robust
from farebox.ml.features import FARE_COLUMNS, FARE_TARGET
from farebox.ml.metrics import regression_metrics
from farebox.ml.network import train_network
from farebox.ml.tuning import tune
from farebox.operators.splits import split_train_test
from farebox.session import run_concurrently
from farebox.sources import parquet
from farebox.sources.workspace import scratch_folder


def compare_fare_models(rows: DataFrame) -> DataFrame:
    """Train five models on the same rows and rank them and the fare formula by test RMSE.

    The models are fitted concurrently on one Parquet copy of the rows and scored in a single pass.
    Parquet is faster to scan than Spark's cache, and keeps executor memory free for the random forest.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as scratch_dir:
        staged_df = parquet.overwrite(
            rows.select("row_id", *FARE_COLUMNS), f"{scratch_dir}/rows"
        )
        train, test = split_train_test(staged_df)
        test_count = test.count()
        forest, network, robust, tuned, baseline = run_concurrently(
            spark,
            lambda: estimators.fit_forest(train),
            lambda: train_network(staged_df).network,
            lambda: fit_robust(train),
            lambda: tune(train).model,
            lambda: fit_baseline(train),
        )
        predictions = {
            "formula": estimate_completed_trip_fare(),
            "huber": robust.prediction(),
            "neural": network.prediction(),
            "ridge": baseline.prediction(),
            "tree": F.col("predicted_fare"),
            "tuned": tuned.prediction(),
        }
        fare = F.col(FARE_TARGET)
        aggregates = [
            F.struct(*regression_metrics(fare, F.col(name), "rmse", "mae", "r2")).alias(
                name
            )
            for name in predictions
        ]
        metrics = (
            forest.transform(test).withColumns(predictions).agg(*aggregates).first()
        )

    ranking = sorted(
        predictions, key=lambda name: metrics[name].rmse if test_count else math.inf
    )
    return create_small_dataframe(
        spark,
        [
            (name, test_count, *metrics[name], rank)
            for rank, name in enumerate(ranking, start=1)
        ],
        "model_name string, test_rows bigint, rmse double, mae double, r2 double, rmse_rank int",
    )
