"""Fare models built as Spark ML pipelines, so they can be saved and loaded with standard Spark APIs."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from farebox.errors import NoTrainingRowsError
from farebox.frames import create_small_dataframe
from farebox.ml.fares import BASELINE_PENALTY
from farebox.ml.features import FARE_COLUMNS, FARE_FEATURES, FARE_TARGET
from farebox.ml.linear import Penalty
from farebox.ml.moments import compute_moments
from farebox.operators.splits import DEFAULT_SEED

_FARE_COLUMN_PARAMS = {"labelCol": FARE_TARGET, "predictionCol": "predicted_fare"}

_MIN_FOREST_TASKS = 8
_FOREST_ROWS_PER_TASK = 1_000_000


def build_scaled_regression(penalty: Penalty = BASELINE_PENALTY) -> Pipeline:
    """Build a linear regression pipeline on fare features scaled to unit standard deviation."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FARE_FEATURES), outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features"),
            LinearRegression(
                regParam=penalty.reg_param,
                elasticNetParam=penalty.elastic_net,
                solver="normal",
                **_FARE_COLUMN_PARAMS,
            ),
        ]
    )


def build_fare_forest(
    num_trees: int = 8, max_depth: int = 10, seed: int = DEFAULT_SEED
) -> Pipeline:
    """Build a random forest pipeline to capture nonlinear patterns, such as flat airport fares.

    A forest trains all its trees in one pass per level, whereas boosting needs a pass per tree and
    level. Every split considers all features, since a feature subset without distance wastes a split.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FARE_FEATURES), outputCol="features"),
            RandomForestRegressor(
                numTrees=num_trees,
                maxDepth=max_depth,
                maxBins=128,
                minInstancesPerNode=10,
                featureSubsetStrategy="all",
                seed=seed,
                **_FARE_COLUMN_PARAMS,
            ),
        ]
    )


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline, raising `NoTrainingRowsError` if the training set is empty."""
    if train.isEmpty():
        raise NoTrainingRowsError
    return pipeline.fit(train)


def fit_scaled_regression(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a `build_scaled_regression` pipeline with one aggregation, where `fit` needs three scans.

    Scaling and least squares depend only on the data's means and covariance. Spark aggregates these
    over all rows, and the stages are fitted on the sigma points, which gives the same model.
    """
    moments = compute_moments(train, FARE_COLUMNS)
    if not moments.count:
        raise NoTrainingRowsError
    assembler, scaler, regression = pipeline.getStages()
    points = moments.sigma_points()
    # The scaler applies Bessel's correction, which must reflect the row count, not the point count.
    correction = math.sqrt(
        (1 - 1 / len(points)) * moments.count / max(moments.count - 1, 1)
    )
    schema = ", ".join(f"{name} double" for name in FARE_COLUMNS)
    population_df, sample_df = (
        assembler.transform(
            create_small_dataframe(
                train.sparkSession, values.tolist(), schema
            ).coalesce(1)
        )
        for values in (points, moments.mean + correction * (points - moments.mean))
    )
    scaler_model = scaler.fit(sample_df)
    return PipelineModel(
        [assembler, scaler_model, regression.fit(scaler_model.transform(population_df))]
    )


def fit_forest(train: DataFrame) -> PipelineModel:
    """Fit the `build_fare_forest` pipeline deterministically, regardless of input partitioning.

    Spark ML samples by position within a partition, so rows are partitioned and sorted by `row_id`.
    """
    num_partitions = max(_MIN_FOREST_TASKS, train.count() // _FOREST_ROWS_PER_TASK)
    partitioned_df = train.select("row_id", *FARE_COLUMNS).repartition(
        num_partitions, "row_id"
    )
    return fit(build_fare_forest(), partitioned_df.sortWithinPartitions("row_id"))
