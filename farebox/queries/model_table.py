"""Queries over the model input rows: feature vectors, statistics, samples and train/test splits."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from farebox.ml import features
from farebox.ml.distance_classes import build_class_index
from farebox.ml.features import DRIFT_COLUMNS, FARE_COLUMNS, FARE_FEATURES
from farebox.operators import splits
from farebox.queries.inputs import WITH_TRIPS_SQL, load_model_rows, load_clean_trips


def model_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's feature vectors and targets for the fare model and the classifier."""
    return features.build_feature_vectors(load_model_rows(spark, data_dir))


MODEL_FEATURE_VECTORS_SQL = f"""{WITH_TRIPS_SQL}
SELECT row_id,
    [passenger_count, trip_distance, minutes, pickup_hour, pickup_day_of_week, pickup_month,
        is_weekend, pulocationid, dolocationid] AS fare_features,
    fare_amount,
    [passenger_count, fare_amount, total_amount, minutes, pickup_hour, pickup_day_of_week,
        pickup_month, is_weekend, pulocationid, dolocationid] AS class_features,
    trip_distance_bucket
FROM model
"""


def distance_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance classes and their counts, indexed by descending frequency."""
    return build_class_index(load_model_rows(spark, data_dir))


DISTANCE_CLASS_INDEX_SQL = f"""{WITH_TRIPS_SQL}
SELECT trip_distance_bucket,
    (row_number() OVER (ORDER BY count(*) DESC, trip_distance_bucket) - 1)::INT AS label_index,
    count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS class_share
FROM model GROUP BY trip_distance_bucket
"""


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and stddev used to standardize the fare network's features and target."""
    return features.compute_feature_statistics(load_model_rows(spark, data_dir))


FEATURE_STATISTICS_SQL = WITH_TRIPS_SQL + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, avg({name}) AS mean_value,
        CASE WHEN count(*) > 0 THEN sqrt(greatest(var_pop({name}), 1e-12)) END AS std_value
    FROM model""" for name in FARE_COLUMNS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's standardized features and fare, plus the inverse-transformed fare."""
    return features.standardize_features(load_model_rows(spark, data_dir))


_STDDEV_SQL = "sqrt(greatest(var_pop({0}) OVER (), 1e-12))"
_STANDARDIZED_SQL = "({0} - avg({0}) OVER ()) / " + _STDDEV_SQL

STANDARDIZED_FEATURES_SQL = f"""{WITH_TRIPS_SQL}
SELECT row_id, [{", ".join(map(_STANDARDIZED_SQL.format, FARE_FEATURES))}] AS features,
    {_STANDARDIZED_SQL.format("fare_amount")} AS scaled_fare, fare_amount AS restored_fare
FROM model
"""


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each feature by its training set standard deviation, without centering."""
    return features.scale_features(load_model_rows(spark, data_dir))


_SCALED_SQL = (
    "coalesce({0} / nullif(stddev_samp({0}) FILTER (row_id % 5 <> 0) OVER (), 0), 0)"
)

SCALED_FEATURE_VECTORS_SQL = f"""{WITH_TRIPS_SQL}
SELECT row_id, if(row_id % 5 = 0, 'test', 'train') AS split_name,
    [{", ".join(map(_SCALED_SQL.format, FARE_FEATURES))}] AS features
FROM model
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the fare model's features and target."""
    return features.compute_correlations(load_model_rows(spark, data_dir))


FEATURE_CORRELATIONS_SQL = WITH_TRIPS_SQL + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
        nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation
    FROM model""" for a, b in combinations(FARE_COLUMNS, 2))


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly drift of the main features and the fare from their overall means."""
    return features.compute_monthly_drift(load_model_rows(spark, data_dir))


MONTHLY_FEATURE_DRIFT_SQL = WITH_TRIPS_SQL + " UNION ALL ".join(
    f"""
    SELECT date_trunc('month', pickup_date)::DATE AS month_start, '{name}' AS column_name,
        count(*) AS row_count, avg({name}) AS mean_value, avg(standardized) AS drift
    FROM (SELECT *, {_STANDARDIZED_SQL.format(name)} AS standardized FROM model) GROUP BY month_start"""
    for name in DRIFT_COLUMNS
)


def every_fifth_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clean trips 80/20 deterministically, holding out every fifth trip in file order."""
    return splits.split_every_nth(load_clean_trips(spark, data_dir), step=5)


EVERY_FIFTH_ROW_SPLIT_SQL = f"""{WITH_TRIPS_SQL}
SELECT *, if(row_position % 5 = 0, 'test', 'train') AS split_name
FROM (
    SELECT row_id, row_number() OVER (ORDER BY source_file, row_id) - 1 AS row_position FROM clean
)
"""


def random_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the model rows."""
    rows = load_model_rows(spark, data_dir).select("row_id", "pickup_month")
    return splits.random_split(rows, seed=seed)


def model_row_sample(
    spark: SparkSession, data_dir: str, fraction: float = splits.DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Return the reproducible sample of model rows used for quick training runs."""
    sample = splits.sample_rows(load_model_rows(spark, data_dir), fraction)
    return sample.select(
        "row_id",
        "trip_distance",
        "trip_duration_minutes",
        "pickup_month",
        "fare_amount",
    )
