"""Model inputs: row selection, feature definitions, scaling and feature statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.clock import month_start
from farebox.ml.moments import Moments, compute_moments, compute_moments_by_group
from farebox.operators.routes import filter_known_routes
from farebox.operators.splits import is_test, split_name, split_train_test
from farebox.schemas import PICKUP_TIME

# Features of the fare models and of the distance classifier, in vector order. The classifier
# must not use trip_distance, because its target is derived from it.
_CONTEXT_FEATURES = (
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "pulocationid",
    "dolocationid",
)
FARE_FEATURES = ("passenger_count", "trip_distance", *_CONTEXT_FEATURES)
CLASS_FEATURES = ("passenger_count", "fare_amount", "total_amount", *_CONTEXT_FEATURES)
FARE_TARGET = "fare_amount"
CLASS_TARGET = "trip_distance_bucket"
FARE_COLUMNS = (*FARE_FEATURES, FARE_TARGET)

DRIFT_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
)
MIN_STDDEV = 1e-6


@dataclass(frozen=True)
class Standardizer:
    """Scales columns to zero mean and unit population standard deviation, and inverts the scaling."""

    row_count: int
    mean: dict[str, float | None]
    deviation: dict[str, float | None]

    @classmethod
    def of(cls, moments: Moments) -> "Standardizer":
        """Build from moments, flooring stddevs at `MIN_STDDEV` so a constant column scales to 0."""
        if not moments.count:
            return cls(
                0, dict.fromkeys(moments.columns), dict.fromkeys(moments.columns)
            )
        stddevs = np.maximum(moments.deviation, MIN_STDDEV)
        return cls(
            moments.count,
            dict(zip(moments.columns, moments.mean.tolist())),
            dict(zip(moments.columns, stddevs.tolist())),
        )

    def scale(self, name: str) -> Column:
        return (F.col(name) - self.mean[name]) / self.deviation[name]

    def restore(self, name: str, scaled: Column) -> Column:
        return scaled * self.deviation[name] + self.mean[name]


def select_model_rows(trips: DataFrame) -> DataFrame:
    """Filter clean trips to those with every model input; only location ids can still be missing."""
    return filter_known_routes(trips)


def feature_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in columns])


def build_feature_vectors(df: DataFrame) -> DataFrame:
    """Return each row's features and target for the fare model and for the distance classifier."""
    return df.select(
        "row_id",
        feature_array(FARE_FEATURES).alias("fare_features"),
        FARE_TARGET,
        feature_array(CLASS_FEATURES).alias("class_features"),
        CLASS_TARGET,
    )


def compute_feature_statistics(df: DataFrame) -> DataFrame:
    """Compute the means and standard deviations used to standardise the fare features and target."""
    scaler = Standardizer.of(compute_moments(df, FARE_COLUMNS))
    count = scaler.row_count
    return create_small_dataframe(
        df.sparkSession,
        [
            (name, count, scaler.mean[name], scaler.deviation[name])
            for name in FARE_COLUMNS
        ],
        "column_name string, row_count bigint, mean_value double, std_value double",
    )


def standardize_features(df: DataFrame) -> DataFrame:
    """Return each row's standardised features and fare, plus the fare restored to its original units."""
    scaler = Standardizer.of(compute_moments(df, FARE_COLUMNS))
    scaled_fare = scaler.scale(FARE_TARGET)
    return df.select(
        "row_id",
        F.array(*[scaler.scale(name) for name in FARE_FEATURES]).alias("features"),
        scaled_fare.alias("scaled_fare"),
        scaler.restore(FARE_TARGET, scaled_fare).alias("restored_fare"),
    )


def scale_features(df: DataFrame) -> DataFrame:
    """Divide features by their training sample stddev, without centring; a zero stddev gives 0."""
    moments = compute_moments(split_train_test(df)[0], FARE_FEATURES)
    stddevs = (
        moments.deviation * np.sqrt(moments.count / max(moments.count - 1, 1))
    ).tolist()
    scaled = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FARE_FEATURES, stddevs)
    ]
    return df.select(
        "row_id", split_name(is_test()), F.array(*scaled).alias("features")
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = FARE_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns; null if either is constant."""
    covariance = compute_moments(df, columns).covariance

    def pearson(a: int, b: int) -> float | None:
        stddev_product = np.sqrt(covariance[a, a] * covariance[b, b])
        return (
            float(np.clip(covariance[a, b] / stddev_product, -1, 1))
            if stddev_product
            else None
        )

    pairs = combinations(range(len(columns)), 2)
    return create_small_dataframe(
        df.sparkSession,
        [(columns[a], columns[b], pearson(a, b)) for a, b in pairs],
        "column_a string, column_b string, correlation double",
    )


def compute_monthly_drift(
    df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each monthly mean's difference from the overall mean, in overall standard deviations."""
    moments_by_month = compute_moments_by_group(
        df, columns, month_start(F.col(PICKUP_TIME))
    )
    overall = Standardizer.of(Moments.total(columns, moments_by_month.values()))
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                month,
                name,
                moments.count,
                mean,
                (mean - overall.mean[name]) / overall.deviation[name],
            )
            for month, moments in sorted(moments_by_month.items())
            for name, mean in zip(columns, moments.mean.tolist())
        ],
        "month_start date, column_name string, row_count bigint, mean_value double, drift double",
    )
