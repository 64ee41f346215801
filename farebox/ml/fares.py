"""Fit linear fare models, and evaluate them and the fixed fare formula by segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.estimates import estimate_completed_trip_fare
from farebox.ml.features import FARE_COLUMNS, FARE_TARGET
from farebox.ml.huber import fit_huber
from farebox.ml.linear import LinearModel, Penalty, fit_linear
from farebox.ml.metrics import regression_metrics
from farebox.ml.moments import compute_moments
from farebox.operators.splits import split_train_test

BASELINE_PENALTY = Penalty(reg_param=0.1, elastic_net=0.0)

# Distance and duration are treated as collinear when less than this fraction of the variance of
# one is left unexplained by the other.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_baseline(train: DataFrame) -> LinearModel:
    """Fit the baseline ridge regression for the fare in a single scan."""
    return fit_linear(compute_moments(train, FARE_COLUMNS), BASELINE_PENALTY)


def fit_robust(train: DataFrame) -> LinearModel:
    """Fit a Huber regression whose loss is linear beyond one standard deviation of the fare."""
    moments = compute_moments(train, FARE_COLUMNS)
    return fit_huber(train, moments, threshold=float(moments.deviation[-1]))


def select_fare_predictions(df: DataFrame, predicted: Column) -> DataFrame:
    return df.select("row_id", FARE_TARGET, predicted.alias("predicted_fare"))


def compute_baseline_coefficients(df: DataFrame) -> DataFrame:
    """Return the baseline model's coefficients, in original feature units, and its intercept."""
    train, _ = split_train_test(df)
    model = fit_baseline(train)
    terms = [*model.coefficients.items(), ("intercept", model.intercept)]
    return create_small_dataframe(
        df.sparkSession, terms, "term string, coefficient double"
    )


def evaluate_fare_formula(trips: DataFrame) -> DataFrame:
    """Evaluate the fixed formula against actual fares, per distance class and overall (`all`)."""
    metrics = regression_metrics(
        F.col(FARE_TARGET), F.col("estimate"), "rmse", "mae", "mean_error", "r2"
    )
    return (
        trips.withColumns(
            {
                "segment": F.col("trip_distance_bucket"),
                "estimate": estimate_completed_trip_fare(),
            }
        )
        .rollup("segment")
        .agg(F.count("*").alias("trip_count"), *metrics)
        .fillna("all", ["segment"])
    )


def evaluate_baseline_by_zone(df: DataFrame) -> DataFrame:
    """Compute the baseline model's test error metrics for each pickup zone."""
    train, test = split_train_test(df)
    fare = F.col(FARE_TARGET)
    predicted = F.col("predicted_fare")
    return (
        test.withColumn("predicted_fare", fit_baseline(train).prediction())
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(fare).alias("avg_fare"),
            F.avg(predicted).alias("avg_predicted_fare"),
            *regression_metrics(fare, predicted, "rmse", "mae"),
        )
    )


def fit_zone_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each pickup zone's base fare, per-mile rate and per-minute rate by least squares.

    The 2x2 system is solved in closed form from covariances aggregated map-side, so a zone's trips
    are never shuffled to a single task. The estimates are null if the solution is not unique.
    """
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, FARE_TARGET)
    cov_minutes_fare = F.covar_pop(minutes, FARE_TARGET)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    # Merging partial aggregates can give a constant column a tiny variance; min and max are exact.
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    is_unique = both_vary & (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    )
    divisor = F.when(is_unique, determinant)
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / divisor
    base_fare = (
        F.avg(FARE_TARGET) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)
    )
    var_residual = (
        F.var_pop(FARE_TARGET)
        - per_mile * cov_miles_fare
        - per_minute * cov_minutes_fare
    )
    return (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.when(is_unique, F.sqrt(F.greatest(var_residual, F.lit(0.0)))).alias(
                "rmse"
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
    )
