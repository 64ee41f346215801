"""Imputation to recover paid trips rejected only for missing values, such as app bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.functions import rules
from farebox.functions.clock import (
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_micros,
    micros_between,
)
from farebox.functions.values import nan_to_null
from farebox.operators.cleaning import clean_trips, get_rejected_trips
from farebox.operators.medians import compute_lower_medians
from farebox.schemas import (
    CORE_COLUMNS,
    DROPOFF_TIME,
    PICKUP_TIME,
    PROCESSED_COLUMNS,
    ROUTE_COLUMNS,
)
from farebox.session import run_concurrently
from farebox.sources.workspace import materialize

MIN_ROUTE_TRIPS = 5


def impute_rejected_trips(
    raw: DataFrame, min_route_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return rejected trips that pass cleaning after imputation, with their `filled_columns`.

    A missing or non-positive passenger count is replaced by the median of all clean trips. A
    missing or non-positive distance, and a dropoff that is missing or not after the pickup, are
    imputed from the route's medians if it has at least `min_route_trips` clean trips.
    """
    cleaned = clean_trips(raw)
    median_passengers, route_medians = run_concurrently(
        raw.sparkSession,
        lambda: _compute_median_passengers(cleaned),
        lambda: _compute_route_medians(cleaned, min_route_trips),
    )
    pickup = F.col(PICKUP_TIME)
    # Column name -> (validity condition, fallback value).
    imputations = {
        "passenger_count": (
            nan_to_null(F.col("passenger_count")) > 0,
            F.lit(median_passengers),
        ),
        "trip_distance": (
            nan_to_null(F.col("trip_distance")) > 0,
            F.col("usual_miles"),
        ),
        DROPOFF_TIME: (
            F.col(DROPOFF_TIME) > pickup,
            from_epoch_micros(
                epoch_micros(pickup) + F.col("usual_micros").cast("bigint")
            ),
        ),
    }
    values = {
        name: F.when(is_valid, F.col(name)).otherwise(fallback)
        for name, (is_valid, fallback) in imputations.items()
    }
    imputed_names = [
        F.when(is_valid, None).otherwise(name)
        for name, (is_valid, _) in imputations.items()
    ]
    rejected = get_rejected_trips(raw).select("row_id", *CORE_COLUMNS)
    imputed = join_lookup(rejected, route_medians, ROUTE_COLUMNS, "left").withColumns(
        {**values, "filled_columns": F.array_compact(F.array(*imputed_names))}
    )
    return clean_trips(imputed).select(*PROCESSED_COLUMNS, "filled_columns")


def _compute_median_passengers(cleaned: DataFrame) -> float | None:
    single_group = cleaned.withColumn("city", F.lit(0))
    row = compute_lower_medians(
        single_group, ["city"], "passenger_count", 0, rules.PASSENGER_COUNT_RULE.high
    ).first()
    return row and row.median


def _compute_route_medians(cleaned: DataFrame, min_route_trips: int) -> DataFrame:
    duration_micros = micros_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME)).cast(
        "double"
    )
    trips_with_route = cleaned.dropna(subset=list(ROUTE_COLUMNS)).withColumn(
        "micros", duration_micros
    )

    def compute_medians(column: str, upper_bound: float, alias: str) -> DataFrame:
        medians = compute_lower_medians(
            trips_with_route, ROUTE_COLUMNS, column, 0, upper_bound
        )
        eligible_routes = medians.filter(F.col("group_size") >= min_route_trips)
        return eligible_routes.select(*ROUTE_COLUMNS, F.col("median").alias(alias))

    distances, durations = run_concurrently(
        cleaned.sparkSession,
        lambda: compute_medians(
            "trip_distance", rules.DISTANCE_RULE.high, "usual_miles"
        ),
        lambda: compute_medians(
            "micros", rules.DURATION_RULE.high * MICROS_PER_MINUTE, "usual_micros"
        ),
    )
    return materialize(distances.join(durations, list(ROUTE_COLUMNS)), "route_medians")
