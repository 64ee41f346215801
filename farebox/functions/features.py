"""Trip features: calendar fields, ratios and categorical labels."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farebox.functions.values import nan_to_null

SUNDAY, SATURDAY = 1, 7

# Distance classes and the inclusive lower bounds of the medium and long classes.
DISTANCE_CLASSES = ("short", "medium", "long")
MEDIUM_MIN_MILES = 2
LONG_MIN_MILES = 8

# Inclusive hour range of each daytime period; all other hours are night.
DAYTIME_PERIODS = {"morning": (5, 10), "midday": (11, 15), "evening_peak": (16, 20)}
NIGHT = "night"
PERIODS = (*DAYTIME_PERIODS, NIGHT)
UNKNOWN = "unknown"


def calendar_fields(pickup_time: Column) -> dict[str, Column]:
    """Extract the pickup hour, day of week (Sunday=1 to Saturday=7), month and weekend flag."""
    day_of_week = F.dayofweek(pickup_time)
    return {
        "pickup_hour": F.hour(pickup_time),
        "pickup_day_of_week": day_of_week,
        "pickup_month": F.month(pickup_time),
        "is_weekend": day_of_week.isin(SUNDAY, SATURDAY).cast("int"),
    }


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if the divisor is zero or either operand is null or NaN."""
    return nan_to_null(F.try_divide(dividend, divisor))


def classify_distance(miles: Column) -> Column:
    """Classify a distance as short, medium or long. Return null for null or NaN input."""
    short, medium, long = DISTANCE_CLASSES
    return (
        F.when(miles < MEDIUM_MIN_MILES, short)
        .when(miles < LONG_MIN_MILES, medium)
        .when(nan_to_null(miles).isNotNull(), long)
    )


def pickup_period(hour_column: str = "pickup_hour") -> Column:
    """Map `hour_column` to a time-of-day period. A null hour maps to `unknown`."""
    return F.expr(_build_period_case_sql(hour_column))


def register_pickup_period(spark: SparkSession) -> None:
    """Register `pickup_period(hour)` as a SQL UDF. Spark inlines it, so no Python runs."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION pickup_period(hour_of_day INT) RETURNS STRING "
        f"RETURN {_build_period_case_sql('hour_of_day')}"
    )


def _build_period_case_sql(hour_column: str) -> str:
    when_clauses = " ".join(
        f"WHEN `{hour_column}` >= {first_hour} AND `{hour_column}` <= {last_hour} THEN '{period}'"
        for period, (first_hour, last_hour) in DAYTIME_PERIODS.items()
    )
    return f"CASE WHEN `{hour_column}` IS NULL THEN '{UNKNOWN}' {when_clauses} ELSE '{NIGHT}' END"
