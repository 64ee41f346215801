"""Heuristics for pricing a trip at pickup, before its duration and fare are known."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration: minutes per mile, a traffic allowance of (hour mod cycle) minutes, and boarding.
MINUTES_PER_MILE = 4
TRAFFIC_CYCLE_HOURS = 5
BOARDING_MINUTES = 3

# Tariff, in fare units.
BASE_FARE = 3.0
FARE_PER_MILE = 2.65
FARE_PER_MINUTE = 0.35
WEEKEND_SURCHARGE = 1.25


def rule_minutes(miles: Column, hour: Column) -> Column:
    """Estimate trip duration in minutes, without rounding."""
    return MINUTES_PER_MILE * miles + hour % TRAFFIC_CYCLE_HOURS + BOARDING_MINUTES


def estimate_miles(minutes: Column, hour: Column) -> Column:
    """Estimate trip distance from duration; the inverse of `rule_minutes`."""
    return (minutes - hour % TRAFFIC_CYCLE_HOURS - BOARDING_MINUTES) / MINUTES_PER_MILE


def estimate_fare(miles: Column, minutes: Column, is_weekend: Column) -> Column:
    """Estimate the fare using the fixed tariff, without rounding."""
    metered_fare = BASE_FARE + FARE_PER_MILE * miles + FARE_PER_MINUTE * minutes
    return metered_fare + WEEKEND_SURCHARGE * is_weekend


def estimate_completed_trip_fare() -> Column:
    """Apply the fixed tariff to a completed trip's actual distance and duration."""
    return estimate_fare(
        F.col("trip_distance"), F.col("trip_duration_minutes"), F.col("is_weekend")
    )
