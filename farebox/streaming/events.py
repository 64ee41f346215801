"""Validation, estimates and aggregates for trip events, shared by streaming and batch queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import rules
from farebox.functions.estimates import estimate_fare, rule_minutes
from farebox.functions.features import calendar_fields, pickup_period

ALLOWED_DELAY_SECONDS = 3600


def plausible_miles() -> Column:
    """Return the planned distance if it passes the distance validation rule, otherwise null."""
    return F.when(rules.passes_all_rules([rules.DISTANCE_RULE]), F.col("trip_distance"))


def is_on_time() -> Column:
    """Return whether the event arrived within the allowed delay after event time; never null."""
    event_time = F.col("event_timestamp")
    received_at = F.col("received_at")
    cutoff = received_at - F.expr(f"INTERVAL {ALLOWED_DELAY_SECONDS} SECONDS")
    return (
        event_time.isNotNull()
        & received_at.isNotNull()
        & event_time.between(cutoff, received_at)
    )


def with_estimates(events_df: DataFrame) -> DataFrame:
    """Add calendar fields, the time of day, and the duration and fare quoted to the passenger."""
    miles = plausible_miles()
    minutes = F.round(rule_minutes(miles, F.col("pickup_hour")), 2)
    fare = F.round(
        estimate_fare(miles, F.col("trip_duration_minutes"), F.col("is_weekend")), 2
    )
    return (
        events_df.withColumns(calendar_fields(F.col("event_timestamp")))
        .withColumns(
            {"pickup_period": pickup_period(), "trip_duration_minutes": minutes}
        )
        .withColumn("estimated_fare", fare)
    )


def estimate_sum_aggs() -> list[Column]:
    """Return sums and counts over `with_estimates` output, additive across batches and groups."""
    measures = {
        "estimated_fare": F.col("estimated_fare"),
        "distance": plausible_miles(),
        "duration_minutes": F.col("trip_duration_minutes"),
    }
    aggs = [F.count("*").alias("trip_count")]
    for name, expr in measures.items():
        aggs += [F.sum(expr).alias(f"{name}_sum"), F.count(expr).alias(f"{name}_count")]
    return aggs


def estimate_mean_aggs(*measures: str) -> list[Column]:
    """Return `trip_count` and each measure's rounded mean over `estimate_sum_aggs` output."""
    means = [
        F.round(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")), 2).alias(
            f"avg_{name}"
        )
        for name in measures
    ]
    return [F.sum("trip_count").alias("trip_count"), *means]


def estimate_rollup_aggs(*measures: str) -> list[Column]:
    """Return aggregates that roll up each measure's sum and count from `estimate_sum_aggs`."""
    columns = [f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")]
    return [F.sum(column).alias(column) for column in columns]
