"""Hourly and daily time series of clean trips."""

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.rules import PickupYearRule
from farebox.schemas import PICKUP_TIME

DAYS_PER_WEEK = 7


def compute_hourly_demand(trips: DataFrame, year: int) -> DataFrame:
    """Return trip count and revenue for every wall-clock hour of a year, zero-filling gaps."""
    year_start = F.lit(date(year, 1, 1))
    days_in_year = 366 if calendar.isleap(year) else 365
    day_offset = F.datediff(F.col(PICKUP_TIME).cast("date"), year_start)
    demand = (
        trips.filter(PickupYearRule(year).holds)
        .groupBy(
            (day_offset * 24 + F.col("pickup_hour")).cast("bigint").alias("hour_number")
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    hours = trips.sparkSession.range(days_in_year * 24, numPartitions=1).toDF(
        "hour_number"
    )
    hour_start = year_start.cast("timestamp_ntz") + F.col("hour_number") * F.expr(
        "INTERVAL 1 HOUR"
    )
    return (
        hours.join(demand, "hour_number", "left")
        .select(hour_start.alias("hour_start"), "trip_count", "total_revenue")
        .fillna(0)
    )


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Return daily revenue with its seven-day moving average and week-over-week ratio.

    Each day's totals are exploded onto that date and the next seven, then aggregated by date. This
    treats days without trips as zero and avoids a global sort.
    """
    daily = trips.groupBy(F.col(PICKUP_TIME).cast("date").alias("day")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    lag, revenue = F.col("age"), F.col("revenue")
    current_revenue = F.sum(F.when(lag == 0, revenue))
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK))))
        .groupBy(F.date_add("day", lag).alias("pickup_date"))
        .agg(
            F.sum(F.when(lag == 0, F.col("trips"))).alias("trip_count"),
            current_revenue.alias("total_revenue"),
            (F.sum(F.when(lag < DAYS_PER_WEEK, revenue)) / DAYS_PER_WEEK).alias(
                "avg_revenue_7d"
            ),
            F.try_divide(
                current_revenue, F.sum(F.when(lag == DAYS_PER_WEEK, revenue))
            ).alias("week_ratio"),
        )
        .filter(F.col("trip_count").isNotNull())
    )
