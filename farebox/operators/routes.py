"""Metrics for clean trips by route, the ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.functions import rules
from farebox.functions.features import pickup_period
from farebox.operators.medians import compute_lower_medians
from farebox.schemas import PICKUP_TIME, ROUTE_COLUMNS


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Return the trips that have both location ids."""
    return trips.filter(
        F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()
    )


def top_routes(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return the busiest routes per pickup period, with their mean fare and duration."""
    rank_window = Window.partitionBy("pickup_period").orderBy(
        F.desc("trip_count"), *ROUTE_COLUMNS
    )
    return (
        filter_known_routes(trips)
        .groupBy(pickup_period().alias("pickup_period"), *ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        )
        .select(
            "pickup_period",
            F.row_number().over(rank_window).alias("route_rank"),
            *ROUTE_COLUMNS,
            "trip_count",
            "avg_fare",
            "avg_duration_minutes",
        )
        .filter(F.col("route_rank") <= count)
    )


def find_fare_outliers(
    trips: DataFrame, min_trips: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return trips whose fare is more than `factor` times above or below their route's median."""
    fares = filter_known_routes(trips).select("row_id", *ROUTE_COLUMNS, "fare_amount")
    route_medians = (
        compute_lower_medians(
            fares,
            ROUTE_COLUMNS,
            "fare_amount",
            rules.FARE_RULE.low,
            rules.FARE_RULE.high,
        )
        .withColumnsRenamed({"median": "median_fare", "group_size": "route_trips"})
        .filter(F.col("route_trips") >= min_trips)
    )
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    return (
        join_lookup(fares, route_medians, ROUTE_COLUMNS)
        .filter((fare > median * factor) | (fare < median / factor))
        .select(*fares.columns, "median_fare", "route_trips")
    )


def travel_times(trips: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate median and p90 minutes per route and period, with rank error up to 1/accuracy."""
    percentiles = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    group_keys = (*ROUTE_COLUMNS, "pickup_period")
    return (
        filter_known_routes(trips)
        .withColumn("pickup_period", pickup_period())
        # This many sketches force sort-based aggregation; a high-cardinality first key speeds it up.
        .groupBy(F.xxhash64(*group_keys).alias("hash"), *group_keys)
        .agg(
            F.count("*").alias("trip_count"),
            percentiles[0].alias("median_minutes"),
            percentiles[1].alias("p90_minutes"),
        )
        .drop("hash")
    )


def distinct_routes(trips: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall (`all`).

    Daily HyperLogLog sketches are merged in a rollup, so the trips are scanned only once. The
    default size gives a standard error of 0.8%.
    """
    daily_sketches = (
        filter_known_routes(trips)
        .groupBy(F.col(PICKUP_TIME).cast("date").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), sketch_bits).alias("sketch"),
        )
        .withColumns(
            {
                "month": F.date_format("day", "yyyy-MM"),
                "day": F.col("day").cast("string"),
            }
        )
    )
    return (
        daily_sketches.rollup("month", "day")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_routes"),
        )
        .select(
            F.coalesce("day", "month", F.lit("all")).alias("span"),
            "trip_count",
            "distinct_routes",
        )
    )
