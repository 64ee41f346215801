"""Aggregations of clean trips by zone and district.

Trips are pre-aggregated by location ID before joining the zone table, so the joins process one
row per zone or route and busy zones cause no join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.features import UNKNOWN
from farebox.operators.summaries import measures, aggregate_trip_totals
from farebox.schemas import ROUTE_COLUMNS


def zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue and speed per zone; unmatched pickups share one null-zone row."""
    pickup_totals = aggregate_trip_totals(trips, "pulocationid")
    return (
        zones.join(pickup_totals, F.col("locationid") == F.col("pulocationid"), "full")
        .groupBy("locationid", "zone_name", "district")
        .agg(*measures("trip_count", "total_revenue", "avg_fare", "speed_mph"))
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the district origin-destination matrix for weekdays and weekends."""
    districts = zones.select("locationid", "district")
    group_keys = ("is_weekend", "pickup_district", "dropoff_district")
    origin_total = F.sum("trip_count").over(
        Window.partitionBy("is_weekend", "pickup_district")
    )
    origin_share = (F.col("trip_count") / origin_total).alias("origin_share")
    return (
        aggregate_trip_totals(trips, "is_weekend", *ROUTE_COLUMNS)
        .join(districts.toDF("pulocationid", "pickup_district"), "pulocationid", "left")
        .join(
            districts.toDF("dolocationid", "dropoff_district"), "dolocationid", "left"
        )
        .fillna(UNKNOWN)
        .groupBy(*group_keys)
        .agg(*measures("trip_count", "avg_duration_minutes"))
        .select(*group_keys, "trip_count", origin_share, "avg_duration_minutes")
    )
