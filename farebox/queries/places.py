"""Zone, district and route queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farebox.ml.clusters import cluster_zones
from farebox.ml.fares import fit_zone_tariffs
from farebox.ml.forecast import forecast_zone_trips
from farebox.operators import fleet, routes, zones
from farebox.queries.inputs import PERIOD_SQL, WITH_TRIPS_SQL, load_clean_trips
from farebox.sources.tables import taxi_zones


def zone_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, revenue and speed by pickup zone, with zone names."""
    return zones.zone_demand(
        load_clean_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


ZONE_DEMAND_SUMMARY_SQL = f"""{WITH_TRIPS_SQL}
SELECT locationid, zone_name, district, count(row_id) AS trip_count,
    coalesce(sum(total_amount), 0) AS total_revenue, avg(fare_amount) AS avg_fare,
    sum(miles) / sum(minutes / 60) AS speed_mph
FROM taxi_zones FULL JOIN clean ON locationid = pulocationid
GROUP BY locationid, zone_name, district
"""


def district_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district origin-destination matrix for weekdays and weekends."""
    return zones.district_flows(
        load_clean_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


DISTRICT_FLOW_MATRIX_SQL = f"""{WITH_TRIPS_SQL}, placed AS (
    SELECT is_weekend, minutes, coalesce(origin.district, 'unknown') AS pickup_district,
        coalesce(destination.district, 'unknown') AS dropoff_district
    FROM clean
    LEFT JOIN taxi_zones AS origin ON origin.locationid = pulocationid
    LEFT JOIN taxi_zones AS destination ON destination.locationid = dolocationid
)
SELECT is_weekend, pickup_district, dropoff_district, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY is_weekend, pickup_district) AS origin_share,
    avg(minutes) AS avg_duration_minutes
FROM placed GROUP BY is_weekend, pickup_district, dropoff_district
"""


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net cab inflow (dropoffs minus pickups) by zone and time of day."""
    return fleet.zone_balance(
        load_clean_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


ZONE_CAB_BALANCE_SQL = f"""{WITH_TRIPS_SQL}, leaving AS (
    SELECT pulocationid AS locationid, pickup_period AS period, count(*) AS trips
    FROM clean WHERE pulocationid IS NOT NULL GROUP BY ALL
), arriving AS (
    SELECT dolocationid AS locationid, {PERIOD_SQL} AS period, count(*) AS trips
    FROM (SELECT dolocationid, hour(tpep_dropoff_datetime) AS pickup_hour FROM clean)
    WHERE dolocationid IS NOT NULL GROUP BY ALL
)
SELECT locationid, zone_name, period, coalesce(leaving.trips, 0) AS pickups,
    coalesce(arriving.trips, 0) AS dropoffs, dropoffs - pickups AS cab_surplus
FROM leaving FULL JOIN arriving USING (locationid, period) LEFT JOIN taxi_zones USING (locationid)
"""


def top_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per time of day, with their average fare and duration."""
    return routes.top_routes(load_clean_trips(spark, data_dir))


TOP_ROUTES_BY_PERIOD_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_period,
    (row_number() OVER (
        PARTITION BY pickup_period ORDER BY count(*) DESC, pulocationid, dolocationid
    ))::INT AS route_rank,
    pulocationid, dolocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(minutes) AS avg_duration_minutes
FROM model GROUP BY pickup_period, pulocationid, dolocationid QUALIFY route_rank <= 10
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare is over twice or under half their route's median."""
    return routes.find_fare_outliers(load_clean_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""{WITH_TRIPS_SQL}, usual AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare
    FROM model GROUP BY pulocationid, dolocationid HAVING count(*) >= 5
)
SELECT row_id, pulocationid, dolocationid, fare_amount, median_fare, route_trips
FROM model JOIN usual USING (pulocationid, dolocationid)
WHERE fare_amount > 2 * median_fare OR fare_amount < median_fare / 2
"""


def approx_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-percentile travel times by route and time of day."""
    return routes.travel_times(load_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct route counts per day, per month and overall."""
    return routes.distinct_routes(load_clean_trips(spark, data_dir))


def zone_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares base, per-mile and per-minute rates per pickup zone with enough trips."""
    return fit_zone_tariffs(load_clean_trips(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 4)
) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the four weeks from `cutoff`."""
    return forecast_zone_trips(
        load_clean_trips(spark, data_dir), taxi_zones(spark, data_dir), cutoff
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return cluster_zones(load_clean_trips(spark, data_dir))
