"""Aggregation and time series queries over the clean trips."""

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.features import register_pickup_period
from farebox.operators import fleet, revenue, summaries, timeseries
from farebox.plans.exports import export_query_results
from farebox.queries.inputs import CORE_COLUMNS_SQL, WITH_TRIPS_SQL, load_clean_trips
from farebox.sources import csv, tables
from farebox.sources.workspace import new_run_folder


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, fare, duration and distance by pickup hour, and save as CSV."""
    return _save_summary(
        summaries.BY_HOUR.of(load_clean_trips(spark, data_dir)), "trips_by_hour"
    )


TRIPS_BY_HOUR_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_hour, count(*) AS trip_count, round(avg(fare_amount), 2) AS avg_fare,
    round(avg(minutes), 2) AS avg_duration_minutes, round(avg(miles), 2) AS avg_distance
FROM clean GROUP BY pickup_hour ORDER BY pickup_hour
"""


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, total, tip and distance by payment type, and save as CSV."""
    return _save_summary(
        summaries.BY_PAYMENT_TYPE.of(load_clean_trips(spark, data_dir)), "payment_types"
    )


PAYMENT_TYPE_SUMMARY_SQL = f"""{WITH_TRIPS_SQL}
SELECT payment_type, count(*) AS trip_count, round(avg(total_amount), 2) AS avg_total_amount,
    round(avg(tip_amount) FILTER (isfinite(tip_amount)), 2) AS avg_tip_amount,
    round(avg(miles), 2) AS avg_distance
FROM clean GROUP BY payment_type ORDER BY trip_count DESC, payment_type
"""


def distance_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, fare and duration by distance class, and save as CSV."""
    return _save_summary(
        summaries.BY_DISTANCE_CLASS.of(load_clean_trips(spark, data_dir)),
        "distance_classes",
    )


DISTANCE_BUCKET_SUMMARY_SQL = f"""{WITH_TRIPS_SQL}
SELECT trip_distance_bucket, count(*) AS trip_count, round(avg(fare_amount), 2) AS avg_fare,
    round(avg(minutes), 2) AS avg_duration_minutes
FROM clean GROUP BY trip_distance_bucket ORDER BY trip_distance_bucket
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the `taxi_trips` view for trips and revenue by month of the year, and save as CSV."""
    summaries.register_trips_view(load_clean_trips(spark, data_dir))
    return _save_summary(spark.sql(summaries.BY_MONTH.as_sql()), "monthly_revenue")


MONTHLY_REVENUE_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_month, count(*) AS trip_count, round(sum(total_amount), 2) AS total_revenue,
    round(avg(total_amount), 2) AS avg_total_amount, round(avg(miles), 2) AS avg_distance
FROM clean GROUP BY pickup_month ORDER BY pickup_month
"""


def weekend_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the `taxi_trips` view by weekend flag and distance class, and save as CSV."""
    summaries.register_trips_view(load_clean_trips(spark, data_dir))
    return _save_summary(
        spark.sql(summaries.BY_WEEKEND_AND_CLASS.as_sql()), "weekend_classes"
    )


WEEKEND_BUCKET_SUMMARY_SQL = f"""{WITH_TRIPS_SQL}
SELECT is_weekend, trip_distance_bucket, count(*) AS trip_count,
    round(avg(fare_amount), 2) AS avg_fare, round(avg(minutes), 2) AS avg_duration_minutes
FROM clean GROUP BY is_weekend, trip_distance_bucket ORDER BY is_weekend, trip_distance_bucket
"""


def pickup_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by time of day. The `pickup_period(hour)` SQL function stays registered."""
    register_pickup_period(spark)
    return summaries.period_summary(load_clean_trips(spark, data_dir))


PICKUP_PERIOD_SUMMARY_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_period, count(*) AS trip_count, round(avg(fare_amount), 2) AS avg_fare,
    round(avg(miles), 2) AS avg_distance, round(avg(minutes), 2) AS avg_duration_minutes
FROM clean GROUP BY pickup_period ORDER BY trip_count DESC, pickup_period
"""


def sampled_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time-of-day summary from a 3% sample, with standard errors for the fares."""
    return summaries.estimate_period_summary(load_clean_trips(spark, data_dir))


def trip_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trip and revenue cube over month, weekend flag, distance class and payment type."""
    return summaries.summary_cube(load_clean_trips(spark, data_dir))


TRIP_SUMMARY_CUBE_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_month, is_weekend, trip_distance_bucket, payment_type, count(*) AS trip_count,
    sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
    avg(minutes) AS avg_duration_minutes
FROM clean GROUP BY CUBE (pickup_month, is_weekend, trip_distance_bucket, payment_type)
HAVING count(*) > 0
"""


def hourly_demand_series(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return hourly trip counts and revenue for one year, filling empty hours with zeros."""
    return timeseries.compute_hourly_demand(load_clean_trips(spark, data_dir), year)


HOURLY_DEMAND_SERIES_SQL = f"""{WITH_TRIPS_SQL}
SELECT hour_start, count(row_id) AS trip_count, coalesce(sum(total_amount), 0) AS total_revenue
FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR) AS hours (hour_start)
LEFT JOIN clean ON date_trunc('hour', tpep_pickup_datetime) = hour_start
GROUP BY hour_start
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its seven-day moving average and week-over-week ratio."""
    return timeseries.daily_revenue_trend(load_clean_trips(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""{WITH_TRIPS_SQL}, daily AS (
    SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue
    FROM clean GROUP BY pickup_date
)
SELECT today.*,
    sum(today.total_revenue) OVER (
        ORDER BY today.pickup_date RANGE INTERVAL 6 DAYS PRECEDING
    ) / 7 AS avg_revenue_7d,
    today.total_revenue / earlier.total_revenue AS week_ratio
FROM daily AS today LEFT JOIN daily AS earlier ON earlier.pickup_date = today.pickup_date - 7
"""


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of refunded and duplicate trips."""
    return revenue.compute_net_monthly_revenue(tables.raw_trips(spark, data_dir))


NET_MONTHLY_REVENUE_SQL = f"""{WITH_TRIPS_SQL}, marked AS (
    SELECT pickup_date, total_amount,
        row_number() OVER (
            PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, miles,
                pulocationid, dolocationid, fare_amount, total_amount
        ) > 1 AS is_repeat,
        EXISTS (
            FROM raw_trips AS refund
            WHERE refund.tpep_pickup_datetime = clean.tpep_pickup_datetime
                AND refund.tpep_dropoff_datetime = clean.tpep_dropoff_datetime
                AND refund.passenger_count = clean.passenger_count
                AND refund.trip_distance = clean.trip_distance
                AND refund.pulocationid IS NOT DISTINCT FROM clean.pulocationid
                AND refund.dolocationid IS NOT DISTINCT FROM clean.dolocationid
                AND refund.fare_amount = -clean.fare_amount
                AND refund.total_amount = -clean.total_amount
        ) AS is_refunded
    FROM clean
)
SELECT date_trunc('month', pickup_date)::DATE AS month_start, count(*) AS clean_trips,
    count(*) FILTER (is_repeat) AS repeated_trips,
    count(*) FILTER (is_refunded AND NOT is_repeat) AS refunded_trips,
    sum(total_amount) AS gross_revenue, sum(if(is_repeat, total_amount, 0)) AS repeated_revenue,
    sum(if(is_refunded AND NOT is_repeat, total_amount, 0)) AS refunded_revenue,
    sum(if(is_refunded OR is_repeat, 0, total_amount)) AS net_revenue
FROM marked GROUP BY month_start
"""


def tariff_change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and size of price changes for each rate code."""
    return revenue.tariff_changes(load_clean_trips(spark, data_dir))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per date, which gives the fleet size required that day."""
    return fleet.daily_peak_load(load_clean_trips(spark, data_dir))


DAILY_PEAK_LOAD_SQL = f"""{WITH_TRIPS_SQL}, rides AS (
    SELECT tpep_pickup_datetime AS began, tpep_dropoff_datetime AS ended
    FROM (SELECT DISTINCT {CORE_COLUMNS_SQL} FROM clean)
), pieces AS (
    SELECT greatest(began, midnight) AS moment, least(ended, midnight + INTERVAL 1 DAY) AS ended
    FROM (SELECT *, unnest(range(began::DATE, ended, INTERVAL 1 DAY)) AS midnight FROM rides)
), loads AS (
    SELECT *, (SELECT count(*) FROM rides WHERE began <= moment AND moment < rides.ended) AS trips
    FROM pieces
)
SELECT moment::DATE AS service_date, max(trips) AS peak_trips,
    first(moment ORDER BY trips DESC, moment) AS peak_at,
    sum(epoch_us(ended) - epoch_us(moment)) / 3.6e9 AS cab_hours
FROM loads GROUP BY service_date
"""

CARD_TIPS_SPARK_SQL = """
SELECT pickup_period(pickup_hour) AS pickup_period, trip_distance_bucket, count(*) AS card_trips,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM taxi_trips
WHERE payment_type = 1 AND tip_amount BETWEEN 0 AND total_amount
GROUP BY ALL
"""


def adhoc_trip_sql(
    spark: SparkSession, data_dir: str, sql: str = CARD_TIPS_SPARK_SQL
) -> DataFrame:
    """Run ad hoc SQL on `taxi_trips` and save the result as CSV. Defaults to card tip rates."""
    output_dir = new_run_folder(spark, "answers")
    return export_query_results(
        load_clean_trips(spark, data_dir), {"answer": sql}, output_dir
    )["answer"]


CARD_TIPS_SQL = f"""{WITH_TRIPS_SQL}
SELECT pickup_period, trip_distance_bucket, count(*) AS card_trips,
    sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM clean WHERE payment_type = 1 AND tip_amount >= 0 AND tip_amount <= total_amount
GROUP BY pickup_period, trip_distance_bucket
"""


def _save_summary(summary: DataFrame, name: str) -> DataFrame:
    return csv.overwrite_single_file(
        summary, new_run_folder(summary.sparkSession, name)
    )
