"""Shared inputs for the Spark queries and their DuckDB reference queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farebox.ml.features import select_model_rows
from farebox.operators.cleaning import clean_trips
from farebox.sources import tables
from farebox.sources.processed import write_processed
from farebox.sources.workspace import scratch_folder


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw trips in `data_dir`."""
    return clean_trips(tables.raw_trips(spark, data_dir))


def load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model input rows from `data_dir`."""
    return select_model_rows(load_clean_trips(spark, data_dir))


@contextmanager
def processed_table_of(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write a temporary processed table from `data_dir`, yield its path, and delete it on exit."""
    with scratch_folder(spark) as folder:
        write_processed(load_clean_trips(spark, data_dir), f"{folder}/clean_trips")
        yield f"{folder}/clean_trips"


CORE_COLUMNS_SQL = """tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pulocationid, dolocationid, payment_type, fare_amount, tip_amount, tolls_amount, total_amount"""

PERIOD_SQL = """CASE WHEN pickup_hour IS NULL THEN 'unknown'
    WHEN pickup_hour BETWEEN 5 AND 10 THEN 'morning'
    WHEN pickup_hour BETWEEN 11 AND 15 THEN 'midday'
    WHEN pickup_hour BETWEEN 16 AND 20 THEN 'evening_peak' ELSE 'night' END"""

# CTEs that derive `featured`, `clean` and `model` from an input relation named `delivered`.
CLEANING_SQL = f"""
measured AS (
    SELECT *,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes,
        if(isnan(trip_distance), NULL, trip_distance) AS miles,
        tpep_pickup_datetime::DATE AS pickup_date,
        hour(tpep_pickup_datetime)::INT AS pickup_hour,
        (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day_of_week,
        month(tpep_pickup_datetime)::INT AS pickup_month,
        (isodow(tpep_pickup_datetime) > 5)::INT AS is_weekend
    FROM delivered
), featured AS (
    SELECT *, minutes AS trip_duration_minutes,
        if(isnan(fare_amount), NULL, fare_amount) / nullif(miles, 0) AS fare_per_mile,
        miles / nullif(minutes / 60, 0) AS average_speed_mph,
        CASE WHEN miles < 2 THEN 'short' WHEN miles < 8 THEN 'medium' WHEN miles >= 8 THEN 'long'
            END AS trip_distance_bucket,
        {PERIOD_SQL} AS pickup_period
    FROM measured
), clean AS (
    SELECT * FROM featured
    WHERE payment_type IS NOT NULL AND NOT isnan(passenger_count + fare_amount + total_amount)
        AND minutes > 0 AND minutes <= 180
        AND miles > 0 AND miles <= 100 AND passenger_count BETWEEN 1 AND 6
        AND fare_amount > 0 AND fare_amount <= 500 AND total_amount > 0 AND total_amount <= 1000
        AND average_speed_mph BETWEEN 1 AND 100 AND fare_per_mile BETWEEN 1 AND 100
), model AS (
    SELECT * FROM clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)"""

WITH_TRIPS_SQL = f"WITH delivered AS (SELECT * FROM raw_trips), {CLEANING_SQL}"
