"""Schemas and column names for the jobs' input and output tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farebox.errors import MissingColumnsError

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# The eleven columns required in every monthly trip file.
CORE_SCHEMA = StructType(
    [
        StructField(PICKUP_TIME, TimestampNTZType()),
        StructField(DROPOFF_TIME, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)
CORE_COLUMNS = tuple(CORE_SCHEMA.names)

# Full schema of the raw trips table.
RAW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("source_file", StringType()),
        StructField("vendor_code", StringType()),
        *CORE_SCHEMA[:4],
        StructField("rate_code", IntegerType()),
        *CORE_SCHEMA[4:8],
        StructField("surcharge_amount", DoubleType()),
        *CORE_SCHEMA[8:],
        StructField("meter_note", StringType()),
    ]
)

# The eight columns derived during cleaning.
DERIVED_SCHEMA = StructType(
    [
        StructField("trip_duration_minutes", DoubleType()),
        StructField("pickup_hour", IntegerType()),
        StructField("pickup_day_of_week", IntegerType()),
        StructField("pickup_month", IntegerType()),
        StructField("is_weekend", IntegerType()),
        StructField("fare_per_mile", DoubleType()),
        StructField("average_speed_mph", DoubleType()),
        StructField("trip_distance_bucket", StringType()),
    ]
)
DERIVED_COLUMNS = tuple(DERIVED_SCHEMA.names)

PROCESSED_SCHEMA = StructType(
    [StructField("row_id", LongType()), *CORE_SCHEMA, *DERIVED_SCHEMA]
)
PROCESSED_COLUMNS = tuple(PROCESSED_SCHEMA.names)

# Schema of the streaming event emitted when a trip starts.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
    ]
)

ZONE_COLUMNS = ("locationid", "district", "zone_name", "service_area")


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing. Matching is case-insensitive, as in Spark."""
    lowercase_columns = {name.lower() for name in columns}
    return [name for name in required if name.lower() not in lowercase_columns]


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `source`."""
    if missing := missing_columns(columns, required):
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
