"""Factories for test rows and small tables. All data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

_TIMESTAMP_TYPE = pa.timestamp("us")

TRIPS_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "source_file": pa.string(),
        "vendor_code": pa.string(),
        "tpep_pickup_datetime": _TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": _TIMESTAMP_TYPE,
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "rate_code": pa.int32(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "payment_type": pa.int64(),
        "fare_amount": pa.float64(),
        "surcharge_amount": pa.float64(),
        "tip_amount": pa.float64(),
        "tolls_amount": pa.float64(),
        "total_amount": pa.float64(),
        "meter_note": pa.string(),
    }
)
REISSUED_TRIPS_SCHEMA = TRIPS_SCHEMA.insert(2, pa.field("issued_at", _TIMESTAMP_TYPE))
EVENTS_SCHEMA = pa.schema(
    {
        "event_id": pa.int64(),
        "event_timestamp": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "job_kind": pa.string(),
        "saved_at": _TIMESTAMP_TYPE,
        "payload": pa.string(),
    }
)
ZONES_SCHEMA = pa.schema(
    {
        "locationid": pa.int64(),
        "district": pa.string(),
        "zone_name": pa.string(),
        "service_area": pa.string(),
    }
)

MONDAY = datetime(2025, 1, 6, 8)
JANUARY_FILE = "tripdata_2025-01.parquet"


def make_trip(pickup: datetime = MONDAY, minutes: float = 20, **overrides) -> dict:
    """Build a valid three-mile trip with optional column overrides."""
    return {
        "source_file": JANUARY_FILE,
        "vendor_code": "A",
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "rate_code": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 15.0,
        "surcharge_amount": 1.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 18.0,
        **overrides,
    }


def make_refund(trip: dict) -> dict:
    """Build a refund: a copy of `trip` with negated amounts and the dispute payment type."""
    negated_amounts = {
        name: -value for name, value in trip.items() if name.endswith("_amount")
    }
    return trip | negated_amounts | {"payment_type": 4}


def make_event(
    event_id: int, event_time: datetime = MONDAY, delay: float = 5, **overrides
) -> dict:
    """Build an event that is received `delay` seconds after `event_time`."""
    return {
        "event_id": event_id,
        "event_timestamp": event_time,
        "received_at": event_time + timedelta(seconds=delay),
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "pulocationid": 1,
        "dolocationid": 2,
        **overrides,
    }


def table(rows: list[dict], schema: pa.Schema = TRIPS_SCHEMA) -> pa.Table:
    """Convert rows to an Arrow table, defaulting `row_id` to the row's index."""
    rows_with_ids = [{"row_id": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_dataframe(spark, rows: list[dict], schema: pa.Schema = TRIPS_SCHEMA):
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(table(rows, schema), spark_schema)


def write_parquet_file(
    path: Path, rows: list[dict], schema: pa.Schema = TRIPS_SCHEMA
) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)
    return str(path)


def without(schema: pa.Schema, *names: str) -> pa.Schema:
    return pa.schema([field for field in schema if field.name not in names])
