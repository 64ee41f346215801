"""Readers for the five tables in a data folder, each stored as `<name>.parquet`."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from farebox.errors import NoInputError
from farebox.schemas import EVENT_SCHEMA, ZONE_COLUMNS, require_columns
from farebox.sources import files
from farebox.sources.parts import list_part_files
from farebox.sources.trip_files import read_trip_files

TABLE_NAMES = (
    "raw_trips",
    "reissued_trips",
    "trip_events",
    "run_records",
    "taxi_zones",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly trip files as ingested, before cleaning."""
    return read_trip_files(spark, table_path(data_dir, "raw_trips"))


def reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly files published later; each row carries its file's `issued_at`."""
    return read_trip_files(spark, table_path(data_dir, "reissued_trips"))


def trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events from the live feed."""
    return read_columns(spark, table_path(data_dir, "trip_events"), EVENT_SCHEMA.names)


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of previous runs, with payloads as JSON strings."""
    columns = ["run_id", "job_kind", "saved_at", "payload"]
    return read_columns(spark, table_path(data_dir, "run_records"), columns)


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps location IDs to taxi zones."""
    return read_columns(spark, table_path(data_dir, "taxi_zones"), ZONE_COLUMNS)


def read_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read columns from a Parquet table, raising an error that lists any a part file is missing."""
    paths = [entry.path for entry in files.list_matching(spark, path)]
    if not paths:
        raise NoInputError(f"There is no table at {path}")
    for part in chain.from_iterable(list_part_files(spark, paths).values()):
        require_columns(part.columns, columns, part.path)
    return spark.read.parquet(path).select(*columns)
