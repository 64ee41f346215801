"""The processed table: clean trips with their derived columns, partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession

from farebox.errors import NoInputError
from farebox.schemas import PROCESSED_COLUMNS, PROCESSED_SCHEMA
from farebox.sources import parquet


def write_processed(trips_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the processed table with the given clean trips and read it back.

    The input is already split into monthly files, so it is not repartitioned: a shuffle by month
    would move the whole table into twelve tasks.
    """
    return parquet.overwrite(trips_df.select(*PROCESSED_COLUMNS), path, "pickup_month")


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch or streaming job's processed table, raising if it is missing or incomplete."""
    if not parquet.is_write_complete(spark, path):
        raise NoInputError(
            f"No finished processed table at {path}; process the trips first"
        )
    return parquet.read(spark, path, PROCESSED_SCHEMA)
