"""Read and overwrite Parquet tables, in full or by partition."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from farebox.frames import create_small_dataframe
from farebox.session import map_concurrently, set_defaults
from farebox.sources import files

# Set explicitly on every write, so that cluster defaults cannot leave stale partitions behind or
# disable the _SUCCESS marker that distinguishes a complete write from a partial one.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
COMPRESSION = "snappy"

# With an open writer for each of twelve months, a task avoids sorting and spilling. The setting is
# session-scoped, and restoring it would break writes that other threads have already planned.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def writer(rows: DataFrame) -> DataFrameWriter:
    set_defaults(rows.sparkSession, CONCURRENT_WRITER_SETTINGS)
    return rows.write.format("parquet").option("compression", COMPRESSION)


def overwrite(
    rows: DataFrame, path: str, *partition_by: str, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite the table at `path`, even if partially written, and read it back."""
    options = STATIC_OVERWRITE_OPTIONS | (
        {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    )
    writer(rows).mode("overwrite").partitionBy(*partition_by).save(path, **options)
    return read(rows.sparkSession, path, rows.schema)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    partitioned_writer = writer(rows).mode("overwrite").partitionBy(*partition_by)
    partitioned_writer.save(path, partitionOverwriteMode="dynamic")


def get_partition_folders(rows: DataFrame, *partition_by: str) -> set[str]:
    """Return the partition folders for `rows`, e.g. `month=3`. Values must be numbers or dates."""
    partition_values = rows.select(*partition_by).distinct().collect()
    return {
        "/".join(f"{name}={row[name]}" for name in partition_by)
        for row in partition_values
    }


def truncate_partitions(
    template_df: DataFrame, path: str, folders: Iterable[str]
) -> None:
    """Empty the given partitions, which `overwrite_partitions` cannot do.

    `template_df` must have the table's non-partition columns.
    """
    empty_df = template_df.limit(0)
    map_concurrently(
        template_df.sparkSession,
        lambda folder: overwrite(empty_df, f"{path}/{folder}"),
        folders,
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table's last `overwrite` completed."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with columns in schema order; the result is empty if it does not exist yet."""
    return _read_folders(spark, path, [path], schema)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read the given partitions without listing the rest of the table."""
    return _read_folders(
        spark, path, [f"{path}/{folder}" for folder in sorted(folders)], schema
    )


def _read_folders(
    spark: SparkSession, table: str, folders: list[str], schema: StructType
) -> DataFrame:
    existing_paths = [
        files.literal(folder) for folder in folders if files.exists(spark, folder)
    ]
    if not existing_paths:
        return create_small_dataframe(spark, [], schema.toDDL())
    df = spark.read.schema(schema).option("basePath", table).parquet(*existing_paths)
    return df.select(*schema.names)
