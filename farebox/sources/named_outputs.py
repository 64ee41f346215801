"""Split a table by a column's values into datasets, each in a folder named after its value."""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from farebox.session import map_concurrently, set_defaults
from farebox.sources import files, parquet
from farebox.sources.workspace import scratch_folder

# Match characters that would make a folder name invalid or hidden, and any percent sign that
# could be mistaken for the escape sequence of such a character.
_ESCAPE_PATTERN = r"%(?=[01][0-9A-F]|2[5EF]|3A|5[CF])"
_UNSAFE_NAME_PATTERN = re.compile(rf"^[_.]|[/:\\\x00-\x1f]|{_ESCAPE_PATTERN}")

WriterFactory = Callable[[DataFrame], DataFrameWriter]


def write_named_outputs(
    df: DataFrame, name_col: Column, folder: str, writer_factory: WriterFactory
) -> dict[str, str]:
    """Overwrite `folder` with one dataset per value of `name_col` and return their paths by name.

    A single job partitions the rows without a shuffle, so a large dataset is written by many tasks.
    Spark names each partition `output=<name>`. Where renames are metadata-only, that prefix is then
    stripped. On object stores, partitions are staged instead and rewritten to their final paths.
    """
    spark = df.sparkSession
    labelled_df = df.withColumn("output", name_col)
    set_defaults(spark, parquet.CONCURRENT_WRITER_SETTINGS)

    def write_partitions(
        source_df: DataFrame, factory: WriterFactory, base_path: str
    ) -> list[files.FileEntry]:
        writer = (
            factory(source_df)
            .options(**parquet.STATIC_OVERWRITE_OPTIONS)
            .partitionBy("output")
        )
        writer.mode("overwrite").save(base_path)
        return files.list_children(spark, base_path)

    def get_output_name(partition: files.FileEntry) -> str:
        return unquote(partition.name.removeprefix("output="))

    def get_output_path(partition: files.FileEntry) -> str:
        return f"{folder}/{encode_folder_name(get_output_name(partition))}"

    def publish_partition(partition: files.FileEntry) -> None:
        writer_factory(parquet.read(spark, partition.path, df.schema)).save(
            get_output_path(partition)
        )

    if files.moves_atomically(spark, folder):
        partitions = write_partitions(labelled_df, writer_factory, folder)
        map_concurrently(
            spark, lambda p: files.move(spark, p.path, get_output_path(p)), partitions
        )
    else:
        with scratch_folder(spark) as staging_path:
            partitions = write_partitions(labelled_df, parquet.writer, staging_path)
            write_partitions(labelled_df.limit(0), writer_factory, folder)
            map_concurrently(spark, publish_partition, partitions)
    return {
        get_output_name(partition): get_output_path(partition)
        for partition in partitions
    }


def encode_folder_name(name: str) -> str:
    """Percent-encode any characters that are unsafe in a folder name."""
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def decode_folder_name(encoded_name: Column) -> Column:
    """Decode a folder name produced by `encode_folder_name`."""
    escaped_name = F.regexp_replace(encoded_name, f"(?!{_ESCAPE_PATTERN})%", "%25")
    return F.url_decode(F.replace(escaped_name, F.lit("+"), F.lit("%2B")))
