"""Read the corpus tables in a data directory and materialize intermediate results."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources import files
from farebox.sources.tables import table_path
from farebox.sources.workspace import new_run_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_CLEANUP_THRESHOLD_BYTES = 8 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents with their recorded language and source host."""
    return spark.read.parquet(table_path(data_dir, "documents")).select(
        *DOCUMENT_COLUMNS
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark")).select(
        "item_id", "text"
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quality labels for a subset of the documents: 1 for good, 0 for bad."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )


def document_key(docs: DataFrame) -> Column:
    """Return a 16-byte hash of id and text to identify documents despite duplicate or null ids."""
    parts = [
        F.coalesce(docs[name].cast("string"), F.lit("")) for name in ("doc_id", "text")
    ]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(
    rows: DataFrame, base_dir: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` to Parquet and read it back, so it is computed once and survives executor loss.

    The table is written under `base_dir`, which defaults to `spark.checkpoint.dir`.
    """
    spark = rows.sparkSession
    path = (
        f"{base_dir}/{uuid.uuid4().hex}"
        if base_dir
        else new_run_folder(spark, "corpus")
    )
    rows.write.options(**{"compression": "zstd", **options}).parquet(path)
    # Spark deletes the upstream shuffle files only when the JVM garbage-collects their plan, which
    # can take half an hour. Force a GC so shuffle files do not accumulate across steps.
    if files.size_bytes(spark, path) > _CLEANUP_THRESHOLD_BYTES:
        spark._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(files.literal(path))
