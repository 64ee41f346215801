"""Lossless CSV reads and writes, with a header row.

The files follow RFC 4180. A null is an empty field and an empty string is a quoted empty field.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from farebox.sources import files

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("csv").options(**CSV_OPTIONS)


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder at `path` with one CSV file per task and read it back."""
    writer(rows).mode("overwrite").save(path)
    return read(rows.sparkSession, [path], rows.schema)


def overwrite_single_file(summary: DataFrame, path: str) -> DataFrame:
    """Like `overwrite`, but write a single file, preserving row order. Only for small results."""
    return overwrite(summary.coalesce(1), path)


def read(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read CSV files in this dialect with the given schema."""
    # Spark reads strings equal to `nullValue` (the empty string by default) as null. A random
    # sentinel that appears in no file ensures that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv([files.literal(path) for path in paths])
