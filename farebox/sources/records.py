"""JSON run records that store a job's metrics.

A job writes its record last, so a readable record also serves as a completion marker.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import NoInputError
from farebox.sources import files

log = logging.getLogger(__name__)

_SUFFIX = "_record.json"


def save_record(spark: SparkSession, folder: str, kind: str, record: dict) -> dict:
    """Overwrite the folder's record of this kind. JSON has no NaN or infinity: they become null."""
    path = _record_path(folder, kind)
    sanitized_record = json.loads(json.dumps(record), parse_constant=lambda _: None)
    files.write_text(spark, path, json.dumps(sanitized_record, indent=2))
    log.info("Saved %s", path)
    return sanitized_record


def mark_unfinished(spark: SparkSession, folder: str, kind: str) -> None:
    """Mark the folder's outputs as stale until its job saves a new record."""
    files.write_text(spark, _record_path(folder, kind), "null")


def load_record(spark: SparkSession, folder: str, kind: str) -> dict | None:
    """Return the folder's record of this kind, or None if its job has not finished."""
    path = _record_path(folder, kind)
    if not files.exists(spark, path):
        return None
    try:
        return json.loads(files.read_text(spark, path))
    except json.JSONDecodeError:
        log.warning("Ignoring the unreadable record %s", path)
        return None


def load_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load all records under a folder as a DataFrame for `operators.run_history`."""
    if not files.exists(spark, folder):
        raise NoInputError(f"There is no folder {folder} to look for records in")
    raw_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}"
    )
    return raw_df.select(
        F.xxhash64("_metadata.file_path").alias("run_id"),
        F.substring_index("_metadata.file_name", _SUFFIX, 1).alias("job_kind"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("saved_at"),
        F.col("value").alias("payload"),
    )


def as_dicts(summary_df: DataFrame) -> list[dict]:
    """Collect a small summary DataFrame as a list of dicts to store in a record."""
    return [row.asDict() for row in summary_df.collect()]


def _record_path(folder: str, kind: str) -> str:
    return f"{folder}/{kind}{_SUFFIX}"
