"""Versions of monthly files, and a per-table log of the versions already ingested.

A version is a complete file, published at `issued_at`, that replaces all earlier files of its name.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import NoInputError
from farebox.functions.clock import epoch_micros
from farebox.schemas import CORE_COLUMNS
from farebox.sources import files
from farebox.sources.trip_files import file_key, read_trip_files


class FileVersion(NamedTuple):
    """One published version of a file; `version` is its publication time in epoch microseconds."""

    version: int
    file_key: int
    source_file: str


def read_file_versions(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the matching file versions, raising if any is missing a required column."""
    key_columns = {"version": epoch_micros(F.col("issued_at")), "file_key": file_key()}
    return read_trip_files(spark, pattern, (*CORE_COLUMNS, "issued_at")).withColumns(
        key_columns
    )


def filter_by_versions(file_versions: list[FileVersion], df: DataFrame) -> DataFrame:
    """Filter the output of `read_file_versions` to the given file versions."""
    # Only the file name predicate is pushed down to the scan, letting it skip other files.
    filtered_df = df.filter(
        F.col("source_file").isin([file.source_file for file in file_versions])
    )
    keys_sql = ", ".join(
        f"({file.file_key}L, {file.version}L)" for file in file_versions
    )
    return filtered_df.filter(f"(file_key, version) IN ({keys_sql})")


class FileVersionLog:
    """Log of ingested file versions, stored in the table's folder so that a rebuild resets it.

    Each version is recorded as an empty marker file, which a crash cannot leave partially written.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_issues"

    def start(self) -> None:
        """Mark a newly built table as ready to ingest file versions."""
        files.write_text(self._spark, f"{self._folder}/_STARTED", "")

    def versions(self) -> dict[int, int]:
        """Return the latest ingested version for each file key."""
        if not files.exists(self._spark, self._folder):
            raise NoInputError(
                f"{self._folder} is missing; build the table before adding issues"
            )
        markers = [
            entry.name.split("@")
            for entry in files.list_children(self._spark, self._folder)
        ]
        return dict(sorted((int(key), int(version)) for key, version in markers))

    def pending(self, df: DataFrame) -> list[FileVersion]:
        """Return the file versions in `df` that are newer than those ingested, oldest first."""
        ingested = self.versions()
        file_versions = sorted(
            FileVersion(*row)
            for row in df.select(*FileVersion._fields).distinct().collect()
        )
        return [
            file
            for file in file_versions
            if file.file_key not in ingested or file.version > ingested[file.file_key]
        ]

    def note(self, file: FileVersion) -> None:
        files.write_text(
            self._spark, f"{self._folder}/{file.file_key}@{file.version}", ""
        )
