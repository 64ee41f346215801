"""Discover and validate monthly trip files, and read them as a single DataFrame.

A monthly file is a Parquet file or a folder of part files. Publishers change column types and name
casing from month to month, so every part is validated, and each distinct schema is scanned
separately and then aligned. The query plan grows with the number of schemas, not of files.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import NoInputError, UnsafeOutputError
from farebox.frames import join_lookup, create_small_dataframe, union_all
from farebox.schemas import CORE_COLUMNS, CORE_SCHEMA, missing_columns, require_columns
from farebox.session import map_concurrently
from farebox.sources import files
from farebox.sources.parts import Part, list_part_files

# A generated row_id has the part number in its high bits and the row index in this many low bits.
_ROW_INDEX_BITS = 36

# Broadcasting the part listing avoids shuffling every trip, so the size limit is generous: enough
# for over a million part files.
_MAX_LISTING_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class TripFile:
    """A monthly file and the Parquet parts to read. `is_whole` means all its parts are included."""

    name: str
    path: str
    parts: Sequence[Part]
    is_whole: bool = True


def read_trip_files(
    spark: SparkSession, pattern: str, required_columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Read the files matching a path or glob pattern as a single DataFrame of raw trips.

    Existing `row_id` and `source_file` columns from an earlier load are preserved. Otherwise,
    `row_id` is generated in file order and `source_file` is set to the file name.
    """
    trip_files = find_trip_files(spark, pattern, required_columns)
    return union_all(map(align_core_columns, scan_with_row_ids(spark, trip_files)))


def scan_with_row_ids(
    spark: SparkSession, trip_files: Sequence[TripFile]
) -> list[DataFrame]:
    """Return one DataFrame of raw rows per schema, each with `row_id` and `source_file` columns."""
    return [_with_row_ids(df, trip_files) for df in _build_scans(spark, trip_files)]


def find_trip_files(
    spark: SparkSession, pattern: str, required_columns: Sequence[str] = CORE_COLUMNS
) -> list[TripFile]:
    """List matching files sorted by name, raising if none match or any lacks required columns."""
    entries = files.list_matching(spark, pattern)
    if not entries:
        raise NoInputError(f"No trip files match {pattern}")
    return validate_trip_files(inspect_trip_files(spark, entries), required_columns)


def inspect_trip_files(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> list[TripFile]:
    """List each entry's part files and read their schemas."""
    parts_by_path = list_part_files(spark, [entry.path for entry in entries])
    return [
        TripFile(entry.name, entry.path, parts_by_path[entry.path]) for entry in entries
    ]


def validate_trip_files(
    trip_files: list[TripFile], required_columns: Sequence[str] = CORE_COLUMNS
) -> list[TripFile]:
    """Return the files unchanged, raising if any has no parts or a part lacks required columns."""
    for file in trip_files:
        if not file.parts:
            raise NoInputError(f"{file.path} holds no trip files")
        for part in file.parts:
            require_columns(part.columns, required_columns, part.path)
    return trip_files


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each matching file, keyed by path."""
    paths = [entry.path for entry in files.list_matching(spark, pattern)]
    return dict(
        zip(
            paths,
            map_concurrently(spark, lambda path: files.size_bytes(spark, path), paths),
        )
    )


def require_rows(raw_df: DataFrame, pattern: str) -> None:
    """Raise if the input has no trips, so that a job never overwrites its output with no data."""
    if raw_df.isEmpty():
        raise NoInputError(f"{pattern} holds no trips")


def require_no_path_overlap(
    spark: SparkSession, pattern: str, output_path: str
) -> None:
    """Raise if the output folder to be overwritten contains an input path or is nested in one."""
    output_prefix = f"{files.qualify_path(spark, output_path)}/"
    for entry in files.list_matching(spark, pattern):
        if f"{entry.path}/".startswith(output_prefix) or output_prefix.startswith(
            f"{entry.path}/"
        ):
            raise UnsafeOutputError(
                f"The output {output_path} overlaps the input {entry.path}"
            )


def read_with_part_metadata(
    spark: SparkSession, trip_files: Sequence[TripFile], schema: StructType
) -> DataFrame:
    """Read the files as one DataFrame conforming to `schema`, plus `part` and `row_index`."""
    return union_all(
        df.select(
            *conform_to_schema(df, schema), _part_path_column(), "_metadata.row_index"
        )
        for df in _build_scans(spark, trip_files)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return columns with the names, order and types of `schema`; missing columns are null."""
    existing_columns = {name.lower() for name in df.columns}
    exprs = [
        F.col(name) if name in existing_columns else F.lit(None)
        for name in schema.names
    ]
    return [
        expr.cast(field.dataType).alias(field.name)
        for expr, field in zip(exprs, schema)
    ]


def build_part_listing(
    spark: SparkSession, trip_files: Sequence[TripFile]
) -> DataFrame:
    """Return one row per `part` in file order, with its `part_number`, `file_name` and `path`."""
    parts = [
        (part.uri, file.name, file.path) for file in trip_files for part in file.parts
    ]
    return create_small_dataframe(
        spark,
        [(part_number, *part) for part_number, part in enumerate(parts)],
        "part_number bigint, part string, file_name string, path string",
    )


def file_key() -> Column:
    """Hash `source_file` to a numeric key that, unlike the name, is short and safe in any path."""
    return F.xxhash64("source_file")


def align_core_columns(rows: DataFrame) -> DataFrame:
    """Normalize the core columns to their canonical casing and types."""
    source_types = {field.name: field.dataType for field in rows.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in CORE_SCHEMA
        if source_types.get(field.name) != field.dataType
    }
    return rows.withColumns(casts) if casts else rows


def _build_scans(
    spark: SparkSession, trip_files: Sequence[TripFile]
) -> list[DataFrame]:
    """Build one scan per distinct schema, scanning each file with partition columns separately."""
    paths_by_scan = defaultdict(list)
    for file in trip_files:
        part_groups = defaultdict(list)
        for part in file.parts:
            part_groups[part.schema, file.path if part.folder_columns else None].append(
                part.path
            )
        # Pass the folder path where possible, so Spark need not look up each part file.
        has_standard_layout = all(
            len(part.folders) == len(part.folder_columns) for part in file.parts
        )
        can_read_folder = (
            file.is_whole and has_standard_layout and len(part_groups) == 1
        )
        for scan_key, paths in part_groups.items():
            paths_by_scan[scan_key] += [file.path] if can_read_folder else paths
    return [
        spark.read.schema(schema)
        .options(**{"basePath": base_path} if base_path else {})
        .parquet(*map(files.literal, paths))
        for (schema, base_path), paths in paths_by_scan.items()
    ]


def _with_row_ids(df: DataFrame, trip_files: Sequence[TripFile]) -> DataFrame:
    """Add `row_id` and `source_file` if missing, deriving them from part file metadata."""
    generated_columns = {
        "row_id": F.shiftleft("part_number", _ROW_INDEX_BITS) + F.col("row_index"),
        "source_file": F.col("file_name"),
    }
    missing = missing_columns(df.columns, generated_columns)
    if not missing:
        return df
    # Fail rather than silently lose rows if a file system formats the same path in two ways.
    unmatched_error = F.raise_error(
        F.concat(F.lit("No listed trip file has the part "), "part")
    )
    indexed_df = df.select(
        F.struct("*").alias("stored"), _part_path_column(), "_metadata.row_index"
    )
    listing_df = build_part_listing(df.sparkSession, trip_files).drop("path")
    return join_lookup(
        indexed_df, listing_df, ["part"], "left", _MAX_LISTING_BYTES
    ).select(
        *[
            F.coalesce(generated_columns[name], unmatched_error).alias(name)
            for name in missing
        ],
        "stored.*",
    )


def _part_path_column() -> Column:
    return F.col("_metadata.file_path").alias("part")
