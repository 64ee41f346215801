"""Union trip files with different column names, order and types into one raw table.

The other jobs fail if a part file is missing a core column. This job skips that part, reports it
in the schema listing, and processes the rest.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farebox.errors import NoInputError
from farebox.frames import create_small_dataframe, union_all
from farebox.plans.processing import process_trips
from farebox.schemas import CORE_COLUMNS, RAW_SCHEMA, missing_columns
from farebox.sources import files, parquet
from farebox.sources.parts import Part
from farebox.sources.trip_files import (
    TripFile,
    conform_to_schema,
    scan_with_row_ids,
    inspect_trip_files,
    require_no_path_overlap,
)

log = logging.getLogger(__name__)

_LISTING_SCHEMA = "file_name string, part string, raw_schema array<string>, missing_columns array<string>"


def unified_path(output: str) -> str:
    """Return the path under `output` where `unify_trips` writes the raw table."""
    return f"{output}/raw_trips"


def unify_trips(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Unify the files of a landing folder and process them; returns every part's raw schema.

    Case and order of columns are ignored, unknown ones are dropped, and absent ones beyond the core
    become null. A part with `missing_columns` is refused whole. The listing is saved as `schemas`.
    """
    entries = files.list_children(spark, landing)
    if not entries:
        raise NoInputError(f"{landing} holds no trip files")
    require_no_path_overlap(spark, files.literal(landing), output)
    trip_files = inspect_trip_files(spark, entries)
    schema_rows = [
        (
            file.name,
            part.uri,
            [field.simpleString() for field in part.schema],
            _get_missing_core_columns(part),
        )
        for file in trip_files
        for part in file.parts
    ]
    listing = parquet.overwrite(
        create_small_dataframe(spark, schema_rows, _LISTING_SCHEMA), f"{output}/schemas"
    )
    for _, uri, _, missing in schema_rows:
        if missing:
            log.warning(
                "Refused %s, which lacks the columns: %s", uri, ", ".join(missing)
            )

    valid_files = [file for file in map(_filter_valid_parts, trip_files) if file.parts]
    if not valid_files:
        raise NoInputError(f"No file in {landing} has all the core columns")
    scans = [
        scan.select(conform_to_schema(scan, RAW_SCHEMA))
        for scan in scan_with_row_ids(spark, valid_files)
    ]
    parquet.overwrite(union_all(scans), unified_path(output))
    process_trips(spark, files.literal(unified_path(output)), output)
    return listing


def _get_missing_core_columns(part: Part) -> list[str]:
    return missing_columns(part.columns, CORE_COLUMNS)


def _filter_valid_parts(file: TripFile) -> TripFile:
    parts = [part for part in file.parts if not _get_missing_core_columns(part)]
    return replace(file, parts=parts, is_whole=len(parts) == len(file.parts))
