"""Streaming jobs that ingest a feed into a Parquet table."""

from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import MissingColumnsError, NoInputError
from farebox.operators.cleaning import clean_trips
from farebox.schemas import (
    CORE_COLUMNS,
    CORE_SCHEMA,
    PROCESSED_SCHEMA,
    RAW_SCHEMA,
    require_columns,
)
from farebox.sources import files, parquet
from farebox.sources.trip_files import (
    validate_trip_files,
    inspect_trip_files,
    read_with_part_metadata,
)
from farebox.streaming.feed import Feed
from farebox.streaming.sinks import batch_sink, deduplicating_sink

TRIP_SCHEMA = StructType(
    [RAW_SCHEMA["row_id"], RAW_SCHEMA["source_file"], *CORE_SCHEMA]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

_STORED_SCHEMA = StructType([*PROCESSED_SCHEMA, RAW_SCHEMA["source_file"]])
# With committer v2, tasks commit their files directly. With the default, files from an interrupted
# batch would stay staged and be committed along with the next batch's output, duplicating rows.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def run_unique_events(feed: Feed, output: str) -> DataFrame:
    """Write each event exactly once, dropping duplicate deliveries, and return the table."""
    feed.run(deduplicating_sink(feed.read(), f"{output}/events"))
    return parquet.read(feed.spark, f"{output}/events", feed.schema)


def trip_feed(spark: SparkSession, folder: str, **options) -> Feed:
    """A `Feed` of the trip files in a landing folder; fails if one there lacks core columns."""
    entries = files.list_children(spark, folder)
    if not entries:
        raise NoInputError(f"{folder} holds no trip files")
    validate_trip_files(inspect_trip_files(spark, entries))
    return Feed(spark, folder, TRIP_SCHEMA, **options)


def run_trip_ingest(feed: Feed, output: str) -> DataFrame:
    """Clean newly landed trips, append them to the processed table, and return the table.

    The stream is only used to discover new part files. Each is validated for the core columns and
    read with its own schema: with a shared schema, a missing column would be read as nulls and
    cleaning would drop every row in the file. Rows are deduplicated on `row_id`, so redelivering a
    file or retrying a batch is idempotent.

    The table is written to `<output>/clean_trips`. Model jobs can read it while this job runs.
    """
    require_columns(feed.schema.names, CORE_COLUMNS, feed.folder)
    table_path = f"{output}/clean_trips"
    schema_errors = []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if part_paths := [unquote(uri) for (uri,) in batch_df.distinct().collect()]:
                _append_new_trips(
                    clean_trips(_read_landed_trips(feed, part_paths)), table_path
                )
        except MissingColumnsError as error:
            schema_errors.append(error)
            raise

    try:
        feed.run(
            batch_sink(
                feed.read().select("_metadata.file_path"), table_path, write_batch
            )
        )
    except StreamingQueryException:
        # Spark only propagates a batch error as text in a stack trace, so re-raise the original.
        if schema_errors:
            raise schema_errors[0] from None
        raise
    return parquet.read(feed.spark, table_path, _STORED_SCHEMA)


def _read_landed_trips(feed: Feed, part_paths: list[str]) -> DataFrame:
    """Read the given part files, filling in `row_id` and `source_file` where missing.

    Files cannot be numbered before they arrive, so `row_id` is a hash of the file path plus the row
    index. `source_file` is the name of the top-level file or directory in the landing folder.
    """
    trip_files = validate_trip_files(
        inspect_trip_files(
            feed.spark, [files.FileEntry(path, path) for path in part_paths]
        )
    )
    generated_id = F.shiftrightunsigned(F.xxhash64("part"), 2) + F.col("row_index")
    root_segments = [
        segment
        for segment in files.qualify_path(feed.spark, feed.folder).split("/")
        if segment
    ]
    encoded_name = F.split("part", "/+")[len(root_segments)]
    # Escape "+" first: it is literal in a path, but url_decode would turn it into a space.
    source_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return read_with_part_metadata(feed.spark, trip_files, TRIP_SCHEMA).withColumns(
        {
            "row_id": F.coalesce("row_id", generated_id),
            "source_file": F.coalesce("source_file", source_name),
        }
    )


def _append_new_trips(trips: DataFrame, table_path: str) -> None:
    """Append trips with a new `row_id`. The lookup skips files outside the batch's ID range."""
    min_id, max_id = trips.agg(F.min("row_id"), F.max("row_id")).first()
    existing_ids = parquet.read(trips.sparkSession, table_path, _STORED_SCHEMA).select(
        "row_id"
    )
    ids_in_range = existing_ids.filter(
        F.col("row_id").between(F.lit(min_id), F.lit(max_id))
    )
    deduplicated_df = trips.select(*_STORED_SCHEMA.names).dropDuplicates(["row_id"])
    writer = parquet.writer(
        deduplicated_df.join(ids_in_range, "row_id", "left_anti")
    ).partitionBy("pickup_month")
    writer.mode("append").save(
        table_path, **parquet.STATIC_OVERWRITE_OPTIONS, **_COMMITTER_V2_OPTIONS
    )
