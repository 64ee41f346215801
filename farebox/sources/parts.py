"""List Parquet part files, each with the schema from its own footer.

Spark infers a folder's schema from one part file and silently reads columns missing from others as
null. Here, tasks read every footer and return a hash of its columns, and Spark then infers the
schema of one part file per hash.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farebox.frames import create_small_dataframe
from farebox.session import MAX_CONCURRENT_ACTIONS, map_concurrently
from farebox.sources import files


@dataclass(frozen=True)
class Part:
    """A Parquet part file, with its `uri` as reported by a scan and the subfolders on its path."""

    uri: str
    folders: tuple[str, ...]
    schema: StructType

    @property
    def path(self) -> str:
        return unquote(self.uri)

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, parsed from folder names such as `month=3`."""
        return [folder.partition("=")[0] for folder in self.folders if "=" in folder]

    @property
    def columns(self) -> list[str]:
        return [*self.schema.names, *self.folder_columns]


def list_part_files(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[Part]]:
    """Map each path to its part files, sorted by name. Paths must be qualified as in listings."""
    reader = spark.read.schema("unread int").option("recursiveFileLookup", "true")
    input_files = reader.parquet(*map(files.literal, paths)).inputFiles()
    # Normalize URIs: a scan reports `file:/a` where `inputFiles` returns `file:///a`.
    schema_keys = _get_schema_keys(
        spark, [uri.replace(":///", ":/", 1) for uri in input_files]
    )
    sample_paths = {
        key: files.literal(unquote(uri)) for uri, key in schema_keys.items()
    }
    schemas = map_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, sample_paths.values()
    )
    schemas_by_key = dict(zip(sample_paths, schemas, strict=True))

    parts_by_path = {path: [] for path in paths}
    for uri in sorted(schema_keys):
        segments = unquote(uri).split("/")
        depth = max(
            n
            for n in range(len(segments) + 1)
            if "/".join(segments[:n]) in parts_by_path
        )
        part = Part(uri, tuple(segments[depth:-1]), schemas_by_key[schema_keys[uri]])
        parts_by_path["/".join(segments[:depth])].append(part)
    return parts_by_path


def _get_schema_keys(spark: SparkSession, uris: list[str]) -> dict[str, str]:
    """Map each part file to a key that is shared only by files with the same schema.

    The key falls back to the file's URI, so that Spark opens it individually, if there are too few
    files to justify a job or if only Spark's own readers can access its file system.
    """
    if len(uris) <= MAX_CONCURRENT_ACTIONS:
        return {uri: uri for uri in uris}

    def compute_schema_key(uri: str) -> str:
        try:
            fs, path = FileSystem.from_uri(uri)
            footer = pq.read_metadata(path, filesystem=fs)
        except (OSError, pa.ArrowException):
            return uri
        columns = [repr(footer.schema.column(i)) for i in range(footer.num_columns)]
        spark_metadata = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        )
        return hashlib.sha256(repr((columns, spark_metadata)).encode()).hexdigest()

    def add_schema_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_keys = pa.array(
                map(compute_schema_key, batch["uri"].to_pylist()), pa.string()
            )
            yield batch.append_column("layout", schema_keys)

    uris_df = create_small_dataframe(spark, [(uri,) for uri in uris], "uri string")
    return dict(
        uris_df.mapInArrow(add_schema_keys, "uri string, layout string").collect()
    )
