"""Read WARC files (ISO 28500) into a DataFrame of records, and canonicalize URLs."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import batches
from farebox.llm.batches import Columns

# Maps each output column to its source WARC header field.
_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS) + (
    ", status int, headers array<struct<name string, value string>>, payload binary"
)
# WARC headers that hold the cache validators when a crawler stores no HTTP message for a revisit.
_VALIDATOR_WARC_HEADERS = {"ETag": "warc-etag", "Last-Modified": "warc-last-modified"}
# Query parameters used only for visitor tracking.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"

_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_LENGTH = re.compile(r"[0-9]{1,18}")


def read_warc(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, with the same schema as `parse_records`.

    Spark's binaryFile reader supports any file system, but loads each file whole and is limited to
    2 GB per file. If `streamed`, tasks open the files with PyArrow instead and keep only a few
    records in memory at a time. Corrupt gzip data yields a row of nulls and ends that file.
    """
    column, open_source = ("path", _open_file) if streamed else ("content", io.BytesIO)

    def parse_partition(input_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sources = (
            open_source(value.as_py())
            for batch in input_batches
            for value in batch[column]
        )
        row_batches = (
            pa.record_batch({"record": [raw]})
            for s in sources
            for raw in _iter_records(s)
        )
        return (
            _parse_batch(batch["record"])
            for batch in batches.rebatch(row_batches, batches.BATCH_BYTES)
        )

    files_df = spark.read.format("binaryFile").load(path).select(column)
    return _parse_dates(batches.map_partitions(files_df, parse_partition, _SCHEMA))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary `record` column, which holds one complete WARC record per row.

    Returns record_id, warc_type, url, date, profile and truncated, plus status, headers and payload
    for an HTTP response. For any other block, the payload is the block itself and the headers are
    the cache validators, if any, from the WARC header. Missing or unparseable fields are null, as
    are all fields of a non-WARC value. A block shorter than its Content-Length is marked truncated.
    Other input columns are ignored.
    """
    raw_df = records.select(F.col("record").cast("binary"))
    return _parse_dates(
        batches.map_batches(
            raw_df, lambda batch: _parse_batch(batch["record"]), _SCHEMA
        )
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, so that equivalent URLs compare equal.

    As in web archive indexes, `http` and `https` are equivalent and a leading `www.` is dropped, as
    are credentials, default ports, the fragment and tracking parameters. The host is lower-cased
    and the remaining parameters are sorted. Percent escapes and dot segments are normalised per
    RFC 3986, section 6.2.2. Values that are not HTTP(S) URLs are only trimmed.
    """
    pattern = r"(?is)^<?https?://(?:[^/?#]*@)?(?:www\.)?([^/?#>]+)([^?#>]*)\??([^#>]*)"
    host, path, query = (
        F.regexp_extract(F.trim(url), pattern, group) for group in (1, 2, 3)
    )
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    query = _normalize_percent_encoding(query)
    query_params = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    location = F.concat(F.regexp_replace(F.lower(host), r"\.?(:80|:443)?$", ""), path)
    sorted_query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(host == "", F.trim(url)).when(
        host != "", F.concat_ws("?", location, sorted_query)
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        character = F.char(F.conv(token.substr(2, 2), 16, 10).cast("int"))
        return (
            F.when(~token.rlike(f"^{_PERCENT_ESCAPE}"), token)
            .when(character.rlike("[A-Za-z0-9._~-]"), character)
            .otherwise(F.upper(token))
        )

    return F.array_join(
        F.transform(
            F.split(text, f"(?={_PERCENT_ESCAPE})|(?<={_PERCENT_ESCAPE})"),
            normalize_token,
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments. The result starts with a slash, even for an empty path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?$", "$0/")
    segments = F.split(F.regexp_replace(terminated_path, "^/", ""), "/")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.concat(F.lit("/"), F.array_join(resolved, "/"))


def _parse_dates(records: DataFrame) -> DataFrame:
    return records.withColumn("date", F.col("date").try_cast("timestamp"))


def _open_file(path: str) -> pa.NativeFile:
    """Open a PyArrow input stream for a URI from Spark's file listing."""
    filesystem, fs_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return filesystem.open_input_stream(fs_path, compression=None)


def _iter_records(source: io.IOBase | pa.NativeFile) -> Iterator[bytes]:
    with io.BufferedReader(source, batches.BATCH_BYTES) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader)
            if reader.peek().startswith(b"\x1f\x8b")
            else reader
        )
        try:
            yield from (
                _read_record(line, stream)
                for line in stream
                if line.startswith(b"WARC/")
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield b""


def _read_record(first_line: bytes, stream: io.IOBase) -> bytes:
    """Read one record in chunks, so that an invalid Content-Length cannot preallocate a huge buffer."""
    chunks = [first_line]
    while chunks[-1].strip():
        chunks.append(stream.readline())
    remaining = (
        _parse_content_length(_headers_to_dict(_parse_message(b"".join(chunks))[1]))
        or 0
    )
    while chunk := stream.read(min(remaining, batches.BATCH_BYTES)):
        chunks.append(chunk)
        remaining -= len(chunk)
    return b"".join(chunks)


def _parse_batch(records: pa.Array) -> Columns:
    rows = [_fields(raw or b"") for raw in records.to_pylist()]
    names = (*_FIELDS, "status", "headers", "payload")
    return {name: [row.get(name) for row in rows] for name in names}


def _fields(raw: bytes) -> dict:
    if not raw.startswith(b"WARC/"):
        return {}
    _, header_pairs, block = _parse_message(raw)
    headers = _headers_to_dict(header_pairs)
    row = {column: headers.get(field) for column, field in _FIELDS.items()}
    length = _parse_content_length(headers)
    if length is None or len(block) < length:
        row["truncated"] = row["truncated"] or "unspecified"
    row["payload"] = block[:length]
    if block.startswith(b"HTTP/"):
        first_line, row["headers"], row["payload"] = _parse_message(row["payload"])
        row["status"] = (
            int(status[1]) if (status := _STATUS_LINE.match(first_line)) else None
        )
    elif validators := [
        (name, headers[f])
        for name, f in _VALIDATOR_WARC_HEADERS.items()
        if f in headers
    ]:
        row["headers"] = validators
    return row


def _parse_message(raw: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a WARC record or an HTTP message into its first line, headers and body."""
    separator = _BLANK_LINE.search(raw)
    header_text = (
        raw[: separator.start()].decode(errors="replace").replace("\r\n", "\n")
    )
    first_line, *lines = _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
    parts = (line.partition(":") for line in lines)
    header_pairs = [
        (name.strip(), value.strip()) for name, colon, value in parts if colon
    ]
    return first_line, header_pairs, raw[separator.end() :]


def _headers_to_dict(header_pairs: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in header_pairs}


def _parse_content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if _LENGTH.fullmatch(raw_length) else None
