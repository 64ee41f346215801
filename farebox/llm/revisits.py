"""Resolve "not modified" revisit records to the content of their original responses.

When a server answers a crawler's conditional request with 304, the archive stores no payload. The
content is taken from the latest earlier full response for the same URL, provided the validators
match. Its headers are then updated from the 304, as in an HTTP cache (RFC 9111, section 3.2).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.llm.tables import materialize
from farebox.llm.warc import canonicalize_url

# Headers that a 304 must not update: those that describe the stored payload, and hop-by-hop or
# proxy-specific headers.
PROTECTED_HEADERS = (
    *(
        "content-encoding",
        "content-length",
        "content-md5",
        "content-range",
        "content-type",
    ),
    *("connection", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
        "proxy-connection",
    ),
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """A row for each server-not-modified revisit among the rows of `parse_records`.

    Returns record_id, url, canonical_url and date; original_id and original_date of the latest
    strictly earlier untruncated 200 response; and the `resolution`:

    - `resolved`: the ETags agree, weak or not, or, unless both have one, the Last-Modified values.
      Only then are `status`, `headers` (merged) and `payload` given.
    - `validator_mismatch`: they differ, so the version in question was not archived.
    - `no_validator`: the two records have no validator in common.
    - `no_earlier_response`: this includes revisits with a null URL or date.

    Of responses with one date, the greatest record id counts, then the greatest hash of the
    content. A repeated revisit is returned as often as it came. Other columns are ignored.
    """
    warc_type = F.col("warc_type")
    is_revisit = (warc_type == "revisit") & F.col("profile").contains(
        "server-not-modified"
    )
    is_complete = (
        (warc_type == "response") & (F.col("status") == 200) & F.isnull("truncated")
    )
    captures = records.filter(is_revisit | is_complete).select(
        *("record_id", "url", "date", "headers", "payload"),
        canonicalize_url(F.col("url")).alias("canonical_url"),
        (warc_type == "response").alias("is_response"),
        F.hash("headers", "payload").alias("content_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    captures = materialize(captures)
    originals = captures.filter("is_response").select(
        F.col("row").alias("original_row"),
        F.struct("record_id", "date", "headers", "payload").alias("original"),
    )
    revisits = captures.filter("NOT is_response").drop("payload")
    # Give each unmatched revisit a unique join key to avoid skew from null keys.
    joined = (
        revisits.join(_as_of_join(captures), "row", "left")
        .withColumn("original_row", F.coalesce("original_row", -1 - F.col("row")))
        .join(originals, "original_row", "left")
    )

    old_headers = F.col("original.headers")
    new_headers = F.col("headers")
    validators_match = F.coalesce(
        _get_etag(old_headers) == _get_etag(new_headers),
        _get_header(old_headers, "last-modified")
        == _get_header(new_headers, "last-modified"),
    )
    resolution = (
        F.when(F.isnull("original"), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )
    is_resolved = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        *("record_id", "url", "canonical_url", "date", "resolution"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(is_resolved, 200).alias("status"),
        F.when(is_resolved, _merge_headers(old_headers, new_headers)).alias("headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def _as_of_join(captures: DataFrame) -> DataFrame:
    """Map each revisit's `row` to its `original_row` (or null) with a key-only as-of join.

    Captures are range-partitioned by URL and time, so a hot URL is spread over several tasks. Each
    partition forward-fills its responses, seeded with the latest one from preceding partitions.
    """
    response = F.when(
        F.col("is_response"), F.struct("date", "record_id", "content_hash", "row")
    )
    timeline = materialize(
        captures.dropna(subset=["canonical_url", "date"])
        .select(
            "canonical_url", "date", "is_response", "row", response.alias("response")
        )
        .repartitionByRange("canonical_url", "date", "is_response", "row")
        .withColumn("slice", F.spark_partition_id())
    )
    prior_window = (
        Window.partitionBy("canonical_url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_responses = materialize(
        timeline.groupBy("canonical_url", "slice")
        .agg(F.max("response").alias("last"))
        .select(
            "canonical_url",
            "slice",
            F.max("last").over(prior_window).alias("inherited"),
        )
        .filter("inherited IS NOT NULL")
    )
    running_window = (
        Window.partitionBy("canonical_url", "slice")
        .orderBy("date", "is_response")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_lookup(timeline, prior_responses, ["canonical_url", "slice"], "left")
        .withColumn(
            "latest", F.greatest(F.max("response").over(running_window), "inherited")
        )
        .filter("NOT is_response")
        .select("row", F.col("latest.row").alias("original_row"))
    )


def _get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is missing or empty."""
    first_match = F.get(
        F.filter(headers, lambda header: F.lower(header["name"]) == name), 0
    )
    return F.nullif(first_match["value"], F.lit(""))


def _get_etag(headers: Column) -> Column:
    return F.regexp_replace(_get_header(headers, "etag"), "^W/", "")


def _merge_headers(old_headers: Column, new_headers: Column) -> Column:
    """Return the unchanged stored headers, followed by the unprotected headers of the 304."""
    connection = F.lower(F.coalesce(_get_header(new_headers, "connection"), F.lit("")))
    protected = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(connection, r"\s*,\s*")
    )
    updated = F.array_except(
        F.transform(new_headers, lambda h: F.lower(h["name"])), protected
    )

    def merge(names: Column) -> Column:
        return F.concat(
            F.filter(
                old_headers, lambda h: ~F.array_contains(names, F.lower(h["name"]))
            ),
            F.filter(
                new_headers, lambda h: F.array_contains(names, F.lower(h["name"]))
            ),
        )

    # Passing the names through a lambda computes them once per row instead of once per header.
    return F.transform(F.array(F.array_compact(updated)), merge)[0]
