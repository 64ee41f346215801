"""Test WARC parsing and revisit resolution. All records, including corrupt ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm.revisits import resolve_revisits
from farebox.llm.warc import canonicalize_url, parse_records, read_warc
from farebox.session import temporary_settings

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"
ETAG_HEADER = 'ETag: "v1"'


def make_warc_record(
    record_type, name, url, second, status, headers, body=b"", extra=()
):
    content_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    )
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"Content-Length: {len(content_block)}",
    ]
    fields += [f"WARC-Date: 2025-01-01T00:00:{second:02}Z", *extra]
    fields += [f"WARC-Target-URI: {url}"] if url else []
    return (
        "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
        + content_block
        + b"\r\n\r\n"
    )


def response(name, url, second, headers=(ETAG_HEADER,), status=200, extra=()):
    return make_warc_record(
        "response", name, url, second, status, headers, name.encode(), extra
    )


def revisit(name, url, second, headers=(ETAG_HEADER,), profile="server-not-modified"):
    extra = [f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}"]
    return make_warc_record("revisit", name, url, second, 304, headers, extra=extra)


def parse_and_resolve(spark, records):
    parsed_df = parse_records(
        create_small_dataframe(
            spark, [(record,) for record in records], "record binary"
        )
    )
    return resolve_revisits(
        parsed_df.withColumns({"row": F.lit(1), "slice": F.lit(1)})
    ).collect()


def test_revisits_resolve_to_latest_prior_response_when_skewed_url_spans_tasks(spark):
    rng = random.Random(1)
    visits = [
        (
            rng.randrange(60),
            f"r{i:03}",
            f"http://h/{max(0, rng.randrange(-30, 20))}",
            i % 15 == 0,
        )
        for i in range(600)
    ]
    records = [
        (response if is_response else revisit)(record_id, url, second)
        for second, record_id, url, is_response in visits
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = {
            row.record_id: row.payload for row in parse_and_resolve(spark, records)
        }

    def get_expected_payload(second, url):
        prior_responses = [
            visit for visit in visits if visit[2:] == (url, True) and visit[0] < second
        ]
        return max(prior_responses)[1].encode() if prior_responses else None

    assert actual == {
        record_id: get_expected_payload(second, url)
        for second, record_id, url, is_response in visits
        if not is_response
    }


def test_resolution_checks_cache_validators_and_skips_unusable_records(spark):
    original_date_header = "Last-Modified: Monday"
    updated_date_header = "last-modified: Friday"
    records = [
        response("good", "http://h/a", 1, [ETAG_HEADER, original_date_header]),
        response("error", "http://h/a", 2, status=500),
        response("partial", "http://h/a", 3, extra=["WARC-Truncated: length"]),
        response("damaged", "http://h/a", 4)[:-8],
        revisit(
            "weak",
            "HTTPS://www.H:443/a?utm_source=x#top",
            9,
            ['etag: W/"v1"', updated_date_header],
        ),
        *[revisit("by date", "http://h/a", 9, [original_date_header])] * 2,
        revisit("new tag", "http://h/a", 9, ['ETag: "v2"', original_date_header]),
        revisit("new date", "http://h/a", 9, [updated_date_header]),
        revisit("bare", "http://h/a", 9, []),
        revisit("same time", "http://h/a", 1),
        revisit("no date", "http://h/a", 99),
        response("nowhere", None, 1),
        revisit("no url", None, 9),
        revisit("by digest", "http://h/a", 9, profile="identical-payload-digest"),
        *(None, b"", b"\xff not a record"),
    ]
    actual = parse_and_resolve(spark, records)
    assert sorted((row.record_id, row.resolution, row.payload) for row in actual) == [
        ("bare", "no_validator", None),
        *[("by date", "resolved", b"good")] * 2,
        ("new date", "validator_mismatch", None),
        ("new tag", "validator_mismatch", None),
        *[
            (record_id, "no_earlier_response", None)
            for record_id in ("no date", "no url", "same time")
        ],
        ("weak", "resolved", b"good"),
    ]


def test_only_permitted_headers_are_updated(spark):
    response_headers = [
        ETAG_HEADER,
        "Content-Length: 1",
        "Link: a",
        "Link: b",
        "Server: old,\r\n folded",
    ]
    revisit_headers = [
        ETAG_HEADER,
        "content-length: 0",
        "LINK: c",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    (row,) = parse_and_resolve(
        spark,
        [
            response("r", "http://h", 1, response_headers),
            revisit("v", "http://h/", 2, revisit_headers),
        ],
    )
    assert row.status == 200
    header_lines = [": ".join(header) for header in row.headers]
    assert header_lines == [
        "Content-Length: 1",
        "Server: old, folded",
        ETAG_HEADER,
        "LINK: c",
        "Age: 5",
    ]


def test_revisit_without_http_message_is_validated_by_warc_etag(spark):
    def make_header_only_revisit(name, etag):
        fields = [
            f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/server-not-modified",
            f"WARC-Etag: {etag}",
        ]
        record = make_warc_record(
            "revisit",
            name,
            "http://h",
            2,
            304,
            [],
            extra=[*fields, "Content-Length: 0"],
        )
        return record[: record.index(b"HTTP/1.1")]

    actual = parse_and_resolve(
        spark,
        [
            response("r", "http://h", 1),
            make_header_only_revisit("a", '"v1"'),
            make_header_only_revisit("b", '"v2"'),
        ],
    )
    assert {row.record_id: row.payload for row in actual} == {"a": b"r", "b": None}


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve(spark, []) == []


def test_canonicalizes_urls(spark):
    expected = {
        " <HTTP://me:pw@WWW.Example.org.:80?b=2&utm_term=x&a=1#f> ": "example.org/?a=1&b=2",
        "https://example.org:8080/A/b@c": "example.org:8080/A/b@c",
        "http://h/%7euser/%41%2f%c3%a9/100%?%62=%2b&a=%zz": "h/~user/A%2F%C3%A9/100%?a=%zz&b=%2B",
        "http://h/../a/./b/%2E%2e/c//d.../e/..": "h/a/c//d.../",
        "dns:example.org": "dns:example.org",
        None: None,
    }
    urls_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_plain_and_gzipped_records_are_delimited_by_content_length(
    spark, tmp_path, streamed
):
    nested_payload = b"\x00\xff\r\n\r\n" + response("inner", "http://h/", 1)
    records = [
        make_warc_record("response", "a", "http://h", 1, 200, [], nested_payload),
        revisit("b", "http://h", 2),
    ]
    (tmp_path / "plain 50%25 #é.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result_df = read_warc(spark, str(tmp_path), streamed).select(
        "record_id", "status", "payload"
    )
    assert (
        sorted(result_df.collect())
        == [("a", 200, nested_payload)] * 2 + [("b", 304, b"")] * 2
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_recovers_readable_records_from_corrupt_files(spark, tmp_path, streamed):
    first_member, second_member = (
        gzip.compress(response(record_id, "http://h", 1)) for record_id in "ab"
    )
    (tmp_path / "cut.warc.gz").write_bytes(first_member + second_member[:30])
    invalid_length_record = response(
        "c", "http://h", 1, extra=[f"Content-Length: {10**17}"]
    )
    (tmp_path / "long.warc.gz").write_bytes(gzip.compress(invalid_length_record))
    actual = (
        read_warc(spark, str(tmp_path), streamed)
        .select("record_id", "truncated")
        .collect()
    )
    assert dict(actual) == {"a": None, None: None, "c": "unspecified"}
