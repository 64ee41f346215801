"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm import pii
from farebox.llm.pii_examples import generate_synthetic_examples
from farebox.llm.pii_patterns import (
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from tests.llm.brute_force import find_base_pii_spans
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "1",
    "025",
    "256",
    "4111 ",
    "1111",
    "é",
]
TEXT_FRAGMENTS += ["4111111111111111", "1.2.3.4", " at ", " dot ", "[at]"]


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(1)
    return pii.bootstrap_detector(
        make_documents_df(
            spark, [(doc_id, generate_text(rng, 80)) for doc_id in range(30)]
        )
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == find_base_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_base_spans(
        text
    ) + find_candidate_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "7.", "a.", "a@", "+1 ", "f:", "key=", "a at "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_base_spans(unit * 100_000), find_candidate_spans(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_redacts_based_on_context_and_format(spark, detector):
    key = "9f2c41d07be35a68c0d1e4f7a92b6c38d5e07f14"
    expected = {
        "😀 write to élo.12@mail.example.org soon": "😀 write to [EMAIL] soon",
        "ask kim [at] example [dot] com": "ask [EMAIL]",
        "from 192.0.2.7 or 2001:db8:85a3::8a2e:370": "from [IP] or [IP]",
        "ring (202) 555-0143 or +44 20 7946 0958.": "ring [PHONE] or [PHONE].",
        "pay 4111 1111 1111 1111 to DE89 3704 0044 0532 0130 00": "pay [CARD] to [IBAN]",
        "my ssn is 078-05-1120": "my ssn is [NATIONAL_ID]",
        f'token = "{key}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"commit {key}",
        "order 202-555-0143",
        "on 2024-03-15 at 10:45:30",
        "Version 2.0.",
    ]
    expected |= {
        text: text
        for text in [*non_pii_texts, "ISBN 978-3-16-148410-0", "1 250 000 people"]
    }
    actual = pii.detect_pii(
        make_documents_df(spark, list(enumerate(expected))), detector
    ).collect()
    assert {row.text: row.redacted for row in actual} == expected
    for row in actual:
        assert [span[:3] for span in row.spans if span.base] == find_base_pii_spans(
            row.text
        )


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("card 4111 1111 1111 1111 12/28", "card [CARD] 12/28"),
        ("ring 202-555-0143 202-555-0199", "ring [PHONE] [PHONE]"),
        ("ssn 078-05-1120 1984-03-15", "ssn [NATIONAL_ID] 1984-03-15"),
        (
            "access_key = qTmadeUpXnFEMI/K7ZDENG/bPxRfiCYnotReal",
            "access_key = [SECRET]",
        ),
        (
            "-----BEGIN EC PRIVATE KEY-----\nmadeUp\nQQ==\n-----END EC PRIVATE KEY-----",
            "[SECRET]",
        ),
        ("in 2001 2002 2003 2005 alike", "in 2001 2002 2003 2005 alike"),
    ],
)
def test_handles_adjacent_numbers_and_multipart_secrets(detector, text, redacted):
    assert pii.scan_batch(pa.array([text]), detector)["redacted"] == [redacted]


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("card 4111 1111 1111 1112 12/28", "card [CARD] 12/28"),
        # The security code is redacted together with the card number.
        ("pay 4111-1111-1111-1112 123", "pay [CARD]"),
        (
            "see https://kim:madeup22@localhost:8080/",
            "see https://[SECRET]@localhost:8080/",
        ),
        ("see https://localhost:8080/a@b", None),
        ("pi is 3.1415926535897932", None),
        ("rows 5120 7311 6402 8853 4174 9035", None),
    ],
)
def test_redacts_mistyped_cards_and_url_credentials_but_not_decimals_or_tables(
    detector, text, redacted
):
    assert pii.scan_batch(pa.array([text]), detector)["redacted"] == [redacted or text]


def test_trained_detector_is_accurate_on_held_out_examples(spark):
    examples = list(
        enumerate(
            generate_synthetic_examples([generate_text(random.Random(2), 900)], 5000)
        )
    )
    schema = "doc_id long, text string, spans array<struct<kind string, start long, end long>>"
    annotated_df = create_small_dataframe(
        spark, [(doc_id, *example) for doc_id, example in examples], schema
    )
    detector = pii.train_detector(annotated_df.filter("doc_id < 4000"))
    predictions = pii.detect_pii(
        annotated_df.filter("doc_id >= 4000"), detector
    ).collect()
    is_correct = [
        bool(row.spans) == bool(examples[row.doc_id][1][1]) for row in predictions
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_edge_case_rows_pass_through_unchanged(spark, detector):
    rows = with_edge_case_rows(
        ["a", "b", "c", generate_text(random.Random(3), 100_000)]
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {"spans": F.lit(1), "redacted": F.lit(2)}
    )
    assert sort_rows(pii.redact(docs_df, detector).collect()) == sort_rows(
        docs_df.collect()
    )
    assert {len(row.spans) for row in pii.detect_pii(docs_df, detector).collect()} == {
        0
    }


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        pii.redact(docs_df, pii.bootstrap_detector(docs_df, examples=300)).count() == 0
    )
