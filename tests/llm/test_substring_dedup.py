import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.llm import radix, substring_dedup
from farebox.llm.substring_dedup import remove_duplicate_substrings
from farebox.llm.words import TextBuffer
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_documents_df,
    generate_text,
)


@settings(deadline=None)
@given(st.text("ab\x00", max_size=120), st.integers(1, 13))
def test_radix_sort_orders_duplicate_windows(text, prefix_length):
    starts = np.arange(max(len(text) - prefix_length + 1, 0))
    windows = [text[start : start + prefix_length] for start in starts]
    member_indices, is_group_start = radix.group_suffixes_by_prefix(
        TextBuffer(pa.array([text])), starts, 0 * starts, prefix_length
    )
    duplicate_indices = [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert member_indices.tolist() == sorted(duplicate_indices, key=windows.__getitem__)
    assert is_group_start.tolist() == [
        windows.index(windows[i]) == i for i in member_indices
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"window": 100},
        {"window": 100, "max_group": 3, "block_bytes": 3000},
        {"window": 17, "block_bytes": 3000},
        {"window": 1},
    ],
)
def test_removed_bytes_match_brute_force_scan_in_corpus_order(
    spark, monkeypatch, options
):
    monkeypatch.setattr(substring_dedup, "_SORT_BYTES", 4000)
    rng = random.Random(8)
    passage = generate_text(rng, 60) + " 漢字é" * 9
    original = generate_text(rng, 150)
    texts = [
        make_near_duplicate(rng, original, rng.randrange(4)) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    for _ in range(60):
        start = rng.randrange(300)
        texts.append(
            f"{generate_text(rng, 20)}{passage[start : start + rng.randrange(80, 180)]}è"
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    actual = (
        remove_duplicate_substrings(make_documents_df(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )
    assert actual == brute_force.remove_duplicate_spans(rows, options["window"])


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(random.Random(9), 60)[:200]
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text),
        (4, text[:99]),
        (5, text[:100]),
    ]
    actual = (
        remove_duplicate_substrings(make_documents_df(spark, rows, 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in actual] == [[], [], [], [], [(0, 100)]]


def test_only_one_duplicate_row_retains_text_and_null_ids_sort_last(spark):
    text = generate_text(random.Random(10), 50_000)
    docs_df = make_documents_df(spark, [(None, text), (7, text), (7, text)]).withColumn(
        "block", F.lit("x")
    )
    actual = remove_duplicate_substrings(docs_df).collect()
    assert sorted((row.doc_id or 0, len(row.kept)) for row in actual) == [
        (0, 0),
        (7, 0),
        (7, len(text)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).count() == 0
