"""Test the built-in queries on a sample corpus against reference implementations or held-out labels."""

import hashlib
import html
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from farebox.llm import queries
from farebox.llm.pii_patterns import BASE_KINDS
from tests.llm import brute_force
from tests.stopping import simulate_executor_loss


def sha256_hex(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def table(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*arrow_table.to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def rows(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def test_benchmark_contamination(spark, sample_dir, rows):
    hits = brute_force.contamination(
        rows, table(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), sha256_hex(",".join(row[3])), row[2] > 0)
        for row in hits
    ]
    assert (
        sorted(queries.benchmark_contamination(spark, sample_dir).collect()) == expected
    )


def test_line_quality(spark, sample_dir, rows):
    actual = sorted(queries.line_quality(spark, sample_dir).collect())
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in rows
    ]
    assert sum(row.kept for row in actual) > 0.97 * sum(
        not row.base_failed for row in actual
    )
    assert sum(row.n_lines_removed for row in actual) > 50


def test_near_duplicate_groups(spark, small_dir):
    documents = table(small_dir, "documents", "doc_id", "text")
    expected = brute_force.find_similarity_components(documents, 4, 0.85)
    assert sorted(queries.near_duplicate_groups(spark, small_dir).collect()) == expected


def test_quality_scores(spark, sample_dir):
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    test_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in test_rows if labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_token_round_trip(spark, sample_dir, rows):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = [
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(reference_tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in encoded
    ]


def test_repeated_passages(spark, sample_dir, rows):
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256_hex(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.remove_duplicate_spans(
            rows
        )
    ]


def test_document_languages(spark, sample_dir):
    languages = dict(table(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == languages[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)


def test_personal_data(spark, sample_dir, rows):
    actual = sorted(queries.personal_data(spark, sample_dir).collect())
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        base_spans = [
            ":".join(map(str, span)) for span in brute_force.find_base_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert row[:6] == (doc_id, *counts, sha256_hex(",".join(base_spans)))
        assert set(base_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            base_spans or re.search(r"(?i)\d{16}|token = ", text)
        )


def test_page_texts(spark, sample_dir):
    def extract_article_text(page):
        paragraphs = re.split(
            "<p>", page[page.index("<article>") : page.index("</article>")]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n\n".join(filter(None, text_blocks))

    pages = table(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
)
def test_results_are_unchanged_after_repeated_executor_loss(
    spark, small_dir, monkeypatch, query
):
    expected = sorted(query(spark, small_dir).collect())
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = query(spark, small_dir)
    for _ in range(2):
        assert sorted(result_df.collect()) == expected
        simulate_executor_loss(spark)
