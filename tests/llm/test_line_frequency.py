import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.llm.line_frequency import LineRules, apply_line_rules
from farebox.llm.text_statistics import compute_text_statistics
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

COOKIE_NOTICE = "Accept our 12 cookies to read on, dear visitor of this very fine site"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab é#\n\n  \r", max_size=80),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    actual = zip(
        *compute_text_statistics(pa.array(texts, pa.string())).values(), strict=True
    )
    assert list(actual) == [brute_force.compute_text_stats(text) for text in texts]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, max_broadcast_bytes
):
    rng = random.Random(2)
    bodies = [generate_text(rng, 40) for _ in range(12)]
    variants = [
        COOKIE_NOTICE,
        COOKIE_NOTICE.upper(),
        f"  {COOKIE_NOTICE}!\r",
        COOKIE_NOTICE.replace("12", "97"),
    ]
    rows = [(i, f"{bodies[i]}\n\n{line}", "en", "a") for i, line in enumerate(variants)]
    rows += [(4, f"{COOKIE_NOTICE}\n{generate_text(rng, 11)}", "en", "a")]
    # Three distinct documents are within the frequency limit; duplicate rows do not count.
    rows += [(i, f"{COOKIE_NOTICE}\n{bodies[i]}", "en", "b") for i in (5, 6, 7, 7, 7)]
    rows += [(None, f"{bodies[i]}\n{COOKIE_NOTICE}", "en", None) for i in range(8, 12)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"KEPT": F.lit("x"), "doc_key": F.lit(0)}
    )

    actual = apply_line_rules(
        docs_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        assert row.doc_key == 0
        assert row.n_lines_removed == (row.source != "b")
        assert row.kept == (row.doc_id != 4) and row.depleted == (row.doc_id == 4)
        assert row.n_words_left == len(row.clean_text.split())
        if row.doc_id in range(4):
            assert row.clean_text == f"{bodies[row.doc_id]}\n"


def test_keeps_low_frequency_line_for_large_host(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            generate_text(rng, 30) + f"\n{COOKIE_NOTICE}" * (doc_id < 5),
            "en",
            "a",
        )
        for doc_id in range(50)
    ]
    for max_share, expected_removed in ((0.1, 0), (0.09, 5)):
        result_df = apply_line_rules(
            make_documents_df(spark, rows), LineRules(max_share=max_share)
        )
        assert result_df.agg(F.sum("n_lines_removed")).first()[0] == expected_removed


def test_rejects_short_and_repetitive_texts(spark):
    for row in apply_line_rules(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    ).collect():
        n_words, *_, n_repeated = brute_force.compute_text_stats(row.text)
        assert (
            row.base_failed
            == (n_words < 10 or 5 * n_repeated > n_words)
            == (not row.kept)
        )
        assert row.clean_text == (row.text or "")
    assert apply_line_rules(make_documents_df(spark, [])).count() == 0
