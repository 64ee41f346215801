import random

import pytest
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm import decontamination
from farebox.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def make_items_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def make_contaminated_corpus():
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, rng.randrange(1, 30), 40)) for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (None, generate_text(rng, 12)),
        (32, items[0][1]),
        items[1],
    ]
    items += [(33, "again " * 12), (34, "ünïcödé"), (35, "İstanbul ΟΔΟΣ")]
    texts = []
    for _ in range(80):
        leaked_words = (rng.choice(items)[1] or "").split()[rng.randrange(3) :]
        texts.append(
            f"{generate_text(rng, 15, 40)} {', '.join(leaked_words).upper()}.\n{generate_text(rng, 9, 40)}"
        )
    return with_edge_case_rows(texts), items


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(window=4, gram=1)]
)
def test_contamination_matches_brute_force(spark, winnowing):
    rows, items = make_contaminated_corpus()
    result_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items), winnowing
    )
    expected = brute_force.contamination(rows, items, winnowing.window)
    assert sort_rows(result_df.drop("spans").collect()) == sort_rows(expected)


def test_saturated_bitmap_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    rows, items = make_contaminated_corpus()
    result_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.contamination(rows, items)
    )


def test_match_requires_ten_consecutive_words(spark):
    words = NUMBER_WORDS.split()
    rows = [
        (1, " ".join(["so", *words[:10], "and", *words[1:]])),
        (2, " ".join(words[:9])),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, [(7, NUMBER_WORDS)])
    )
    assert sorted(result_df.collect()) == [
        (1, 23, 21, [(1, 11), (12, 23)], ["7"]),
        (2, 9, 0, [], []),
    ]


def test_window_shared_by_many_items_is_matched_once(spark, monkeypatch):
    match_counts = []
    original_search = decontamination._search

    def search_spy(*args):
        docs_df, matches_df = original_search(*args)
        match_counts.append(matches_df.count())
        return docs_df, matches_df

    monkeypatch.setattr(decontamination, "_search", search_spy)
    items = [(item_id, f"{NUMBER_WORDS} question{item_id}") for item_id in range(500)]
    rows = [(1, NUMBER_WORDS), (2, f"so {NUMBER_WORDS} question7")]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.contamination(rows, items)
    )
    assert match_counts == [3 + 4]


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    rows = [
        (1, NUMBER_WORDS),
        (1, "clean"),
        (None, NUMBER_WORDS),
        (None, None),
        (2, "fine"),
        (2, "fine"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"doc_key": F.lit(1), "n_hit": F.lit(2)}
    )
    decontaminated_df = drop_contaminated(
        docs_df, make_items_df(spark, [(7, NUMBER_WORDS)])
    )
    assert decontaminated_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] != NUMBER_WORDS]
    assert sort_rows(decontaminated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(7, NUMBER_WORDS)])
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, NUMBER_WORDS)]), make_items_df(spark, [])
    )
    assert result_df.collect() == [(1, 12, 0, [], [])]
