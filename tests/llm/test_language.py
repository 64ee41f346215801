import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import crf
from farebox.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tests.llm.corpora import make_documents_df, with_edge_case_rows

# Three synthetic languages that all share the word "ok".
SYLLABLES = {
    "ka": ["ka", "ki", "ro", "mu", "te"],
    "zé": ["zé", "lü", "ô", "pha", "xi"],
    "да": ["да", "но", "ри"],
}


def generate_language_text(rng, language, n_words):
    def generate_word():
        return "".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4)))

    return " ".join("ok" if i % 7 == 3 else generate_word() for i in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_language_text(rng, language, 60), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "none"),
        (101, "1234", "digits"),
        (None, "abc", "lost"),
        (102, "x", None),
    ]
    return train_language_model(make_documents_df(spark, rows))


@pytest.mark.parametrize("stride", [1, 2, 64])
def test_forward_backward_matches_brute_force(stride):
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 1, 5, 8]
    marginals = np.zeros((3, 8))
    counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = [np.array(path) for path in product(range(3), repeat=end - start)]
        path_weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(
            paths, path_weights / path_weights.sum(), strict=True
        ):
            marginals[path, positions] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(
        crf.compute_potentials(scores), transitions, np.array(offsets), stride
    )
    assert np.allclose(actual.marginals, marginals) and np.allclose(
        actual.transition_counts, counts
    )


@pytest.mark.parametrize("stickiness", [0, 4, 14])
def test_forward_backward_is_stride_invariant_for_long_and_empty_sequences(stickiness):
    potentials = crf.compute_potentials(
        np.random.default_rng(5).normal(0, 0.1, (900, 3))
    )
    transitions = stickiness * np.eye(3)
    offsets = np.array([0, 0, 700, 700, 701, 900, 900])
    unchunked, chunked = (
        crf.forward_backward(potentials, transitions, offsets, stride)
        for stride in (900, 7)
    )
    assert all(
        np.allclose(a, b, rtol=1e-9, atol=0)
        for a, b in zip(unchunked, chunked, strict=True)
    )


def test_strong_emission_propagates_to_both_ends_of_long_sequence():
    scores = np.zeros((3000, 2))
    scores[1500, 1] = 20
    actual = crf.forward_backward(
        crf.compute_potentials(scores), 14 * np.eye(2), np.array([0, 3000])
    )
    assert actual.marginals[1].min() > 0.99


def test_detects_language_switch_and_labels_shared_words_from_context(spark, model):
    rng = random.Random(3)
    first = generate_language_text(rng, "zé", 20)
    second = generate_language_text(rng, "да", 1300)
    row = identify_language(
        make_documents_df(spark, [(1, f"{first} - {second.upper()}")]), model
    ).first()
    assert row.lang_pred == "да" and row.score == pytest.approx(1300 / 1320, abs=0.01)
    assert row.spans == [(0, len(first), "zé"), (len(first) + 3, len(row.text), "да")]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["ka", "漢字", "²½ 😀", "ka ki"])
    actual = identify_language(
        make_documents_df(spark, rows).withColumn("score", F.lit("x")), model
    ).collect()
    assert len(actual) == len(rows) and sorted(model.languages) == sorted(SYLLABLES)
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert (
        identify_language(make_documents_df(spark, [(1, None)]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_drops_texts_without_dominant_language(spark, model):
    rng = random.Random(4)
    multilingual_text = " ".join(
        generate_language_text(rng, language, 30) for language in SYLLABLES
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_language_text(rng, "ka", 9)),
            (2, multilingual_text),
            (3, "42"),
            (4, None),
        ],
    )
    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [1]


def test_model_trained_on_empty_table_does_not_drop_all_documents(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "ka"), (2, "1")])
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in drop_unidentified(docs_df, empty_model).collect()
    ] == [1]
