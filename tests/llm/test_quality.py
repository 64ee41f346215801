import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm.attention import train_network
from farebox.llm.quality import PASSAGE_WORDS, score_quality, train_quality_model
from farebox.llm.training import SampleLimits, collect_bounded_sample, sample_keys
from tests.llm.corpora import make_documents_df, generate_text, with_edge_case_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(rng):
    return " ".join(
        f"{word.upper()}!!$" for word in generate_text(rng, PASSAGE_WORDS).split()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])
    network = train_network(features, offsets, labels[:0])
    network.output[:] = rng.normal(size=len(network.output))

    def compute_loss():
        scores = network.forward(features, offsets).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for weights, gradient in zip(
        network, network.gradients(features, offsets, labels), strict=True
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_attention_identifies_spam_passage_using_only_document_labels(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, 200),
                    generate_spam(rng) if doc_id % 2 else generate_text(rng, 64),
                    generate_text(rng, 150),
                ]
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    model = train_quality_model(
        make_documents_df(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )

    clean_text = generate_text(rng, 12 * PASSAGE_WORDS)
    test_df = make_documents_df(
        spark, [(1, clean_text), (2, f"{clean_text} {generate_spam(rng)}")]
    )
    clean_row, spam_row = score_quality(test_df, model).orderBy("doc_id").collect()
    assert clean_row.score > 0.9 and spam_row.score < 0.1
    assert len(spam_row.attention) == 13 and spam_row.attention[-1] > 0.5


def test_model_trained_without_labels_gives_edge_case_rows_neutral_score(spark):
    rows = with_edge_case_rows(
        ["a", "b", "c", generate_text(random.Random(2), 100_000)]
    )
    docs_df = make_documents_df(spark, rows).withColumn("score", F.lit("mine"))
    model = train_quality_model(
        docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        0.5
    ] * len(rows)
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, "x" * 100, "rare" if doc_id < 8 else "common") for doc_id in range(400)
    ] * 2

    def collect_sample(limits, num_partitions):
        docs_df = make_documents_df(spark, rows, num_partitions)
        return collect_bounded_sample(
            docs_df, sample_keys(docs_df, "doc_id", limits.rows, "lang"), limits
        )

    row_limited = collect_sample(SampleLimits(30, 10_000), 1)
    byte_limited = collect_sample(SampleLimits(30, 1250), 5)
    assert (
        row_limited.num_rows == 30
        and row_limited["lang"].to_pylist().count("rare") == 8
    )
    assert byte_limited.to_pylist() == row_limited.to_pylist()[:12]
