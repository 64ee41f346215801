"""Predefined corpus reports, each applying one operator to a full table in a data directory.

Texts and id lists are reported as SHA-256 digests so that runs are cheap to compare. Call the
operators directly to get the full texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, tables
from farebox.llm.decontamination import find_contamination
from farebox.llm.jaccard_join import JaccardJoinConfig, find_similarity_groups
from farebox.llm.language import identify_language, train_language_model
from farebox.llm.line_frequency import apply_line_rules
from farebox.llm.main_text import extract_main_text, train_block_classifier
from farebox.llm.pii import bootstrap_detector, detect_pii
from farebox.llm.pii_patterns import BASE_KINDS
from farebox.llm.quality import score_quality, train_quality_model
from farebox.llm.substring_dedup import remove_duplicate_substrings
from farebox.llm.training import is_held_out
from farebox.llm.vocabulary import Vocabulary

QUALITY_SCORE_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document fall in benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        tables.read_documents(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the quality filters after removing per-host boilerplate lines."""
    rule_results = apply_line_rules(
        tables.read_documents(spark, data_dir).select("doc_id", "text", "source")
    )
    return rule_results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_lines_removed", "n_words_left"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    config = JaccardJoinConfig(shingle_words=4, similarity=0.85)
    return find_similarity_groups(tables.read_documents(spark, data_dir), config)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a quarter of the documents for evaluation."""
    docs = _read_texts(spark, data_dir)
    labels = tables.read_quality_labels(spark, data_dir).filter(~is_held_out())
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), load_default_vocabulary()
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating 100-byte substrings, keeping first occurrences."""
    return remove_duplicate_substrings(
        tables.read_documents(spark, data_dir), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    model = train_language_model(
        tables.read_documents(spark, data_dir).filter(~is_held_out())
    )
    predictions = identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. Counts include only strict pattern matches."""
    docs = _read_texts(spark, data_dir)
    detections = detect_pii(docs, bootstrap_detector(docs))

    def count_base_spans(kind: str) -> Column:
        return _array_size(F.filter("base", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    def format_spans(column_name: str) -> Column:
        span_strings = F.transform(
            column_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        _sha256(format_spans("base")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = tables.read_pages(spark, data_dir)
    extracted = extract_main_text(pages, train_block_classifier(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used by the reports from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_documents(spark, data_dir).select("doc_id", "text")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _sha256(column: Column) -> Column:
    return F.sha2(column, 256)
