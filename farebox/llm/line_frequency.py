"""Cross-document quality rules that remove boilerplate by per-host line frequency.

Menus, notices and signatures recur on many pages of a site. They are detected by each line's
document frequency within its host and removed. Documents with too little text left are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.frames import MAX_BROADCAST_BYTES, join_lookup
from farebox.llm import arrays, batches
from farebox.llm.batches import Columns
from farebox.llm.tables import document_key, materialize
from farebox.llm.text_statistics import (
    STATISTICS_SCHEMA,
    split_lines,
    compute_text_statistics,
)
from farebox.llm.words import LOWER_ALPHANUMERIC, NOT_SPACE, TextBuffer, hash_sequences
from farebox.sources.workspace import scratch_folder

_RESULT_SCHEMA = (
    f"{STATISTICS_SCHEMA}, base_failed boolean, clean_text string, n_lines_removed long, "
    "n_words_left long, depleted boolean, kept boolean"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than `max_documents` of its host's documents and in more
    than `max_share` of them. A document is `depleted` if removal leaves fewer than `min_words` words
    or less than `min_share_left` of its words. Regardless of boilerplate, it is `base_failed` if it
    started with fewer than `min_words` words or has more than `max_repeat_percent` of them in
    repeated phrases.
    """

    max_documents: int = 3
    max_share: float = 0.005
    min_share_left: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_line_rules(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    host_col: str = "source",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `clean_text`, with the host's boilerplate lines removed, and a `kept` flag.

    Also adds the counts from `compute_text_statistics`, n_lines_removed, n_words_left, and the
    rejection flags `base_failed` and `depleted`. Line matching ignores case, ASCII punctuation,
    whitespace and digit values; a line that is empty after normalisation is never removed. Null
    hosts are treated as one host. Rows with the same id and text count as one document. Null texts
    are rejected.

    The texts are not shuffled as long as the boilerplate hashes fit in `max_broadcast_bytes`.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch_dir:
        documents = materialize(
            _hash_document_lines(docs, host_col).distinct(), scratch_dir
        )
        lines = documents.select("host", "doc_key", F.explode("lines").alias("line"))
        host_sizes = materialize(
            documents.groupBy("host").agg(F.count("*").alias("size")), scratch_dir
        )
        boilerplate = materialize(
            _find_boilerplate_lines(lines, host_sizes, rules), scratch_dir
        )
        if 8 * boilerplate.count() <= max_broadcast_bytes:
            broadcast_hashes = spark.sparkContext.broadcast(
                np.sort(boilerplate.toArrow()["line"].to_numpy())
            )
            return batches.with_batch_columns(
                docs,
                ["text", host_col],
                lambda text, hosts: _evaluate_batch(
                    text, hosts, broadcast_hashes.value, rules
                ),
                _RESULT_SCHEMA,
            )
        matches = (
            lines.join(boilerplate, "line")
            .groupBy("doc_key")
            .agg(F.collect_set("line"))
        )
        matches = materialize(matches.toDF("doc_key", "n_lines_removed"))

    # `n_lines_removed` temporarily holds the matched hashes, so the output count overwrites them.
    docs = docs.drop("n_lines_removed")
    joined = docs.join(matches, document_key(docs) == matches["doc_key"], "left").drop(
        matches["doc_key"]
    )
    return batches.with_batch_columns(
        joined,
        ["text", host_col, "n_lines_removed"],
        lambda text, hosts, hashes: _evaluate_batch(
            text, hosts, np.sort(hashes.flatten().to_numpy()), rules
        ),
        _RESULT_SCHEMA,
    )


def _hash_document_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return the distinct line hashes of each document."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        lines, offsets = split_lines(batches.readable(batch["text"]))
        hashes = _hash_lines(lines, offsets, batch["host"])
        doc_idx = arrays.owners(offsets)
        keep_mask = (hashes != 0) & arrays.first_occurrence_mask(
            hashes ^ arrays.mix64(doc_idx).view(np.int64)
        )
        doc_offsets = arrays.lengths_to_offsets(arrays.segment_sums(keep_mask, offsets))
        return {
            "doc_key": batch["doc_key"],
            "host": _hash_hosts(batch["host"]).view(np.int64),
            "lines": arrays.to_list_array(hashes[keep_mask], doc_offsets),
        }

    keyed = docs.select(
        document_key(docs).alias("doc_key"), F.col(host_col).alias("host"), "text"
    )
    return batches.map_batches(
        keyed, hash_batch, "doc_key binary, host long, lines array<long>"
    )


def _find_boilerplate_lines(
    lines: DataFrame, host_sizes: DataFrame, rules: LineRules
) -> DataFrame:
    frequent_lines = (
        lines.groupBy("host", "line")
        .count()
        .filter(F.col("count") > rules.max_documents)
    )
    with_host_size = join_lookup(frequent_lines, host_sizes, ["host"])
    return with_host_size.filter(
        F.col("count") > rules.max_share * F.col("size")
    ).select("line")


def _hash_hosts(hosts: pa.Array) -> np.ndarray:
    names = TextBuffer(hosts.cast(pa.string()))
    return names.hash_spans(names.offsets[:-1], np.diff(names.offsets))


def _hash_lines(lines: pa.Array, offsets: np.ndarray, hosts: pa.Array) -> np.ndarray:
    """Hash each normalised line with its host. Lines that are empty after normalisation hash to 0."""
    normalised = TextBuffer(pc.utf8_lower(lines))
    normalised.data[(normalised.data >= ord("0")) & (normalised.data <= ord("9"))] = (
        ord("0")
    )
    words = normalised.words(LOWER_ALPHANUMERIC)
    hashes = hash_sequences(words.hashes(), words.offsets)
    hashes ^= np.repeat(_hash_hosts(hosts), np.diff(offsets))
    return np.where(words.counts() > 0, hashes.view(np.int64), 0)


def _evaluate_batch(
    text: pa.Array, hosts: pa.Array, boilerplate_hashes: np.ndarray, rules: LineRules
) -> Columns:
    lines, offsets = split_lines(text)
    is_boilerplate = (
        arrays.lookup_sorted(_hash_lines(lines, offsets, hosts), boilerplate_hashes)
        >= 0
    )
    n_removed = arrays.segment_sums(is_boilerplate, offsets)
    removed_word_counts = (
        TextBuffer(lines.filter(is_boilerplate)).words(NOT_SPACE).counts()
    )
    clean_lines = arrays.to_list_array(
        lines.filter(~is_boilerplate), offsets - arrays.lengths_to_offsets(n_removed)
    )

    stats = compute_text_statistics(text)
    n_words = stats["n_words"]
    n_words_left = n_words - arrays.segment_sums(
        removed_word_counts, arrays.lengths_to_offsets(n_removed)
    )
    is_repetitive = 100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = n_words_left < np.maximum(
        rules.min_words, rules.min_share_left * n_words
    )
    depleted = (n_removed > 0) & is_too_short
    return {
        **stats,
        "base_failed": base_failed,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
        "n_lines_removed": n_removed,
        "n_words_left": n_words_left,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
