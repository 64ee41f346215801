"""Document quality scoring with attention-based multiple-instance learning.

Document-level labels do not identify which passages are low quality. Each text is therefore treated
as a bag of passages, and an attention network learns how to weight them so that a single bad
passage need not be averaged out in a long document.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm import arrays, batches
from farebox.llm.attention import AttentionNetwork, train_network
from farebox.llm.batches import Columns
from farebox.llm.text_statistics import repeated_window_mask
from farebox.llm.training import SampleLimits, collect_bounded_sample, sample_keys
from farebox.llm.words import NOT_SPACE, TextBuffer, build_byte_mask

PASSAGE_WORDS = 64

# Character classes for the byte histogram. All other bytes, mostly non-ASCII, fall into group 0.
_BYTE_GROUPS = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n"),
    *string.punctuation,
)
_BYTE_TO_GROUP = sum(
    n * build_byte_mask(group.encode()) for n, group in enumerate(_BYTE_GROUPS, 1)
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64


@dataclass(frozen=True)
class QualityModel:
    """An attention network and the mean passage feature vector used to centre its inputs."""

    network: AttentionNetwork
    centre: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train on a sample, capped by `limits`, of the documents in `labels` (doc_id, quality).

    Null ids and labels other than 0 or 1 are ignored, and conflicting labels are averaged. With
    no training data, the model scores every text 0.5.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    doc_labels = doc_labels.toDF("doc_id", "label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = doc_labels.join(
        F.broadcast(sample_keys(doc_labels, "doc_id", limits.rows)), "doc_id"
    )
    sample = collect_bounded_sample(
        docs.select("doc_id", "text"), sampled_labels, limits
    )

    sample_batches = list(batches.rebatch([sample], batches.BATCH_BYTES)) or [sample]
    feature_batches = [
        extract_passage_features(batch["text"]) for batch in sample_batches
    ]
    features = np.concatenate([features for features, _ in feature_batches])
    offsets = arrays.lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in feature_batches])
    )
    feature_means = features.sum(axis=0) / max(len(features), 1)
    network = train_network(
        features - feature_means, offsets, sample["label"].to_numpy()
    )
    return QualityModel(network, feature_means)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability of label 1, in a single pass without a shuffle.

    Also adds `attention`, the weight of each passage of `PASSAGE_WORDS` words in the full text.
    A text that is null or has no words is scored as one empty passage.
    """

    def score_batch(text: pa.Array) -> Columns:
        features, offsets = extract_passage_features(text)
        result = model.network.forward(features - model.centre, offsets)
        return {
            "score": result.scores,
            "attention": arrays.to_list_array(result.attention, offsets),
        }

    return batches.with_batch_columns(
        docs, ["text"], score_batch, "score double, attention array<double>"
    )


def extract_passage_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each document.

    Features include histograms of character classes, word lengths and hashed words, repetition
    within the passage and across the document, and passage and document length.
    """
    texts = TextBuffer(text)
    words = texts.words(NOT_SPACE)
    hashes = words.hashes()
    word_counts = words.counts()
    offsets = arrays.lengths_to_offsets(np.maximum(-(-word_counts // PASSAGE_WORDS), 1))
    n_passages = offsets[-1]
    doc_indices = arrays.owners(words.offsets)
    passage_indices = (
        offsets[doc_indices] + arrays.concat_ranges(0, word_counts) // PASSAGE_WORDS
    )

    byte_offsets = np.zeros(n_passages + 1, np.int64)
    is_passage_start = arrays.run_start_mask(passage_indices)
    byte_offsets[passage_indices[is_passage_start]] = words.starts[is_passage_start]
    byte_offsets[offsets] = texts.offsets

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            rows * n_bins + bins, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    byte_groups = _BYTE_TO_GROUP.take(texts.data)
    features = [
        np.sqrt(
            compute_frequencies(
                arrays.owners(byte_offsets), byte_groups, len(_BYTE_GROUPS) + 1
            )
        ),
        np.sqrt(
            compute_frequencies(
                passage_indices,
                np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            )
        ),
        compute_frequencies(
            passage_indices, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        compute_frequencies(
            passage_indices,
            arrays.first_occurrence_mask(hashes ^ arrays.mix64(passage_indices)),
            2,
        ),
        compute_frequencies(
            passage_indices,
            arrays.first_occurrence_mask(hashes ^ arrays.mix64(doc_indices)),
            2,
        ),
        compute_frequencies(passage_indices, repeated_window_mask(words, hashes, 4), 2),
        np.bincount(passage_indices, minlength=n_passages)[:, None] / PASSAGE_WORDS,
        np.log10(1 + word_counts)[arrays.owners(offsets), None] / 2,
    ]
    return np.hstack(features), offsets
