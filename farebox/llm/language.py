"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, n-grams and lexicon entry. Learned transitions use neighbouring
words to disambiguate words shared by several languages, segmenting code-switched text into spans.
Only document-level labels are available, so the CRF trains on synthetic sequences built by
concatenating runs of words from the labelled documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.llm import arrays, batches, crf
from farebox.llm.batches import Columns
from farebox.llm.training import Adam, SampleLimits, collect_bounded_sample, sample_keys
from farebox.llm.words import TextBuffer, Words, build_byte_mask

UNDETERMINED = "und"
# Keeps the broadcast weights within 64 MB.
MAX_LANGUAGES = 256

_ASCII_LETTERS = build_byte_mask(string.ascii_letters.encode())
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (1, 2, 3)
_FEATURE_BITS = 16
_MIN_LEXICON_COUNT = 3
_PURITY_BINS = 4

_TRAINING_STEPS = 150
_RUNS_PER_STEP = 100
_MEAN_RUN_WORDS = 24
_TRAINING_CHAIN_WORDS = 48
_LEARNING_RATE = 0.05

_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights indexed by hashed feature and language, plus a lexicon of sorted word hashes.

    Each lexicon entry encodes a word's most likely language and how specific it is to that language.
    """

    languages: list[str]
    lexicon: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: Words, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word-level and byte-level (n-gram) feature ids for the words at `word_idx`."""
        texts = words.texts
        starts = words.starts[word_idx]
        lengths = words.lengths[word_idx]
        lexicon_idx = arrays.lookup_sorted(
            texts.hash_spans(starts, lengths), self.lexicon
        )
        word_features = [np.append(self.entries, -1)[lexicon_idx]]
        for size in (np.minimum(lengths, size) for size in _AFFIX_BYTES):
            word_features += [
                texts.read(starts, size),
                texts.read(starts + lengths - size, size),
            ]
        positions = arrays.concat_ranges(starts, lengths)
        suffixes = texts.read(
            positions, np.repeat(starts + lengths, lengths) - positions
        )
        byte_features = [suffixes & (256**size - 1) for size in _GRAM_BYTES]
        hashed = [
            arrays.mix64(values, seed)
            for seed, values in enumerate(word_features + byte_features)
        ]
        feature_ids = [
            (values >> 64 - _FEATURE_BITS).view(np.int64) for values in hashed
        ]
        return np.array(feature_ids[: len(word_features)]), np.array(
            feature_ids[len(word_features) :]
        )

    def factors(
        self, word_features: np.ndarray, byte_features: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        word_scores, byte_scores = (
            sum(self.weights.take(row, axis=0) for row in rows)
            for rows in (word_features, byte_features)
        )
        return crf.compute_potentials(
            word_scores
            + arrays.segment_sums(byte_scores, arrays.lengths_to_offsets(lengths))
        )


def train_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(2000)
) -> LanguageModel:
    """Train a model to predict `lang` on a sample within `limits`, with an equal quota per language.

    Rows with a null id, language or text are ignored. If no rows remain, the model has no languages.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    sample = collect_bounded_sample(
        labelled, sample_keys(labelled, "doc_id", limits.rows, "lang"), limits
    )
    sample = sample.filter(_tokenize(sample["text"]).counts() > 0).sort_by("lang")
    words = _tokenize(sample["text"])
    encoded_langs = sample["lang"].dictionary_encode()
    labels = np.repeat(encoded_langs.indices.to_numpy(), words.counts())
    n_languages = len(encoded_langs.dictionary)
    if n_languages > MAX_LANGUAGES:
        raise SettingError(
            f"At most {MAX_LANGUAGES} languages can be learned, not {n_languages}"
        )
    model = LanguageModel(
        encoded_langs.dictionary.to_pylist(),
        *_build_lexicon(words, labels, n_languages),
        weights=np.zeros((1 << _FEATURE_BITS, n_languages), np.float32),
        transitions=np.zeros((n_languages, n_languages), np.float32),
    )
    if n_languages:
        _fit(model, words, labels)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its expected fraction of the words as `score`, and per-language `spans`.

    Each text is decoded as one sequence regardless of length. Span offsets are in code points, end
    exclusive. Null texts and texts with no letters get `und` with score 0, as does every text if
    the model has no languages.
    """
    broadcast_model = batches.broadcast_model(docs.sparkSession, model)
    return batches.with_batch_columns(
        docs,
        ["text"],
        lambda text: _predict_batch(text, broadcast_model.value),
        _SCHEMA,
        _batch_bytes(model),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, with all their columns, whose predicted language scores at least `min_score`.

    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    broadcast_model = batches.broadcast_model(docs.sparkSession, model)

    def is_identified(text: pa.Array) -> np.ndarray:
        scores = _predict_batch(text, broadcast_model.value)["score"]
        return (scores > 0) & (scores >= min_score)

    return batches.filter_batches(docs, "text", is_identified, _batch_bytes(model))


def _batch_bytes(model: LanguageModel) -> int:
    return 4 * batches.BATCH_BYTES // max(len(model.languages), 4)


def _tokenize(text: pa.Array) -> Words:
    """Lowercase the text and split it into runs of Unicode letters."""
    texts = TextBuffer(pc.utf8_lower(text))
    is_letter = _ASCII_LETTERS.take(texts.data)
    non_ascii_idx = np.flatnonzero(texts.data >= 0x80)
    characters = np.frombuffer(
        texts.data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    is_letter[non_ascii_idx] = np.char.isalpha(characters)[
        np.cumsum(texts.data[non_ascii_idx] >= 0xC0) - 1
    ]
    return texts.runs(is_letter)


def _build_lexicon(
    words: Words, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, vocab_ids, counts = np.unique(
        words.hashes(), return_inverse=True, return_counts=True
    )
    is_frequent = counts >= _MIN_LEXICON_COUNT
    in_lexicon = is_frequent[vocab_ids]
    frequencies = np.zeros((is_frequent.sum(), max(n_languages, 1)))
    indices = ((np.cumsum(is_frequent) - 1)[vocab_ids[in_lexicon]], labels[in_lexicon])
    np.add.at(frequencies, indices, 1 / np.bincount(labels)[labels[in_lexicon]])
    purity_bins = np.ceil(
        _PURITY_BINS * frequencies.max(axis=1) / frequencies.sum(axis=1)
    ).astype(np.int64)
    return hashes[is_frequent], frequencies.argmax(axis=1) * _PURITY_BINS + purity_bins


def _fit(model: LanguageModel, words: Words, labels: np.ndarray) -> None:
    """Fit the model by maximum likelihood on synthetic sequences. `words` must be sorted by language."""
    rng = np.random.default_rng(0)
    n_languages = len(model.languages)
    lang_offsets = arrays.run_offsets(labels)
    optimiser = Adam([model.weights, model.transitions])
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False
    ).tolist():
        run_langs = rng.integers(n_languages, size=_RUNS_PER_STEP)
        run_starts = rng.integers(lang_offsets[run_langs], lang_offsets[run_langs + 1])
        run_lengths = rng.geometric(1 / _MEAN_RUN_WORDS, _RUNS_PER_STEP)
        word_idx = arrays.concat_ranges(
            run_starts,
            np.minimum(run_lengths, lang_offsets[run_langs + 1] - run_starts),
        )
        targets = labels[word_idx]
        lengths = words.lengths[word_idx]
        sequence_offsets = np.append(
            np.arange(0, len(word_idx), _TRAINING_CHAIN_WORDS), len(word_idx)
        )

        word_features, byte_features = model.features(words, word_idx)
        potentials = model.factors(word_features, byte_features, lengths)
        emission_grad, transition_grad = crf.forward_backward(
            potentials, model.transitions, sequence_offsets
        )
        emission_grad[targets, np.arange(len(targets))] -= 1
        non_start_idx = np.setdiff1d(np.arange(len(targets)), sequence_offsets)
        np.subtract.at(
            transition_grad, (targets[non_start_idx - 1], targets[non_start_idx]), 1
        )

        features = np.concatenate([word_features, byte_features], axis=None)
        positions = np.arange(len(targets))
        feature_to_word = np.concatenate(
            [positions] * len(word_features)
            + [np.repeat(positions, lengths)] * len(byte_features)
        )
        weight_grad = [
            np.bincount(features, row[feature_to_word], len(model.weights))
            for row in emission_grad
        ]
        optimiser.step(
            [np.stack(weight_grad, axis=1, dtype=np.float32), transition_grad],
            learning_rate,
        )


def _predict_batch(text: pa.Array, model: LanguageModel) -> Columns:
    if not model.languages:
        n_rows = len(text)
        return {
            "lang_pred": [UNDETERMINED] * n_rows,
            "score": np.zeros(n_rows),
            "spans": [[]] * n_rows,
        }
    words = _tokenize(text)
    encoded_words = pa.array(words.hashes()).dictionary_encode()
    vocab_ids = encoded_words.indices.to_numpy()
    unique_idx = np.empty(len(encoded_words.dictionary), np.int64)
    unique_idx[vocab_ids] = np.arange(len(words))
    potentials = model.factors(
        *model.features(words, unique_idx), words.lengths[unique_idx]
    )
    potentials = potentials.take(vocab_ids, axis=1)
    marginals = crf.forward_backward(
        potentials, model.transitions, words.offsets
    ).marginals

    expected_counts = np.array(
        [arrays.segment_sums(row, words.offsets) for row in marginals], float
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    predictions = np.where(
        words.counts() > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    return {
        "lang_pred": lang_names.take(predictions),
        "score": expected_counts.max(axis=0)
        / np.maximum(expected_counts.sum(axis=0), 1),
        "spans": _build_language_spans(words, marginals.argmax(axis=0), lang_names),
    }


def _build_language_spans(
    words: Words, labels: np.ndarray, lang_names: pa.Array
) -> pa.Array:
    """Merge consecutive words with the same label into a list of spans for each text."""
    doc_idx = arrays.owners(words.offsets)
    run_offsets = arrays.run_offsets(doc_idx * len(lang_names) + labels)
    first_word = run_offsets[:-1]
    last_word = run_offsets[1:] - 1
    continuation_idx = np.flatnonzero((words.texts.data & 0xC0) == 0x80)
    doc_offsets = words.texts.offsets[doc_idx[first_word]]
    byte_offsets = np.stack(
        [
            doc_offsets,
            words.starts[first_word],
            words.starts[last_word] + words.lengths[last_word],
        ]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        continuation_idx, byte_offsets
    )
    fields = [start - doc_start, end - doc_start, lang_names.take(labels[first_word])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return arrays.to_list_array(spans, np.searchsorted(first_word, words.offsets))
