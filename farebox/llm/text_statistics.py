"""Per-document quality signals: counts of symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farebox.llm import arrays
from farebox.llm.batches import Columns
from farebox.llm.words import NOT_SPACE, TextBuffer, Words, build_byte_mask, hash_ngrams

SYMBOLS = build_byte_mask(b"#*$%&|<>")
REPEAT_WINDOW = 5
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_text_statistics(text: pa.Array) -> Columns:
    """Compute the `STATISTICS_SCHEMA` columns for a batch of texts.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by
    a 5-gram that occurs more than once in the text, including its first occurrence.
    """
    texts = TextBuffer(text)
    words = texts.words(NOT_SPACE)
    continuation_bytes = texts.count((texts.data & 0xC0) == 0x80)
    is_repeated = repeated_window_mask(words, words.hashes(), REPEAT_WINDOW)
    return {
        "n_words": words.counts(),
        "word_chars": arrays.segment_sums(words.lengths, words.offsets)
        - continuation_bytes,
        "n_symbols": texts.count(SYMBOLS.take(texts.data)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": arrays.segment_sums(is_repeated, words.offsets),
    }


def repeated_window_mask(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
    starts = words.window_starts(ngram_size)
    salted_hashes = hashes ^ np.repeat(
        arrays.mix64(np.arange(len(words.texts))), words.counts()
    )
    ngram_hashes = hash_ngrams(salted_hashes, ngram_size)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(sorted_hashes[~arrays.run_start_mask(sorted_hashes)])
    starts = starts[
        pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    mask = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        mask[starts + offset] = True
    return mask


def split_lines(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lines and return the flattened lines with per-text offsets."""
    lines = pc.split_pattern(text.fill_null(""), "\n")
    return lines.flatten(), arrays.lengths_to_offsets(lines.value_lengths().to_numpy())


def _count_duplicate_lines(text: pa.Array) -> np.ndarray:
    lines, offsets = split_lines(text)
    line_keys = (
        arrays.owners(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    return arrays.segment_sums(
        has_word & ~arrays.first_occurrence_mask(line_keys), offsets
    )
