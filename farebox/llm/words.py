"""Vectorised tokenisation and hashing: texts share one byte array, and words are spans in it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farebox.llm import arrays


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `members`."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")
# Digits, lowercase letters and all bytes of non-ASCII characters.
LOWER_ALPHANUMERIC = build_byte_mask(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """The concatenated UTF-8 bytes of a string or binary column. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        self.offsets = offsets - offsets[0]
        padded = np.zeros(self.offsets[-1] + 8, np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]]
        # Strided view of the eight bytes starting at each position, as a little-endian uint64.
        self.octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def read(self, starts: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span as a uint64."""
        return self.octets[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        hashes = arrays.mix64(
            self.read(starts, lengths) + lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, chunk_counts)
        chunk_offsets = 8 * arrays.concat_ranges(1, chunk_counts)
        chunks = self.read(
            starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        ) ^ arrays.mix64(chunk_offsets)
        hashes[long_spans] += arrays.segment_sums(
            arrays.mix64(chunks), arrays.lengths_to_offsets(chunk_counts)
        )
        return hashes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self, alphabet: np.ndarray) -> "Words":
        """Tokenise into maximal runs of bytes in `alphabet`, a table from `build_byte_mask`."""
        return self.runs(alphabet.take(self.data))

    def runs(self, mask: np.ndarray) -> "Words":
        """Find the maximal runs of bytes where `mask` is true. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Words(self, starts, ends - starts, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans indexed across a batch of texts; `offsets` delimits the words of each text."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hash_spans(self.starts, self.lengths)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within one text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - size + 1, 0)
        )

    def spell(self, start_indices: np.ndarray, size: int) -> pa.Array:
        """Return the text of the `size`-word windows at `start_indices`, with a space after each word."""
        word_indices = (start_indices[:, None] + np.arange(size)).ravel()
        padded_lengths = self.lengths[word_indices] + 1
        offsets = arrays.lengths_to_offsets(padded_lengths)
        content = self.texts.data.take(
            arrays.concat_ranges(self.starts[word_indices], padded_lengths), mode="clip"
        )
        content[offsets[1:] - 1] = ord(" ")
        return arrays.to_binary_array(content, offsets[::size])


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of `size` consecutive hashes, indexed by its start position."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(size):
        combined *= arrays.GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return arrays.mix64(combined)


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment."""
    positions = arrays.concat_ranges(0, np.diff(offsets)).astype(np.uint64)
    return arrays.segment_sums(
        arrays.mix64(hashes + positions * arrays.GOLDEN_GAMMA), offsets
    )
