"""Most-significant-digit (MSD) radix sort of suffixes, limited to a fixed prefix length."""

import numpy as np

from farebox.llm import arrays
from farebox.llm.words import TextBuffer

# Sort keys pack a group id into the high 24 bits and a radix digit into the low five bytes.
DIGIT_BYTES = 5
MAX_SUFFIXES = 1 << 24


def group_suffixes_by_prefix(
    texts: TextBuffer, starts: np.ndarray, group_ids: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at `starts` that share their first `prefix_length` bytes.

    Suffixes are compared only within a contiguous run of equal `group_ids`. Each pass sorts and
    splits every group by its next digit. Singleton groups hold unique suffixes and are dropped.

    Returns the indices of the remaining suffixes in sorted order and a mask of group starts. The
    sort is stable, so each group starts with its earliest suffix in input order.
    """
    if len(starts) >= MAX_SUFFIXES:
        raise ValueError(f"Fewer than {MAX_SUFFIXES} suffixes can be sorted at once")
    indices, is_group_start = _drop_singletons(
        np.arange(len(starts)), arrays.run_start_mask(group_ids)
    )
    for offset in range(0, prefix_length, DIGIT_BYTES):
        if not len(indices):
            break
        digits = texts.read(
            starts[indices] + offset, min(DIGIT_BYTES, prefix_length - offset)
        ).byteswap()
        keys = (np.cumsum(is_group_start, dtype=np.uint64) << 8 * DIGIT_BYTES) | (
            digits >> 24
        )
        order = np.argsort(keys, kind="stable")
        indices, is_group_start = _drop_singletons(
            indices[order], arrays.run_start_mask(keys[order])
        )
    return indices, is_group_start


def _drop_singletons(
    indices: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    return indices[has_duplicate], is_group_start[has_duplicate]
