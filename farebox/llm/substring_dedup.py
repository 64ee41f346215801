"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

Whether an N-byte window is a duplicate depends only on the first N bytes of each suffix, so `radix`
sorts to that depth, and its groups of equal prefixes are exactly the duplicate windows. Matches are
decided by comparing bytes; hashes are used only for partitioning.

The partition key acts as the sort's leading digit. It comes from the window's anchor (minimizer):
its short substring with the smallest hash. Equal windows have the same anchor at the same offset.
Adjacent windows usually share an anchor, so they are shuffled together as one window run. A run
whose anchor occurs only once in the corpus cannot have duplicates and skips the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.llm import arrays, batches, radix
from farebox.llm.batches import Columns
from farebox.llm.blocks import Blocks, TotalsLookup
from farebox.llm.tables import get_shuffle_partitions
from farebox.llm.tally import Aggregator
from farebox.llm.words import TextBuffer

_WINDOW_RUN_SCHEMA = (
    "route int, doc_id long, text_hash int, block long, start int, windows int, lead int, "
    "bytes binary"
)
_DUPLICATE_RUN_SCHEMA = "block long, start int, windows int"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)

_WINDOW_RUNS_PER_BATCH = 100_000
_SORT_BYTES = 6 * 1024 * 1024
_MIN_HOT_KEY_COUNT = 500


@dataclass(frozen=True)
class _Stretches:
    """Runs of consecutive windows sharing an anchor; `leads` is its offset in the first window."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index) -> "_Stretches":
        return _Stretches(*(column[index] for column in vars(self).values()))


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    max_group: int = 100_000,
    block_bytes: int = batches.BATCH_BYTES,
) -> DataFrame:
    """Remove every span of `window` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller offset in the same document. Occurrences may
    overlap but never cross documents, and are matched against the original input. Null ids sort
    last. Rows that share an id are ordered by text hash, and among identical rows one is treated
    as the first occurrence.

    Returns doc_id, n_bytes, `spans` (the removed byte ranges, end exclusive) and `kept`, which is
    binary because a removal may split a multi-byte character. Other columns are ignored.

    To limit skew, when an anchor has more than `max_group` runs, or more than one task's share, its
    windows are partitioned individually by a hash of their full content. Neither this nor
    `block_bytes` affects the result.
    """
    if window < 1:
        raise SettingError("The window must be at least one byte long")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    keyed_docs = docs.select(doc_id, F.hash("text").alias("text_hash"), "text")
    blocks = Blocks.pack(keyed_docs, block_bytes=block_bytes)
    runs_per_partition = blocks.total_bytes // (window * get_shuffle_partitions(docs))
    skew_threshold = min(max_group, max(_MIN_HOT_KEY_COUNT, runs_per_partition))

    def extract_anchors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        anchors = _split_window_runs(TextBuffer(rows["text"]), window).anchors
        return anchors, np.ones(len(anchors), np.int64)

    def emit_runs(
        block: int, rows: pa.RecordBatch, lookup_totals: TotalsLookup
    ) -> Iterator[Columns]:
        return _find_shared_window_runs(
            block, _sort_in_corpus_order(rows), lookup_totals, window, skew_threshold
        )

    def deduplicate(
        block: int, rows: pa.RecordBatch, duplicates: pa.Table
    ) -> Iterator[Columns]:
        yield _remove_duplicate_spans(_sort_in_corpus_order(rows), duplicates, window)

    sorted_runs = (
        blocks.map_with_totals(
            extract_anchors, Aggregator(np.add, np.int32), emit_runs, _WINDOW_RUN_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions(
            "route", F.asc_nulls_last("doc_id"), "text_hash", "block", "start"
        )
    )
    duplicates = batches.map_partitions(
        sorted_runs,
        lambda parts: _find_duplicate_runs(parts, window),
        _DUPLICATE_RUN_SCHEMA,
    )
    return blocks.map_with(duplicates, deduplicate, _RESULT_SCHEMA)


def _sort_in_corpus_order(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _split_window_runs(texts: TextBuffer, window: int) -> _Stretches:
    """Group windows into runs by anchor. Anchors span a quarter window; ties pick the leftmost."""
    anchor_length = max((window - 1) // 4, 1)
    n_candidates = max(len(texts.data) - anchor_length + 1, 0)
    sort_keys = np.zeros(n_candidates, np.uint64)
    for offset in range(0, anchor_length, 8):
        sort_keys += texts.read(
            slice(offset, offset + n_candidates), anchor_length - offset
        )
        sort_keys ^= sort_keys >> 29
        sort_keys *= arrays.GOLDEN_GAMMA
    sort_keys.view(np.uint32)[::2] = np.arange(n_candidates, dtype=np.uint32)
    starts = arrays.concat_ranges(
        texts.offsets[:-1], np.maximum(np.diff(texts.offsets) - window + 1, 0)
    )
    anchor_starts = arrays.sliding_min(sort_keys, window - anchor_length + 1).astype(
        np.uint32
    )[starts]
    run_offsets = arrays.run_offsets(anchor_starts)
    starts = starts[run_offsets[:-1]]
    anchor_starts = anchor_starts[run_offsets[:-1]].astype(np.int64)
    anchors = texts.hash_spans(
        anchor_starts, np.full(len(anchor_starts), anchor_length)
    )
    return _Stretches(anchors, starts, np.diff(run_offsets), anchor_starts - starts)


def _find_shared_window_runs(
    block: int,
    rows: pa.RecordBatch,
    lookup_totals: TotalsLookup,
    window: int,
    skew_threshold: int,
) -> Iterator[Columns]:
    """Yield the block's window runs whose anchor occurs more than once.

    Identical runs are deduplicated locally first, so only the earliest includes its bytes. The rest
    are known duplicates and are emitted as ranges with null bytes.
    """
    texts = TextBuffer(rows["text"])
    content = texts.data.tobytes()
    duplicate_spans = [np.empty((2, 0), np.int64)]

    def extract_bytes(runs: _Stretches) -> pa.Array:
        ends = runs.starts + runs.windows + window - 1
        spans = zip(runs.starts.tolist(), ends.tolist(), strict=True)
        return pa.array([content[start:end] for start, end in spans], pa.binary())

    def deduplicate_runs(runs: _Stretches) -> Iterator[_Stretches]:
        for offset in range(0, len(runs), _WINDOW_RUNS_PER_BATCH):
            batch = runs[offset : offset + _WINDOW_RUNS_PER_BATCH]
            is_first = arrays.first_occurrence_mask(
                extract_bytes(batch).dictionary_encode().indices.to_numpy()
            )
            duplicate_spans.append(
                np.stack([batch.starts, batch.starts + batch.windows])[:, ~is_first]
            )
            yield batch[is_first]

    def to_columns(runs: _Stretches, run_bytes: pa.Array) -> Columns:
        row_indices = arrays.find_segment_indices(texts.offsets, runs.starts)
        return {
            "route": runs.anchors.astype(np.int32),
            "doc_id": rows["doc_id"].take(row_indices),
            "text_hash": rows["text_hash"].take(row_indices),
            "block": np.full(len(runs), block),
            "start": runs.starts,
            "windows": runs.windows,
            "lead": runs.leads,
            "bytes": run_bytes,
        }

    window_runs = _split_window_runs(texts, window)
    counts = lookup_totals(window_runs.anchors, np.ones(len(window_runs), np.int64))
    for batch in deduplicate_runs(
        window_runs[(counts > 1) & (counts <= skew_threshold)]
    ):
        yield to_columns(batch, extract_bytes(batch))
    for skewed_runs in deduplicate_runs(window_runs[counts > skew_threshold]):
        starts = arrays.concat_ranges(skewed_runs.starts, skewed_runs.windows)
        ones = np.ones(len(starts), np.int64)
        single_windows = _Stretches(
            texts.hash_spans(starts, window * ones), starts, ones, 0 * ones
        )
        for batch in deduplicate_runs(single_windows):
            yield to_columns(batch, extract_bytes(batch))
    starts, ends = arrays.merge_spans(*np.concatenate(duplicate_spans, axis=1))
    salted_keys = arrays.mix64(starts, block)
    yield to_columns(
        _Stretches(salted_keys, starts, ends - starts, 0 * starts),
        pa.nulls(len(starts)),
    )


def _find_duplicate_runs(
    parts: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield runs of duplicate windows from input sorted by route, then corpus order.

    A route may continue in the next batch, so its runs with a first occurrence are carried over.
    """
    carryover = []
    for batch in batches.rebatch(parts, _SORT_BYTES):
        yield batch.filter(batch["bytes"].is_null())
        rows = pa.concat_batches([*carryover, batch.filter(batch["bytes"].is_valid())])
        if not rows.num_rows:
            continue
        routes, windows, starts = (
            rows[name].to_numpy() for name in ("route", "windows", "start")
        )
        is_duplicate = _duplicate_window_mask(rows, window)
        row_indices, bounds = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        yield {
            "block": rows["block"].take(row_indices[::2]),
            "start": starts[row_indices[::2]] + bounds[::2],
            "windows": bounds[1::2] - bounds[::2],
        }
        carryover = [
            rows.filter((routes == routes[-1]) & (is_duplicate.sum(axis=1) < windows))
        ]


def _duplicate_window_mask(rows: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a (run, window) mask of duplicate windows, excluding each first occurrence."""
    texts = TextBuffer(rows["bytes"])
    routes, windows, leads = (
        rows[name].to_numpy() for name in ("route", "windows", "lead")
    )
    is_duplicate = np.zeros((rows.num_rows, windows.max()), bool)
    for anchor_offset in range(leads.max() + 1):
        window_indices = leads - anchor_offset
        row_indices = np.flatnonzero((window_indices >= 0) & (window_indices < windows))
        suffixes = texts.offsets[row_indices] + window_indices[row_indices]
        members, is_first = radix.group_suffixes_by_prefix(
            texts, suffixes, routes[row_indices], window
        )
        duplicate_rows = row_indices[members[~is_first]]
        is_duplicate[duplicate_rows, window_indices[duplicate_rows]] = True
    return is_duplicate


def _remove_duplicate_spans(
    rows: pa.RecordBatch, duplicates: pa.Table, window: int
) -> Columns:
    texts = TextBuffer(rows["text"])
    starts, windows = (
        duplicates[name].to_numpy().astype(np.int64) for name in ("start", "windows")
    )
    starts, ends = arrays.merge_spans(starts, starts + windows + window - 1)
    is_removed = np.zeros(len(texts.data), bool)
    is_removed[arrays.concat_ranges(starts, ends - starts)] = True
    runs = texts.runs(is_removed)
    span_starts = runs.starts - np.repeat(texts.offsets[:-1], runs.counts())
    spans = pc.make_struct(
        span_starts, span_starts + runs.lengths, field_names=["start", "end"]
    )
    removed_offsets = arrays.lengths_to_offsets(
        arrays.segment_sums(runs.lengths, runs.offsets)
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(texts.offsets),
        "spans": arrays.to_list_array(spans, runs.offsets),
        "kept": arrays.to_binary_array(
            texts.data[~is_removed], texts.offsets - removed_offsets
        ),
    }
