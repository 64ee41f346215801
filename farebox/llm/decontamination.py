"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
2003). Identical windows have identical fingerprints, so no window-length overlap is missed.
Adjacent windows usually share a fingerprint, so each text has few distinct ones. Document
fingerprints are prefiltered against a bitmap of benchmark fingerprints. Each hit is expanded to its
full windows, which are joined to the benchmark windows on fingerprint and words.

Thousands of items may start with the same instructions. To avoid join fan-out, each distinct window
is joined once, with a key identifying its item set. A document's distinct keys are resolved to item
ids only at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.frames import join_lookup
from farebox.llm import arrays, batches
from farebox.llm.batches import Columns
from farebox.llm.tables import document_key, materialize
from farebox.llm.words import LOWER_ALPHANUMERIC, TextBuffer, Words, hash_ngrams

# Cap the bitmap at 32 MB. A denser bitmap only lets more false positives through to the join.
MAX_BITMAP_BITS = 1 << 28
_BITS_PER_WINDOW = 1024


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for matching spans of `window` words using hashes of k-grams of `gram` words."""

    window: int = 10
    gram: int = 6

    def __post_init__(self):
        if min(self.window, self.gram) < 1:
            raise SettingError("A window and a k-gram need at least one word")

    def fingerprints(
        self, word_hashes: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the fingerprint of the `size`-word window at each position in `starts`."""
        gram_size = min(self.gram, size)
        return arrays.sliding_min(
            hash_ngrams(word_hashes, gram_size), size - gram_size + 1
        )[starts].view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive
    for ASCII only. An item shorter than a window forms a single window, and an item with no words
    produces none.

    Returns doc_id, n_words, n_hit, `spans` (zero-based, end-exclusive ranges of matched words) and
    `item_ids` (distinct, sorted strings). Items with a null id are matched but not listed. Each row
    is evaluated on its own text, even if its id is duplicated or null. Other columns are ignored,
    and an empty benchmark produces no matches.
    """
    item_windows, windows = _build_benchmark_windows(benchmark, winnowing)
    word_counts_df, matches_df = _search(docs, windows, winnowing)
    matched_positions = F.transform(
        F.collect_set(F.struct("start", "size")),
        lambda hit: F.sequence(hit.start, hit.start + hit["size"] - 1),
    )
    hits_df = materialize(
        matches_df.groupBy("doc_key").agg(
            F.sort_array(F.array_distinct(F.flatten(matched_positions))).alias(
                "hit_words"
            ),
            F.collect_set("item_set").alias("item_sets"),
        )
    )
    hits_with_items_df = materialize(
        hits_df.drop("item_sets").join(
            _collect_matched_items(hits_df, item_windows, windows), "doc_key"
        )
    )
    hit_words = F.coalesce("hit_words", F.array())
    return word_counts_df.join(hits_with_items_df, "doc_key", "left").select(
        "doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        _to_consecutive_ranges(hit_words).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the rows in which `find_contamination` would find a match, preserving all columns."""
    _, windows = _build_benchmark_windows(benchmark, winnowing)
    _, matches_df = _search(docs, windows, winnowing)
    contaminated_df = materialize(matches_df.select("doc_key").distinct())
    return docs.join(
        contaminated_df, document_key(docs) == contaminated_df["doc_key"], "left_anti"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, winnowing: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-item windows, and distinct windows with a hash of their item ids (`item_set`)."""
    item_windows = materialize(_build_item_windows(benchmark, winnowing).distinct())
    item_set = F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    return item_windows, materialize(
        item_windows.groupBy("fingerprint", "words", "size").agg(item_set)
    )


def _search(
    docs: DataFrame, windows: DataFrame, winnowing: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's word count and every occurrence of a benchmark window, by `doc_key`."""
    counts_by_size = dict(windows.groupBy("size").count().collect())
    bitmap = _build_fingerprint_bitmap(windows, sum(counts_by_size.values()))
    probed_df = materialize(
        _probe_bitmap(docs, bitmap, sorted(counts_by_size), winnowing)
    )
    matches_df = join_lookup(
        probed_df.filter("words IS NOT NULL"), windows, ["fingerprint", "words"]
    )
    return probed_df.filter("n_words IS NOT NULL"), matches_df


def _collect_matched_items(
    hits_df: DataFrame, item_windows: DataFrame, windows: DataFrame
) -> DataFrame:
    """Resolve the item sets of each `doc_key` to sorted `item_ids`.

    Windows with the same `item_set` have the same items, so one representative per set is enough.
    """
    representatives_df = materialize(
        windows.groupBy("item_set").agg(F.min("words").alias("words"))
    )
    members_df = materialize(
        join_lookup(item_windows, representatives_df, ["words"]).select(
            "item_set", "item_id"
        )
    )
    item_sets_df = hits_df.select("doc_key", F.explode("item_sets").alias("item_set"))
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        join_lookup(item_sets_df, members_df, ["item_set"])
        .groupBy("doc_key")
        .agg(item_ids)
    )


def _tokenize(text: pa.Array) -> Words:
    return TextBuffer(pc.ascii_lower(text)).words(LOWER_ALPHANUMERIC)


def _build_item_windows(benchmark: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    def extract_windows(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches.rebatch(
            partition, batches.BATCH_BYTES // winnowing.window
        ):
            words = _tokenize(batch["text"])
            word_hashes = words.hashes()
            sizes = np.minimum(words.counts(), winnowing.window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                starts = words.window_starts(size)
                starts = starts[
                    sizes[arrays.find_segment_indices(words.offsets, starts)] == size
                ]
                yield {
                    "item_id": batch["item_id"].take(
                        arrays.find_segment_indices(words.offsets, starts)
                    ),
                    "fingerprint": winnowing.fingerprints(word_hashes, starts, size),
                    "words": words.spell(starts, size),
                    "size": np.full(len(starts), size),
                }

    items_df = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    schema = "item_id string, fingerprint long, words binary, size long"
    return batches.map_partitions(items_df, extract_windows, schema)


def _build_fingerprint_bitmap(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a bitmap of 64-bit cells, setting the bit indexed by each fingerprint's low bits."""
    num_bits = min(
        1 << (_BITS_PER_WINDOW * max(num_windows, 1)).bit_length(), MAX_BITMAP_BITS
    )
    cell_index = F.shiftright(F.col("fingerprint").bitwiseAND(num_bits - 1), 6).alias(
        "cell"
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("marks")
    cells = windows.groupBy(cell_index).agg(bitmask).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return bitmap


def _probe_bitmap(
    docs: DataFrame, bitmap: np.ndarray, sizes: list[int], winnowing: WinnowingConfig
) -> DataFrame:
    """Emit a word count row per document and a row per candidate window in a single scan."""
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)
    windows_per_batch = batches.BATCH_BYTES // (8 * winnowing.window) + 1

    def find_candidates(
        words: Words, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(size)
        fingerprints = winnowing.fingerprints(word_hashes, starts, size)
        run_offsets = arrays.run_offsets(fingerprints)
        run_fingerprints = fingerprints[run_offsets[:-1]]
        cells = broadcast_bitmap.value
        hits = np.flatnonzero(
            (
                cells[(run_fingerprints >> 6) & (len(cells) - 1)]
                >> (run_fingerprints & 63)
            )
            & 1
        )
        candidate_indices = arrays.concat_ranges(
            run_offsets[hits], np.diff(run_offsets)[hits]
        )
        return starts[candidate_indices], fingerprints[candidate_indices]

    def probe_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches.rebatch(partition, batches.BATCH_BYTES):
            words = _tokenize(batch["text"])
            word_hashes = words.hashes()
            yield {
                "doc_key": batch["doc_key"],
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                **dict.fromkeys(
                    ("start", "fingerprint", "words"), pa.nulls(batch.num_rows)
                ),
            }
            for size in sizes:
                candidate_starts, fingerprints = find_candidates(
                    words, word_hashes, size
                )
                for offset in range(0, len(candidate_starts), windows_per_batch):
                    starts = candidate_starts[offset : offset + windows_per_batch]
                    row_indices = arrays.find_segment_indices(words.offsets, starts)
                    yield {
                        "doc_key": batch["doc_key"].take(row_indices),
                        "doc_id": batch["doc_id"].take(row_indices),
                        "n_words": pa.nulls(len(row_indices)),
                        "start": starts - words.offsets[row_indices],
                        "fingerprint": fingerprints[
                            offset : offset + windows_per_batch
                        ],
                        "words": words.spell(starts, size),
                    }

    keyed_df = docs.select(document_key(docs).alias("doc_key"), "doc_id", "text")
    schema = "doc_key binary, doc_id long, n_words long, start long, fingerprint long, words binary"
    return batches.map_partitions(keyed_df, probe_partition, schema)


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    starts = F.filter(numbers, lambda n, i: ~F.get(numbers, i - 1).eqNullSafe(n - 1))
    ends = F.filter(numbers, lambda n, i: ~F.get(numbers, i + 1).eqNullSafe(n + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
