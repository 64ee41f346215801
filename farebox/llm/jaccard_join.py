"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prune documents that share too few shingles with the rest of the corpus to reach the threshold.
   Collapse sets of equal size that differ only in globally unique shingles into one weighted set.
2. Link the cores of large near-duplicate clusters without pairwise comparison (see `crowds`).
3. Recursively partition the sets into Voronoi regions (see `pivots`) until each region fits in a
   task. Each set has one home region and is replicated to other regions where it may have a match.
   Each task partitions further, then compares the remaining candidates exactly.
4. Tasks emit link counts and a spanning forest, whose connected components form the groups.

Shingles are compared by 64-bit hash, so the result is exact barring hash collisions.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.frames import join_lookup, union_all
from farebox.llm import arrays, batches, crowds, pivots
from farebox.llm.batches import Columns
from farebox.llm.blocks import Blocks, TotalsLookup
from farebox.llm.components import connected_components
from farebox.llm.pivots import NO_CORE, Sets
from farebox.llm.tables import get_shuffle_partitions, materialize
from farebox.llm.tally import Aggregator
from farebox.llm.words import NOT_SPACE, TextBuffer, hash_ngrams, hash_sequences
from farebox.sources.workspace import scratch_folder

# A node identifies one input row. Nodes sort by id with nulls last; a group's minimum is its leader.
_NODE_TYPE = "struct<unnamed boolean, doc_id long, text_hash int, block long, row int>"
_MEMBER_SCHEMA = (
    f"node {_NODE_TYPE}, weight long, size long, shingles binary, core long, region long, "
    "at_home boolean, parent_load long"
)
_SET_COLUMNS = ("node", "weight", "size", "shingles", "core")
# The lowest pools are reserved for cores, so a core is never split and other sets are replicated to it.
_CORE_POOLS = 7
# Fixed overhead that each set adds to a region's load, on top of its shingles.
_SET_LOAD = 64
_SMALLEST_SHARE = 400


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `similarity`. Words are split on ASCII whitespace, and ASCII case is
    ignored. A text with fewer than `shingle_words` words is a single shingle; a text with no words
    has no shingles and matches nothing.

    `region_load` is the approximate maximum number of shingles a task holds for each side of a
    region, and `block_bytes` is how much text it shingles at a time. Neither affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    region_load: int = 1_000_000
    block_bytes: int = batches.BATCH_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise SettingError(
                "Shingles need a word, and the similarity must lie in (0, 1]"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def find_similarity_groups(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Group similar documents and return doc_id, n_shingles, component_id and n_links for each row.

    `component_id` is the smallest id in the row's connected component, including its own; it is
    null only if all of those ids are null. `n_links` counts the other rows similar to this one,
    including exact duplicates. Each row is a separate document, so duplicate rows are linked and
    rows that share only an id are not. Other columns are ignored.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        blocks = Blocks.pack(_select_with_doc_keys(docs), scratch_dir, join.block_bytes)
        grouped = _group(blocks, join, scratch_dir, count_links=True)
        component_id = F.col("leader.doc_id").alias("component_id")
        return materialize(
            grouped.select("node.doc_id", "n_shingles", component_id, "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group of `find_similarity_groups`.

    The row with the smallest id is kept, with null ids last and ties broken by text hash. Texts
    with no words belong to no group and are all kept.
    """
    columns = [
        name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    renamed = docs.toDF(*columns)
    with_id = renamed.withColumn("doc_id", F.col(columns[docs.columns.index("doc_id")]))
    keyed = _select_with_doc_keys(
        with_id, *(name for name in columns if name != "text")
    )
    blocks = Blocks.pack(keyed, block_bytes=join.block_bytes)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        duplicates = _group(blocks, join, scratch_dir, count_links=False).filter(
            "node != leader"
        )
        duplicate_positions = materialize(duplicates.select("node.block", "node.row"))

    def drop_duplicate_rows(
        block_id: int, batch: pa.RecordBatch, to_drop: pa.Table
    ) -> Iterator[Columns]:
        keep_mask = ~np.isin(np.arange(batch.num_rows), to_drop["row"].to_numpy())
        yield {name: batch[name].filter(keep_mask) for name in columns}

    return blocks.map_with(
        duplicate_positions, drop_duplicate_rows, renamed.schema
    ).toDF(*docs.columns)


def _select_with_doc_keys(docs: DataFrame, *extra_cols: str) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, F.hash("text").alias("text_hash"), "text", *extra_cols)


def _group(
    blocks: Blocks, join: JaccardJoinConfig, scratch_dir: str, count_links: bool
) -> DataFrame:
    """Return the node, n_shingles, group leader and n_links for each row.

    If `count_links` is false, n_links only indicates whether the row has any links, which saves
    work in large near-duplicate clusters.
    """
    documents = materialize(_shingle_documents(blocks, join), scratch_dir)
    candidates = documents.filter("set_key IS NOT NULL")
    sets = candidates.groupBy("set_key", "size", "likeness").agg(
        F.min("node").alias("node"),
        F.count("*").alias("weight"),
        F.first("shingles").alias("shingles"),
    )
    root_region = {
        "region": F.lit(0).cast("long"),
        "at_home": F.lit(True),
        "parent_load": F.lit(2**62),
    }
    sets = materialize(sets.withColumns(root_region), scratch_dir)
    sets_per_task = max(_SMALLEST_SHARE, sets.count() // get_shuffle_partitions(sets))
    sets = crowds.assign_cores(sets, join.threshold, count_links, scratch_dir)
    regions = _partition_into_regions(
        sets.drop("set_key", "likeness"), join, scratch_dir
    )
    tile_links = materialize(
        _join_tiles(_tile_skewed_regions(regions, sets_per_task, join), join),
        scratch_dir,
    )
    all_links = tile_links.unionByName(crowds.links_within_cores(sets, scratch_dir))
    leaders = connected_components(all_links.select("node", "root"), scratch_dir)
    partial_results = [
        sets.select("node", "set_key", _count_same_key_links(join).alias("links")),
        all_links.select("node", "links"),
        leaders,
    ]
    set_results = (
        union_all(partial_results)
        .groupBy("node")
        .agg(
            F.max("set_key").alias("set_key"),
            F.coalesce(F.min("leader"), "node").alias("leader"),
            F.sum("links").alias("n_links"),
        )
    )
    linked = candidates.join(
        materialize(set_results.drop("node"), scratch_dir), "set_key"
    )
    linked = linked.withColumn("leader", F.expr("if(n_links > 0, leader, node)"))
    singletons = documents.filter("set_key IS NULL").selectExpr(
        "*", "node AS leader", "0L AS n_links"
    )
    return linked.unionByName(singletons).selectExpr(
        "node", "size AS n_shingles", "leader", "n_links"
    )


def _count_same_key_links(join: JaccardJoinConfig) -> Column:
    """Count a document's links to other documents with the same `set_key`.

    They have exactly the stored shingles in common, so either every pair is linked or none is.
    """
    intersection = F.expr("length(shingles) div 8")
    union = 2 * F.col("size") - intersection
    meets_threshold = (
        intersection * join.threshold.denominator >= union * join.threshold.numerator
    )
    return F.when(meets_threshold, F.col("weight") - 1).otherwise(0)


def _build_shingle_sets(text: pa.Array, size: int) -> Sets:
    words = TextBuffer(pc.ascii_lower(text)).words(NOT_SPACE)
    hashes, counts = words.hashes(), words.counts()
    ngrams = np.zeros(len(words), np.uint64)
    ngrams[: max(len(words) - size + 1, 0)] = hash_ngrams(hashes, size)
    short_rows = np.flatnonzero((counts > 0) & (counts < size))
    short_hashes = hashes[
        arrays.concat_ranges(words.offsets[short_rows], counts[short_rows])
    ]
    ngrams[words.offsets[short_rows]] = hash_sequences(
        short_hashes, arrays.lengths_to_offsets(counts[short_rows])
    )

    shingle_counts = np.maximum(counts - size + 1, counts > 0)
    shingles = ngrams[arrays.concat_ranges(words.offsets[:-1], shingle_counts)]
    text_salts = np.repeat(arrays.mix64(np.arange(len(counts))), shingle_counts)
    distinct_mask = arrays.first_occurrence_mask(shingles ^ text_salts)
    sizes = arrays.segment_sums(
        distinct_mask, arrays.lengths_to_offsets(shingle_counts)
    )
    return Sets(shingles[distinct_mask], arrays.lengths_to_offsets(sizes), sizes)


def _shingle_documents(blocks: Blocks, join: JaccardJoinConfig) -> DataFrame:
    """Return one row per document, with a `set_key` and shared shingles for join candidates.

    Sets with the same size and shared shingles get the same key. Near duplicates usually get the
    same MinHash value in `likeness`.
    """

    def emit_shingle_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles = _build_shingle_sets(batch["text"], join.shingle_words).shingles
        return shingles, np.ones(len(shingles), np.int64)

    def shingle_block(
        block_id: int, batch: pa.RecordBatch, lookup_totals: TotalsLookup
    ) -> Iterator[Columns]:
        sets = _build_shingle_sets(batch["text"], join.shingle_words)
        doc_freq = lookup_totals(sets.shingles, np.ones(len(sets.shingles), np.int64))
        n_shared = arrays.segment_sums(doc_freq > 1, sets.offsets)
        is_candidate = (
            n_shared * join.threshold.denominator
            >= sets.sizes * join.threshold.numerator
        )
        is_candidate &= sets.sizes > 0
        shared_idx = np.flatnonzero((doc_freq > 1) & sets.per_shingle(is_candidate))
        offsets = arrays.lengths_to_offsets(n_shared * is_candidate)
        order = np.lexsort(
            (sets.shingles[shared_idx], doc_freq[shared_idx], arrays.owners(offsets))
        )
        sets = Sets(sets.shingles[shared_idx[order]], offsets, sets.sizes)
        key_halves = [
            arrays.segment_sums(arrays.mix64(sets.shingles, seed), offsets)
            for seed in (0, 1)
        ]
        key_halves[0] += arrays.mix64(sets.sizes)
        keys = arrays.to_binary_array(
            np.column_stack(key_halves).ravel(), 2 * np.arange(len(sets) + 1)
        )
        min_hashes = np.zeros(len(sets), np.int64)
        min_hashes[is_candidate] = (
            sets.take(np.flatnonzero(is_candidate)).min_hashes(0).view(np.int64)
        )
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "block": np.full(len(sets), block_id),
            "row": np.arange(len(sets)),
            "size": sets.sizes,
            "set_key": pc.if_else(is_candidate, keys, None),
            "likeness": min_hashes,
            "shingles": arrays.to_binary_array(sets.shingles, offsets),
        }

    schema = (
        "doc_id long, text_hash int, block long, row int, size long, set_key binary, "
        "likeness long, shingles binary"
    )
    has_null_id = F.isnull("doc_id").alias("unnamed")
    node = F.struct(has_null_id, "doc_id", "text_hash", "block", "row").alias("node")
    shingled = blocks.map_with_totals(
        emit_shingle_counts, Aggregator(np.add, np.uint8), shingle_block, schema
    )
    return shingled.select(node, "size", "set_key", "likeness", "shingles")


def _partition_into_regions(
    members: DataFrame, join: JaccardJoinConfig, scratch_dir: str
) -> DataFrame:
    """Split regions until each region's home sets fit in a task or form a single core.

    Returns the members of the final regions, joined with their region's load statistics.
    """
    load = F.length("shingles") / 8 + _SET_LOAD
    home_core = F.when(F.col("at_home"), F.col("core"))
    is_leaf = (
        (F.col("home_load") <= join.region_load)
        | (F.col("homes") == 1)
        | F.col("is_core")
    )
    leaf_regions = []
    for depth in itertools.count():
        region_stats = members.groupBy("region").agg(
            F.count_if("at_home").alias("homes"),
            F.sum(F.when(F.col("at_home"), load)).cast("long").alias("home_load"),
            F.sum(F.when(~F.col("at_home"), load)).cast("long").alias("visitor_load"),
            (
                (F.min(home_core) == F.max(home_core)) & (F.min(home_core) != NO_CORE)
            ).alias("is_core"),
        )
        region_stats = materialize(
            region_stats.filter("homes > 0 AND (visitor_load > 0 OR NOT is_core)"),
            scratch_dir,
        )
        with_stats = join_lookup(members, region_stats, ["region"])
        leaf_regions.append(with_stats.filter(is_leaf))
        if region_stats.filter(~is_leaf).isEmpty():
            return union_all(leaf_regions)
        oversized = Blocks.pack(
            with_stats.filter(~is_leaf), scratch_dir, join.block_bytes
        )
        members = materialize(_split_regions(oversized, depth, join), scratch_dir)


def _split_regions(blocks: Blocks, depth: int, join: JaccardJoinConfig) -> DataFrame:
    """Split each region by pivots, using a pool bitmask per shingle instead of collecting the pools."""

    def assign_pools(batch: pa.RecordBatch) -> tuple[Sets, np.ndarray, np.ndarray]:
        sets = Sets.unpack(batch["shingles"], batch["size"])
        load = batch["home_load"].to_numpy()
        cores = batch["core"].to_numpy()
        n_non_core_pools = pivots.MAX_POOLS - _CORE_POOLS
        min_hash_pools = sets.min_hashes(depth) % n_non_core_pools
        # A region that barely shrank in the last split is a single near-duplicate cluster. Random
        # assignment to as few pools as needed guarantees progress.
        n_pools = np.minimum(2 * load // join.region_load + 1, n_non_core_pools).astype(
            np.uint64
        )
        block_ids, row_idx = (
            batch["node"].field(name).to_numpy() for name in ("block", "row")
        )
        random_pools = (
            arrays.mix64(block_ids, depth) ^ arrays.mix64(row_idx, depth + 1)
        ) % n_pools
        pools = np.where(
            2 * load > batch["parent_load"].to_numpy(), random_pools, min_hash_pools
        )
        core_pools = arrays.mix64(cores, depth) % _CORE_POOLS
        pools = np.where(cores == NO_CORE, _CORE_POOLS + pools, core_pools)
        return (
            sets,
            pools.astype(np.int64),
            batch["at_home"].to_numpy(zero_copy_only=False),
        )

    def emit_pool_bits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets, pools, is_home = assign_pools(batch)
        keys = sets.shingles ^ sets.per_shingle(
            arrays.mix64(batch["region"].to_numpy())
        )
        return keys, pivots.assign_pool_bits(sets, pools, is_home)

    def assign_subregions(
        block_id: int, batch: pa.RecordBatch, lookup_totals: TotalsLookup
    ) -> Iterator[Columns]:
        sets, pools, is_home = assign_pools(batch)
        masks = lookup_totals(*emit_pool_bits(batch))
        member_idx, target_pools, is_subregion_home = pivots.assign(
            sets, masks, pools, is_home, join.threshold
        )
        assigned = batch.take(member_idx)
        yield {
            **{name: assigned[name] for name in _SET_COLUMNS},
            "region": arrays.mix64(assigned["region"].to_numpy()).view(np.int64)
            ^ target_pools,
            "at_home": is_subregion_home,
            "parent_load": assigned["home_load"],
        }

    return blocks.map_with_totals(
        emit_pool_bits,
        Aggregator(np.bitwise_or, np.int64),
        assign_subregions,
        _MEMBER_SCHEMA,
    )


def _tile_skewed_regions(
    members: DataFrame, sets_per_task: int, join: JaccardJoinConfig
) -> DataFrame:
    """Split regions with more than `sets_per_task` home sets, or too much replica load, into tiles.

    Home sets and replicas are hashed into separate buckets. Tile (first, second) joins home bucket
    `first` with bucket `second`; diagonal tiles also get the first replica bucket. A core's buckets
    are joined only with replicas. Most regions are a single tile.
    """
    n_core_buckets = F.when(
        F.col("is_core"), F.ceil(F.col("home_load") / join.region_load)
    )
    n_home_buckets = F.greatest(F.ceil(F.col("homes") / sets_per_task), n_core_buckets)
    n_replica_buckets = F.coalesce(
        F.ceil(F.col("visitor_load") / join.region_load), F.lit(1)
    )
    is_home = F.col("at_home")
    other_bucket = F.col("other")
    bucket = F.pmod(
        F.xxhash64("node"), F.when(is_home, n_home_buckets).otherwise(n_replica_buckets)
    )
    last_bucket = F.when(is_home, n_home_buckets + n_replica_buckets - 2).otherwise(
        n_home_buckets - 1
    )
    # Core sets skip the other home buckets: start at the last one and replace it with the set's own.
    core_targets = F.array_prepend(
        F.slice(F.sequence(n_home_buckets - 1, last_bucket), 2, n_replica_buckets),
        bucket,
    )
    target_buckets = F.when(is_home & F.col("is_core"), core_targets).otherwise(
        F.sequence(F.lit(0), last_bucket)
    )
    first = F.when(is_home, F.least(bucket, other_bucket)).otherwise(other_bucket)
    second = F.when(is_home, F.greatest(bucket, other_bucket)).when(
        bucket == 0, other_bucket
    )
    return members.withColumn("other", F.explode(target_buckets)).select(
        "region",
        *_SET_COLUMNS,
        first.alias("first"),
        second.otherwise(n_home_buckets - 1 + bucket).alias("second"),
        (is_home & (bucket <= other_bucket)).alias("at_home"),
    )


def _join_tiles(tiles: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Join within each tile, returning each linked set's link count and a `root` it is connected to."""
    schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    arrow_schema = batches.arrow_schema(schema)

    def join_tile(tile):
        batch = pa.concat_batches(tile.to_batches())
        is_home = batch["at_home"].to_numpy(zero_copy_only=False)
        skip_self_join = is_home & (
            batch["first"].to_numpy() != batch["second"].to_numpy()
        )
        sets = Sets.unpack(batch["shingles"], batch["size"])
        weights = batch["weight"].to_numpy()
        region_join = pivots.RegionJoin(
            sets, weights, skip_self_join, join.threshold, batch["core"].to_numpy()
        )
        region_join.join(
            np.arange(batch.num_rows), is_home, seed=batch["region"][0].as_py() % 2**32
        )
        linked_idx = np.flatnonzero(region_join.links)
        columns = {
            "node": batch["node"].take(linked_idx),
            "root": batch["node"].take(region_join.roots[linked_idx]),
            "links": region_join.links[linked_idx],
        }
        return pa.Table.from_batches([batches.to_batch(columns, arrow_schema)])

    return tiles.groupBy("region", "first", "second").applyInArrow(join_tile, schema)
