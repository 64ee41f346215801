"""Find the cores of large near-duplicate clusters to avoid pairwise comparisons.

Pivots cannot partition a cluster of near-duplicates, and comparing its members takes quadratic
time. However, for any centre C, the triangle inequality gives |A & B| >= |A & C| + |B & C| - |C|.
The sets within about half the join distance of C (the core) therefore form a clique, and their
links can be counted with a sum. When only connected components are needed, the centre is a cluster
member and the core radius doubles: any set linked to that member is in the same component.

The choice of centres affects only performance. Sets outside a core go through the regular join.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.frames import join_lookup, create_small_dataframe
from farebox.llm import arrays, batches
from farebox.llm.batches import Columns
from farebox.llm.pivots import NO_CORE, Sets
from farebox.llm.tables import materialize

MIN_CROWD = 200
# The largest clusters get a centre first. These limits keep the broadcast centres within 32 MB.
MAX_CENTRES = 4096
MAX_CENTRE_SHINGLES = 1_000_000

_MEMBER_SAMPLE_SIZE = 24
_NUM_CANDIDATE_CENTRES = 3


@dataclass(frozen=True)
class _Centres:
    """A lookup index of cluster centres, identified by position.

    `owners` holds the first centre containing each shingle in the sorted `vocabulary`. `contents`
    holds the sorted hashes of all (centre, shingle) pairs. The last entries of `sizes` and
    `owners` are sentinels meaning "no centre".
    """

    set_keys: pa.Array
    sizes: np.ndarray
    vocabulary: np.ndarray
    owners: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Centres":
        sets = Sets.unpack(rows["shingles"], rows["size"])
        vocabulary, first_indices = np.unique(sets.shingles, return_index=True)
        owners = np.append(
            arrays.find_segment_indices(sets.offsets, first_indices), len(sets)
        )
        contents = np.sort(_salt_shingles(sets, np.arange(len(sets))))
        return cls(
            rows["set_key"], np.append(sets.sizes, 0), vocabulary, owners, contents
        )

    def shared_with(self, sets: Sets, centre_ids: np.ndarray) -> np.ndarray:
        """Count the shingles each set shares with its corresponding centre."""
        in_centre = (
            arrays.lookup_sorted(_salt_shingles(sets, centre_ids), self.contents) >= 0
        )
        return arrays.segment_sums(in_centre, sets.offsets)


def assign_cores(
    sets_df: DataFrame, similarity: Fraction, require_cliques: bool, staging_dir: str
) -> DataFrame:
    """Add `core` (an id or `NO_CORE`) to a DataFrame with set_key, likeness, size and shingles.

    The sets in a core are connected by links. With `require_cliques`, every pair is linked.
    """
    spark = sets_df.sparkSession
    clusters = _find_largest_clusters(sets_df)
    if not clusters:
        return sets_df.withColumn("core", F.lit(NO_CORE).cast("long"))
    clusters_df = create_small_dataframe(
        spark, clusters, "likeness long, members long, room long"
    )
    broadcast_centres = batches.broadcast_model(
        spark, _compute_centres(sets_df, clusters_df, require_cliques)
    )
    overlap_num = similarity.numerator
    overlap_denom = similarity.numerator + similarity.denominator

    def assign_batch(
        set_keys: pa.Array, shingles: pa.Array, sizes: pa.Array
    ) -> Columns:
        centres = broadcast_centres.value
        members = Sets.unpack(shingles, sizes)
        core_ids = pc.index_in(set_keys, centres.set_keys).fill_null(NO_CORE).to_numpy()
        candidates = centres.owners[
            arrays.lookup_sorted(members.shingles, centres.vocabulary)
        ]
        for _ in range(_NUM_CANDIDATE_CENTRES):
            centre_ids = np.minimum.reduceat(candidates, members.offsets[:-1])
            overlaps = centres.shared_with(members, centre_ids)
            centre_sizes = centres.sizes[centre_ids]
            if require_cliques:
                in_core = (
                    2 * overlaps - centre_sizes
                ) * overlap_denom >= 2 * members.sizes * overlap_num
            else:
                in_core = (
                    overlaps * overlap_denom
                    >= (members.sizes + centre_sizes) * overlap_num
                )
            core_ids = np.where(in_core & (core_ids == NO_CORE), centre_ids, core_ids)
            candidates[candidates == members.per_shingle(centre_ids)] = centres.owners[
                -1
            ]
        return {"core": core_ids}

    return materialize(
        batches.with_batch_columns(
            sets_df, ["set_key", "shingles", "size"], assign_batch, "core long"
        ),
        staging_dir,
    )


def links_within_cores(sets_df: DataFrame, staging_dir: str) -> DataFrame:
    """Return (node, root, links) for each node in a core.

    `root` is the core's smallest node, and `links` is the core's total weight minus the node's own.
    """
    members_df = sets_df.filter(F.col("core") != NO_CORE).select(
        "core", "node", "weight"
    )
    core_stats_df = members_df.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    joined_df = join_lookup(
        members_df, materialize(core_stats_df, staging_dir), ["core"]
    )
    return joined_df.selectExpr("node", "root", "total - weight AS links")


def _find_largest_clusters(sets_df: DataFrame) -> list[tuple]:
    """Return (likeness, member count, maximum centre shingles) for the largest clusters."""
    member_count = F.count("*").alias("members")
    max_shingles = F.ceil(2 * F.avg("size")).alias("room")
    clusters_df = sets_df.groupBy("likeness").agg(member_count, max_shingles)
    clusters_df = clusters_df.filter(
        (clusters_df.members >= MIN_CROWD) & (clusters_df.room <= MAX_CENTRE_SHINGLES)
    )
    largest = clusters_df.orderBy(F.desc("members"), "likeness").take(MAX_CENTRES)
    cumulative_shingles = accumulate(cluster.room for cluster in largest)
    return largest[: sum(total <= MAX_CENTRE_SHINGLES for total in cumulative_shingles)]


def _compute_centres(
    sets_df: DataFrame, clusters_df: DataFrame, require_cliques: bool
) -> _Centres:
    """Compute each cluster's centre from a sample of its members.

    With `require_cliques`, the centre consists of the shingles found in a majority of the sample.
    Otherwise, it is the sampled set most similar to those shingles.
    """
    schema = "likeness long, members long, set_key binary, size long, shingles binary"
    arrow_schema = batches.arrow_schema(schema)

    def compute_centre(sample):
        rows = pa.concat_batches(sample.sort_by("set_key").to_batches())
        members = Sets.unpack(rows["shingles"], rows["size"])
        distinct_shingles, counts = np.unique(members.shingles, return_counts=True)
        majority_shingles = distinct_shingles[2 * counts > len(members)][
            : rows["room"][0].as_py()
        ]
        overlaps = arrays.segment_sums(
            arrays.lookup_sorted(members.shingles, majority_shingles) >= 0,
            members.offsets,
        )
        nearest = rows.take(
            [np.argmax(overlaps / (members.sizes + len(majority_shingles)))]
        )
        centre = {name: nearest[name] for name in arrow_schema.names}
        if require_cliques:
            centre |= {
                "set_key": [None],
                "size": [len(majority_shingles)],
                "shingles": [majority_shingles.tobytes()],
            }
        return pa.Table.from_batches([batches.to_batch(centre, arrow_schema)])

    is_sampled = F.pmod(F.xxhash64("set_key"), "members") < _MEMBER_SAMPLE_SIZE
    samples_df = sets_df.join(F.broadcast(clusters_df), "likeness").filter(is_sampled)
    centres = (
        samples_df.groupBy("likeness").applyInArrow(compute_centre, schema).toArrow()
    )
    sorted_centres = centres.sort_by(
        [("members", "descending"), ("likeness", "ascending")]
    )
    return _Centres.of(batches.to_batch(sorted_centres, arrow_schema))


def _salt_shingles(sets: Sets, centre_ids: np.ndarray) -> np.ndarray:
    return sets.shingles ^ sets.per_shingle(arrays.mix64(centre_ids))
