"""Pivot-based Voronoi partitioning for the Jaccard similarity join.

Nearly all document pairs are at Jaccard distance 1, so a single document is a poor pivot: every set
is equally far from it and gets replicated to every partition. Each pivot is instead a pool, the
union of the shingles of many documents. A set's distance to a pool P is its Jaccard distance to the
nearest subset of P, which simplifies to d(A, P) = |A - P| / |A|.

Each set contributes its shingles to one pool and is at distance 0 from it, so that pool's Voronoi
region is its home partition. By the triangle inequality d(B, P) <= d(B, A) + d(A, P), any match B
of a home set A is within the join distance of P. Such sets form the partition's window and are
copied into it as replicas. The same rule splits partitions across the cluster and within a task.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from farebox.llm import arrays
from farebox.llm.words import TextBuffer

# Each pool uses one bit of a signed 64-bit mask.
MAX_POOLS = 63
NO_CORE = -1

_POOLS_PER_TASK = 16
_DIRECT_JOIN_THRESHOLD = 48
_TILE_SETS = 1024
_TILE_SHINGLES = 2048


@dataclass(frozen=True)
class Sets:
    """Shingle sets, each sorted rarest first. `sizes` also counts shingles unique to one set."""

    shingles: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, shingles: pa.Array, sizes: pa.Array) -> "Sets":
        """Deserialize sets from a binary column with eight bytes per stored shingle."""
        packed = TextBuffer(shingles)
        return cls(packed.data.view(np.uint64), packed.offsets // 8, sizes.to_numpy())

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> "Sets":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        shingles = self.shingles[arrays.concat_ranges(self.offsets[rows], lengths)]
        return Sets(shingles, arrays.lengths_to_offsets(lengths), self.sizes[rows])

    def per_shingle(self, values: np.ndarray) -> np.ndarray:
        """Repeat each set's value once per stored shingle."""
        return np.repeat(values, np.diff(self.offsets))

    def min_hashes(self, seed: int) -> np.ndarray:
        """Compute a MinHash per set, used to pool similar sets together and limit replication.

        Only the rarer half of each set is hashed, so boilerplate does not pool unrelated sets.
        """
        prefix_lengths = (np.diff(self.offsets) + 1) // 2
        hashes = arrays.mix64(
            self.shingles[arrays.concat_ranges(self.offsets[:-1], prefix_lengths)], seed
        )
        return arrays.mix64(
            np.minimum.reduceat(hashes, arrays.lengths_to_offsets(prefix_lengths)[:-1])
        )


def assign_pool_bits(sets: Sets, pools: np.ndarray, at_home: np.ndarray) -> np.ndarray:
    """Return each shingle's pool bit, or 0 for replicas, which do not contribute to any pool."""
    return sets.per_shingle(at_home.astype(np.int64) << pools)


def assign(
    sets: Sets,
    pool_masks: np.ndarray,
    pools: np.ndarray,
    at_home: np.ndarray,
    similarity: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign a partition's sets to subpartitions, returning (set indices, pool ids, home flags).

    `pool_masks` holds a bitmask of the pools containing each shingle. A home set is replicated only
    to pools with a lower id than its own, so each pair is compared in exactly one subpartition.
    """
    pool_ids = np.arange(int(pool_masks.max()).bit_length())
    overlap_sizes = np.empty((len(sets), len(pool_ids)), np.int64)
    for pool in pool_ids:
        overlap_sizes[:, pool] = arrays.segment_sums(
            (pool_masks >> pool) & 1, sets.offsets
        )
    in_window = (
        overlap_sizes * similarity.denominator
        >= sets.sizes[:, None] * similarity.numerator
    )
    set_indices, pool = np.nonzero(
        in_window & (~at_home[:, None] | (pool_ids <= pools[:, None]))
    )
    return set_indices, pool, at_home[set_indices] & (pools[set_indices] == pool)


class RegionJoin:
    """Similarity join over a task-sized partition, aggregating matches without storing all pairs.

    After `join`, `links` holds the total weight of each set's matches and `roots` identifies its
    connected component. Pairs of `settled` sets are skipped because another task reports them, and
    pairs within one of the `cores` are skipped because they are already known to match.
    """

    def __init__(
        self,
        sets: Sets,
        weights: np.ndarray,
        settled: np.ndarray,
        similarity: Fraction,
        cores: np.ndarray | int = NO_CORE,
    ):
        self._sets = sets
        self._weights = weights
        self._settled = settled
        self._similarity = similarity
        self._cores = np.broadcast_to(cores, len(sets))
        self.links = np.zeros(len(sets), np.int64)
        self.roots = np.arange(len(sets))

    def join(self, members: np.ndarray, at_home: np.ndarray, seed: int) -> None:
        """Find the matching pairs among `members` that include at least one home set."""
        if at_home.sum() <= _DIRECT_JOIN_THRESHOLD:
            self._compare(members[at_home], members[~at_home])
            return
        sets = self._sets.take(members)
        pools = (sets.min_hashes(seed) % _POOLS_PER_TASK).astype(np.int64)
        unique_shingles, inverse = np.unique(sets.shingles, return_inverse=True)
        pool_masks = np.zeros(len(unique_shingles), np.int64)
        np.bitwise_or.at(pool_masks, inverse, assign_pool_bits(sets, pools, at_home))
        set_indices, pool_ids, home_flags = assign(
            sets, pool_masks[inverse], pools, at_home, self._similarity
        )
        for pool_id in np.unique(pool_ids):
            pool_members = members[set_indices[pool_ids == pool_id]]
            home_mask = home_flags[pool_ids == pool_id]
            if 2 * home_mask.sum() <= at_home.sum():
                self.join(pool_members, home_mask, seed + 1)
            else:
                self._compare(pool_members[home_mask], pool_members[~home_mask])

    def _compare(self, home_members: np.ndarray, replicas: np.ndarray) -> None:
        """Compute exact pairwise similarities in a partition that is small or too dense to split."""
        members = np.concatenate([home_members, replicas])
        for row_start in range(0, len(home_members), _TILE_SETS):
            rows = home_members[row_start : row_start + _TILE_SETS]
            for column_start in range(row_start, len(members), _TILE_SETS):
                columns = members[column_start : column_start + _TILE_SETS]
                is_candidate = ~self._accounted_for(rows, columns)
                if not is_candidate.any():
                    continue
                left = self._sets.take(rows)
                right = self._sets.take(columns)
                intersection = _intersection_sizes(left, right)
                union = left.sizes[:, None] + right.sizes - intersection
                is_match = (
                    intersection * self._similarity.denominator
                    >= union * self._similarity.numerator
                )
                is_match &= is_candidate
                row, column = np.nonzero(
                    np.triu(is_match, 1) if column_start == row_start else is_match
                )
                self._link(rows[row], columns[column])

    def _accounted_for(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        cores = self._cores[rows, None]
        same_core = (cores != NO_CORE) & (cores == self._cores[columns])
        return same_core | (self._settled[rows, None] & self._settled[columns])

    def _link(self, one: np.ndarray, other: np.ndarray) -> None:
        np.add.at(self.links, one, self._weights[other])
        np.add.at(self.links, other, self._weights[one])
        while (roots_differ := self.roots[one] != self.roots[other]).any():
            one = self.roots[one[roots_differ]]
            other = self.roots[other[roots_differ]]
            np.minimum.at(self.roots, np.maximum(one, other), np.minimum(one, other))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def _intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, tiled by shingle."""
    vocabulary, left_columns = np.unique(left.shingles, return_inverse=True)
    right_columns = arrays.lookup_sorted(right.shingles, vocabulary)
    tile_bounds = np.append(
        np.arange(0, len(vocabulary), _TILE_SHINGLES), len(vocabulary)
    )

    def iter_tiles(sets: Sets, columns: np.ndarray):
        order = np.argsort(columns)
        rows = arrays.owners(sets.offsets)[order]
        columns = columns[order]
        tile_offsets = np.searchsorted(columns, tile_bounds)
        for index, width in enumerate(np.diff(tile_bounds)):
            tile = np.zeros((len(sets), width), np.float32)
            entries = slice(*tile_offsets[index:][:2])
            tile[rows[entries], columns[entries] - tile_bounds[index]] = 1
            yield tile

    sizes = np.zeros((len(left), len(right)))
    for left_tile, right_tile in zip(
        iter_tiles(left, left_columns), iter_tiles(right, right_columns), strict=True
    ):
        sizes += left_tile @ right_tile.T
    return sizes.astype(np.int64)
