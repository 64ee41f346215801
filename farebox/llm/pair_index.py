"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an inverted pair index.

The index maps each pair's merge rank to the positions where it occurs. Merges are applied in
ascending rank order, to all positions at once, and only the pairs adjacent to a merge are
reindexed. Stale entries, whose pair has changed since indexing, are dropped lazily when their old
rank is popped from the heap.
"""

import heapq
from itertools import pairwise

import numpy as np

from farebox.llm import arrays

_NONE = -1


class MergeRules:
    """BPE merge rules, built from (left, right, merged) token id rows ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self.rules = rules
        keys = self._keys(rules[:, 0], rules[:, 1])
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._ranks = np.append(order, _NONE).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        return self._ranks[
            arrays.lookup_sorted(self._keys(left, right), self._sorted_keys)
        ]

    def builds_upwards(self) -> bool:
        """Check that rules producing a token precede those using it, as rank order requires."""
        ranks = np.arange(len(self.rules))
        last_producer_rank = np.full(self.rules.max(initial=0) + 1, _NONE)
        np.maximum.at(last_producer_rank, self.rules[:, 2], ranks)
        return bool((last_producer_rank[self.rules[:, :2]] < ranks[:, None]).all())

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """Words stored as doubly linked lists of symbols, with an index of mergeable pair positions."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules):
        self._merges, self._offsets = merges, offsets
        # A shared sentinel position with no symbol marks both ends of every word.
        sentinel = len(symbols)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._symbols = np.append(symbols, _NONE).astype(np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merge rules and return the token ids and their per-word offsets."""
        while self._active:
            rank = heapq.heappop(self._active)
            positions = np.concatenate(self._occurrences.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self._symbols != _NONE)
        return self._symbols[token_positions], np.searchsorted(
            token_positions, self._offsets
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left, right, merged = self._merges.rules[rank]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        self._symbols[positions] = merged
        self._symbols[right_positions] = self._rank_at[right_positions] = _NONE
        self._next[positions] = successors = self._next[right_positions]
        self._previous[successors] = positions
        predecessors = self._previous[positions]
        self._enter(
            np.concatenate(
                [positions, predecessors[self._rank_at[predecessors] != rank]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs currently starting at `positions` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = np.flatnonzero(ranks != _NONE)
        order = order[np.argsort(ranks[order])]
        positions, ranks = positions[order], ranks[order]
        offsets = arrays.run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist()), strict=True
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])
