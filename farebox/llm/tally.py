"""Aggregate array-packed entries by key across many senders and return each sender its totals.

Keys are partitioned into buckets, and a sender emits one array per receiver. The numbers of senders
and buckets both grow with the corpus, so a direct shuffle would shrink the arrays to single
entries, and a hot key's bucket would receive data from every sender. Above `MAX_FAN_OUT` buckets,
entries therefore go through a tree aggregation: relays pre-aggregate them and later distribute the
totals back to the senders. Relays do not affect the totals.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm import arrays, batches
from farebox.llm.batches import Columns
from farebox.llm.words import TextBuffer

ENTRY_SCHEMA = "sender long, receiver long, keys binary, values binary"
# Maximum receivers per sender. At the default block size, 32 GB of text needs no relay, and 128 TB
# needs one relay level in each direction.
MAX_FAN_OUT = 4096


@dataclass(frozen=True)
class Aggregator:
    """A per-key reduce function and the dtype of shuffled values. Totals saturate at its max."""

    combine: np.ufunc
    dtype: type

    def by_slot(self, slots: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted unique slots, their totals, and each entry's index into them."""
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        totals = np.full(len(unique_slots), self.combine.identity, np.int64)
        self.combine.at(totals, inverse, values.astype(np.int64, copy=False))
        return (
            unique_slots,
            np.minimum(totals, np.iinfo(self.dtype).max).astype(self.dtype),
            inverse,
        )


def keys_to_slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit key to a slot: its bucket in the high 32 bits, then its own low 32 bits."""
    return (
        ((keys >> 32) * np.uint64(n_buckets) >> 32 << 32) | (keys & 0xFFFFFFFF)
    ).view(np.int64)


@dataclass(frozen=True)
class Hop:
    """One shuffle stage of the aggregation. If `span` is 1, the receivers are the final buckets.

    Otherwise the receivers are relays, each handling `span` buckets for 1/`span` of the senders.
    """

    tally: Aggregator
    span: int
    fan_out: int

    @classmethod
    def first(cls, aggregator: Aggregator, n_buckets: int) -> "Hop":
        """Return the first hop of the shallowest uniform fan-out tree covering `n_buckets`."""
        n_hops = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= n_buckets)
        fan_out = next(n for n in itertools.count(1) if n**n_hops >= n_buckets)
        return cls(aggregator, fan_out ** (n_hops - 1), fan_out)

    def send(self, sender: int, slots: np.ndarray, values: np.ndarray) -> Columns:
        """Pre-aggregate the sender's entries into one `ENTRY_SCHEMA` row per receiver."""
        slots, values, _ = self.tally.by_slot(slots, values)
        relay = arrays.mix64(np.array([sender])).item() % self.span
        receivers = (slots >> 32) // self.span * self.span + relay
        return self._rows(np.full(len(slots), sender), receivers, slots, values)

    def answers(self, entries: DataFrame) -> DataFrame:
        """Aggregate `send` rows and return the totals that differ from each sender's local ones."""
        by_receiver = entries.groupBy("receiver")
        schema = batches.arrow_schema(ENTRY_SCHEMA)
        next_hop = replace(self, span=self.span // self.fan_out)

        def to_table(rows: Columns) -> pa.Table:
            return pa.Table.from_batches([batches.to_batch(rows, schema)])

        def aggregate_bucket(rows):
            slots, values = self._entries(rows)
            _, totals, inverse = self.tally.by_slot(slots, values)
            return to_table(self._reply(rows, slots, values, totals[inverse]))

        def relay_entries(rows):
            return to_table(
                next_hop.send(rows["receiver"][0].as_py(), *self._entries(rows))
            )

        def relay_totals(rows, replies):
            slots, values = self._entries(rows)
            return to_table(
                self._reply(
                    rows, slots, values, next_hop.totals(slots, values, replies)
                )
            )

        if self.span == 1:
            return by_receiver.applyInArrow(aggregate_bucket, ENTRY_SCHEMA)
        replies = next_hop.answers(
            by_receiver.applyInArrow(relay_entries, ENTRY_SCHEMA)
        )
        return by_receiver.cogroup(replies.groupBy("sender")).applyInArrow(
            relay_totals, ENTRY_SCHEMA
        )

    def totals(
        self, slots: np.ndarray, values: np.ndarray, replies: pa.Table
    ) -> np.ndarray:
        """Return each sent entry's global total from `replies`, defaulting to its local total."""
        unique_slots, slot_totals, inverse = self.tally.by_slot(slots, values)
        updated_slots, updated_totals = self._entries(replies)
        slot_totals[np.searchsorted(unique_slots, updated_slots)] = updated_totals
        return slot_totals[inverse]

    def _reply(
        self, rows: pa.Table, slots: np.ndarray, values: np.ndarray, totals: np.ndarray
    ) -> Columns:
        changed = np.flatnonzero(totals != values)
        senders, receivers = (
            self._per_entry(rows, name)[changed] for name in ("sender", "receiver")
        )
        return self._rows(senders, receivers, slots[changed], totals[changed])

    def _rows(
        self,
        senders: np.ndarray,
        receivers: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
    ) -> Columns:
        """Pack each (sender, receiver) run into a row. Buckets need only a slot's low 32 bits."""
        starts = np.flatnonzero(
            arrays.run_start_mask(senders) | arrays.run_start_mask(receivers)
        )
        offsets = np.append(starts, len(slots))
        return {
            "sender": senders[starts],
            "receiver": receivers[starts],
            "keys": arrays.to_binary_array(
                slots.astype(np.uint32) if self.span == 1 else slots, offsets
            ),
            "values": arrays.to_binary_array(values, offsets),
        }

    def _entries(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack rows produced by `_rows` into slot and value arrays."""
        keys, values = (
            TextBuffer(rows[name].combine_chunks()).data for name in ("keys", "values")
        )
        if self.span == 1:
            keys = (self._per_entry(rows, "receiver") << 32) | keys.view(np.uint32)
        return keys.view(np.int64), values.view(self.tally.dtype)

    def _per_entry(self, rows: pa.Table, name: str) -> np.ndarray:
        byte_lengths = pc.binary_length(rows["values"]).to_numpy()
        return np.repeat(
            rows[name].to_numpy(), byte_lengths // np.dtype(self.tally.dtype).itemsize
        )
