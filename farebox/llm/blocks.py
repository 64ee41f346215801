"""Pack rows into materialized blocks of a few megabytes for jobs that make multiple passes.

Shingles and byte windows outnumber documents by hundreds to one, so each block pre-aggregates them
and shuffles them as arrays (see `tally`). Results are routed back by block id, and large groups of
duplicates cannot skew the block size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.llm import batches
from farebox.llm.batches import Columns
from farebox.llm.tables import get_shuffle_partitions, materialize
from farebox.llm.tally import ENTRY_SCHEMA, Hop, Aggregator, keys_to_slots

TotalsLookup = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Each bucket aggregates about this many blocks' worth of keys.
_BLOCKS_PER_BUCKET = 4
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Blocks:
    """A materialized table with one row per block, plus the uncompressed size of its data."""

    table: DataFrame
    total_bytes: int
    block_bytes: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        staging_dir: str | None = None,
        block_bytes: int = batches.BATCH_BYTES,
    ) -> "Blocks":
        """Pack rows into blocks without a shuffle, and materialize to keep block ids stable."""
        packed_df = batches.map_batches(
            rows, _serialize_batch, "size long, packed binary", block_bytes
        )
        blocks_df = packed_df.withColumn("block", F.monotonically_increasing_id())
        table = materialize(blocks_df, staging_dir, **_LARGE_ROW_WRITE_OPTIONS)
        total_bytes = table.agg(F.sum("size")).first()[0] or 0
        return cls(table.select("block", "packed"), total_bytes, block_bytes)

    def map_with(
        self,
        messages: DataFrame,
        kernel: Callable[[int, pa.RecordBatch, pa.Table], Iterable[Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Call `kernel(block_id, rows, messages)` on each block and its cogrouped messages."""
        arrow_schema = batches.arrow_schema(schema)

        def process_block(block_table, block_messages):
            outputs = kernel(
                block_table["block"][0].as_py(),
                _deserialize_batch(block_table["packed"][0]),
                block_messages,
            )
            return pa.Table.from_batches(
                [batches.to_batch(columns, arrow_schema) for columns in outputs],
                arrow_schema,
            )

        cogrouped = self.table.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def map_with_totals(
        self,
        extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        aggregator: Aggregator,
        kernel: Callable[[int, pa.RecordBatch, TotalsLookup], Iterable[Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Aggregate by key across all blocks, then call `kernel(block_id, rows, totals)` on each.

        `extract_entries(rows)` returns a block's 64-bit hash keys and their integer values. Given
        these two arrays, `totals` returns the global aggregate for each entry's key.
        Keys are truncated for the shuffle, so a total may include values from colliding keys.
        It is never an underestimate and is consistent across blocks.
        """
        num_buckets = self.total_bytes // (_BLOCKS_PER_BUCKET * self.block_bytes) + 1
        num_buckets = max(num_buckets, get_shuffle_partitions(self.table))
        hop = Hop.first(aggregator, num_buckets)

        def emit_entries(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in partition:
                for block_id, packed in zip(
                    batch["block"].to_pylist(), batch["packed"], strict=True
                ):
                    keys, values = extract_entries(_deserialize_batch(packed))
                    yield hop.send(block_id, keys_to_slots(keys, num_buckets), values)

        def process_block(
            block_id: int, rows: pa.RecordBatch, responses: pa.Table
        ) -> Iterable[Columns]:
            def lookup_totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
                return hop.totals(keys_to_slots(keys, num_buckets), values, responses)

            return kernel(block_id, rows, lookup_totals)

        responses_df = hop.answers(
            batches.map_partitions(self.table, emit_entries, ENTRY_SCHEMA)
        )
        return self.map_with(
            responses_df.withColumnRenamed("sender", "block"), process_block, schema
        )


def _serialize_batch(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {"size": [rows.nbytes], "packed": [sink.getvalue().to_pybytes()]}


def _deserialize_batch(packed: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_next_batch()
