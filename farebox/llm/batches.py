"""Helpers for applying NumPy kernels to a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from farebox.session import set_defaults

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Columns]

# A kernel's working memory is tens of times its batch size. Rows are never split, so a single
# long text can push a batch over this size.
BATCH_BYTES = 2 * 1024 * 1024
ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES)
}

_ROW_OVERHEAD_BYTES = 32


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `partition_fn` to each partition's batches. It must yield columns keyed by name."""
    set_defaults(df.sparkSession, ARROW_BATCH_SETTINGS)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(partial(to_batch, schema=output_schema), partition_fn(batches))
        # Workers are reused, so Arrow would otherwise retain this task's buffers in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    kernel: Kernel,
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to each batch. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(kernel, rebatch(batches, batch_bytes)), schema
    )


def with_batch_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    kernel: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that `kernel` computes from `input_columns`, one value per input row.

    Existing columns with the same names are replaced. All others pass through, regardless of name.
    """
    added_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_columns]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in added_schema.names
    ]
    fields = [StructField(f"_{i}", df.schema[i].dataType) for i in passthrough_indices]

    def compute(batch: pa.RecordBatch) -> Columns:
        new_columns = kernel(*(readable(batch.column(i)) for i in input_indices))
        return {
            **{f"_{i}": batch.column(i) for i in passthrough_indices},
            **new_columns,
        }

    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    result = map_batches(
        renamed_df, compute, StructType(fields + added_schema.fields), batch_bytes
    )
    return result.toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def filter_batches(
    df: DataFrame,
    column: str,
    predicate: Callable[[pa.Array], np.ndarray],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Filter rows with a vectorized `predicate` on `column`, preserving all columns."""
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    column_index = df.columns.index(column)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(predicate(readable(batch.column(column_index))))

    return map_batches(renamed_df, filter_batch, renamed_df.schema, batch_bytes).toDF(
        *df.columns
    )


def readable(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark does not validate binary-to-string casts."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        values = column.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value and value.decode(errors="replace") for value in values], column.type
        )
    return column


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    payload = cloudpickle.dumps(model)

    class PickledModel:
        def __reduce__(self) -> tuple:
            return pickle.loads, (payload,)

    return spark.sparkContext.broadcast(PickledModel())


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches, flushing each once it reaches or exceeds `max_bytes`."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(_estimate_row_bytes(batch))])
        start = 0
        while start < batch.num_rows:
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes),
                batch.num_rows,
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with `schema` from Arrow arrays, NumPy arrays or lists keyed by name."""

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    return sizes
