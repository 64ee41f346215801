"""General DataFrame helpers: creation from local rows, caching and skew-tolerant joins."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MIN_SALT_BUCKETS = 16

_WORD_BYTES = 8


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Convert a few local rows to a DataFrame that Spark can read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def persisted(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is kept, so executor loss is recoverable."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a lookup table (`inner` or `left`) without sending a hot key to a single task.

    The lookup is scanned first to estimate its size, so it should be materialized or cheap to
    compute. A small lookup is broadcast. A larger one is replicated once per salt bucket, and
    fact rows are salted with a hash of their values, which is deterministic across task retries.
    The bucket count gives each core about `max_broadcast_bytes` of the replicated lookup, and is
    at least `MIN_SALT_BUCKETS`.
    """
    lookup_bytes = size_bytes(lookup_df)
    if lookup_bytes <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    n_cores = fact_df.sparkSession.sparkContext.defaultParallelism
    n_salts = max(MIN_SALT_BUCKETS, n_cores * max_broadcast_bytes // lookup_bytes)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*fact_df.columns), F.lit(n_salts))
    )
    exploded_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(exploded_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def size_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and per field, plus non-numeric values cast to strings."""
    fixed_bytes = F.lit(_WORD_BYTES * (1 + len(df.columns)))
    variable_bytes = [
        F.coalesce(F.octet_length(df[field.name].cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return df.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()[0] or 0
