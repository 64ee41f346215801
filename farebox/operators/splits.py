"""Deterministic sampling and train/test splits that are independent of partitioning.

`DataFrame.sample` and `randomSplit` depend on row position within a partition, so their results
vary between clusters. Hashing `row_id` instead gives the same result on every retry or rerun.
"""

import logging
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.errors import SettingError
from farebox.frames import join_lookup, create_small_dataframe
from farebox.sources.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
DEFAULT_SAMPLE_FRACTION = 0.03
FOLDS = 5

_RANDOM_BITS = 53
_HISTOGRAM_BITS = 14


def fold() -> Column:
    """Return the row's fold index, from 0 to 4."""
    return F.pmod("row_id", F.lit(FOLDS)).cast("int")


def is_test() -> Column:
    """Flag the fifth of the rows that the model jobs hold out as the test set."""
    return fold() == 0


def is_validation() -> Column:
    """Flag the validation set for tuning: the training rows in every fifth block of five ids."""
    return ~is_test() & (F.pmod("row_id", F.lit(FOLDS * FOLDS)) < FOLDS)


def split_name(is_held_out: Column) -> Column:
    return F.when(is_held_out, "test").otherwise("train").alias("split_name")


def split_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training set and the held-out test set."""
    return rows.filter(~is_test()), rows.filter(is_test())


def sample_rows(
    rows: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row independently with probability `fraction`. A fraction of 1 keeps all rows."""
    if not 0 < fraction <= 1:
        raise SettingError(
            f"The sample fraction must be above 0 and at most 1, not {fraction}"
        )
    return (
        rows if fraction == 1 else rows.filter(_uniform_hash("sample", seed) < fraction)
    )


def sample_at_most(rows: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return up to `count` rows with the smallest hashes, preserving the partitioning.

    A `limit` would move them into a single task, so a few histogram passes find the hash threshold.
    """
    if count < 1:
        raise SettingError(f"The number of rows must be at least 1, not {count}")
    row_hash = _hash_bits("cap", seed)
    threshold = 0
    remaining_bits = _RANDOM_BITS
    while count and remaining_bits:
        candidates = rows.filter(
            row_hash.between(threshold, threshold + 2**remaining_bits - 1)
        )
        remaining_bits = max(remaining_bits - _HISTOGRAM_BITS, 0)
        histogram = candidates.groupBy(F.shiftright(row_hash, remaining_bits)).count()
        for bin_index, bin_size in sorted(histogram.collect()):
            if bin_size > count:
                threshold = bin_index << remaining_bits
                break
            count -= bin_size
        else:
            return rows
    return rows.filter(row_hash < threshold)


def random_split(
    rows: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split_name`, assigning each row to test independently with probability `test_share`."""
    return rows.select("*", split_name(_uniform_hash("split", seed) < test_share))


def split_every_nth(trips: DataFrame, step: int = FOLDS) -> DataFrame:
    """Number the trips in file order and hold out every `step`-th one, starting with the first."""
    numbered = with_row_position(
        trips.select("source_file", "row_id"), ["source_file", "row_id"]
    )
    total_count = numbered.count()
    test_count = (total_count + step - 1) // step
    log.info(
        "Split the trips into %d training and %d test rows",
        total_count - test_count,
        test_count,
    )
    return numbered.select(
        "row_id", "row_position", split_name(F.col("row_position") % step == 0)
    )


def with_row_position(rows: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based `row_position`, ordered by a unique key.

    A global window would run in a single task. Instead, rows are range-partitioned, then sorted and
    numbered within each partition; only one row per partition is collected to compute the offsets.
    The partitions are materialized first, because their sampled bounds could change if recomputed.
    """
    partitioned = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        ),
        "sorted_ranges",
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_tick"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = create_small_dataframe(
        rows.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(
                partition_stats, start_positions
            )
        ],
        "_range int, _shift bigint",
    )
    position = (F.col("_tick") + F.col("_shift")).alias("row_position")
    return join_lookup(partitioned, offsets, ["_range"]).select(*rows.columns, position)


def _uniform_hash(salt: str, seed: int) -> Column:
    """Hash `row_id` to a uniform value in [0, 1). The salt keeps samples independent of splits."""
    return _hash_bits(salt, seed) / float(2**_RANDOM_BITS)


def _hash_bits(salt: str, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), "row_id"), 64 - _RANDOM_BITS
    )
