"""Distributed training of the fare neural network by model averaging (McMahan et al., 2017).

The training data is written once, in two storage partitions, and an epoch has one phase for each.
A phase splits its partition into shards with a bounded number of mini-batches, trains on each shard
from the shared weights, and averages the results. A larger table only adds more shards.
Partitions, shards and row order are derived from hashes of `row_id`, so neither executor loss nor
cluster size changes the model.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.errors import NoTrainingRowsError, SettingError
from farebox.ml import perceptron
from farebox.ml.features import FARE_COLUMNS, FARE_FEATURES, FARE_TARGET, Standardizer
from farebox.ml.moments import Moments, compute_moments_by_group
from farebox.operators.splits import DEFAULT_SEED, is_test, split_train_test
from farebox.sources import parquet
from farebox.sources.workspace import scratch_folder

# Serialise `perceptron` with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(perceptron)

LAYER_SIZES = (len(FARE_FEATURES), 64, 32, 1)

DEFAULT_EPOCHS = 5
DEFAULT_BATCH_SIZE = 64
PHASES_PER_EPOCH = 2

# Hashing fills shards unevenly, so plan for fewer steps than the limit between averaging rounds.
MAX_STEPS_PER_SHARD = 500
_PLANNED_STEPS_PER_SHARD = 400
# Each shard gets a hash bucket (`lane` column) up to this limit; beyond it, shards share buckets.
_MAX_TASKS = 20_000
# Task startup costs more than training on a shard, so each task handles up to this many buckets.
_LANES_PER_TASK = 32
# Number of shards trained in one vectorised step; more would not fit in the CPU cache.
_STACKED_SHARDS = 8
# Weights from up to this many tasks (a few megabytes) are summed on the driver to avoid a shuffle.
_MAX_COLLECTED_TASKS = 256


@dataclass(frozen=True)
class Schedule:
    """Sharding, batching and learning rate settings for a training run."""

    epochs: int
    phases_per_epoch: int
    shards: int
    batch_size: int
    steps_per_shard: int
    learning_rate: float = 0.005
    seed: int = DEFAULT_SEED

    @classmethod
    def for_rows(
        cls,
        train_rows: int,
        epochs: int = DEFAULT_EPOCHS,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> "Schedule":
        """Build a schedule with enough shards for the given number of training rows."""
        if min(epochs, batch_size) < 1:
            raise SettingError(
                "The number of epochs and the batch size must be at least 1"
            )
        steps = math.ceil(train_rows / (PHASES_PER_EPOCH * batch_size))
        num_shards = math.ceil(steps / _PLANNED_STEPS_PER_SHARD)
        return cls(
            epochs,
            PHASES_PER_EPOCH,
            num_shards,
            batch_size,
            math.ceil(steps / num_shards),
        )

    def rate_at(self, phase: int) -> float:
        """Return the learning rate at the start of a phase, decaying linearly to zero."""
        return self.learning_rate * (1 - phase / (self.epochs * self.phases_per_epoch))


@dataclass(frozen=True)
class FareNetwork:
    """Trained weights and the scaler for the network's features and target."""

    scaler: Standardizer
    weights: list[float]

    def prediction(self) -> Column:
        """Return the predicted fare column, converted back to the original fare units."""
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def predict_scaled_fare(features: pa.Array) -> pa.Array:
            inputs = np.column_stack([field.to_numpy() for field in features.flatten()])
            return pa.array(perceptron.predict(weights, LAYER_SIZES, inputs))

        features = F.struct(
            *[self.scaler.scale(name).alias(name) for name in FARE_FEATURES]
        )
        return self.scaler.restore(FARE_TARGET, predict_scaled_fare(features))


@dataclass(frozen=True)
class TrainingResult:
    """A trained network with its schedule and per-epoch metric history, in standardised units."""

    network: FareNetwork
    train_rows: int
    schedule: Schedule
    history: dict[str, list[float]]


def train_network(
    rows: DataFrame, epochs: int = DEFAULT_EPOCHS, batch_size: int = DEFAULT_BATCH_SIZE
) -> TrainingResult:
    """Fit the scaler on all rows, then train the fare network on the training split."""
    moments_by_split = compute_moments_by_group(rows, FARE_COLUMNS, is_test())
    if False not in moments_by_split:
        raise NoTrainingRowsError
    train_rows = moments_by_split[False].count
    schedule = Schedule.for_rows(train_rows, epochs, batch_size)
    scaler = Standardizer.of(Moments.total(FARE_COLUMNS, moments_by_split.values()))
    examples = _prepare_examples(split_train_test(rows)[0], scaler, schedule)

    weights = perceptron.init_weights(LAYER_SIZES, schedule.seed)
    error_sums = np.zeros((schedule.epochs, len(perceptron.ERROR_SUMS)))
    num_tasks = _task_count(schedule, rows.sparkSession.sparkContext.defaultParallelism)
    with scratch_folder(rows.sparkSession) as folder:
        examples = parquet.overwrite(examples, f"{folder}/examples", "share")
        for phase in range(schedule.epochs * schedule.phases_per_epoch):
            train_fn = _make_shard_task(weights, schedule, phase)
            if result := _train_and_average_shards(
                _shard_examples(examples, schedule, phase, num_tasks),
                train_fn,
                num_tasks,
            ):
                phase_error_sums, weights = result
                error_sums[phase // schedule.phases_per_epoch] += phase_error_sums

    row_counts, loss, absolute_error, squared_error = error_sums.T
    history = {
        "rows": row_counts.astype(int).tolist(),
        "loss": (loss / row_counts).tolist(),
        "scaled_mae": (absolute_error / row_counts).tolist(),
        "scaled_rmse": np.sqrt(squared_error / row_counts).tolist(),
    }
    return TrainingResult(
        FareNetwork(scaler, weights.tolist()), train_rows, schedule, history
    )


def _prepare_examples(
    train_df: DataFrame, scaler: Standardizer, schedule: Schedule
) -> DataFrame:
    """Assign each row a phase and pack its ten scaled values as binary to reduce shuffle cost."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch[name].to_numpy() for name in FARE_COLUMNS])
            row_type = pa.binary(rows.shape[1] * rows.itemsize)
            values = pa.Array.from_buffers(
                row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
            )
            yield batch.drop_columns(FARE_COLUMNS).append_column(
                "example", values.cast(pa.binary())
            )

    scaled = [scaler.scale(name).cast("float").alias(name) for name in FARE_COLUMNS]
    partition_key = F.pmod(
        F.xxhash64("row_id"), F.lit(schedule.phases_per_epoch)
    ).alias("share")
    schema = train_df.select(
        "row_id", partition_key, F.lit(b"").alias("example")
    ).schema
    return train_df.select("row_id", partition_key, *scaled).mapInArrow(
        pack_batches, schema
    )


def _task_count(schedule: Schedule, cores: int) -> int:
    """Return the fewest tasks that load cores evenly with at most `_LANES_PER_TASK` buckets each."""
    num_buckets = min(schedule.shards, _MAX_TASKS)
    return min(num_buckets, cores * math.ceil(num_buckets / (cores * _LANES_PER_TASK)))


def _shard_examples(
    examples: DataFrame, schedule: Schedule, phase: int, num_tasks: int
) -> DataFrame:
    """Shuffle the phase's rows into hash buckets. Each row is in exactly one phase per epoch."""
    epoch, phase_in_epoch = divmod(phase, schedule.phases_per_epoch)
    bucket = F.pmod(F.hash("draw"), F.lit(min(schedule.shards, _MAX_TASKS)))
    return (
        examples.filter(F.col("share") == phase_in_epoch)
        .select(
            F.xxhash64(F.lit(f"{schedule.seed}:{epoch}"), "row_id").alias("draw"),
            "example",
        )
        .repartitionById(num_tasks, bucket % num_tasks)
        .sortWithinPartitions("draw")
        .select(bucket.alias("lane"), "example")
    )


def _make_shard_task(weights: np.ndarray, schedule: Schedule, phase: int) -> Callable:
    """Build a partition training function that yields error sums, then row-weighted weight sums.

    Rows are streamed, so a task holds only one shard per bucket plus the shards being trained on.
    """
    batch_size = schedule.batch_size
    steps = schedule.steps_per_shard
    start_rate = schedule.rate_at(phase)
    end_rate = schedule.rate_at(phase + 1)
    example_dtype = np.dtype((np.float32, len(FARE_COLUMNS)))

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = batch["example"].cast(pa.binary(example_dtype.itemsize))
        byte_offset = rows.offset * example_dtype.itemsize
        return batch["lane"].to_numpy(), np.frombuffer(
            rows.buffers()[1], example_dtype, len(rows), byte_offset
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = perceptron.split_into_shards(
            map(unpack_batch, batches), MAX_STEPS_PER_SHARD * batch_size
        )
        learning_rates = np.linspace(start_rate, end_rate, steps, endpoint=False)
        totals = np.zeros(len(perceptron.ERROR_SUMS) + len(weights))
        while shard_group := list(islice(shards, _STACKED_SHARDS)):
            shard_weights, error_sums = perceptron.train_shards(
                weights, LAYER_SIZES, shard_group, batch_size, learning_rates
            )
            totals += np.hstack([error_sums, error_sums[:, :1] * shard_weights]).sum(
                axis=0
            )
        yield pa.record_batch({"figures": [totals]})

    return train_partition


def _train_and_average_shards(
    shards: DataFrame, train_fn: Callable, num_tasks: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Train on every shard; return the error sums and averaged weights, or None for empty input."""
    task_totals_df = shards.mapInArrow(train_fn, "figures array<double>")
    if num_tasks <= _MAX_COLLECTED_TASKS:
        totals = np.array(
            [row.figures for row in task_totals_df.collect()], ndmin=2
        ).sum(axis=0)
    else:
        totals_df = (
            task_totals_df.select(F.posexplode("figures")).groupBy("pos").sum("col")
        )
        totals = np.array([total for _, total in sorted(totals_df.collect())])
    error_sums, weighted_sums = np.split(totals, [len(perceptron.ERROR_SUMS)])
    return (error_sums, weighted_sums / error_sums[0]) if error_sums.any() else None
