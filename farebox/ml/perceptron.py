"""A small ReLU multilayer perceptron in NumPy, run by each task on its own partition.

All weights are stored in one flat vector, which makes them easy to serialise, update and average.
Stacking these vectors and their batches vectorises a training step across several shards.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

HUBER_THRESHOLD = 1.0
ERROR_SUMS = ("rows", "loss", "absolute_error", "squared_error")

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.999
_EPSILON = 1e-8


def init_weights(layer_sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot normal weights and zero biases; `layer_sizes` starts with the input layer."""
    weights = np.zeros(
        sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes))
    )
    rng = np.random.default_rng(seed)
    for matrix, _ in _unpack_layers(weights, layer_sizes):
        matrix[:] = rng.normal(0, np.sqrt(2 / sum(matrix.shape)), matrix.shape)
    return weights


def predict(
    weights: np.ndarray, layer_sizes: Sequence[int], features: np.ndarray
) -> np.ndarray:
    return _forward_pass(_unpack_layers(weights, layer_sizes), features)[-1][:, 0]


def gradient(
    weights: np.ndarray, layer_sizes: Sequence[int], batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean Huber loss gradient and the errors; the batch's last column is the target."""
    layers = _unpack_layers(weights, layer_sizes)
    *inputs, output = _forward_pass(layers, batch[..., :-1])
    errors = output - batch[..., -1:]
    delta = np.clip(errors, -HUBER_THRESHOLD, HUBER_THRESHOLD) / batch.shape[-2]
    grads = []
    for (matrix, _), layer_input in zip(reversed(layers), reversed(inputs)):
        weight_grad = layer_input.swapaxes(-1, -2) @ delta
        grads += [delta.sum(axis=-2), weight_grad.reshape(*weights.shape[:-1], -1)]
        if layer_input is not inputs[0]:
            transposed = matrix.swapaxes(-1, -2)
            delta = delta * transposed if delta.shape[-1] == 1 else delta @ transposed
            delta *= layer_input > 0
    return np.concatenate(grads[::-1], axis=-1), errors[..., 0]


def split_into_shards(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], size: int
) -> Iterator[np.ndarray]:
    """Regroup (bucket IDs, rows) batches into single-bucket shards of up to `size` rows."""
    buffers = defaultdict(list)
    counts = defaultdict(int)
    for buckets, rows in batches:
        for bucket in np.unique(buckets).tolist():
            buffers[bucket].append(rows.compress(buckets == bucket, axis=0))
            counts[bucket] += len(buffers[bucket][-1])
            if counts[bucket] > size:
                split_indices = range(size, counts[bucket], size)
                *full_shards, remainder = np.split(
                    np.concatenate(buffers[bucket]), split_indices
                )
                buffers[bucket], counts[bucket] = [remainder], len(remainder)
                yield from full_shards
    for bucket in sorted(buffers):
        yield np.concatenate(buffers.pop(bucket))


def train_shards(
    weights: np.ndarray,
    layer_sizes: Sequence[int],
    shards: Sequence[np.ndarray],
    batch_size: int,
    learning_rates: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Train on each shard independently from `weights`; return per-shard weights and `ERROR_SUMS`.

    Runs one Adam step per batch, reusing the last rate once `learning_rates` is exhausted. Call
    overhead dominates such small steps, so shards are vectorised while all have full batches.
    """
    state = np.zeros((3, len(shards), len(weights)), np.float32)
    state[0] = weights
    steps = min(map(len, shards)) // batch_size
    stacked_shards = np.stack([shard[: steps * batch_size] for shard in shards])
    error_sums = _run_adam_steps(
        state, layer_sizes, stacked_shards, batch_size, learning_rates, steps_done=0
    )
    for index, shard in enumerate(shards):
        shard_slice = slice(index, index + 1)
        remainder = shard[None, steps * batch_size :]
        error_sums[shard_slice] += _run_adam_steps(
            state[:, shard_slice],
            layer_sizes,
            remainder,
            batch_size,
            learning_rates,
            steps,
        )
    return state[0].astype(np.float64), error_sums


def huber_loss(errors: np.ndarray) -> np.ndarray:
    clipped = np.minimum(np.abs(errors), HUBER_THRESHOLD)
    return clipped * (np.abs(errors) - clipped / 2)


def _run_adam_steps(
    state: np.ndarray,
    layer_sizes: Sequence[int],
    shards: np.ndarray,
    batch_size: int,
    learning_rates: Sequence[float],
    steps_done: int,
) -> np.ndarray:
    """Update weights and Adam moments in place for equal-length shards; return their `ERROR_SUMS`."""
    weights, first_moment, second_moment = state
    errors = np.empty(shards.shape[:2])
    for step, start in enumerate(
        range(0, shards.shape[1], batch_size), start=steps_done + 1
    ):
        batch = slice(start, start + batch_size)
        rate = float(learning_rates[min(step, len(learning_rates)) - 1])
        grad, errors[:, batch] = gradient(weights, layer_sizes, shards[:, batch])
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (grad * grad - second_moment)
        bias_corrected_rate = (
            rate * (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        )
        weights -= (
            bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
        )
    terms = np.ones_like(errors), huber_loss(errors), np.abs(errors), errors * errors
    return np.column_stack([term.sum(axis=1) for term in terms])


def _unpack_layers(
    weights: np.ndarray, layer_sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's weight matrix and bias row as views of the flat vector."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(layer_sizes):
        end = start + (fan_in + 1) * fan_out
        block = weights[..., start:end].reshape(
            *weights.shape[:-1], fan_in + 1, fan_out
        )
        layers.append((block[..., :-1, :], block[..., -1:, :]))
        start = end
    return layers


def _forward_pass(layers: list, features: np.ndarray) -> list[np.ndarray]:
    *hidden_layers, (matrix, bias) = layers
    activations = [features]
    for hidden_matrix, hidden_bias in hidden_layers:
        pre_activation = activations[-1] @ hidden_matrix
        pre_activation += hidden_bias
        activations.append(
            np.maximum(
                pre_activation, np.zeros_like(pre_activation), out=pre_activation
            )
        )
    return [*activations, activations[-1] @ matrix + bias]
