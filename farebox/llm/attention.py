"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Instances are the rows of a feature matrix, split into bags by `offsets`. Bags must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from farebox.llm import arrays
from farebox.llm.training import Adam

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

_TRAINING_STEPS = 800
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


class Activations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Encodes each instance, applies attention pooling, and scores each bag."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> Activations:
        bag_ids = arrays.owners(offsets)
        encodings = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gate = arrays.sigmoid(encodings @ self.gate)
        attention = np.exp((content * gate) @ self.relevance)
        attention /= arrays.segment_sums(attention, offsets)[bag_ids]
        pooled = arrays.segment_sums(attention[:, None] * encodings, offsets)
        scores = arrays.sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encodings, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss over bags, in field order."""
        encodings, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        bag_ids = arrays.owners(offsets)
        grad_logits = (scores - labels) / len(labels)
        weighted_grad = grad_logits[bag_ids] * attention
        grad_relevance = weighted_grad * ((encodings - pooled[bag_ids]) @ self.output)
        grad_gated = np.outer(grad_relevance, self.relevance)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encodings = np.outer(weighted_grad, self.output)
        grad_encodings += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encodings * (1 - encodings**2)
        return [
            features.T @ grad_preactivation,
            grad_preactivation.sum(axis=0),
            encodings.T @ grad_content,
            encodings.T @ grad_gate,
            (content * gate).T @ grad_relevance,
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]


def train_network(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> AttentionNetwork:
    """Train on one binary label per bag. With no bags, the network always predicts 0.5."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    network = AttentionNetwork(
        encoder=init_weights(features.shape[1], ENCODING_SIZE),
        encoder_bias=np.zeros(ENCODING_SIZE),
        content=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        gate=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
        relevance=init_weights(ATTENTION_SIZE),
        output=np.zeros(ENCODING_SIZE),
        output_bias=np.zeros(1),
    )
    optimiser = Adam(list(network), _WEIGHT_DECAY)
    sizes = np.diff(offsets)
    for lr in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS if len(labels) else 0, endpoint=False
    ):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = features[arrays.concat_ranges(offsets[bag_ids], sizes[bag_ids])]
        grads = network.gradients(
            batch, arrays.lengths_to_offsets(sizes[bag_ids]), labels[bag_ids]
        )
        optimiser.step(grads, lr)
    return network
