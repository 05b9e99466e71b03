"""Multiple instance learning classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance is encoded from its features and learned word embeddings. Only bags have labels.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from headwire.llm.arrays import lengths_to_offsets, expand_run_lengths

Weights = dict[str, np.ndarray]

VOCABULARY_SIZE = 1 << 15
_WORD_DIMS, _HIDDEN, _ATTENTION = 4, 32, 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.002

# Floor on the standard deviation, so standardisation does not over-amplify low-variance features.
_MIN_FEATURE_SCALE = 0.1

# Together with weight decay, this keeps rare-word embeddings from overfitting to document labels.
_WORD_SCALE = 0.25


class Bags(NamedTuple):
    """A flattened batch of bags, where bag ``i`` has ``sizes[i]`` instances (at least one).

    Each instance has one row of ``features`` and ``n_words`` vocabulary ids in ``words``.
    """

    sizes: np.ndarray
    features: np.ndarray
    n_words: np.ndarray
    words: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        rows = _get_item_indices(indices, self.sizes)
        words = self.words[_get_item_indices(rows, self.n_words)]
        return Bags(self.sizes[indices], self.features[rows], self.n_words[rows], words)


def concatenate_bags(batches: Sequence[Bags]) -> Bags:
    """Concatenate batches of bags, preserving their order."""
    return Bags(*map(np.concatenate, zip(*batches)))


def _get_item_indices(selected_runs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    run_indices, positions = expand_run_lengths(lengths[selected_runs])
    return lengths_to_offsets(lengths)[selected_runs][run_indices] + positions


class Activations(NamedTuple):
    """Forward pass activations. The first five fields are per instance, the last two per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scaled_scatter_sum(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Scatter-add ``vectors[sources]`` at ``targets`` into ``size`` rows, then scale the sums."""
    sums = [np.bincount(targets, column[sources], size) for column in vectors.T]
    return _WORD_SCALE * np.column_stack(sums)


def forward(weights: Weights, bags: Bags) -> Activations:
    """Encode each instance, apply attention pooling within each bag, and score the result."""
    starts = lengths_to_offsets(bags.sizes)[:-1]
    sizes = bags.sizes
    embeddings = _scaled_scatter_sum(
        weights["words"],
        bags.words,
        expand_run_lengths(bags.n_words)[0],
        len(bags.n_words),
    )
    inputs = np.hstack(
        [embeddings, (bags.features - weights["centre"]) / weights["spread"]]
    )
    encoded = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["query"]
    attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(inputs, encoded, content, gate, attention, pooled, scores)


def compute_gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean bag-level cross-entropy loss for each trainable weight."""
    inputs, encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_indices, _ = expand_run_lengths(bags.sizes)
    d_score = (scores - labels) / len(labels)
    d_pooled = np.outer(d_score, weights["output"])[bag_indices]
    d_logit = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_logit, weights["query"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_via_attention = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded = (attention[:, None] * d_pooled + d_via_attention) * (encoded > 0)
    d_embeddings = d_encoded @ weights["encoder"][:_WORD_DIMS].T
    return {
        "words": _scaled_scatter_sum(
            d_embeddings,
            expand_run_lengths(bags.n_words)[0],
            bags.words,
            VOCABULARY_SIZE,
        ),
        "encoder": inputs.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "query": (content * gate).T @ d_logit,
        "output": pooled.T @ d_score,
        "output_bias": d_score.sum(keepdims=True),
    }


def init_weights(features: np.ndarray, rng: np.random.Generator) -> Weights:
    """Initialise random layer weights, zero embeddings and feature standardisation statistics."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "centre": features.mean(axis=0, dtype=float),
        "spread": np.maximum(features.std(axis=0, dtype=float), _MIN_FEATURE_SCALE),
        "words": np.zeros((VOCABULARY_SIZE, _WORD_DIMS)),
        "encoder": init_layer(_WORD_DIMS + features.shape[1], _HIDDEN),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": init_layer(_HIDDEN, _ATTENTION),
        "gate": init_layer(_HIDDEN, _ATTENTION),
        "query": init_layer(_ATTENTION),
        "output": init_layer(_HIDDEN),
        "output_bias": np.zeros(1),
    }


def train(bags: Bags, labels: np.ndarray, n_epochs: int = 20, seed: int = 0) -> Weights:
    """Train all layers on binary (0 or 1) bag labels, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(bags.features, rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    n_steps = 100 + n_epochs * len(labels) // _BAGS_PER_BATCH
    for step in range(1, n_steps + 1):
        indices = rng.integers(len(labels), size=_BAGS_PER_BATCH)
        lr = (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, bags.take(indices), labels[indices]
        ).items():
            grad = grad + _WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
