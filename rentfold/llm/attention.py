"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as `h`. Attention weights are a per-document softmax of `w . (tanh(V h) * sigmoid(U h))`.
A logistic layer scores the attention-weighted sum of the encodings, so training needs only document-level labels.
"""

from typing import NamedTuple

import numpy as np

from rentfold.llm.arrays import sizes_to_offsets
from rentfold.llm.passages import Bags

ENCODING_SIZE, GATE_SIZE = 32, 16
BATCH_DOCUMENTS = 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Activations(NamedTuple):
    """Forward-pass activations. `pooled` and `scores` are per document; the rest are per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionModel(NamedTuple):
    """Model parameters: the mean of the training passages, used to center inputs, and the weights keyed by name."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, bags: Bags) -> Activations:
        weights = self.weights
        starts = sizes_to_offsets(bags.sizes)[:-1]
        inputs = bags.features - self.centre
        encodings = np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)
        content = np.tanh(encodings @ weights["content"])
        gate = _sigmoid(encodings @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bags.sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encodings, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs, encodings, content, gate, attention, pooled, scores = self.forward(bags)
        error = (scores - labels) / len(labels)
        weighted_error = np.repeat(error, bags.sizes) * attention
        grad_logits = weighted_error * (
            (encodings - np.repeat(pooled, bags.sizes, axis=0)) @ weights["output"]
        )
        grad_product = np.outer(grad_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encodings = np.outer(weighted_error, weights["output"])
        grad_encodings += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encodings *= encodings > 0
        return {
            "encoder": inputs.T @ grad_encodings,
            "encoder_bias": grad_encodings.sum(axis=0),
            "content": encodings.T @ grad_content,
            "gate": encodings.T @ grad_gate,
            "attention": grad_logits @ (content * gate),
            "output": error @ pooled,
            "output_bias": error.sum(keepdims=True),
        }


def initialize_model(
    bags: Bags, labels: np.ndarray, rng: np.random.Generator
) -> AttentionModel:
    """Initialize the hidden layers randomly and the output layer to predict the positive class rate."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "encoder": init_weights(bags.features.shape[1], ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_weights(ENCODING_SIZE, GATE_SIZE),
        "gate": init_weights(ENCODING_SIZE, GATE_SIZE),
        "attention": init_weights(GATE_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    return AttentionModel(
        bags.features.sum(axis=0, dtype=np.float64) / max(len(bags.features), 1),
        weights,
    )


def train(
    bags: Bags,
    labels: np.ndarray,
    seed: int = 0,
    steps: int = 800,
    learning_rate: float = 0.01,
    l2_reg: float = 2.0,
) -> AttentionModel:
    """Train with Adam on random mini-batches.

    `l2_reg` is the L2 penalty on the encoder and output weights, scaled inversely with the number of labels.
    """
    rng = np.random.default_rng(seed)
    model = initialize_model(bags, labels, rng)
    exp_avg = dict.fromkeys(model.weights, 0.0)
    exp_avg_sq = dict.fromkeys(model.weights, 0.0)
    for step in range(1, steps + 1) if len(labels) else ():
        batch_indices = rng.integers(len(labels), size=BATCH_DOCUMENTS)
        for name, gradient in model.gradients(
            bags.take(batch_indices), labels[batch_indices]
        ).items():
            if name in ("encoder", "output"):
                gradient = gradient + l2_reg / len(labels) * model.weights[name]
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            model.weights[name] -= learning_rate * (1 - step / steps) * update
    return model
