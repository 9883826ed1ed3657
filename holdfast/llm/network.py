"""A two-layer binary classifier calibrated with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.1
CALIBRATION_STRIDE = 5
MAX_Z_SCORE = 6
TEMPERATURE_GRID = np.geomspace(0.2, 20, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -MAX_Z_SCORE, MAX_Z_SCORE)

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        return (
            np.maximum(self.standardised(features) @ hidden_weights + hidden_bias, 0)
            @ output_weights
            + output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 4000,
    seed: int = 0,
) -> Network:
    """Train with AdamW, holding out every fifth row to fit the temperature.

    Unless both classes are present, training is skipped and the network predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    layers = (
        rng.normal(0, 0.3 * n_features**-0.5, (n_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        prior,
    )
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    network = Network(
        features.mean(axis=0, dtype=float),
        features.std(axis=0, dtype=float) + 1e-6,
        layers,
    )
    is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    train_features = features[~is_holdout]
    train_labels = labels[~is_holdout]
    moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
    for step in range(steps):
        batch = rng.integers(len(train_labels), size=BATCH_SIZE)
        gradients = _compute_gradients(
            layers, network.standardised(train_features[batch]), train_labels[batch]
        )
        learning_rate = LEARNING_RATE * min((step + 1) / 100, 1 - step / steps)
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            layer -= learning_rate * (
                first_moment / (np.sqrt(second_moment) + 1e-8) + WEIGHT_DECAY * layer
            )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 for empty input.

    Platt's smoothed targets keep the temperature from collapsing towards zero when no row is misclassified.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in TEMPERATURE_GRID
    ]
    return float(TEMPERATURE_GRID[np.argmin(losses)])


def _compute_gradients(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    grad_hidden = errors[:, None] * output_weights * (hidden > 0)
    return (
        inputs.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        errors @ hidden,
        errors.sum(keepdims=True),
    )
