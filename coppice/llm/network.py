"""A two-layer network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

from coppice.llm.adam import descend

_BATCH_SIZE = 256
_FOLDS = 4
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class Network(NamedTuple):
    """A network with standardised inputs, one ReLU hidden layer, and an output logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 600,
    seed: int = 42,
) -> Network:
    """Fit the network on all rows and calibrate its temperature on out-of-fold logits.

    Unless both classes are present, it predicts the Laplace-smoothed positive rate for every input (0.5 with no rows).
    """
    rng = np.random.default_rng(seed)
    network = _fit(features, labels, hidden_units, steps, rng)
    if min(labels.sum(), len(labels) - labels.sum()) < _FOLDS:
        return network
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    out_of_fold_logits = np.empty(len(labels))
    for holdout_mask in (folds == fold for fold in range(_FOLDS)):
        fold_network = _fit(
            features[~holdout_mask], labels[~holdout_mask], hidden_units, steps, rng
        )
        out_of_fold_logits[holdout_mask] = fold_network.logits(features[holdout_mask])
    return network._replace(temperature=fit_temperature(out_of_fold_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Label smoothing keeps perfect separation from driving it to 0."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: np.mean(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(weights: tuple, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    num_features = features.shape[1]
    num_positive = labels.sum()
    prior_logit = np.log([(num_positive + 1) / (len(labels) - num_positive + 1)])
    weights = (
        rng.normal(0, 0.5 / np.sqrt(num_features), (num_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        prior_logit,
    )
    if num_positive in (0, len(labels)):
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    network = Network(features.mean(0), np.maximum(features.std(0), 1e-3), weights)
    inputs = (features - network.centre) / network.scale

    def compute_batch_gradients() -> tuple:
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, inputs[batch])
        w1, _, w2, _ = weights
        d_logits = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        d_hidden = np.outer(d_logits, w2) * (hidden > 0)
        d_w1 = inputs[batch].T @ d_hidden + _WEIGHT_DECAY * w1
        return (
            d_w1,
            d_hidden.sum(0),
            d_logits @ hidden + _WEIGHT_DECAY * w2,
            d_logits.sum(keepdims=True),
        )

    descend(weights, compute_batch_gradients, steps, rate=0.01)
    return network
