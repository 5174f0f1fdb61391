"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 1_500
_BATCH_SIZE = 256
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 3e-3
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # einsum sums each row independently, so a score doesn't depend on the rest of the batch.
        inputs = (features - self.center) / self.scale
        hidden = np.einsum("ni,ih->nh", inputs, self.hidden_weights) + self.hidden_bias
        return (
            np.einsum("nh,h->n", np.maximum(hidden, 0), self.output_weights)
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Fit the weights on a stratified 80% split and calibrate the temperature on the holdout.

    If either class is missing, the model predicts the smoothed positive rate for every input.
    """
    num_features = features.shape[1]
    num_positives = labels.sum()
    rng = np.random.default_rng(seed)
    initial_model = MLPClassifier(
        center=np.zeros(num_features),
        scale=np.ones(num_features),
        hidden_weights=rng.normal(
            0, 0.3 / np.sqrt(num_features), (num_features, hidden_units)
        ),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(num_positives + 1) / (len(labels) - num_positives + 1)]),
    )
    if num_positives in (0, len(labels)):
        return initial_model

    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    model = _train_with_adam(
        initial_model, features[~is_holdout], labels[~is_holdout], rng
    )
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling, so perfectly classified data doesn't drive it to zero.
    """
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    if not num_positives or not num_negatives:
        return 1.0
    targets = np.where(
        labels == 1, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _train_with_adam(
    model: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> MLPClassifier:
    """Minimize L2-regularized log loss with Adam and linear learning rate decay."""
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    inputs = (features - center) / scale
    initial_params = (
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    )
    params = [param.copy() for param in initial_params]
    hidden_weights, hidden_bias, output_weights, output_bias = params
    first_moments, second_moments = (
        [np.zeros_like(param) for param in initial_params] for _ in range(2)
    )

    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch].T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * output_weights,
            errors.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MLPClassifier(center, scale, *params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
