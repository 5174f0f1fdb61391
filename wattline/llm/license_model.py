"""Sparse multinomial logistic regression with a calibrated unknown class."""

from itertools import chain, product

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_INTERCEPT_RATE = 4.0
_L1_PENALTY = 1e-5
_L2_PENALTY = 2e-5
_CALIBRATION_STRIDE = 5


def fit_calibrated(
    examples: list[list[int]], labels: np.ndarray, features: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights (features x classes) and intercepts to examples given as lists of feature ids.

    Class 0 is the unknown class. Every fifth example is held out to calibrate a temperature and a
    logit offset for that class. Both are already applied to the returned parameters.
    """
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    feature_matrix = _SparseBinaryMatrix(examples, features)
    weights, intercepts = _fit(feature_matrix, np.eye(num_classes)[labels], ~is_holdout)
    logits = feature_matrix.times(weights)[is_holdout] + intercepts
    unknown_one_hot = np.eye(num_classes)[0]

    def log_loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        probabilities = _softmax((logits + offset * unknown_one_hot) / temperature)
        return -np.log(
            probabilities[np.arange(len(logits)), labels[is_holdout]] + 1e-12
        ).sum()

    param_grid = product(np.geomspace(0.5, 4, 19), np.linspace(-3, 3, 25))
    temperature, offset = min([(1.0, 0.0), *param_grid], key=log_loss)
    return weights / temperature, (intercepts + offset * unknown_one_hot) / temperature


class _SparseBinaryMatrix:
    """A sparse binary matrix with one row per example and one column per feature."""

    def __init__(self, examples: list[list[int]], features: int) -> None:
        self.shape = (len(examples), features)
        self._rows = np.repeat(
            np.arange(len(examples)), [len(example) for example in examples]
        )
        self._columns = np.fromiter(chain.from_iterable(examples), np.intp)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self._rows, vector[self._columns], self.shape[0])
            for vector in matrix.T
        ]
        return np.column_stack(sums)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self._columns, vector[self._rows], self.shape[1])
            for vector in matrix.T
        ]
        return np.column_stack(sums)


def _fit(
    feature_matrix: _SparseBinaryMatrix, targets: np.ndarray, is_train: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit with proximal AdaGrad and an elastic net penalty, leaving most weights exactly zero."""
    num_classes = targets.shape[1]
    weights = np.zeros((feature_matrix.shape[1], num_classes))
    intercepts = np.zeros(num_classes)
    squared_grad_sum = np.full_like(weights, 1e-8)
    sample_weights = is_train[:, None] / max(is_train.sum(), 1)
    for _ in range(_TRAINING_STEPS):
        errors = (
            _softmax(feature_matrix.times(weights) + intercepts) - targets
        ) * sample_weights
        gradient = feature_matrix.transposed_times(errors) + _L2_PENALTY * weights
        squared_grad_sum += gradient**2
        step_sizes = _LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated = weights - step_sizes * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _L1_PENALTY, 0
        )
        intercepts -= _INTERCEPT_RATE * errors.sum(axis=0)
    return weights, intercepts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
