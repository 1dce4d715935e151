"""A factorisation machine for binary classification on sparse rows (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from changeflow.llm import arrays

_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_REGULARIZATION = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Non-empty rows in a CSR-like layout: row `i` has the next `sizes[i]` features and values."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = arrays.concat_ranges(
            arrays.sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            self.sizes[row_indices],
        )

    def sum_by_row(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, arrays.sizes_to_offsets(self.sizes)[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one linear weight per feature and latent `factors` of shape (rank, features).

    The interaction weight of two features is the inner product of their factors. There is no
    separate bias term; add a constant feature to every row instead.
    """

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, features: int, rank: int, steps: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad. A model fitted on no rows always predicts 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, features))
        seen_features = np.flatnonzero(np.bincount(rows.features))
        parameters[1:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
        model = cls(parameters[0], parameters[1:])
        squared_grad_sum = np.full(parameters.shape, 1e-3)
        for _ in range(steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            gradient = (
                model.gradient(rows.take(batch), labels[batch])
                + _REGULARIZATION * parameters
            )
            squared_grad_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute logits in linear time: the pairwise term is (squared sum - sum of squares) / 2."""
        logits = rows.sum_by_row(self.weights.take(rows.features) * rows.values)
        for factor in self.factors:
            terms = factor.take(rows.features) * rows.values
            logits += (rows.sum_by_row(terms) ** 2 - rows.sum_by_row(terms**2)) / 2
        return logits

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss: one row for weights, then one per factor."""
        errors = np.repeat(self.probabilities(rows) - labels, rows.sizes) / len(labels)
        entry_grads = [errors * rows.values]
        for factor in self.factors:
            terms = factor.take(rows.features) * rows.values
            entry_grads.append(
                entry_grads[0] * (np.repeat(rows.sum_by_row(terms), rows.sizes) - terms)
            )
        return np.stack(
            [
                np.bincount(rows.features, grad, len(self.weights))
                for grad in entry_grads
            ]
        )
