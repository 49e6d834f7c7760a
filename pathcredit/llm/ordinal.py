"""Fit a cumulative-link model (McCullagh, 1980) to a bounded sample of sparse rows.

P(grade >= g) is the logistic function of ``weights . features - thresholds[g - 1]``.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from pathcredit.llm.batches import counts_to_offsets

# Keeps thresholds finite for grades that are missing from the sample.
_THRESHOLD_RIDGE = 1e-3
# The standard errors a correlation must exceed, and the support (rows) that halves its weight.
_CHANCE_ERRORS, _HALF_SUPPORT = 3, 5
_ROWS_AT_ONCE = 1024
_MAX_STEPS = 1000
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row ``i`` starts at ``bounds[i]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, given one weight per column."""
        sums = np.zeros(len(self.bounds) - 1)
        for rows, (offsets, columns, values) in self._parts():
            sums[rows] = np.add.reduceat(
                np.append(values * weights[columns], 0), offsets[:-1]
            )
        return sums * (np.diff(self.bounds) > 0)

    def column_sums(
        self, row_weights: np.ndarray, n_columns: int, power: int = 1
    ) -> np.ndarray:
        """Raise the stored entries to ``power`` and return their row-weighted column sums."""
        sums = np.zeros(n_columns)
        for rows, (offsets, columns, values) in self._parts():
            products = values**power * np.repeat(row_weights[rows], np.diff(offsets))
            sums += np.bincount(columns, products, n_columns)
        return sums

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns where ``column_mask`` is true and reindex them from 0."""
        entry_idx = np.flatnonzero(column_mask[self.columns])
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_idx]]
        return SparseRows(
            np.searchsorted(entry_idx, self.bounds), columns, self.values[entry_idx]
        )

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Select the rows where ``row_mask`` is true."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        return SparseRows(
            counts_to_offsets(sizes[row_mask]),
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def _parts(self) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield views of row batches to keep temporary arrays small."""
        for start in range(0, len(self.bounds) - 1, _ROWS_AT_ONCE):
            offsets = self.bounds[start : start + _ROWS_AT_ONCE + 1]
            entries = slice(offsets[0], offsets[-1])
            batch = SparseRows(
                offsets - offsets[0], self.columns[entries], self.values[entries]
            )
            yield slice(start, start + _ROWS_AT_ONCE), batch


class OrdinalModel(NamedTuple):
    """An ordinal model with shared weights, ascending thresholds and a calibrated link function.

    Log-odds grow with the inverse hyperbolic sine of a score's distance from ``origin``, so a
    few badly misclassified outliers do not flatten the probabilities of all other rows.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    origin: float = 0.0
    slope: float = 1.0
    converged: bool = True

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return each score's tail probabilities P(grade >= g), for g = 1, 2 and so on."""
        return logistic(
            self.slope * np.arcsinh(scores - self.origin)[:, None] - self.thresholds
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_ordinal(
    rows: SparseRows, grades: np.ndarray, n_grades: int, n_features: int, ridge: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Maximize penalized likelihood; return weights, ascending thresholds and a convergence flag.

    Features that correlate more with the grade are penalized less, so a few predictive words
    outweigh thousands of spurious ones even in a small sample.
    """
    scales = _feature_relevance(rows, grades, n_features)
    selected = scales > 0
    weights = np.zeros(n_features)
    weights[selected], cutpoints, converged = _fit(
        rows.only(selected), grades, n_grades, scales[selected], ridge
    )
    return weights, cutpoints, converged


def fit_calibrated(
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    n_features: int,
    ridge: float,
    n_folds: int,
) -> OrdinalModel:
    """Fit with :func:`fit_ordinal` and calibrate the probabilities by cross-validation.

    With far more features than rows, the model overfits and its thresholds let too many rows of
    a rare grade pass. So each fold is scored by a model trained on the others. The out-of-fold
    scores determine the link function and thresholds, while the weights are fitted on all rows.
    """
    if n_folds < 2:
        raise ValueError("calibration needs at least two folds")

    scores = np.zeros(len(grades))
    for fold in range(n_folds):
        held_out = np.arange(len(grades)) % n_folds == fold
        if not held_out.all():
            weights, cutpoints, _ = fit_ordinal(
                rows.where(~held_out), grades[~held_out], n_grades, n_features, ridge
            )
            scores[held_out] = rows.where(held_out).dot(weights) - cutpoints[-1]
    weights, cutpoints, converged = fit_ordinal(
        rows, grades, n_grades, n_features, ridge
    )
    score_rows = SparseRows(
        np.arange(len(scores) + 1), np.zeros(len(scores), int), np.arcsinh(scores)
    )
    (slope,), thresholds, link_converged = _fit(
        score_rows, grades, n_grades, np.ones(1), _THRESHOLD_RIDGE
    )
    if slope < 0:
        # The scores are uninformative, so fall back to the grades' base rates.
        intercept_only = _fit(
            score_rows, grades, n_grades, np.zeros(1), _THRESHOLD_RIDGE
        )
        (slope,), thresholds, link_converged = intercept_only
    weights = weights.astype(np.float32)
    return OrdinalModel(
        weights, thresholds, cutpoints[-1], slope, converged and link_converged
    )


def _fit(
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    scales: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Fit the model, encoding thresholds as a base plus exponentiated gaps to keep them ordered."""
    n_features = len(scales)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        increments = np.append(
            params[n_features], np.exp(params[n_features + 1 :].clip(-30, 30))
        )
        return params[:n_features] * scales, increments

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack(params)
        cutpoints = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        scores = rows.dot(weights)
        logit_below = cutpoints[grades] - scores
        logit_above = scores - cutpoints[grades + 1]
        gap_factor = -np.expm1(-np.concatenate([[np.inf], increments[1:], [np.inf]]))[
            grades
        ]
        loss = np.sum(
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )

        p_below = logistic(logit_below)
        p_above = logistic(logit_above)
        gap_grad = 1 / gap_factor - 1
        cutpoint_grad = np.bincount(grades, p_below + gap_grad, n_grades + 1)
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_grad, n_grades + 1)
        increment_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, increments[1:]
        )
        grad = np.append(
            rows.column_sums(p_above - p_below, n_features) * scales, increment_grad
        )
        return loss + penalty @ params**2 / 2, grad + penalty * params

    penalty = np.append(
        np.full(n_features, ridge), np.full(n_grades - 1, _THRESHOLD_RIDGE)
    )
    params, converged = _minimize(objective, np.zeros(len(penalty)))
    weights, increments = unpack(params)
    return weights, np.cumsum(increments), converged


def _feature_relevance(
    rows: SparseRows, grades: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's strongest correlation with ``grade >= g``, divided by its std dev."""
    row_weights = np.full(len(grades), 1 / len(grades))
    mean = rows.column_sums(row_weights, n_features)
    variance = rows.column_sums(row_weights, n_features, power=2) - mean**2
    variance = variance.clip(0) + 1e-6
    max_r2 = np.zeros(n_features)
    for grade in np.unique(grades)[1:]:
        target = grades >= grade
        covariance = rows.column_sums(
            row_weights * (target - target.mean()), n_features
        )
        max_r2 = np.maximum(max_r2, covariance**2 / (variance * target.var()))
    excess_r2 = (max_r2 - _CHANCE_ERRORS**2 / len(grades)).clip(0)
    support = rows.column_sums(np.ones(len(grades)), n_features, power=0)
    return np.sqrt(excess_r2 / variance) * support / (support + _HALF_SUPPORT)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run L-BFGS with a backtracking line search; return the solution and a convergence flag."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    loss, grad = objective(params)
    scale = 1 / max(np.linalg.norm(grad), 1)
    for _ in range(_MAX_STEPS):
        direction, alphas = -grad, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - grad_delta @ direction / curvature) * step

        for _ in range(40):
            next_loss, next_grad = objective(params + direction)
            if next_loss <= loss + 1e-4 * (grad @ direction):
                break
            direction /= 2
        grad_delta = next_grad - grad
        improvement = loss - next_loss
        if (curvature := direction @ grad_delta) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / (grad_delta @ grad_delta)
        params = params + direction
        loss = next_loss
        grad = next_grad
        if improvement <= _TOLERANCE * max(loss, 1):
            return params, True
    return params, False
