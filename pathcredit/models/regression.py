"""L2-regularized regression using Newton's method, with one pass over the examples per step.

It converges to full precision in under ten passes, whereas a quasi-Newton method takes
around a hundred on weakly regularized rare channels.
"""

from collections.abc import Callable

import numpy as np

from pathcredit.models.examples import Batch, Examples

# Tasks aggregate the full Hessian up to this many features, and Hessian-vector products beyond it.
MAX_DENSE_FEATURES = 1024
MAX_STEPS = 100
STEP_TOLERANCE = 1e-5

# Maps a batch's scores to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray, Batch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -scores))


def log_loss(
    scores: np.ndarray, batch: Batch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return binomial log loss and its derivatives for ``converting`` out of ``journeys`` trials."""
    trials = batch["journeys"]
    successes = batch["converting"]
    probability = sigmoid(scores)
    loss = trials * np.logaddexp(0, scores) - successes * scores
    return (
        loss,
        trials * probability - successes,
        trials * probability * (1 - probability),
    )


def squared_loss(
    scores: np.ndarray, batch: Batch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared error against the ``target`` column and its derivatives."""
    errors = scores - batch["target"]
    return errors**2, 2 * errors, np.full(batch.size, 2.0)


def fit(
    examples: Examples,
    loss_fn: Loss,
    l2_penalty: np.ndarray,
    initial_weights: np.ndarray | None = None,
    dense_features: int = MAX_DENSE_FEATURES,
) -> np.ndarray:
    """Minimize ``sum(loss) + l2_penalty @ weights**2``; return weights in ``examples.names`` order."""
    use_dense = len(examples.names) <= dense_features
    weights = (
        np.zeros(len(examples.names)) if initial_weights is None else initial_weights
    )
    step = np.zeros_like(weights)
    best_objective = np.inf
    for _ in range(MAX_STEPS):
        candidate = weights + step
        objective, gradient, curvature = examples.total(
            _make_derivatives_fn(loss_fn, candidate, use_dense)
        )
        objective = objective[0] + l2_penalty @ candidate**2
        if objective > best_objective + 1e-9 * (1 + abs(best_objective)):
            step = step / 2
            continue
        weights, best_objective = candidate, objective
        neg_gradient = -(gradient + 2 * l2_penalty * weights)
        if use_dense:
            hessian = curvature.reshape(len(weights), -1) + np.diag(2 * l2_penalty)
            step = np.linalg.solve(hessian, neg_gradient)
        else:
            matvec = _make_hessian_product_fn(examples, loss_fn, weights, l2_penalty)
            step = conjugate_gradients(matvec, neg_gradient, curvature + 2 * l2_penalty)
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError("the regression did not converge")


def _make_derivatives_fn(
    loss_fn: Loss, weights: np.ndarray, use_dense: bool
) -> Callable[[Batch], tuple]:
    def aggregate_batch(batch: Batch) -> tuple:
        loss, first_deriv, second_deriv = loss_fn(batch.times(weights), batch)
        curvature = (
            batch.gram(second_deriv)
            if use_dense
            else batch.column_sums(second_deriv, power=2)
        )
        return loss.sum(), batch.column_sums(first_deriv), curvature

    return aggregate_batch


def _make_hessian_product_fn(
    examples: Examples, loss_fn: Loss, weights: np.ndarray, l2_penalty: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    def matvec(vector: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: Batch) -> list:
            second_deriv = loss_fn(batch.times(weights), batch)[2]
            return [batch.column_sums(second_deriv * batch.times(vector))]

        return examples.total(aggregate_batch)[0] + 2 * l2_penalty * vector

    return matvec


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system by matrix-free, Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros_like(residual)
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(MAX_STEPS):
        if sq_norm <= 1e-10 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution
