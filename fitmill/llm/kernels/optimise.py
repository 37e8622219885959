"""L-BFGS minimisation of smooth loss functions, for small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-10
TOLERANCE = 1e-7


def log_sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the log of the logistic function without overflow."""
    return -np.logaddexp(0, -values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(log_sigmoid(values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search, starting at `params`. `objective` returns the loss and gradient."""
    (loss, gradient), history = objective(params), deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < TOLERANCE:
            break
        direction = _search_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + SUFFICIENT_DECREASE * step_size * (
                direction @ gradient
            ):
                break
            step_size /= 2
            if step_size < MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - grad_diff @ direction / curvature) * step
    return direction
