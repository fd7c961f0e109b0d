"""Limited-memory BFGS with a backtracking line search, for fitting the classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12
_MAX_STEPS = 80
_TOLERANCE = 1e-4


def minimize(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize ``objective``, which returns the loss and its gradient, starting from ``params``."""
    loss, gradient = objective(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(params + step)
            if (
                new_loss <= loss + 1e-4 * gradient @ step
                and np.isfinite(new_gradient).all()
            ):
                break
            step /= 2
        gradient_delta = new_gradient - gradient
        improvement = loss - new_loss
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
