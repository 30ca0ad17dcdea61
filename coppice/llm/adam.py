"""Adam optimizer for small networks trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def descend(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    max_grad_norm: float = 1.0,
) -> None:
    """Update weights in place using Adam, with gradient norm clipping and cosine learning rate decay to zero."""
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        gradients = compute_gradients()
        grad_norm = float(
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        clip_scale = max_grad_norm / max(grad_norm, max_grad_norm)
        step_size = rate * (1 + np.cos(np.pi * (step - 1) / steps)) / 2
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (clip_scale * gradient - m)
            v += (1 - _SQUARE_DECAY) * (np.square(clip_scale * gradient) - v)
            weight -= float(step_size) * m / (np.sqrt(v) + 1e-8)
