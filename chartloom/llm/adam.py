"""The Adam optimizer (Kingma and Ba, 2015), shared by the classifiers."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / steps)
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
