"""Helpers for the NumPy code inside tasks."""

import numpy as np


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``size`` numbers from each ``start``, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
