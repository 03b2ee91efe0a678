"""Vectorized beta distribution functions, and the exact binomial CDF derived from them."""

import math
from itertools import count

import numpy as np
from numpy.typing import ArrayLike

BISECTION_STEPS = 40
TOLERANCE = 1e-12
TINY = 1e-300

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantile(probability: float, a: ArrayLike, b: ArrayLike) -> np.ndarray:
    """Compute the Beta(a, b) quantile (inverse CDF) at `probability` by bisection."""
    a, b = np.asarray(a, float), np.asarray(b, float)
    log_beta, low = _log_beta(a, b), np.zeros(a.shape)
    for step in range(1, BISECTION_STEPS + 1):
        midpoint = low + 0.5**step
        low = np.where(_beta_cdf(midpoint, a, b, log_beta) < probability, midpoint, low)
    return low


def binomial_cdf(successes: int, trials: int, success_prob: float) -> float:
    """Return P(X <= `successes`). `success_prob` must be strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    a = np.array([trials - successes], float)
    b = np.array([successes + 1], float)
    return _beta_cdf(np.array([1 - success_prob]), a, b, _log_beta(a, b)).item()


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate continued fraction DLMF 8.17.22 by Lentz's method, using symmetry to converge."""
    is_reflected = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(is_reflected, (1 - x, b, a), (x, a, b))
    fraction = np.ones(x.shape)
    lentz_c = np.ones(x.shape)
    lentz_d = np.zeros(x.shape)
    unconverged = np.ones(x.shape, bool)
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = 1 + term / lentz_c + TINY
        lentz_d = 1 / (1 + term * lentz_d + TINY)
        fraction *= np.where(unconverged, lentz_c * lentz_d, 1)
        unconverged &= abs(lentz_c * lentz_d - 1) > TOLERANCE
        if not unconverged.any():
            break
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / (a * fraction)
    return np.where(is_reflected, 1 - tail, tail)
