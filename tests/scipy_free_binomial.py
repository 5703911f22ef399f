"""An exact two-sided binomial test without SciPy."""

from __future__ import annotations

import math


def _log_pmf(k: int, n: int, p: float) -> float:
    if p <= 0.0:
        return 0.0 if k == 0 else -math.inf
    if p >= 1.0:
        return 0.0 if k == n else -math.inf
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)


def binomial_two_sided_p(k: int, n: int, p: float) -> float:
    """Sum of the probabilities of outcomes no more likely than ``k``."""
    ref = _log_pmf(k, n, p)
    total = 0.0
    for i in range(n + 1):
        lp = _log_pmf(i, n, p)
        if lp <= ref + 1e-7:
            total += math.exp(lp)
    return min(1.0, total)
