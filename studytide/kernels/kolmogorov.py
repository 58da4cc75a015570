"""The exact distribution of the two-sample Kolmogorov-Smirnov statistic (Hodges, 1958)."""

import numpy as np


def exact_p_value(n: int, m: int, scaled_statistic: float) -> float:
    """Return the two-sided p-value of the KS statistic ``scaled_statistic / (n m)`` for sample sizes ``n`` and ``m``.

    Under the null hypothesis, merging the samples is a random walk to (n, m). Each step propagates the
    position probabilities and accumulates the mass that deviates from the diagonal by at least the statistic.
    """
    n, m = sorted((n, m))
    positions = np.arange(n + 1)
    probs = np.eye(1, n + 1)[0]
    p_value = 0.0
    for step in range(n + m):
        first_sample_probs = probs * (n - positions) / (n + m - step)
        probs = probs - first_sample_probs
        probs[1:] += first_sample_probs[:-1]
        is_extreme = (
            np.abs(positions * m - (step + 1 - positions) * n) >= scaled_statistic
        )
        p_value += probs[is_extreme].sum()
        probs[is_extreme] = 0
    return min(p_value, 1.0)
