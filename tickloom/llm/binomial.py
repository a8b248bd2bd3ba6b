"""Exact binomial tail probabilities."""

import numpy as np


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return P(X <= successes) for a binomial variable X, summing the terms in log space."""
    if successes < 0 or (probability >= 1 and successes < trials):
        return 0.0
    if successes >= trials or probability <= 0:
        return 1.0
    counts = np.arange(1, successes + 1)
    log_ratios = (
        np.log((trials - counts + 1) / counts)
        + np.log(probability)
        - np.log1p(-probability)
    )
    log_pmf = trials * np.log1p(-probability) + np.concatenate(
        ([0.0], np.cumsum(log_ratios))
    )
    return min(1.0, float(np.exp(np.logaddexp.reduce(log_pmf))))
