"""Choose a threshold whose false rejection rate is bounded with high probability.

Implements Learn-then-Test (Angelopoulos et al., 2021). For each candidate threshold, the null hypothesis that its
rate is too high is tested on labelled examples with an exact binomial test.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import takewhile

import numpy as np

# Tail terms beyond this many standard deviations underflow a double.
_TAIL_CUTOFF = 40
_BISECTIONS = 50


def binomial_tail(k: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, ``P(X <= k)``. ``rate`` must be strictly between 0 and 1."""
    if k >= trials:
        return 1.0
    if k > trials * rate:
        return 1 - binomial_tail(trials - k - 1, trials, 1 - rate)
    log_binom_coeff = (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
    )
    last_term = math.exp(
        log_binom_coeff + k * math.log(rate) + (trials - k) * math.log1p(-rate)
    )
    events = np.arange(k, max(k - _TAIL_CUTOFF * (math.isqrt(k) + _TAIL_CUTOFF), 0), -1)
    return last_term * (
        1 + np.cumprod(events * (1 - rate) / ((trials - events + 1) * rate)).sum()
    )


def clopper_pearson_upper_bound(events: int, trials: int, error: float) -> float:
    """Return the exact one-sided Clopper-Pearson upper bound on the rate at confidence level ``1 - error``."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    for _ in range(_BISECTIONS):
        middle = min((low + high) / 2, math.nextafter(1, 0))
        low, high = (
            (middle, high)
            if binomial_tail(events, trials, middle) > error
            else (low, middle)
        )
    return high


def trials_needed(max_rate: float, error: float) -> int:
    """Return the minimum sample size needed to certify ``max_rate``, assuming no events are observed."""
    return math.ceil(math.log(error) / math.log1p(-max_rate))


def error_per_test(
    tests_by_trials: Mapping[int, int], max_rate: float, error: float
) -> float:
    """Return the per-test significance level that keeps the family-wise error rate within ``error``.

    Uses Tarone's (1990) modified Bonferroni correction. A test with too few trials to reach significance cannot give
    a false positive, so it needs no error budget. ``error`` is divided by the smallest ``k`` for which at most ``k``
    tests can reach significance.
    """

    def is_sufficient(k: int) -> bool:
        testable = (
            count
            for trials, count in tests_by_trials.items()
            if trials >= trials_needed(max_rate, error / k)
        )
        return sum(testable) <= k

    candidates = range(1, max(sum(tests_by_trials.values()), 1) + 1)
    return error / candidates[bisect_left(candidates, True, key=is_sufficient)]


def choose_threshold(
    good_rejected: Sequence[int],
    bad_rejected: Sequence[int],
    n_good: int,
    max_rate: float,
    error: float,
) -> int | None:
    """Return the index of the best certified threshold, or ``None``. Thresholds are ordered from lenient to strict.

    Fixed-sequence testing stops at the first failure, which keeps the family-wise error rate within ``error``. Any
    certified threshold is then safe to use, so this picks the one with the fewest misclassifications, taking the
    middle one on a tie.
    """
    certified = list(
        takewhile(
            lambda rejected: binomial_tail(rejected, n_good, max_rate) <= error,
            good_rejected,
        )
    )
    if not certified:
        return None
    losses = np.subtract(certified, bad_rejected[: len(certified)])
    best_indices = np.flatnonzero(losses == losses.min())
    return int(best_indices[(len(best_indices) - 1) // 2])
