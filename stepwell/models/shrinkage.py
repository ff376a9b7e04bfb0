"""Empirical Bayes shrinkage of each channel's activation rate toward a beta prior fitted across all channels."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.workspace import materialize

MEAN_RANGE = (0.001, 0.999)
STRENGTH_RANGE = (1.0, 10_000.0)

# The likelihood can have several local maxima in the prior strength, so they are bracketed on a grid of this size.
STRENGTH_GRID_SIZE = 41

# Per-channel tolerance within which log-likelihoods are treated as equal.
TIE_TOLERANCE = 1e-10


def with_shrunken_rates(channels: DataFrame) -> DataFrame:
    """Add `prior_mean`, `prior_strength` and `shrunken_rate` to channels with `n` and `n_activated`."""
    channels = materialize(channels)
    mean, strength = fit_prior(channels)
    with_prior = channels.withColumns(
        {"prior_mean": F.lit(mean), "prior_strength": F.lit(strength)}
    )
    rate_expr = (
        "100 * (n_activated + prior_mean * prior_strength) / (n + prior_strength)"
    )
    return with_prior.withColumn("shrunken_rate", F.expr(rate_expr))


def fit_prior(channels: DataFrame) -> tuple[float, float]:
    """Return the prior mean and strength that maximize the beta-binomial likelihood. Ties go to the weakest prior.

    The likelihood depends only on the histograms of launch, drop and total counts across channels. With N merchants,
    each histogram has fewer than sqrt(2N) + 1 distinct values, so all three are safe to collect to the driver.
    """
    terms = channels.selectExpr(
        "posexplode(array(n_activated, n - n_activated, n)) AS (term, value)"
    )
    table = terms.groupBy("term", "value").count().toArrow().sort_by("value")
    term, value, count = (table[name].to_numpy() for name in ("term", "value", "count"))
    return _BetaBinomialLikelihood(
        *(_Histogram(value[term == index], count[term == index]) for index in range(3))
    ).maximum()


@dataclass(frozen=True)
class _Histogram:
    values: np.ndarray
    channels: np.ndarray

    def log_rising(self, shape: float) -> float:
        """Sum the log rising factorial, log(shape * (shape + 1) * ... * (shape + value - 1)), over all channels."""
        logs = [
            math.lgamma(shape + value) - math.lgamma(shape) for value in self.values
        ]
        return float(self.channels @ np.array(logs))

    def slope(self, shape: float) -> float:
        """Return the derivative of `log_rising` with respect to `shape`."""
        digammas = _digamma(np.append(self.values, 0) + shape)
        return float(self.channels @ (digammas[:-1] - digammas[-1]))


@dataclass(frozen=True)
class _BetaBinomialLikelihood:
    launches: _Histogram
    drops: _Histogram
    sizes: _Histogram

    def maximum(self) -> tuple[float, float]:
        grid = [
            (strength, self._slope(strength))
            for strength in np.geomspace(*STRENGTH_RANGE, STRENGTH_GRID_SIZE)
        ]
        local_maxima = [
            _maximize_concave(self._slope, low, high)
            for (low, low_slope), (high, high_slope) in pairwise(grid)
            if low_slope > 0 >= high_slope
        ]
        log_likelihoods = {
            strength: self._height(strength)
            for strength in (*STRENGTH_RANGE, *local_maxima)
        }
        tie_threshold = (
            max(log_likelihoods.values()) - TIE_TOLERANCE * self.sizes.channels.sum()
        )
        strength = float(
            min(
                strength
                for strength, log_likelihood in log_likelihoods.items()
                if log_likelihood >= tie_threshold
            )
        )
        return self._best_mean(strength), strength

    def _best_mean(self, strength: float) -> float:
        def slope(mean: float) -> float:
            return self.launches.slope(mean * strength) - self.drops.slope(
                (1 - mean) * strength
            )

        return _maximize_concave(slope, *MEAN_RANGE)

    def _height(self, strength: float) -> float:
        mean = self._best_mean(strength)
        outcome_terms = self.launches.log_rising(
            mean * strength
        ) + self.drops.log_rising((1 - mean) * strength)
        return outcome_terms - self.sizes.log_rising(strength)

    def _slope(self, strength: float) -> float:
        mean = self._best_mean(strength)
        outcome_terms = mean * self.launches.slope(mean * strength) + (
            1 - mean
        ) * self.drops.slope((1 - mean) * strength)
        return outcome_terms - self.sizes.slope(strength)


def _maximize_concave(
    slope: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a concave function on [low, high], given its derivative (regula falsi, Illinois variant)."""
    prev = low
    prev_slope = slope(low)
    curr = high
    curr_slope = slope(high)
    if prev_slope <= 0 or curr_slope >= 0:
        return low if prev_slope <= 0 else high
    while curr_slope != 0 and abs(curr - prev) > 1e-13 * curr:
        guess = curr - curr_slope * (curr - prev) / (curr_slope - prev_slope)
        guess_slope = slope(guess)
        prev, prev_slope = (
            (curr, curr_slope)
            if guess_slope * curr_slope < 0
            else (prev, prev_slope / 2)
        )
        curr, curr_slope = guess, guess_slope
    return float(curr)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function with ten steps of the recurrence followed by the asymptotic series."""
    shifted = x + 10
    series = np.polyval(
        [-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], shifted**-2.0
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - (1 / (x[:, None] + np.arange(10))).sum(axis=1)
    )
