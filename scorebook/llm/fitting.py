"""Shared classifier training utilities: the Adam optimiser and probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATION_BINS = 2000
# Weight of the raw score in the calibrated probability, so rows in the same isotonic pool can still be ranked.
TIE_BREAK_WEIGHT = 1e-6
# The low bits of a matrix product depend on a row's position in its batch. Rounding gives equal texts equal scores.
SCORE_DECIMALS = 10


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self.weights = weights
        self.means = [np.zeros_like(weight) for weight in weights]
        self.squares = [np.zeros_like(weight) for weight in weights]
        self.steps = 0

    def descend(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self.steps += 1
        rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for weight, first_moment, second_moment, gradient in zip(
            self.weights, self.means, self.squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities).round(SCORE_DECIMALS)


def fit_isotonic(
    scored: DataFrame, min_score: float, max_score: float, default: float
) -> Calibration:
    """Fit an isotonic regression of the binary ``label`` column on ``score``, using all rows.

    Spark counts the labels in narrow bins between ``min_score`` and ``max_score``, clipping scores
    outside that range. The pool adjacent violators algorithm then merges bins until their positive
    rates are increasing. If the input is empty, every score maps to ``default``.
    """
    bin_width = (max_score - min_score) / CALIBRATION_BINS
    bin_col = F.round(
        F.greatest(F.lit(min_score), F.least(F.lit(max_score), "score")) / bin_width
    )
    bins = scored.groupBy(bin_col).agg(F.sum("label"), F.count("*")).collect()
    pools: list[tuple[float, float, int, int]] = []
    for last_bin, positives, count in sorted(bins):
        first_bin = last_bin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            first_bin, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((first_bin, last_bin, positives, count))
    knots = {
        bin_id * bin_width: positives / count
        for *bounds, positives, count in pools
        for bin_id in bounds
    } or {0: default}
    scores = np.array(list(knots), float)
    rates = np.array(list(knots.values()), float)
    linear_rates = np.interp(scores, scores[[0, -1]], rates[[0, -1]])
    return Calibration(scores, rates + TIE_BREAK_WEIGHT * (linear_rates - rates))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
