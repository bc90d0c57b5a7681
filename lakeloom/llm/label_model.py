"""Estimate the accuracy of heuristic labeling functions from their agreement, without ground truth.

Each labeling function votes good or bad, or abstains. Expectation-maximisation (EM) estimates its accuracy on good
and on bad rows (Dawid and Skene, 1979). Rows with the same votes are indistinguishable to the model, so a single
aggregation over the table yields the sufficient statistics for fitting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the vote patterns collected to the driver to 3^12 rows.
MAX_LABELING_FUNCTIONS = 12

# Priors that initialize EM and smooth its estimates with a pseudocount of ten rows: most rows are good, labeling
# functions rarely mislabel a good row, and each detects only some kinds of bad rows.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_ON_GOOD = 0.99
_ASSUMED_ON_BAD = 0.35
_ASSUMED_ROWS = 10
# Clipping bounds, so that no labeling function acts as a veto or has the meaning of its votes inverted.
_BEST_ACCURACY, _LEAST_EDGE = 0.99, 0.05
_MOST_STEPS, _CONVERGED = 500, 1e-10


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold rule on one signal, or on its ratio to the signal named by ``per``.

    Votes bad strictly beyond the ``bad`` threshold, and good at or beyond ``good`` in the opposite direction.
    Abstains between the thresholds, or if the value is null or undefined.
    """

    name: str
    signal: str
    per: str | None
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain) for a struct of signals."""
        value = (
            F.try_divide(signals[self.signal], signals[self.per])
            if self.per
            else signals[self.signal]
        )
        if self.good <= self.bad:
            return F.when(value > self.bad, -1).when(value <= self.good, 1).otherwise(0)
        return F.when(value < self.bad, -1).when(value >= self.good, 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good rows, and each labeling function's accuracy on good and bad rows."""

    labellers: tuple[LabelingFunction, ...]
    rows: int
    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a row with these signals is good."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for lf, tpr, tnr in zip(self.labellers, self.on_good, self.on_bad):
            log_likelihood_ratios = F.lit(
                [math.log((1 - tpr) / tnr), 0.0, math.log(tpr / (1 - tnr))]
            )
            log_odds += log_likelihood_ratios[lf.vote(signals) + 1]
        return 1 / (1 + F.exp(-log_odds))

    def objections(self, signals: Column) -> Column:
        """Return the comma-separated names of the labeling functions that vote bad."""
        return F.concat_ws(
            ",", *(F.when(lf.vote(signals) < 0, lf.name) for lf in self.labellers)
        )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM on vote patterns and their counts.

    Returns the fraction of good rows (class prior), the accuracies on good rows (true positive rates) and the
    accuracies on bad rows (true negative rates).
    """

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior_mean: float
    ) -> np.ndarray:
        return (successes + _ASSUMED_ROWS * prior_mean) / (trials + _ASSUMED_ROWS)

    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)
    voted = good_votes + bad_votes
    prior = _ASSUMED_GOOD_SHARE
    tpr = np.full(votes.shape[1], _ASSUMED_ON_GOOD)
    tnr = np.full(votes.shape[1], _ASSUMED_ON_BAD)
    posterior = np.zeros(len(counts))
    for _ in range(_MOST_STEPS):
        log_odds = good_votes @ np.log(tpr / (1 - tnr)) + bad_votes @ np.log(
            (1 - tpr) / tnr
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds) * (1 - prior) / prior)
        if np.all(np.abs(posterior - prev_posterior) < _CONVERGED):
            break
        good = counts * posterior
        bad = counts * (1 - posterior)
        prior = float(
            np.clip(
                smooth_rate(good.sum(), counts.sum(), _ASSUMED_GOOD_SHARE),
                _LEAST_EDGE,
                1 - _LEAST_EDGE,
            )
        )
        tpr = np.clip(
            smooth_rate(good @ good_votes, good @ voted, _ASSUMED_ON_GOOD),
            0.5,
            _BEST_ACCURACY,
        )
        tnr = np.clip(
            smooth_rate(bad @ bad_votes, bad @ voted, _ASSUMED_ON_BAD),
            1 - tpr + _LEAST_EDGE,
            _BEST_ACCURACY,
        )
    return prior, tpr, tnr


def fit_label_model(
    df: DataFrame, signals: Column, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    """Eagerly fit a label model on the votes for all rows of ``df``. Empty input yields the priors."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"A label model takes 1 to {MAX_LABELING_FUNCTIONS} labellers")
    pattern = F.array(*(lf.vote(F.col("signals")) for lf in labeling_functions))
    pattern_counts = sorted(
        df.select(signals.alias("signals"))
        .groupBy(pattern.alias("votes"))
        .count()
        .collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labeling_functions)
    )
    counts = np.array([count for _, count in pattern_counts], np.int64)
    prior, tpr, tnr = estimate_accuracies(votes, counts)
    return LabelModel(
        tuple(labeling_functions),
        int(counts.sum()),
        prior,
        tuple(tpr.tolist()),
        tuple(tnr.tolist()),
    )
