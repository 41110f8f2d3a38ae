"""Estimate the accuracy of labeling rules without ground-truth labels.

Uses the model from Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using
the EM Algorithm" (1979): each document is good or bad, and votes are conditionally independent
given that class. The model is fitted to the document count per vote pattern. These counts are
sufficient statistics, and there are at most 3 ** rule_count of them regardless of corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

VotePattern = Sequence[int]
VoteRates = Mapping[int, float]

# Prior vote rates on good and bad documents, shared by all rules.
# A bad document has only some of the possible defects, so many rules still vote GOOD on it.
_PRIOR_ON_GOOD = {BAD: 0.01, ABSTAIN: 0.09, GOOD: 0.9}
_PRIOR_ON_BAD = {BAD: 0.4, ABSTAIN: 0.15, GOOD: 0.45}
# The prior weight per class is a fixed pseudo-count plus a fraction of the corpus. The fraction
# keeps a corpus with no bad documents, however large, from being split on an irrelevant feature.
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE = 0.02
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's class-conditional vote rates."""

    good_share: float
    on_good: Sequence[VoteRates]
    on_bad: Sequence[VoteRates]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * on_good[GOOD] + p_bad * on_bad[BAD])
            / (1 - p_good * on_good[ABSTAIN] - p_bad * on_bad[ABSTAIN])
            for on_good, on_bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_idx, log_ratios in enumerate(self._evidence()):
            log_odds += get(
                lit([log_ratios[vote] for vote in VOTES]), votes[rule_idx] - BAD
            )
        return 1 / (1 + exp(-log_odds))

    def posteriors(self, patterns: Sequence[VotePattern]) -> list[float]:
        """Compute `posterior` locally for each vote pattern."""
        prior = self._prior_log_odds()
        log_ratios = self._evidence()
        log_odds = (
            prior + sum(map(dict.get, log_ratios, pattern)) for pattern in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        return [
            {vote: math.log(on_good[vote] / on_bad[vote]) for vote in VOTES}
            for on_good, on_bad in zip(self.on_good, self.on_bad, strict=True)
        ]


def fit_label_model(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Fit the model to the `votes` column using expectation-maximisation."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = [row["votes"] for row in pattern_counts]
    counts = [row["count"] for row in pattern_counts]
    model = LabelModel(0.5, [_PRIOR_ON_GOOD] * rule_count, [_PRIOR_ON_BAD] * rule_count)
    posteriors = model.posteriors(patterns)
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(patterns, counts, posteriors, rule_count)
        prev_posteriors = posteriors
        posteriors = model.posteriors(patterns)
        if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
            break
    return model


def _maximisation_step(
    patterns: Sequence[VotePattern],
    counts: Sequence[int],
    posteriors: Sequence[float],
    rule_count: int,
) -> LabelModel:
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE * sum(counts)

    def estimate_vote_rates(
        weights: Sequence[float], prior: VoteRates
    ) -> list[VoteRates]:
        total = sum(weights) + prior_weight
        rates = [
            {v: prior[v] * prior_weight / total for v in VOTES}
            for _ in range(rule_count)
        ]
        for pattern, weight in zip(patterns, weights, strict=True):
            for rule_rates, vote in zip(rates, pattern, strict=True):
                rule_rates[vote] += weight / total
        return rates

    good_weights = [
        count * posterior for count, posterior in zip(counts, posteriors, strict=True)
    ]
    bad_weights = [
        count - weight for count, weight in zip(counts, good_weights, strict=True)
    ]
    good_share = (sum(good_weights) + prior_weight) / (sum(counts) + 2 * prior_weight)
    return LabelModel(
        good_share,
        estimate_vote_rates(good_weights, _PRIOR_ON_GOOD),
        estimate_vote_rates(bad_weights, _PRIOR_ON_BAD),
    )
