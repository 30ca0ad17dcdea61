"""Estimate labelling function accuracies from agreement alone by expectation-maximisation (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior strength as a document pseudo-count. The priors prevent label switching and dominate when votes are sparse.
_PRIOR_DOCUMENTS = 4
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_FRACTION = 0.75
_MAX_STEPS, _TOLERANCE = 1000, 1e-9


class LabelModel(NamedTuple):
    """The fraction of good documents and each labelling function's per-class accuracy, excluding abstentions.

    The two accuracies can differ widely: an all-caps filter passes nearly all good texts, but also most bad ones.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each labelling function's log-likelihood ratio for a ``GOOD`` or ``BAD`` vote. Abstentions add 0."""
        if vote == GOOD:
            return np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        log_odds = self.prior_log_odds + sum(
            (votes == vote) @ self.evidence(vote) for vote in (GOOD, BAD)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns, weighted by their document counts."""

    def smooth_ratio(
        numerator: np.ndarray, denominator: np.ndarray, prior: float
    ) -> np.ndarray:
        return (numerator + _PRIOR_DOCUMENTS * prior) / (denominator + _PRIOR_DOCUMENTS)

    posterior = np.where((votes == BAD).any(1), 1 - _PRIOR_ACCURACY, 1.0)
    for _ in range(_MAX_STEPS):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            float(smooth_ratio(good_counts.sum(), counts.sum(), _PRIOR_GOOD_FRACTION)),
            smooth_ratio(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _PRIOR_ACCURACY,
            ),
            smooth_ratio(
                bad_counts @ (votes == BAD),
                bad_counts @ (votes != ABSTAIN),
                _PRIOR_ACCURACY,
            ),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model
