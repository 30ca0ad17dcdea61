"""Hyperparameter proposals using a tree-structured Parzen estimator (Bergstra et al., 2011).

A point in the search space holds one index into the values of each hyperparameter.
"""

from collections.abc import Sequence

import numpy as np

from coppice.search.space import SearchSpace, is_numeric_range

# Number of random trials before losses are used, and number of candidates per subsequent proposal.
STARTUP_TRIALS = 20
_NUM_CANDIDATES = 24

# Fraction of trials, ranked by ascending loss, that form the "good" group.
_GOOD_TRIAL_FRACTION = 0.15


def _estimate_density(values: Sequence, observed: np.ndarray) -> np.ndarray:
    """Mix a uniform prior with one kernel per observed index: Gaussian if numeric, a point mass if categorical."""
    indices, (centres, counts) = np.arange(len(values)), np.unique(
        observed, return_counts=True
    )
    distances = indices - centres[:, None]
    bandwidth = max(len(indices) / (1 + len(observed)), 1.0)
    kernels = (
        np.exp(-0.5 * (distances / bandwidth) ** 2)
        if is_numeric_range(values)
        else distances == 0
    )
    mixture = 1 / len(indices) + (counts / kernels.sum(axis=1)) @ kernels
    return mixture / mixture.sum()


def propose_points(
    space: SearchSpace,
    tried_points: np.ndarray,
    losses: np.ndarray,
    num_points: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Propose ``num_points`` points, each the candidate with the highest good-to-bad density ratio.

    Candidates are sampled from the density of the good trials. Losses are deterministic, so an already tried
    point is selected only if every candidate has been tried.
    """
    shape = [len(values) for values in space.values()]
    if len(losses) < STARTUP_TRIALS:
        return rng.integers(shape, size=(num_points, len(shape)))
    good, bad = np.split(
        tried_points[np.argsort(losses, kind="stable")],
        [int(np.ceil(_GOOD_TRIAL_FRACTION * len(losses)))],
    )
    candidates = []
    density_ratio = np.ones((num_points, _NUM_CANDIDATES))
    for dim, values in enumerate(space.values()):
        good_density = _estimate_density(values, good[:, dim])
        bad_density = _estimate_density(values, bad[:, dim])
        candidates.append(rng.choice(len(values), density_ratio.shape, p=good_density))
        density_ratio *= (good_density / bad_density)[candidates[-1]]
    is_new = ~np.isin(
        np.ravel_multi_index(candidates, shape),
        np.ravel_multi_index(tried_points.T, shape),
    )
    return np.stack(candidates, axis=-1)[
        np.arange(num_points), np.lexsort((density_ratio, is_new))[:, -1]
    ]
