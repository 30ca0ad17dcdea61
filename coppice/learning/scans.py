"""In-memory split search over a histogram that fits in one task.

Each scan (one feature at one node) is divided into buckets, and each prefix of buckets is a candidate left child.
Candidates and tie-breaking match the Spark SQL implementation in ``split_search``, so both produce the same tree.
"""

import numpy as np

from coppice.learning.histograms import Histogram, by_class, run_lengths, is_run_start
from coppice.learning.levels import Splits, concat_splits, round_gain
from coppice.learning.settings import Fit, TreeSettings
from coppice.schema import MAX_SPLIT_CATEGORIES

# The multipliers and shifts of the SplitMix64 hash.
_HASH_STEPS = (
    (0x9E3779B97F4A7C15, 30),
    (0xBF58476D1CE4E5B9, 27),
    (0x94D049BB133111EB, 31),
)

# Evaluate nodes in small chunks so that the working arrays stay in the CPU cache.
_COUNTS_AT_ONCE = 32_768

# Estimate gains first for nodes with fewer rows than this. The margin is far larger than the estimation error.
_MOST_ESTIMATED_ROWS = 2**18
_GAIN_MARGIN = 1e-6
_TERM_SCALE = 2**30


def find_best_splits(histogram: Histogram, fit: Fit) -> Splits:
    """Return the highest-gain split for each node that has a candidate, breaking ties by lowest feature index."""
    return concat_splits(
        [
            _find_best_across_features(chunk, fit)
            for chunk in histogram.by_nodes(_COUNTS_AT_ONCE)
        ]
    )


def _find_best_across_features(histogram: Histogram, fit: Fit) -> Splits:
    if not fit.categories:
        return _find_best_thresholds(histogram, fit.settings)
    is_categorical = np.isin(histogram.feature_no, list(fit.categories))
    numeric_splits = _find_best_thresholds(histogram[~is_categorical], fit.settings)
    candidates = concat_splits(
        [
            numeric_splits,
            *_find_best_categorical_splits(histogram[is_categorical], fit.settings),
        ]
    )
    candidates = candidates.only(
        np.lexsort(
            (candidates.feature_no, -round_gain(candidates.gain), candidates.place)
        )
    )
    return candidates.only(is_run_start(candidates.place))


def uniform_draws(histogram: Histogram, seed: int) -> np.ndarray:
    """Return a uniform random value per histogram entry, determined only by its node, its feature and the seed."""
    state = (histogram.place << 8 | histogram.feature_no).astype(np.uint64) + np.uint64(
        seed % 2**32 << 32
    )
    for multiplier, shift in _HASH_STEPS:
        state *= np.uint64(multiplier)
        state ^= state >> np.uint64(shift)
    return (state >> np.uint64(32)) / 2.0**32


def _find_best_thresholds(histogram: Histogram, settings: TreeSettings) -> Splits:
    """Find each node's best numeric split, trying every value or, for the random splitter, one threshold per scan."""
    if not histogram.keys.size:
        return Splits()
    if settings.thresholds != "random":
        histogram = _prune_scans(histogram, settings.criterion)
    is_scan_start = histogram.opens_scan
    if settings.thresholds == "random":
        random_thresholds = _draw_random_thresholds(
            histogram, is_scan_start, settings.seed
        )
        is_bucket_start = is_scan_start | is_run_start(
            histogram.value > random_thresholds
        )
    else:
        is_bucket_start = histogram.opens_cell
    starts = np.flatnonzero(is_bucket_start)
    best_indices, gain, left_counts = _find_best_cuts(
        _class_counts(histogram, is_bucket_start),
        is_scan_start[starts],
        histogram.place[starts],
        settings.criterion,
    )
    first_right = starts[best_indices + 1]
    left = histogram[first_right - 1]
    right = histogram[first_right]
    if settings.thresholds == "random":
        threshold = random_thresholds[first_right]
    else:
        threshold = (
            left.value + 0.5
            if settings.thresholds == "bin_edge"
            else (left.value + right.value) / 2
        )
    return Splits(
        left.place,
        left.feature_no,
        threshold,
        np.zeros_like(best_indices),
        gain,
        left_counts,
    )


def _prune_scans(histogram: Histogram, criterion: str) -> Histogram:
    """Drop scans whose best gain is clearly below their node's best, so that few need full per-class evaluation.

    A child's impurity depends on its row count and a sum of one term per class. Each histogram entry changes only
    one term, so the sum can be updated incrementally.
    """
    starts = np.flatnonzero(histogram.opens_scan)
    counts = histogram.rows
    sizes = run_lengths(starts, len(counts))
    left_rows, node_rows = _segmented_cumsum(counts.copy(), starts)
    if node_rows.max() >= _MOST_ESTIMATED_ROWS:
        return histogram
    right_rows = np.repeat(node_rows, sizes) - left_rows
    entropy_terms = None if criterion == "gini" else _entropy_terms(node_rows.max())

    def compute_term(count: np.ndarray) -> np.ndarray:
        return count * count if criterion == "gini" else entropy_terms[count]

    class_index = histogram.class_index.astype(np.uint8)
    order = np.argsort(class_index, kind="stable")
    run_starts = np.flatnonzero(
        is_run_start(np.repeat(starts, sizes)[order]) | is_run_start(class_index[order])
    )
    left_counts, totals = _segmented_cumsum(counts[order], run_starts)
    right_counts = np.repeat(totals, run_lengths(run_starts, len(counts))) - left_counts

    def accumulate_deltas(
        terms: np.ndarray, initial_terms: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = np.empty_like(terms)
        deltas[order[1:]] = terms[1:] - terms[:-1]
        deltas[order[run_starts]] = terms[run_starts] - initial_terms
        return _segmented_cumsum(deltas, starts)

    left_terms, node_terms = accumulate_deltas(compute_term(left_counts), 0)
    right_terms = accumulate_deltas(compute_term(right_counts), compute_term(totals))[
        0
    ] + np.repeat(node_terms, sizes)
    if criterion == "gini":
        purity = left_terms / left_rows + right_terms / np.maximum(right_rows, 1)
    else:
        purity = (
            left_terms
            - compute_term(left_rows)
            + right_terms
            - compute_term(right_rows)
        ) / _TERM_SCALE
    is_candidate = np.roll(histogram.opens_cell, -1) & (right_rows > 0)
    scan_scores = (
        np.maximum.reduceat(np.where(is_candidate, purity, -np.inf), starts) / node_rows
    )
    node_starts = np.flatnonzero(is_run_start(histogram[starts].place))
    max_score = np.repeat(
        np.maximum.reduceat(scan_scores, node_starts),
        run_lengths(node_starts, len(scan_scores)),
    )
    return histogram[np.repeat(scan_scores >= max_score - _GAIN_MARGIN, sizes)]


def _entropy_terms(max_count: int) -> np.ndarray:
    """Return ``n * log2(n)`` for 0 to ``max_count`` in fixed point, so long sums accumulate no rounding error."""
    counts = np.arange(max_count + 1)
    return (counts * np.log2(np.maximum(counts, 1)) * _TERM_SCALE).astype(np.int64)


def _draw_random_thresholds(
    histogram: Histogram, is_scan_start: np.ndarray, seed: int
) -> np.ndarray:
    starts = np.flatnonzero(is_scan_start)
    sizes = run_lengths(starts, len(is_scan_start))
    scan_min = histogram[starts]
    scan_max = histogram[starts + sizes - 1]
    return np.repeat(
        scan_min.value
        + uniform_draws(scan_min, seed) * (scan_max.value - scan_min.value),
        sizes,
    )


def _find_best_categorical_splits(
    histogram: Histogram, settings: TreeSettings
) -> list[Splits]:
    """For each class, sort the categories by that class's proportion and find each node's best split."""
    if not histogram.keys.size:
        return []
    counts = _class_counts(histogram, histogram.opens_cell)
    cells = histogram[histogram.opens_cell]
    if not np.isin(cells.value, range(MAX_SPLIT_CATEGORIES)).all():
        raise ValueError(
            "Categorical features must hold category numbers, such as those of a CategoryIndexer."
        )
    is_scan_start = cells.opens_scan
    scan_no = np.cumsum(is_scan_start) - 1
    candidates = []
    for class_proportion in counts / counts.sum(axis=0):
        order = np.lexsort((class_proportion, scan_no))
        best_indices, gain, left_counts = _find_best_cuts(
            counts.take(order, axis=1), is_scan_start, cells.place, settings.criterion
        )
        left_mask, _ = _segmented_cumsum(
            1 << cells.value[order], np.flatnonzero(is_scan_start)
        )
        last_left = cells[best_indices]
        nan_thresholds = np.full(len(best_indices), np.nan)
        candidates.append(
            Splits(
                last_left.place,
                last_left.feature_no,
                nan_thresholds,
                left_mask[best_indices],
                gain,
                left_counts,
            )
        )
    return candidates


def _class_counts(histogram: Histogram, is_bucket_start: np.ndarray) -> np.ndarray:
    bucket_no = np.cumsum(is_bucket_start) - 1
    return by_class(histogram.class_index, bucket_no, bucket_no[-1] + 1, histogram.rows)


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative sums and total of each segment along the last axis. Overwrites ``values``."""
    totals = np.add.reduceat(values, starts, axis=-1)
    values[..., starts[1:]] -= totals[..., :-1]
    return np.cumsum(values, axis=-1, out=values), totals


def _weighted_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Return the impurity of each column of class counts, weighted by its row count."""
    row_counts = np.maximum(counts.sum(axis=0), 1)
    if criterion == "gini":
        return row_counts - np.einsum("ij,ij->j", counts, counts) / row_counts
    return row_counts * np.log2(row_counts) - np.einsum(
        "ij,ij->j", counts, np.log2(np.maximum(counts, 1))
    )


def _find_best_cuts(
    counts: np.ndarray, is_scan_start: np.ndarray, place: np.ndarray, criterion: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last left bucket, gain and left class counts of each node's best split. Ties go to the first."""
    starts = np.flatnonzero(is_scan_start)
    sizes = run_lengths(starts, len(is_scan_start))
    left_counts, totals = _segmented_cumsum(counts, starts)
    right_counts = np.repeat(totals, sizes, axis=1)
    right_counts -= left_counts
    impurity_decrease = np.repeat(_weighted_impurity(totals, criterion), sizes)
    impurity_decrease -= _weighted_impurity(left_counts, criterion)
    impurity_decrease -= _weighted_impurity(right_counts, criterion)
    gain = np.maximum(impurity_decrease / np.repeat(totals.sum(axis=0), sizes), 0)

    score = round_gain(gain)
    # Splitting after a scan's last bucket would leave the right child empty.
    score[starts - 1] = np.nan
    node_starts = np.flatnonzero(is_run_start(place))
    max_score = np.repeat(
        np.fmax.reduceat(score, node_starts), run_lengths(node_starts, len(place))
    )
    tied_indices = np.flatnonzero(score == max_score)
    best_indices = tied_indices[is_run_start(place[tied_indices])]
    return (
        best_indices,
        gain[best_indices],
        left_counts[:, best_indices].T.astype(np.int64),
    )
