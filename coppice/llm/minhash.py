"""Task-local word shingling, MinHash LSH banding, and exact intersection sizes of shingle sets."""

import math
from dataclasses import dataclass

import numpy as np

from coppice.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    is_run_start,
    mix_hash64,
    rolling_hashes,
)

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that reach ``recall`` at ``threshold`` using at most ``max_hashes`` hashes."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                return cls(
                    math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, shingles: Spans) -> np.ndarray:
        """Return one 64-bit key per band for each text that has a shingle. Keys of different bands are independent."""
        text_offsets = shingles.bounds[:-1][shingles.counts > 0]
        values = (hashes >> 32).astype(np.uint32) | 1
        seeds = mix_hash64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(self.rows, self.bands)
        keys, permuted = seeds[0], np.empty_like(values)
        for factors in seeds.astype(np.uint32) | 1:
            min_hashes = [
                np.minimum.reduceat(
                    np.multiply(values, factor, out=permuted), text_offsets
                )
                for factor in factors
            ]
            keys = mix_hash64(keys + np.stack(min_hashes, 1))
        return keys.view(np.int64)


def shingle_hashes(texts: Texts, shingle_size: int) -> tuple[np.ndarray, Spans]:
    """Return 64-bit hashes and spans for all shingles of ``shingle_size`` words. A shorter text is a single shingle."""
    words = texts.words()
    shingles = words.windows(shingle_size, whole_if_short=True)
    return mix_hash64(rolling_hashes(texts.hashes(words), shingles)), shingles


def intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    ``values`` holds the concatenated sets. The counts are a product of binary membership matrices, with columns only
    for elements that occur in more than one set.
    """
    order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = is_run_start(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(left), len(right)), np.int64)
    batch_bounds = [
        *np.flatnonzero(is_run_start(columns // _COLUMN_BATCH_SIZE)),
        len(columns),
    ]
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        membership = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[set_indices[start:end], columns[start:end] - columns[start]] = 1
        counts += (membership[left] @ membership[right].T).astype(np.int64)
    return counts
