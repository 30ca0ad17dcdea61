"""Suffix arrays over the token streams of one group of pages, built within a single task."""

import numpy as np

from coppice.llm.words import is_run_start


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling. Each pass re-sorts only ties."""
    size = len(tokens)
    suffixes = np.argsort(tokens)
    ranks = np.zeros(size + 1, np.int64)
    tied_indices = np.arange(size)
    keys = tokens[suffixes]
    prefix_length = 1
    while len(tied_indices):
        is_group_start = is_run_start(keys)
        ranks[suffixes[tied_indices]] = 1 + np.maximum.accumulate(
            tied_indices * is_group_start
        )
        tied_indices = tied_indices[~(is_group_start & np.roll(is_group_start, -1))]
        tied_suffixes = suffixes[tied_indices]
        keys = (
            ranks[tied_suffixes] * (size + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        suffixes[tied_indices], keys, prefix_length = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return suffixes


def distinct_substrings(
    tokens: np.ndarray, pages: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start offset and the page frequency of each distinct ``length``-token substring within a page.

    Suffixes with a common prefix are adjacent in the suffix array. A longer substring cannot occur on more pages than
    its parts, so runs of suffixes with a common prefix of ``length`` also cover all longer repeats.
    """
    suffixes = suffix_array(tokens)
    suffixes = suffixes[suffixes + length <= len(tokens)]
    suffixes = suffixes[pages[suffixes] == pages[suffixes + length - 1]]
    is_group_start = np.logical_or.reduce(
        [is_run_start(tokens[suffixes + offset]) for offset in range(length)]
    )
    page_count = pages.max(initial=0) + 1
    substring_page_keys = np.sort(
        (np.cumsum(is_group_start) - 1) * page_count + pages[suffixes]
    )
    return suffixes[is_group_start], np.bincount(
        substring_page_keys[is_run_start(substring_page_keys)] // page_count
    )
