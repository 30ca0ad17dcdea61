"""Detect a host's template boilerplate within a single task.

Detection is based on distinct page counts, which are additive over any partitioning of a host into groups. A block is
*repeated* if another page has an identical block at the same DOM path, or if it is mostly covered by substrings that
are frequent across the host's pages. A *slot* is a DOM path.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.llm.frames import list_lengths
from coppice.llm.html_blocks import ARTICLE, Block
from coppice.llm.suffix_array import distinct_substrings
from coppice.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    is_run_start,
    counts_to_offsets,
    range_coverage_mask,
    mix_hash64,
    rolling_hashes,
)

NEARLY_ALL_PAGES_FRACTION = 0.8
# Almost any phrase occurs twice in millions of pages, so a partial match must also appear on this fraction of them.
COMMON_PAGE_FRACTION = 0.01
# Minimum number of pages required to classify text marked up as article content as boilerplate.
MIN_PAGES_TO_OVERRIDE_MARKUP = 4


class PageCounts(NamedTuple):
    """Distinct page counts for substrings, blocks or slots, indexed by 64-bit key."""

    keys: np.ndarray
    pages: np.ndarray

    def of(self, lookup_keys: np.ndarray) -> np.ndarray:
        """Return the page count for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(lookup_keys), np.int64)
        order = np.argsort(self.keys)
        indices = order.take(
            np.searchsorted(self.keys[order], lookup_keys), mode="clip"
        )
        return self.pages[indices] * (self.keys[indices] == lookup_keys)

    def followed_by(self, other: "PageCounts") -> "PageCounts":
        """Concatenate these counts with ``other``."""
        return PageCounts(*map(np.concatenate, zip(self, other)))


class Coverage(NamedTuple):
    """Boolean masks for blocks that are repeated and blocks that appear on nearly all pages."""

    is_repeated: np.ndarray
    is_everywhere: np.ndarray


class SlotSums(NamedTuple):
    """Per-slot counts of words, pages with repeated text (``witnesses``) and article body words."""

    path: np.ndarray
    words: np.ndarray
    repeated_words: np.ndarray
    witnesses: np.ndarray
    body: np.ndarray
    repeated_body: np.ndarray
    everywhere_body: np.ndarray


class PageGroup:
    """A batch of parsed pages from one host, with ``content`` and ``variant`` hashes, ``texts`` and ``markup``.

    Counts are deduplicated by content hash: only the page with the lowest variant is counted. If ``owned_hashes`` is
    given, only those content hashes are counted.
    """

    def __init__(
        self,
        rows: pa.RecordBatch,
        min_tokens: int,
        owned_hashes: np.ndarray | None = None,
    ):
        self.rows, self.min_tokens = rows, min_tokens
        lines = [
            line for text in rows["texts"].to_pylist() for line in text.splitlines()
        ]
        fields = (
            field.to_numpy(zero_copy_only=False)
            for field in rows["markup"].flatten().flatten()
        )
        self.blocks = Block(np.array(lines, object), *fields)
        self.pages = Spans(
            np.arange(len(lines)),
            np.arange(len(lines)) + 1,
            counts_to_offsets(list_lengths(rows["markup"])),
        )
        content_hashes = rows["content"].to_numpy()
        order = np.lexsort((rows["variant"].to_numpy(), content_hashes))
        self.is_counted = (
            np.ones(len(rows), bool)
            if owned_hashes is None
            else np.isin(content_hashes, owned_hashes)
        )
        self.is_counted[order] &= is_run_start(content_hashes[order])

    def common_substrings(self, min_pages: float) -> PageCounts:
        """Find substrings on at least ``min_pages`` counted pages, using a suffix array of the concatenated tokens."""
        page_indices = np.repeat(self.pages.owners, np.diff(self._block_bounds))
        tokens = self._tokens[self.is_counted[page_indices]]
        page_indices = page_indices[self.is_counted[page_indices]]
        starts, counts = distinct_substrings(tokens, page_indices, self.min_tokens)
        starts = starts[counts >= min_pages]
        counts = counts[counts >= min_pages]
        substrings = Spans(
            starts, starts + self.min_tokens, counts_to_offsets([len(starts)])
        )
        return PageCounts(rolling_hashes(tokens, substrings).view(np.int64), counts)

    def count_substrings(self, lookup_keys: np.ndarray) -> PageCounts:
        """Count distinct pages for each requested substring that occurs in this group."""
        substrings, keys = self._substrings
        is_match = PageCounts(lookup_keys, np.ones_like(lookup_keys)).of(keys) > 0
        return self._count(keys[is_match], substrings.owners[is_match])

    def count_blocks(self) -> PageCounts:
        """Count distinct pages for each whole block."""
        return self._count(self._block_keys, self.pages.owners)

    def coverage(self, counts: PageCounts, host_page_count: int) -> Coverage:
        """Classify each block using host-wide substring and block counts."""
        (substrings, keys), (words, positions) = self._substrings, self._words[:2]
        frequencies = counts.of(keys)

        def is_covered(min_page_fraction: float) -> np.ndarray:
            is_shared = frequencies >= max(2, min_page_fraction * host_page_count)
            covered = range_coverage_mask(
                substrings.starts[is_shared],
                substrings.ends[is_shared],
                len(self._tokens),
            )
            return (
                words.sum_by_text(covered[positions])
                >= NEARLY_ALL_PAGES_FRACTION * words.counts
            )

        is_repeated = is_covered(COMMON_PAGE_FRACTION) | (
            counts.of(self._block_keys) >= 2
        )
        return Coverage(
            is_repeated,
            is_covered(NEARLY_ALL_PAGES_FRACTION)
            & (host_page_count >= self._needed_pages),
        )

    def slot_sums(self, coverage: Coverage) -> SlotSums:
        """Aggregate word and page counts by slot over the counted pages."""
        paths, slots = np.unique(self.blocks.path, return_inverse=True)
        is_repeated, is_sitewide = coverage
        support = self._count(
            self.blocks.path[is_repeated], self.pages.owners[is_repeated]
        ).of(paths)
        word_counts = self._words[0].counts * self.is_counted[self.pages.owners]
        body_counts = word_counts * (
            (self.blocks.mark == ARTICLE) & ~self.blocks.is_headline
        )

        def sum_by_slot(*metrics: np.ndarray) -> list[np.ndarray]:
            return [np.bincount(slots, metric).astype(np.int64) for metric in metrics]

        body_sums = sum_by_slot(
            body_counts, body_counts * is_repeated, body_counts * is_sitewide
        )
        return SlotSums(
            paths,
            *sum_by_slot(word_counts, word_counts * is_repeated),
            support,
            *body_sums
        )

    def boilerplate(
        self, coverage: Coverage, template_counts: PageCounts, is_same_article: bool
    ) -> np.ndarray:
        """Return a mask of boilerplate blocks, given page counts for slots that nearly always hold repeated text."""
        in_template = template_counts.of(self.blocks.path) >= self._needed_pages
        is_protected = (self.blocks.mark == ARTICLE) & (
            self.blocks.is_headline | is_same_article
        )
        return (
            coverage.is_repeated & in_template | coverage.is_everywhere
        ) & ~is_protected

    def boilerplate_of_whole_host(self) -> np.ndarray:
        """Return a mask of boilerplate blocks, assuming this group contains all of the host's pages."""
        counts = self.common_substrings(2).followed_by(self.count_blocks())
        coverage = self.coverage(counts, self.is_counted.sum())
        slots = self.slot_sums(coverage)
        support = slots.witnesses * (
            slots.repeated_words >= NEARLY_ALL_PAGES_FRACTION * slots.words
        )
        dropped_words = np.where(
            support >= MIN_PAGES_TO_OVERRIDE_MARKUP,
            slots.repeated_body,
            slots.everywhere_body,
        )
        # If nearly all article text would be dropped, the repetition comes from versions of one article, not a template.
        is_same_article = (
            dropped_words.sum() >= NEARLY_ALL_PAGES_FRACTION * slots.body.sum()
        )
        return self.boilerplate(
            coverage, PageCounts(slots.path, support), is_same_article
        )

    def _count(self, keys: np.ndarray, page_indices: np.ndarray) -> PageCounts:
        order = np.lexsort((page_indices, keys))
        keys = keys[order]
        page_indices = page_indices[order]
        is_new_key = is_run_start(keys)
        should_count = (is_new_key | is_run_start(page_indices)) & self.is_counted[
            page_indices
        ]
        return PageCounts(
            keys[is_new_key],
            np.bincount(np.cumsum(is_new_key) - 1, should_count).astype(np.int64),
        )

    @property
    def _needed_pages(self) -> np.ndarray:
        return np.where(self.blocks.mark == ARTICLE, MIN_PAGES_TO_OVERRIDE_MARKUP, 2)

    @cached_property
    def _words(self) -> tuple[Spans, np.ndarray, np.ndarray]:
        """The word spans of each block, their positions in the token stream, and their hashes."""
        texts = Texts.of(self.blocks.text)
        words = texts.words()
        return (
            words,
            np.arange(len(words.starts)) + 2 * words.owners + 1,
            texts.hashes(words),
        )

    @property
    def _block_bounds(self) -> np.ndarray:
        return counts_to_offsets(self._words[0].counts + 2)

    @cached_property
    def _tokens(self) -> np.ndarray:
        """The stream of word hashes, with each block delimited on both sides by its slot token."""
        _, positions, hashes = self._words
        tokens = np.repeat(
            mix_hash64(self.blocks.path.view(np.uint64) + GOLDEN_GAMMA),
            np.diff(self._block_bounds),
        )
        tokens[positions] = hashes
        return tokens

    @cached_property
    def _substrings(self) -> tuple[Spans, np.ndarray]:
        """All sliding windows of ``min_tokens`` tokens within each page, and their hash keys."""
        offsets = np.arange(len(self._tokens) + 1)
        substrings = Spans(
            offsets[:-1], offsets[1:], self._block_bounds[self.pages.bounds]
        ).windows(self.min_tokens)
        return substrings, rolling_hashes(self._tokens, substrings).view(np.int64)

    @cached_property
    def _block_keys(self) -> np.ndarray:
        bounds = self._block_bounds
        return mix_hash64(
            rolling_hashes(
                self._tokens, Spans(bounds[:-1], bounds[1:], self.pages.bounds)
            )
        ).view(np.int64)
