"""Vectorized word splitting and hashing for batches of texts within a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Half-open ranges in text order. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_by_text(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum per-span values within each text."""
        sums = np.zeros(len(self.bounds) - 1, dtype)
        has_spans = self.counts > 0
        sums[has_spans] = np.add.reduceat(
            values, self.bounds[:-1][has_spans], dtype=dtype
        )
        return sums

    def windows(self, width: int, whole_if_short: bool = False) -> "Spans":
        """Return the sliding windows of ``width`` consecutive spans in each text, as ranges of span indices.

        A text with fewer spans yields no windows, or a single one if ``whole_if_short`` is set and it has any spans.
        """
        widths = np.clip(self.counts, 1 if whole_if_short else width, width)
        counts = np.maximum(self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return Spans(
            starts, starts + np.repeat(widths, counts), counts_to_offsets(counts)
        )


class Texts(NamedTuple):
    """UTF-8 texts in one buffer, with a line feed before and after each so that no word crosses a text boundary."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes | None]) -> "Texts":
        """Concatenate texts, treating None as empty. Padding allows an eight-byte read from any offset in a text."""
        texts = [text or b"" for text in texts]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths + 1)
        return cls(b"\n".join([b"", *texts, b"\n" * 8]), ends - lengths, ends)

    @property
    def data(self) -> np.ndarray:
        """The buffer as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by the text that contains them."""
        return Spans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. It must be false for line feeds."""
        starts, ends = (
            (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return self.spans(starts, ends)

    def words(self) -> Spans:
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(~is_whitespace(self.data))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each of the given ranges."""
        return [
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each span."""
        blocks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix_hash64(
            blocks[spans.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        span_indices = np.repeat(long_spans, tail_counts)
        tail_blocks = (
            blocks[spans.starts[span_indices] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix_hash64(
                mix_hash64(tail_blocks) + offsets.view(np.uint64) * GOLDEN_GAMMA
            ),
            counts_to_offsets(tail_counts)[:-1],
        )
        return mix_hash64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(
    values: np.ndarray, windows: Spans, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute each window's Rabin-Karp hash: a polynomial in an odd ``base`` with the window's values as coefficients.

    Each hash comes from a difference of prefix sums modulo 2**64, so the cost is independent of window width.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(int(base), -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return (prefix_sums[windows.ends] - prefix_sums[windows.starts]) * inverse_powers[
        windows.starts
    ]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_marked_spans(words: Spans, mask: np.ndarray) -> Spans:
    """Return the maximal runs of words within each text where ``mask`` is true, as ranges of word indices."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[words.bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, words.bounds),
    )
