"""Word, character, line and repetition counts used as inputs to the quality rules."""

import numpy as np
from pyspark.sql import DataFrame

from coppice.llm.frames import text_bytes, make_text_udf, with_struct_fields
from coppice.llm.words import (
    Spans,
    Texts,
    is_run_start,
    range_coverage_mask,
    is_between,
    is_utf8_continuation,
    mix_hash64,
    rolling_hashes,
)

MEASURES = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_lines": "lines, split at line feeds, that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a three-word window that the text has twice or more, its first time included",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal one of the two before",
    "n_letter_words": "words with an ASCII letter or any character beyond ASCII",
    "n_capital_words": "words with two or more ASCII capitals and no small ASCII letter",
    "n_cluttered_words": "words that end in two ASCII punctuation marks, or are a single one",
    "n_sentence_ends": "words that end in one of .?! after something other than punctuation",
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns, computed over the full ``text``. All are 0 if the text is null or has no words.

    Words, windows and lines are compared by 64-bit hash, and only within the same text.
    """
    return with_struct_fields(
        docs,
        make_text_udf(_measure, ", ".join(f"{name} long" for name in MEASURES))(
            text_bytes()
        ),
    )


def _measure(texts: Texts) -> dict:
    words = texts.words()
    return {
        "n_words": words.counts,
        **_measure_characters(texts, words),
        **_measure_lines(texts, words),
        **_measure_repetitions(texts, words),
    }


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _measure_characters(texts: Texts, words: Spans) -> dict:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), texts.starts), append=mask.sum()
        )

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(mask, dtype=np.uint32)
        return prefix_sums[words.ends - 1] - prefix_sums[words.starts - 1]

    data = texts.data
    is_lower = is_between(data, "a", "z")
    is_upper = is_between(data, "A", "Z")
    is_punct = is_between(data, "!", "~") & ~(
        is_lower | is_upper | is_between(data, "0", "9")
    )
    last_offsets = words.ends - 1
    has_excess_punct = (
        is_punct[last_offsets] & is_punct[np.maximum(last_offsets - 1, words.starts)]
    )
    return {
        "word_chars": words.sum_by_text(words.ends - words.starts)
        - count_per_text(is_utf8_continuation(data)),
        "n_symbols": count_per_text(_is_in(data, b"#*$%&|<>")),
        "n_letter_words": words.sum_by_text(
            count_per_word(is_lower | is_upper | (data >= 0x80)) > 0
        ),
        "n_capital_words": words.sum_by_text(
            (count_per_word(is_upper) > 1) & (count_per_word(is_lower) == 0)
        ),
        "n_cluttered_words": words.sum_by_text(has_excess_punct),
        "n_sentence_ends": words.sum_by_text(
            _is_in(data[last_offsets], b".?!") & ~has_excess_punct
        ),
    }


def _measure_lines(texts: Texts, words: Spans) -> dict:
    starts, ends, _ = texts.runs(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    lines = texts.spans(starts[has_word], ends[has_word])
    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _count_distinct(lines, texts.hashes(lines)),
    }


def _measure_repetitions(texts: Texts, words: Spans) -> dict:
    hashes = _salt_hashes_by_text(words, texts.hashes(words))
    trigrams = words.windows(3)
    keys = rolling_hashes(hashes, trigrams)
    order = np.argsort(keys)
    is_group_start = is_run_start(keys[order])
    repeated_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
    matches_recent_word = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        matches_recent_word[lag:] |= hashes[lag:] == hashes[:-lag]
    return {
        "n_repeat_words": words.sum_by_text(
            range_coverage_mask(
                trigrams.starts[repeated_indices],
                trigrams.ends[repeated_indices],
                len(hashes),
            )
        ),
        "n_distinct_words": _count_distinct(words, hashes),
        "n_echo_words": words.sum_by_text(matches_recent_word),
    }


def _salt_hashes_by_text(spans: Spans, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with the text index so that identical spans match only within the same text."""
    return mix_hash64(hashes + spans.owners.view(np.uint64))


def _count_distinct(spans: Spans, hashes: np.ndarray) -> np.ndarray:
    keys = _salt_hashes_by_text(spans, hashes)
    order = np.argsort(keys)
    return np.bincount(
        spans.owners[order[is_run_start(keys[order])]], minlength=len(spans.counts)
    )
