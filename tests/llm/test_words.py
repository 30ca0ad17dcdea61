"""Tests for the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm.frames import iter_text_slices
from coppice.llm.suffix_array import distinct_substrings, suffix_array
from coppice.llm.words import Texts, find_marked_spans, rolling_hashes

fast_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
TEXT_FRAGMENTS = st.sampled_from([b" ", b"\n", b"a", b"\x00", b"\xc3\xa9", b"b" * 7])
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map(b"".join))


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(raw_texts, width):
    texts = Texts.of(raw_texts)
    words = texts.words()
    words_per_text = [(text or b"").split() for text in raw_texts]
    assert texts.pieces(words.starts, words.ends) == [
        word for text_words in words_per_text for word in text_words
    ]
    assert words.counts.tolist() == list(map(len, words_per_text))

    windows = [
        tuple(text_words[i : i + width])
        for text_words in words_per_text
        if text_words
        for i in range(max(len(text_words) - width + 1, 1))
    ]
    hashes = rolling_hashes(
        texts.hashes(words), words.windows(width, whole_if_short=True)
    ).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_long_thue_morse_words_do_not_cause_hash_collisions():
    sequence = bytes(97 + i.bit_count() % 2 for i in range(2**14))
    texts = Texts.of(
        [
            sequence,
            sequence.translate(bytes.maketrans(b"ab", b"ba")),
            sequence[:-1] + b"c",
        ]
    )
    assert len(set(texts.hashes(texts.words()))) == 3


def test_marked_spans_do_not_cross_text_boundaries():
    spans = find_marked_spans(
        Texts.of([b"a b c", b"", b"d e f"]).words(), np.array([0, 1, 1, 1, 0, 1], bool)
    )
    assert [part.tolist() for part in spans] == [[1, 3, 5], [3, 4, 6], [0, 1, 1, 3]]


def test_slices_contain_each_text_once_without_splitting():
    raw_texts = [b"a" * 30, None, b"b", b"c" * 100, b"", b"d" * 5]
    slices = list(iter_text_slices(pa.array(raw_texts), 16))
    assert [row_slice.start for row_slice, _ in slices] == [0, 1, 2, 4]
    for row_slice, texts in slices:
        assert texts.pieces(texts.starts, texts.ends) == [
            text or b"" for text in raw_texts[row_slice]
        ]
    assert sum(len(texts.starts) for _, texts in slices) == len(raw_texts)


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffix_array_and_distinct_substrings_match_brute_force(tokens, length):
    token_array = np.array(tokens, np.uint64)
    page_ids = np.arange(len(tokens)) // 7
    assert suffix_array(token_array).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    pages_by_substring = {}
    for start in range(len(tokens) - length + 1):
        if page_ids[start] == page_ids[start + length - 1]:
            pages_by_substring.setdefault(
                tuple(tokens[start : start + length]), set()
            ).add(page_ids[start])
    actual = [
        (tuple(tokens[offset : offset + length]), count)
        for offset, count in zip(*distinct_substrings(token_array, page_ids, length))
    ]
    assert actual == sorted(
        (substring, len(pages)) for substring, pages in pages_by_substring.items()
    )
