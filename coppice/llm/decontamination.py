"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Both sides get the same normalisation: A-Z are lowercased, and every run of non-alphanumeric ASCII characters becomes
one space. One automaton holds all test questions and answers, so a single pass over a text finds them without a
shuffle. Matches are then mapped back to offsets in the original text.

An item's word n-grams overlap. Instead of indexing each one, the automaton indexes consecutive chunks of half the
n-gram length: every n-gram contains a full chunk, and the n-grams around a matched chunk are then verified exactly.
This needs a thirteenth of the states and has no false negatives.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    xxhash64,
    zeroifnull,
)

from coppice.llm.frames import (
    list_lengths,
    get_or_build_per_worker,
    private_name,
    stored,
    struct_list_array,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from coppice.llm.words import (
    Spans,
    Texts,
    counts_to_offsets,
    range_coverage_mask,
    is_between,
    is_utf8_continuation,
    find_marked_spans,
)

WINDOW_WORDS = 13
# Bytes of benchmark text per automaton. A worker needs about 120 bytes of memory per byte of text.
MAX_AUTOMATON_BYTES = 2**21

_SPANS = "array<struct<start: long, end: long, first_word: long, end_word: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words of each ``text`` that are part of a ``window``-word n-gram from a benchmark item.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. A value shorter than
    ``window`` is a single n-gram; a null value, or one without words, has none. Adds ``n_words``, ``n_hit``, the
    distinct matched ``item_ids`` as sorted strings, the ``spans`` of matched words as half-open ranges of code points
    and of word indices, and ``contaminated``: whether at least one word and at least ``min_percent`` of words match.

    A null text has no words. An item with a null id still matches but is omitted from ``item_ids``. A benchmark larger
    than ``max_automaton_bytes`` is split into shards of about that size, with one scan per shard and the same result.
    Items are deduplicated, and an empty benchmark matches nothing. Every row of ``docs`` is returned, including
    duplicates, and the added columns replace input columns of the same name.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(text_bytes, text_columns))).alias("text"),
    )
    items = items.where(octet_length("text") > 0).distinct()
    total_bytes = items.select(
        F.sum(octet_length("text") + zeroifnull(octet_length("item_id")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / max_automaton_bytes)
    shard_no = pmod(xxhash64("item_id", "text"), lit(num_shards))
    *earlier_shards, last_shard = (
        items.where(shard_no == index) for index in range(num_shards)
    )

    digest, spans, item_ids = map(private_name, ("digest", "spans", "item_ids"))
    if earlier_shards:
        earlier_matches = _find_matches_by_text(docs, earlier_shards, window).toDF(
            digest, spans, item_ids
        )
        docs = docs.join(
            earlier_matches, sha2(text_bytes(), 256) == col(digest), "left"
        )
    else:
        docs = docs.withColumns(
            {spans: lit(None).cast(_SPANS), item_ids: lit(None).cast("array<string>")}
        )
    result_columns = {
        "item_ids": sort_array(array_union("item_ids", coalesce(item_ids, array()))),
        "contaminated": (col("n_hit") > 0)
        & (100 * col("n_hit") >= min_percent * col("n_words")),
    }
    annotated_docs = with_struct_fields(
        docs, _build_match_column(last_shard, window, col(spans))
    )
    return annotated_docs.withColumns(result_columns).drop(digest, spans, item_ids)


def _find_matches_by_text(
    docs: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Scan the documents once per benchmark shard, and aggregate matched spans and item ids by text digest."""
    shard_hits = []
    for shard in shards:
        matches = _build_match_column(shard, window, lit(None).cast(_SPANS))
        hits = docs.select(
            sha2(text_bytes(), 256).alias("digest"), matches.alias("found")
        ).where("found.n_hit > 0")
        shard_hits.append(stored(hits.dropDuplicates(["digest"]), "benchmark_hits"))
    aggregates = [
        flatten(collect_list(f"found.{name}")) for name in ("spans", "item_ids")
    ]
    hits_by_text = (
        reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*aggregates)
    )
    return stored(hits_by_text.toDF("digest", "spans", "item_ids"), "benchmark_hits")


def _build_match_column(items: DataFrame, window: int, earlier_spans: Column) -> Column:
    shared = items.sparkSession.sparkContext.broadcast(
        {"items": list(map(tuple, items.collect())), "window": window}
    )
    return make_text_udf(partial(_scan, shared), _RESULT_SCHEMA)(
        text_bytes(), earlier_spans
    )


def _normalise(texts: Texts) -> tuple[str, Spans, np.ndarray]:
    """Return the space-delimited words (one character per byte), their original spans, and the offset of each space."""
    data = np.frombuffer(texts.raw.lower(), np.uint8)
    keep_mask = is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    words = texts.runs(keep_mask)
    delimited = data.copy()
    delimited[words.ends] = ord(" ")
    keep_mask[words.ends] = True
    return (
        " " + delimited[keep_mask].tobytes().decode("latin-1"),
        words,
        counts_to_offsets(words.ends - words.starts + 1),
    )


class _Matcher:
    """An Aho-Corasick automaton plus an inverted index from each space-padded n-gram to the items containing it."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        normalised, words, space_offsets = _normalise(
            Texts.of([text for _, text in items])
        )
        self.holders = defaultdict(list)
        widths_by_chunk = defaultdict(set)
        for (item_id, _), first_word, end_word in zip(
            items, words.bounds, words.bounds[1:]
        ):
            offsets = space_offsets[first_word : end_word + 1].tolist()
            width = min(max(len(offsets) - 1, 1), window)
            chunk_words = width if width < window else (window + 1) // 2
            for start, last in zip(offsets, offsets[width:]):
                self.holders[normalised[start : last + 1]].append(item_id)
            for start, last in pairwise(offsets[::chunk_words]):
                widths_by_chunk[normalised[start : last + 1]].add(width)
        self.automaton = ahocorasick.Automaton()
        for chunk, widths in widths_by_chunk.items():
            self.automaton.add_word(chunk, (chunk.count(" ") - 1, tuple(widths)))
        self.automaton.make_automaton()

    def occurrences(
        self, normalised: str, space_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield ``(first_word, end_word, ngram)`` for each match in the text delimited by ``space_offsets``."""
        hits = (
            list(
                self.automaton.iter(
                    normalised[space_offsets[0] : space_offsets[-1] + 1]
                )
            )
            if self.holders
            else []
        )
        offsets = space_offsets.tolist() if hits else []
        for last_space, (chunk_words, widths) in hits:
            chunk_end = bisect_left(offsets, offsets[0] + last_space)
            for width in widths:
                for first in range(
                    max(chunk_end - width, 0),
                    min(chunk_end - chunk_words + 1, len(offsets) - width),
                ):
                    if (
                        ngram := normalised[offsets[first] : offsets[first + width] + 1]
                    ) in self.holders:
                        yield first, first + width, ngram


def _scan(shared: Broadcast, texts: Texts, earlier_spans: pa.Array) -> dict:
    matcher = get_or_build_per_worker(shared, _Matcher)
    normalised, words, space_offsets = _normalise(texts)
    flat_spans = earlier_spans.flatten()
    word_offsets = np.repeat(words.bounds[:-1], list_lengths(earlier_spans))
    is_match = range_coverage_mask(
        *(
            word_offsets + flat_spans.field(name).to_numpy()
            for name in ("first_word", "end_word")
        ),
        len(words.starts),
    )
    item_ids = []
    for start, end in pairwise(words.bounds.tolist()):
        matched_ngrams = set()
        for first_word, end_word, ngram in matcher.occurrences(
            normalised, space_offsets[start : end + 1]
        ):
            is_match[start + first_word : start + end_word] = True
            matched_ngrams.add(ngram)
        item_ids.append(
            list(
                {
                    item_id
                    for ngram in matched_ngrams
                    for item_id in matcher.holders[ngram]
                }
                - {None}
            )
        )
    spans = _build_match_spans(texts, words, is_match)
    return {
        "n_words": words.counts,
        "n_hit": words.sum_by_text(is_match),
        "item_ids": item_ids,
        "spans": spans,
    }


def _build_match_spans(texts: Texts, words: Spans, is_match: np.ndarray) -> pa.Array:
    """Return spans of consecutive matched words, as code point offsets in the original text and as word indices."""
    runs = find_marked_spans(words, is_match)
    continuation_offsets = np.flatnonzero(is_utf8_continuation(texts.data))
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            texts.starts[runs.owners],
            words.starts[runs.starts],
            words.ends[runs.ends - 1],
        )
    )
    word_offsets = words.bounds[runs.owners]
    word_indices = {
        "first_word": runs.starts - word_offsets,
        "end_word": runs.ends - word_offsets,
    }
    return struct_list_array(
        runs.bounds, start=starts - text_starts, end=ends - text_starts, **word_indices
    )
