"""Tests for substring deduplication against a brute-force reference that indexes every window."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import substring_dedup
from coppice.llm.substring_dedup import remove_repeated_passages
from coppice.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(rows, window: int) -> dict[int, list[str]]:
    """Return the words remaining in each document after deduplication, keyed by document ID."""
    first_doc_by_window, kept_words = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


@pytest.mark.parametrize(("window", "vocabulary"), [(6, 4), (50, 5000)])
def test_dedup_matches_brute_force(spark, window, vocabulary):
    rng = Random(window)
    passages = [
        generate_words(i, length, vocabulary)
        for i, length in enumerate([49, 50, 51, 120, 3, 20])
    ] + [["again"] * 70]
    texts = [
        " ".join(word for _ in range(rng.randrange(5)) for word in rng.choice(passages))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_words(99, 40_000, vocabulary) + passages[3]),
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = remove_repeated_passages(
            corpus(spark, rows), window, bucket_bytes=10_000
        ).collect()
    assert {
        row.doc_id: split_words(row.kept_text) for row in actual
    } == brute_force_substring_dedup(rows, window)
    for row in actual:
        assert (
            row.n_words
            == len(split_words(row.text))
            == row.n_removed + len(split_words(row.kept_text))
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (2, "x\n a b c  y a b")] * 2 + [
        (None, "a b c d"),
        (3, "b c d"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*rows, (4, None)]), "n_words", "positions"
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs, 3),
        "doc_id",
        "n_words",
        "removed",
        "kept_text",
        "positions",
    ) == [
        (None, 4, (), "a b c d", "mine"),
        *[(1, 3, (), "a b c", "mine")] * 2,
        *[(2, 7, ((1, 4),), "x\n   y a b", "mine")] * 2,
        (3, 3, (), "b c d", "mine"),
        (4, 0, (), "", "mine"),
    ]


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [(i % 4, " ".join(generate_words(i, 12, 4))) for i in range(24)]
    actual = remove_repeated_passages(corpus(spark, rows + rows[:6]), 4).collect()
    assert len(actual) == 30 and 0 < sum(row.n_removed for row in actual)
    for row in actual:
        earlier_rows = [other for other in rows if other[0] < row.doc_id]
        assert (
            split_words(row.kept_text)
            == brute_force_substring_dedup([*earlier_rows, (row.doc_id, row.text)], 4)[
                row.doc_id
            ]
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_task_emits_duplicate_window_to_its_bucket_once():
    batch = pa.record_batch(
        {
            "doc_id": np.arange(500, 0, -1),
            "variant": [0] * 500,
            "text": [b"spam " * 60] * 500,
        }
    )
    emitted_rows = pa.Table.from_batches(
        substring_dedup._hash_and_bucket_windows(50, 16, iter([batch]))
    ).to_pylist()
    assert [row["doc_ids"] for row in emitted_rows if row["bucket"] >= 0] == [[1]]
    assert len([row for row in emitted_rows if row["bucket"] < 0]) == 16
