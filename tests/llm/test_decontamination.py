"""Test automaton-based decontamination against a brute-force n-gram search."""

import re
from random import Random

import pytest

from coppice.llm.decontamination import find_contamination
from coppice.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows


def normalize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items, window: int) -> tuple:
    words = normalize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalize_words(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "automaton_bytes"),
    [(13, 2, 10**6), (13, 500, 400), (4, 5, 10**6)],
)
def test_contamination_matches_brute_force(spark, window, vocabulary, automaton_bytes):
    rng = Random(window)
    passages = [
        generate_words(i, length, vocabulary)
        for i, length in enumerate([7, 12, 13, 14, 20, 21, 45, 45])
    ]
    items = [
        *zip([2, 10, 3, None, 5, 5, 7, 100], map(" ".join, passages)),
        (8, " ".join(passages[6])),
    ]
    items += [(11, None), (12, "?!"), (13, "STRAßE, 中文"), (13, "STRAßE, 中文")]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(50, 20_000, 900) + passages[2])]
    for i in range(120):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([12, 13, 14, 50])
        ]
        words = (
            generate_words(100 + i, rng.choice([0, 3, 300]), vocabulary)
            + passage
            + generate_words(i, i % 3, vocabulary)
        )
        texts.append(rng.choice([" ", ",\n", "_"]).join(words).upper())
    docs = corpus(spark, enumerate(texts))
    benchmark = create_literal_table(spark, items, "item_id long, text string")
    result = find_contamination(
        docs, benchmark, window=window, max_automaton_bytes=automaton_bytes
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (doc_id, *brute_force_contamination(text, items, window))
        for doc_id, text in enumerate(texts)
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = create_literal_table(
        spark,
        [("q1", "Which tree is tallest?", "Redwood")],
        "item_id string, q string, a string",
    )
    text = "🌲 Café: WHICH  tree -- is tallest?! Not redwoods; the (Redwood)."
    docs = with_conflicting_columns(
        create_literal_table(spark, [(None, text)] * 2, "doc_id long, text string"),
        "spans",
        "digest",
    )
    result = find_contamination(docs, benchmark, ["q", "a"])
    assert "Exchange" not in executed_plan(result)
    first, second = result.collect()
    assert first == second and (first.item_ids, first.digest) == (["q1"], "mine")
    assert [text[span.start : span.end] for span in first.spans] == [
        "WHICH  tree -- is tallest",
        "Redwood",
    ]


def test_empty_tables(spark):
    benchmark = create_literal_table(spark, [], "item_id long, text string")
    assert find_contamination(corpus(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        find_contamination(corpus(spark, [(1, "a b")]), benchmark)
    ) == [(1, "a b", 2, 0, (), (), False)]
