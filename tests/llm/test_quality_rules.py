"""Test text metrics against a pure Python reference, and the label model on simulated votes of known accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from coppice.llm.label_model import fit_label_model
from coppice.llm.quality_rules import RULES, estimate_accuracies, apply_quality_rules
from coppice.llm.text_measures import measure_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(
            word in words[max(i - 2, 0) : i] for i, word in enumerate(words)
        ),
    }


def sentences(seed: int) -> list[str]:
    return [
        word + "." * (i % 12 == 11) for i, word in enumerate(generate_words(seed, 150))
    ]


def test_metrics_match_python_reference(spark):
    rng, fragments = Random(0), [
        "a",
        "b",
        "é",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "a b c ",
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 50_000, 40))]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    for row in measure_texts(corpus(spark, enumerate(texts))).collect():
        assert row.asDict().items() >= compute_reference_metrics(row.text).items()


def test_counts_words_by_category(spark):
    metrics_df = measure_texts(
        corpus(spark, [(1, "BUY NOW!! Only $5 | A café. Really? 42")])
    )
    count_columns = (
        "n_letter_words",
        "n_capital_words",
        "n_cluttered_words",
        "n_sentence_ends",
    )
    assert collect_sorted_rows(metrics_df, *count_columns) == [(6, 2, 2, 2)]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.98, 0.9, 0.8, 0.95, 0.55]
    accuracy_on_bad = [0.6, 0.9, 0.8, 0.7, 0.5]
    is_good = rng.random((40_000, 1)) < 0.8
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )
    posterior_accuracy, veto_accuracy = np.mean(
        is_good.T == [model.posterior(votes) >= 0.5, (votes >= 0).all(1)], axis=1
    )
    assert posterior_accuracy > veto_accuracy + 0.2


def test_rejects_low_quality_text_but_tolerates_single_negative_vote(spark):
    # Synthetic text, deliberately corrupted for this test.
    bad_texts = [
        " ".join(f"{word.upper()}AB$$" for word in sentences(seed))
        for seed in range(20)
    ]
    bad_texts += [" | ".join(sentences(seed)) for seed in range(20)] + [
        f"spam{seed} " * 100 for seed in range(20)
    ]
    good_texts = [" ".join(sentences(seed)) for seed in range(300)] + [
        " ".join(generate_words(seed, 150)) for seed in range(30)
    ]
    docs = corpus(
        spark,
        [
            *((0, text) for text in bad_texts),
            *((1, text) for text in good_texts),
            (None, None),
            (None, ""),
        ],
    )
    metrics_df = measure_texts(
        with_conflicting_columns(docs, "n_words", "votes", "kept", "symbols", "count")
    )
    model = estimate_accuracies(metrics_df)
    rows = apply_quality_rules(metrics_df, model).collect()
    assert all(row.kept == (row.doc_id != 0) and row.symbols == "mine" for row in rows)
    assert sum(row.kept and -1 in tuple(row.votes) for row in rows) == 30
    votes = np.array([row.votes for row in rows])
    assert [row.quality_probability for row in rows] == pytest.approx(
        model.posterior(votes)
    )
    assert [row.quality_probability for row in rows if row.doc_id is None] == [
        pytest.approx(model.good_share)
    ] * 2


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        estimate_accuracies(measure_texts(corpus(spark, [])), RULES * 2)
