"""Test GRU gradients and language predictions on unseen text."""

from itertools import groupby
from random import Random

import numpy as np
import pytest

from coppice.llm.gru import PADDING, ByteGru
from coppice.llm.language_id import (
    fit_language_model,
    identify_languages,
    label_passages,
)
from coppice.sources.tables import create_literal_table
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic languages. The first two share an alphabet and can only be distinguished by letter order.
SYLLABLES = {
    "aa": ["kal", "mor", "tin"],
    "bb": ["lak", "rom", "nit"],
    "cc": ["жу", "шо", "ф"],
}


def generate_sentence(lang: str, seed: int, n_words: int = 40) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_sentence(lang, seed))
        for lang, count in zip(SYLLABLES, (300, 20, 20))
        for seed in range(count)
    ]
    return create_literal_table(
        spark,
        [*rows, (None, "unlabelled"), ("dd", None), ("dd", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=90, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(3, 2, rng, np.float64)
    windows = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(4)][windows != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weights += delta


def test_padding_does_not_change_probabilities(model):
    unpadded = np.frombuffer(b"kal mortin", np.uint8).astype(int)[:, None]
    padded = np.pad(unpadded, [(0, 30), (0, 0)], constant_values=PADDING)
    assert model.network.probabilities(padded)[: len(unpadded)] == pytest.approx(
        model.network.probabilities(unpadded)
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    expected = [
        (generate_sentence(lang, 1000 + seed, 8), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    expected += [
        (generate_sentence("bb", 7).upper(), "bb"),
        (generate_sentence("aa", 1, 5000) + generate_sentence("bb", 2, 20_000), "bb"),
    ]
    predictions = identify_languages(
        corpus(spark, enumerate(text for text, _ in expected)), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert {row.text: row.lang_pred for row in predictions} == dict(expected)
    assert all(
        row.score == max(row.lang_scores) > 0.6
        and sum(row.lang_scores) == pytest.approx(1)
        for row in predictions
    )


def test_every_byte_position_is_labelled(spark, model):
    first = generate_sentence("aa", 500, 30)
    second = generate_sentence("cc", 501, 30)
    [(passages,), (null_text_passages,)] = sorted(
        label_passages(corpus(spark, [(1, first + " " + second), (2, None)]), model)
        .select("passages")
        .collect()
    )[::-1]
    labels = [
        passage.lang for passage in passages for _ in range(passage.start, passage.end)
    ]
    assert null_text_passages == [] and len(labels) == len(f"{first} {second}".encode())
    assert [lang for lang, run in groupby(labels) if len(list(run)) > 20] == [
        "aa",
        "cc",
    ]
    assert labels.count("aa") == pytest.approx(len(first), abs=20)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), "score", "lang"
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "lang"
    )
    assert [row[:3] for row in predictions[::2] if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 5)
    ]
    assert [row[2] for row in predictions[::2]] == pytest.approx(
        [row[2] for row in predictions[1::2]]
    )
    assert all(0 <= score <= 1 and lang == "mine" for *_, score, lang in predictions)
    assert identify_languages(docs.limit(0), model).collect() == []


def test_model_is_independent_of_row_order_and_duplicates(labelled, model):
    retrained = fit_language_model(
        labelled.union(labelled).repartition(5), max_examples=90, steps=80
    )
    assert all(map(np.array_equal, retrained.network, model.network))


def test_model_trained_without_labels_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.where("lang IS NULL"))
    assert collect_sorted_rows(
        identify_languages(corpus(spark, [(1, "word")]), model)
    ) == [(1, "word", "und", 0, ())]
