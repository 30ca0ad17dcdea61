"""Test word vectors, network calibration and quality scoring of unseen documents."""

import numpy as np
import pytest

from coppice.llm.network import fit_temperature, fit_network
from coppice.llm.quality_classifier import fit_quality_model, score_quality
from coppice.llm.random_indexing import DIMENSIONS, document_vectors, learn_word_vectors
from coppice.llm.words import Texts
from coppice.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate synthetic text, corrupting every third document with all-caps exclamations or repeated words."""
    words = generate_words(doc_id, 80, 300)
    corrupted = {
        0: [f"{word.upper()}!!" for word in words],
        3: [word for word in words[:8] for _ in range(10)],
    }
    return " ".join(corrupted.get(doc_id % 6, words))


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [f"the tall {tree} grows" for tree in ("oak", "elm")] + [
        f"a swift {bird} flies" for bird in ("owl", "jay")
    ]
    docs = corpus(spark, enumerate(texts * 5))
    vectors = learn_word_vectors(docs)
    oak, elm, owl = document_vectors(vectors, Texts.of([b"oak", b"elm", b"owl"]))[
        :, :DIMENSIONS
    ]
    assert oak @ elm == pytest.approx(oak @ oak) and oak @ owl < 0.5 * (oak @ oak)
    assert np.array_equal(vectors, learn_word_vectors(docs.coalesce(1)))


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features[:, 0] * features[:, 1]))
    network = fit_network(
        features[:4000], (rng.random(4000) < true_probs[:4000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_classifies_unlabelled_documents_despite_invalid_and_duplicate_labels(spark):
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = with_conflicting_columns(
        corpus(
            spark, [(i, make_document_text(i)) for i in range(400)] + edge_case_rows
        ),
        "score",
        "quality",
        "vector",
    )
    labels = [(i, int(i % 3 > 0)) for i in range(200)] * 2 + [
        (201, None),
        (202, 7),
        (None, 1),
        (10**6, 0),
    ]
    scored = score_quality(
        docs,
        fit_quality_model(
            docs, create_literal_table(spark, labels, LABEL_SCHEMA), max_examples=150
        ),
    )
    rows = scored.collect()
    assert all(
        row.predicted == (row.doc_id % 3 > 0) for row in rows if row.doc_id is not None
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.quality == "mine"
        for row in rows
    )
    assert (
        len(rows) == 420
        and len({round(row.score, 9) for row in rows if not (row.text or "").strip()})
        == 1
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = corpus(spark, [(1, "a b"), (2, "c d e")])
    model = fit_quality_model(docs, create_literal_table(spark, labels, LABEL_SCHEMA))
    assert (
        collect_sorted_rows(score_quality(docs, model), "score")
        == [(pytest.approx(score),)] * 2
    )
