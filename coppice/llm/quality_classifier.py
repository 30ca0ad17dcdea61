"""Document quality scoring with pooled random-indexing word vectors and a calibrated two-layer network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from coppice.llm.frames import (
    flatten_lists,
    list_array,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from coppice.llm.network import Network, fit_network
from coppice.llm.random_indexing import (
    DOCUMENT_DIMENSIONS,
    document_vectors,
    learn_word_vectors,
)
from coppice.llm.words import Texts


@dataclass(frozen=True)
class QualityModel:
    """Word vectors learned from the corpus, and the classifier trained on them."""

    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 42
) -> QualityModel:
    """Learn word vectors from every ``text``, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Labels other than 0 and 1, or with no matching document, are ignored, and
    duplicate labels count once. Examples are sampled by id hash, so the model doesn't depend on row order.
    """
    word_vectors = np.asfortranarray(learn_word_vectors(docs))
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def embed_documents(texts: Texts) -> dict:
        vectors = document_vectors(broadcast_vectors.value, texts)
        return {
            "vector": list_array(
                np.arange(len(vectors) + 1) * DOCUMENT_DIMENSIONS, vectors.ravel()
            )
        }

    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id", "quality"
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    vector = make_text_udf(embed_documents, "vector array<double>")(text_bytes())[
        "vector"
    ]
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", vector.alias("vector"))
        .orderBy(*sort_keys)
        .limit(max_examples)
        .toArrow()
    )
    features = flatten_lists(examples["vector"]).reshape(-1, DOCUMENT_DIMENSIONS)
    return QualityModel(
        word_vectors, fit_network(features, examples["quality"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that a document's quality is 1, and ``predicted`` (1 if score >= 0.5).

    Only ``text`` is read, without truncation. Null texts and texts with no words get the score of the zero vector. All
    rows are preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batch(texts: Texts) -> dict:
        scores = network.probabilities(document_vectors(broadcast_vectors.value, texts))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, predicted int")(text_bytes())
    )
