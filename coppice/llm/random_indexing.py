"""Word vectors by random indexing (Kanerva et al., 2000), pooled into document vectors.

Every token has a fixed, sparse, random *index vector*. Its *word vector* is the sum of the index vectors of its
neighbours over the whole corpus, so tokens with similar contexts get similar vectors. Each word produces two tokens:
its spelling, and its shape (case, digits and punctuation at either end), which acts as a fallback for rare spellings.
Tokens are hashed into a fixed-size table, so no vocabulary needs to be built.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.frames import text_bytes, iter_text_slices
from coppice.llm.words import GOLDEN_GAMMA, Spans, Texts, mix_hash64

DIMENSIONS = 32
_SPELLINGS, _SHAPES = 2**15, 2**12
_NONZEROS = 2
_LAGS = (1, 2)
# Pseudocount added to the word count when pooling. Shrinks the noisy mean of a very short text to the corpus mean.
_PRIOR_WORDS = 10

DOCUMENT_DIMENSIONS = 2 * (DIMENSIONS + 1 + len(_LAGS))


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a 4.7 MB table of unit-length word vectors from ``text``. Each task shuffles one table of partial sums."""
    sum_columns = [f"sum_{i}" for i in range(DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["token", "neighbours", *sum_columns])
    partial_sums_df = docs.select(text_bytes().alias("text")).mapInArrow(
        _sum_contexts, schema
    )
    tokens, neighbour_counts, *sums = (
        partial_sums_df.groupBy("token")
        .sum("neighbours", *sum_columns)
        .toArrow()
        .sort_by("token")
        .columns
    )
    contexts = np.stack([column.to_numpy() for column in sums], 1)
    neighbour_counts = neighbour_counts.to_numpy()[:, None]
    # Subtract the context expected by chance, leaving the signal that distinguishes tokens.
    contexts = contexts - neighbour_counts * (
        contexts.sum(0) / max(neighbour_counts.sum(), 1)
    )
    vectors = np.zeros((_SPELLINGS + _SHAPES, DIMENSIONS), np.float32)
    vectors[tokens.to_numpy()] = contexts / np.maximum(
        np.linalg.norm(contexts, axis=1, keepdims=True), 1e-6
    )
    return vectors


def document_vectors(word_vectors: np.ndarray, texts: Texts) -> np.ndarray:
    """Pool each text's word vectors into their mean, its norm, and the mean similarity at lags 1 and 2.

    Spellings and shapes are pooled separately. A text without words gets a zero vector.
    """
    words, token_views = _tokens(texts)
    text_indices = words.owners
    weights = 1 / (words.counts + _PRIOR_WORDS)
    features = []
    for tokens in token_views:
        sums, products = [], np.zeros((len(_LAGS), len(tokens)), np.float32)
        for dimension in word_vectors.T:
            values = dimension.take(tokens)
            sums.append(words.sum_by_text(values, np.float32))
            for lag, product in zip(_LAGS, products):
                product[lag:] += values[lag:] * values[:-lag]
        for lag, product in zip(_LAGS, products):
            product[lag:] *= text_indices[lag:] == text_indices[:-lag]
        features += [
            *sums,
            np.linalg.norm(sums, axis=0),
            *(words.sum_by_text(lag_products, np.float32) for lag_products in products),
        ]
    return np.stack(features, 1) * weights[:, None]


def _build_byte_classes() -> np.ndarray:
    """Map bytes to character classes: lowercase or non-ASCII, uppercase, and digit. Other bytes map to themselves."""
    byte_classes = np.arange(256, dtype=np.uint64)
    byte_classes[0x80:] = ord("a")
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    return byte_classes


def _tokens(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the word spans and the vector table indices of their spelling and shape tokens."""
    words = texts.words()
    byte_classes = _build_byte_classes()
    last_offsets = words.ends - 1
    shapes = np.zeros(len(last_offsets), np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, last_offsets),
        np.maximum(last_offsets - 1, words.starts),
        last_offsets,
    ):
        shapes = shapes << 8 | byte_classes[texts.data[offsets]]
    return words, np.stack(
        [texts.hashes(words) % _SPELLINGS, _SPELLINGS + mix_hash64(shapes) % _SHAPES]
    ).view(np.int64)


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table_size = _SPELLINGS + _SHAPES
    # Each token has separate index vectors as a left and as a right neighbour, to capture word order.
    random_values = (
        mix_hash64(
            np.arange(1, 2 * _NONZEROS * table_size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        .view(np.int64)
        .reshape(2, -1, table_size)
    )
    dimensions = random_values % DIMENSIONS
    signs = np.where(random_values < 0, -1, 1)
    sums = np.zeros(table_size * DIMENSIONS, np.int64)
    counts = np.zeros(table_size, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            words, token_views = _tokens(texts)
            bigram_starts = words.windows(2).starts
            bigrams = (
                token_views[:, bigram_starts].ravel(),
                token_views[:, bigram_starts + 1].ravel(),
            )
            for side, (tokens, neighbours) in enumerate([bigrams, bigrams[::-1]]):
                counts += np.bincount(tokens, minlength=table_size)
                for dimension, sign in zip(dimensions[side], signs[side]):
                    np.add.at(
                        sums,
                        tokens * DIMENSIONS + dimension[neighbours],
                        sign[neighbours],
                    )
    seen_tokens = np.flatnonzero(counts)
    columns = {
        f"sum_{i}": column
        for i, column in enumerate(sums.reshape(table_size, -1)[seen_tokens].T)
    }
    yield pa.record_batch(
        {"token": seen_tokens, "neighbours": counts[seen_tokens], **columns}
    )
