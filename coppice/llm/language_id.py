"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows of ``WINDOW_BYTES``, the sequence length used in training. The network
classifies every byte of every window, and a document's probabilities are the mean over all its bytes. Scoring needs no
shuffle, and the cost per byte is independent of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from coppice.llm.adam import descend
from coppice.llm.frames import (
    list_array,
    struct_list_array,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from coppice.llm.gru import PADDING, ByteGru
from coppice.llm.words import (
    Spans,
    Texts,
    is_run_start,
    counts_to_offsets,
    concat_ranges,
)
from coppice.sources.tables import create_literal_table

UNDETERMINED = "und"
WINDOW_BYTES = 64
_EXCERPT_BYTES = 8 * WINDOW_BYTES
_TRAINING_WINDOWS = 64
# Inference batch size, chosen so that the arrays for one time step fit in the CPU cache.
_SCORING_WINDOWS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages, in class order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteGru | None


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script, or null if the text is null."""
    return col("text").rlike(r"\p{L}")


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    max_languages: int = 256,
    hidden_units: int = 16,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, balanced across languages.

    Each sampled row contributes one excerpt at a random offset, which also bounds the training set in bytes. Rows are
    sampled by text hash, so the model doesn't depend on row order and duplicates count once. Rows with a null ``lang``
    or no letters are ignored, and only the ``max_languages`` most frequent languages are learned.
    """
    examples = _sample_excerpts(labelled_df, max_examples, max_languages, seed)
    if not examples:
        return LanguageModel((), None)
    languages, classes = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    texts = Texts.of([example.excerpt for example in examples])
    windows = _split_into_windows(texts)
    symbols = _to_padded_symbols(_lowercase_ascii(texts), windows.starts, windows.ends)
    labels = classes[windows.owners]
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(hidden_units, len(languages), rng)
    batches = iter(
        rng.choice(len(labels), (steps, _TRAINING_WINDOWS), p=sampling_probs)
    )

    def compute_batch_gradients() -> ByteGru:
        batch = next(batches)
        return network.gradients(symbols[:, batch], labels[batch])

    descend(network, compute_batch_gradients, steps, rate=0.04)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_scores`` in the order of ``model.languages``.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` and scores of 0, as does every text if
    the model has no languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and existing columns with the same names are overwritten.
    """
    identify_udf = make_text_udf(
        partial(_pool_language_scores, model),
        "lang_pred string, score double, lang_scores array<double>",
    )
    return with_struct_fields(docs, identify_udf(when(has_letter(), text_bytes())))


def label_passages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``passages``: runs of bytes with the same predicted language, as half-open byte offsets into ``text``.

    Texts that ``identify_languages`` leaves undetermined have no passages.
    """
    segment_udf = make_text_udf(
        partial(_segment_by_language, model),
        "passages array<struct<start: long, end: long, lang: string>>",
    )
    return with_struct_fields(
        docs, segment_udf(when(has_letter() & lit(bool(model.languages)), text_bytes()))
    )


def _sample_excerpts(
    labelled_df: DataFrame, max_examples: int, max_languages: int, seed: int
) -> list:
    labelled_df = (
        labelled_df.select(col("lang").cast("string"), "text")
        .where("lang IS NOT NULL")
        .where(has_letter())
    )
    text_hash = xxhash64(lit(seed), "text")
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct(text_hash).alias("texts")
    )
    top_languages = (
        counts_df.orderBy(desc("texts"), "lang").limit(max_languages).collect()
    )
    num_offsets = greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
    return (
        labelled_df.join(
            broadcast(
                create_literal_table(
                    labelled_df.sparkSession, top_languages, "lang string, texts long"
                )
            ),
            "lang",
        )
        .withColumn("turn", shiftrightunsigned(text_hash, 32) / 2**32 * col("texts"))
        .where(col("turn") * len(top_languages) < max_examples)
        .select(
            "turn",
            "lang",
            substring(
                text_bytes(), 1 + pmod(F.hash("text"), num_offsets), _EXCERPT_BYTES
            ),
        )
        .toDF("turn", "lang", "excerpt")
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(max_examples)
        .collect()
    )


def _lowercase_ascii(texts: Texts) -> np.ndarray:
    """Return the bytes with A-Z lowercased, so that uppercase text needs no separate training examples."""
    return np.frombuffer(texts.raw.lower(), np.uint8)


def _split_into_windows(texts: Texts) -> Spans:
    counts = -((texts.starts - texts.ends) // WINDOW_BYTES)
    starts = np.repeat(texts.starts, counts) + WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    return Spans(
        starts,
        np.minimum(starts + WINDOW_BYTES, np.repeat(texts.ends, counts)),
        counts_to_offsets(counts),
    )


def _to_padded_symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _read(
    model: LanguageModel, texts: Texts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score windows in batches, yielding their text indices and probabilities of shape (position, language, window)."""
    data = _lowercase_ascii(texts)
    windows = _split_into_windows(texts)
    text_indices = windows.owners
    for batch_start in range(
        0, len(text_indices) if model.languages else 0, _SCORING_WINDOWS
    ):
        batch = slice(batch_start, batch_start + _SCORING_WINDOWS)
        yield text_indices[batch], model.network.probabilities(
            _to_padded_symbols(data, windows.starts[batch], windows.ends[batch])
        )


def _pool_language_scores(model: LanguageModel, texts: Texts) -> dict:
    # Column 0 represents "undetermined": it stays 0, so argmax selects it only for texts with no scored bytes.
    sums = np.zeros((len(texts.starts), 1 + len(model.languages)))
    for text_indices, probs in _read(model, texts):
        np.add.at(sums[:, 1:], text_indices, probs.sum(0).T)
    scores = sums / np.maximum(sums.sum(1, keepdims=True), np.finfo(float).tiny)
    return {
        "lang_pred": np.array([UNDETERMINED, *model.languages], object)[
            scores.argmax(1)
        ],
        "score": scores.max(1),
        "lang_scores": list_array(
            np.arange(len(scores) + 1) * len(model.languages), scores[:, 1:].ravel()
        ),
    }


def _segment_by_language(model: LanguageModel, texts: Texts) -> dict:
    batch_labels = [
        probs.argmax(1).T[probs.any(1).T] for _, probs in _read(model, texts)
    ]
    labels = np.concatenate([np.empty(0, np.int64), *batch_labels])
    lengths = texts.ends - texts.starts
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = counts_to_offsets(lengths)
    run_starts = np.flatnonzero(is_run_start(labels) | is_run_start(text_indices))
    starts = run_starts - offsets[text_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(labels))
    languages = np.array(model.languages, str)[labels[run_starts]]
    return {
        "passages": struct_list_array(
            np.searchsorted(run_starts, offsets), start=starts, end=ends, lang=languages
        )
    }
