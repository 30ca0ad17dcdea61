"""Cross-document substring deduplication using Rabin-Karp hashes of fixed-length word windows.

Every window is hashed, and Spark shuffles equal hashes into the same bucket. A window's occurrence in the document with
the smallest ID is the *first*, and occurrences in other documents are *duplicates*. Each document's duplicates are
merged into maximal word intervals, which are removed from its text.

Each scan task deduplicates map-side and sends only first occurrences to the window buckets, as one row of arrays per
bucket. Each bucket retains only the first occurrences seen so far, so even a passage shared by a third of all documents
does not overload a task. The texts themselves are shuffled only if there are too many duplicate runs to broadcast.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from coppice.llm.frames import (
    flatten_lists,
    list_array,
    list_lengths,
    private_name,
    shuffle_partitions,
    stored,
    struct_list_array,
    text_bytes,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
)
from coppice.llm.words import (
    Spans,
    Texts,
    is_run_start,
    counts_to_offsets,
    range_coverage_mask,
    find_marked_spans,
    mix_hash64,
    concat_ranges,
    rolling_hashes,
)
from coppice.operators.skew import broadcast_if_small

WINDOW_WORDS = 50
# Bytes of text per bucket. Windows are bucketed by a second hash, so each 64-bit hash is compared with only about a
# million others, giving a per-window collision probability near 1e-13 regardless of corpus size.
BUCKET_BYTES = 2**23
_BUCKET_BASE = np.uint64(0xD6E8FEB86659FD93)
_SCAN_BYTES = 2**22

_BUCKET_SCHEMA = "bucket long, hashes array<long>, doc_ids array<long>, variants array<long>, positions array<int>"
_RUN_SCHEMA = "doc_id long, variant long, starts array<int>, ends array<int>"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text binary"


class _Occurrences(NamedTuple):
    """Window occurrences as parallel arrays of hash, document ID, text variant and starting word index."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    variants: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "_Occurrences":
        return cls(*(flatten_lists(batch[name]) for name in cls._fields))

    def take(self, selector: np.ndarray) -> "_Occurrences":
        return _Occurrences(*(values[selector] for values in self))

    def firsts_and_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of each hash's first occurrences (one per variant of its lowest ID) and duplicates (higher IDs)."""
        order = np.argsort(self.hashes)
        is_group_start = is_run_start(self.hashes[order])
        group_ids = np.cumsum(is_group_start) - 1
        doc_ids = self.doc_ids[order]
        is_min_doc = (
            doc_ids
            == np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[group_ids]
        )
        is_first, is_duplicate = np.zeros((2, len(order)), bool)
        min_doc_indices = order[is_min_doc]
        group_ids = group_ids[is_min_doc]
        if self.variants.any():
            min_doc_indices = min_doc_indices[
                np.lexsort((self.variants[min_doc_indices], group_ids))
            ]
        is_first[
            min_doc_indices[
                is_run_start(group_ids) | is_run_start(self.variants[min_doc_indices])
            ]
        ] = True
        is_duplicate[order[~is_min_doc]] = True
        return is_first, is_duplicate


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and are not normalized. Windows are matched against the original input, and
    duplicates within a single document are ignored. Adds ``n_words``, ``n_removed``, ``removed`` (half-open
    intervals of word indices), and ``kept_text`` (the remaining text, otherwise unchanged).

    A null text has no words and an empty ``kept_text``. Rows with a null ID are kept but excluded from matching.
    Rows that share an ID are not deduplicated against each other, and each is evaluated on its own text.
    """
    join_key, variant_col, variant_join_key, starts_col, ends_col = map(
        private_name, ("key", "variant", "key_variant", "starts", "ends")
    )
    docs = _with_variant(docs, variant_col)
    texts_df = docs.select(
        col("doc_id").cast("long"),
        col(variant_col).alias("variant"),
        text_bytes().alias("text"),
    )
    duplicates_df = stored(
        _find_duplicate_windows(
            texts_df.where("doc_id IS NOT NULL"), window, bucket_bytes
        ),
        "repeated_windows",
    )
    duplicates_df = broadcast_if_small(
        duplicates_df.toDF(join_key, variant_join_key, starts_col, ends_col)
    )
    joined_df = docs.join(
        duplicates_df,
        (col("doc_id") == col(join_key)) & (col(variant_col) == col(variant_join_key)),
        "left",
    )
    deduplicated_df = with_struct_fields(
        joined_df,
        make_text_udf(partial(_remove_spans, window), _RESULT_SCHEMA)(
            text_bytes(), starts_col, ends_col
        ),
    )
    return deduplicated_df.withColumn(
        "kept_text", col("kept_text").cast("string")
    ).drop(variant_col, *duplicates_df.columns)


def _with_variant(docs: DataFrame, variant_col: str) -> DataFrame:
    """Add a hash that distinguishes texts sharing an ID. Unique IDs get 0, which has negligible shuffle cost."""
    join_key = private_name("key")
    id_counts_df = (
        docs.where("doc_id IS NOT NULL").groupBy(col("doc_id").alias(join_key)).count()
    )
    duplicate_ids_df = stored(
        id_counts_df.where("count > 1").select(join_key), "shared_ids"
    )
    docs = docs.join(
        broadcast_if_small(duplicate_ids_df), col("doc_id") == col(join_key), "left"
    )
    return docs.withColumn(
        variant_col,
        when(col(join_key).isNotNull(), xxhash64(text_bytes())).otherwise(0),
    ).drop(join_key)


def _find_duplicate_windows(
    docs: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return each text's runs of duplicate window positions. A duplicate that recurs in a text is listed at least once."""
    corpus_bytes = docs.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_partitions = shuffle_partitions(docs)
    buckets = num_partitions * (corpus_bytes // (num_partitions * bucket_bytes) + 1)

    def group_by_bucket(df: DataFrame) -> GroupedData:
        partitioned_df = df.withColumn(
            "task", pmod("bucket", lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, "task")
        return partitioned_df.groupBy("bucket", "task")

    def find_bucket_duplicates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = map(_Occurrences.of, batches)
        return (
            _bucket_by_document(duplicates, buckets)
            for duplicates in (
                chunks if key[0].as_py() < 0 else _iter_duplicates(chunks)
            )
        )

    windows_df = docs.mapInArrow(
        partial(_hash_and_bucket_windows, window, buckets), _BUCKET_SCHEMA
    )
    duplicates_df = group_by_bucket(windows_df).applyInArrow(
        find_bucket_duplicates, _BUCKET_SCHEMA
    )
    return group_by_bucket(duplicates_df).applyInArrow(_merge_runs, _RUN_SCHEMA)


def _hash_and_bucket_windows(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash all windows, bucketing first occurrences by content and known duplicates directly by document."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], _SCAN_BYTES):
            words = texts.words()
            word_hashes = texts.hashes(words)
            windows = words.windows(window)
            occurrences = _Occurrences(
                rolling_hashes(word_hashes, windows).view(np.int64),
                np.repeat(batch["doc_id"][rows].to_numpy(), windows.counts),
                np.repeat(batch["variant"][rows].to_numpy(), windows.counts),
                (windows.starts - np.repeat(words.bounds[:-1], windows.counts)).astype(
                    np.int32
                ),
            )
            is_first, is_duplicate = occurrences.firsts_and_repeats()
            bucket_ids = (
                mix_hash64(rolling_hashes(word_hashes, windows, _BUCKET_BASE)[is_first])
                % buckets
            )
            yield _to_bucket_batch(
                bucket_ids.view(np.int64), occurrences.take(is_first)
            )
            yield _bucket_by_document(occurrences.take(is_duplicate), buckets)


def _bucket_by_document(duplicates: _Occurrences, buckets: int) -> pa.RecordBatch:
    """Bucket duplicates by document, using negative bucket IDs. Their hashes are no longer needed and are zeroed."""
    bucket_ids = (
        mix_hash64((duplicates.doc_ids ^ duplicates.variants).view(np.uint64)) % buckets
    ).view(np.int64)
    return _to_bucket_batch(
        -1 - bucket_ids, duplicates._replace(hashes=np.zeros_like(duplicates.hashes))
    )


def _to_bucket_batch(buckets: np.ndarray, occurrences: _Occurrences) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    list_columns = [
        list_array(np.append(bucket_starts, len(order)), values)
        for values in occurrences.take(order)
    ]
    return pa.record_batch(
        [buckets[order[bucket_starts]], *list_columns], ["bucket", *occurrences._fields]
    )


def _iter_duplicates(chunks: Iterator[_Occurrences]) -> Iterator[_Occurrences]:
    """Stream one bucket in chunks, yielding occurrences as soon as they are known to be duplicates."""
    first_occurrences = []
    for chunk in chunks:
        occurrences = _Occurrences(*map(np.concatenate, zip(*first_occurrences, chunk)))
        is_first, is_duplicate = occurrences.firsts_and_repeats()
        first_occurrences = [occurrences.take(is_first)]
        yield occurrences.take(is_duplicate)


def _merge_runs(bucket: pa.Table) -> pa.Table:
    duplicates = _Occurrences.of(bucket)
    _, doc_ids, variants, positions = duplicates.take(
        np.lexsort((duplicates.positions, duplicates.variants, duplicates.doc_ids))
    )
    is_new_text = is_run_start(doc_ids) | is_run_start(variants)
    is_new_run = is_new_text | (np.diff(positions, prepend=0) > 1)
    starts = positions[is_new_run]
    ends = positions[np.roll(is_new_run, -1)] + 1
    offsets = np.append(np.flatnonzero(is_new_text[is_new_run]), len(starts))
    runs = {"starts": list_array(offsets, starts), "ends": list_array(offsets, ends)}
    return pa.table(
        {"doc_id": doc_ids[is_new_text], "variant": variants[is_new_text], **runs}
    )


def _remove_spans(window: int, texts: Texts, starts: pa.Array, ends: pa.Array) -> dict:
    words = texts.words()
    windows = words.windows(window)
    is_duplicate = _mark_matching_windows(texts, words, windows, starts, ends)
    removed = find_marked_spans(
        words,
        range_coverage_mask(
            windows.starts[is_duplicate], windows.ends[is_duplicate], len(words.starts)
        ),
    )
    segment_starts = np.insert(
        words.ends[removed.ends - 1], removed.bounds[:-1], texts.starts
    )
    segment_ends = np.insert(
        words.starts[removed.starts], removed.bounds[1:], texts.ends
    )
    segments = iter(texts.pieces(segment_starts, segment_ends))
    word_offsets = words.bounds[removed.owners]
    return {
        "n_words": words.counts,
        "n_removed": removed.sum_by_text(removed.ends - removed.starts),
        "removed": struct_list_array(
            removed.bounds,
            start=removed.starts - word_offsets,
            end=removed.ends - word_offsets,
        ),
        "kept_text": [
            b"".join([next(segments) for _ in range(num_spans + 1)])
            for num_spans in removed.counts.tolist()
        ],
    }


def _mark_matching_windows(
    texts: Texts, words: Spans, windows: Spans, starts: pa.Array, ends: pa.Array
) -> np.ndarray:
    """Return a mask of the windows in the given runs, plus any identical windows in the same text."""
    runs = Spans(
        flatten_lists(starts),
        flatten_lists(ends),
        counts_to_offsets(list_lengths(starts)),
    )
    text_indices = np.repeat(runs.owners, runs.ends - runs.starts)
    positions = concat_ranges(runs.starts, runs.ends - runs.starts)
    duplicate_indices = (windows.bounds[text_indices] + positions)[
        positions < windows.counts[text_indices]
    ]
    keys = rolling_hashes(texts.hashes(words), windows) + mix_hash64(
        windows.owners.view(np.uint64)
    )
    duplicate_keys = np.sort(keys[duplicate_indices])
    candidates = np.flatnonzero(np.repeat(runs.counts > 0, windows.counts))
    is_duplicate = np.zeros(len(keys), bool)
    if len(duplicate_keys):
        is_duplicate[candidates] = (
            duplicate_keys.take(
                np.searchsorted(duplicate_keys, keys[candidates]), mode="clip"
            )
            == keys[candidates]
        )
    return is_duplicate
