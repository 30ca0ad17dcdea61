"""Map-side token counting, with a two-tier lookup in front of the tokenizer.

A text's token count is the sum over its pre-tokens. The first tier is a broadcast hash table of token counts for
frequent pre-tokens; the second is a cache in each Python worker. Only pre-tokens that miss both are encoded.
Pre-tokens are never shuffled: each task builds a fixed-size table from its partition, and those tables are merged
slot by slot.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from coppice.llm.frames import (
    get_or_build_per_worker,
    text_bytes,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
)
from coppice.llm.pretokens import Encoder, TokenizerFile
from coppice.llm.words import Spans, Texts, is_run_start

TABLE_SLOTS = 2**17
CACHE_SLOTS = 2**22
_LONGEST_IN_TABLE = 64
_ELECTION_BYTES = 2**22
_TABLES_PER_MERGE = 40
_TABLE_ROW = "hashes array<long>, lengths array<short>, leads array<long>"


class LengthTable(NamedTuple):
    """Hash table in which each slot stores one pre-token's 64-bit hash, token count and vote margin.

    Collisions are resolved by Boyer-Moore majority vote: counts of equal pre-tokens add up and counts of different
    ones cancel out. A length of -1 marks an empty slot.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    leads: np.ndarray

    @classmethod
    def empty(cls, slots: int = TABLE_SLOTS) -> "LengthTable":
        """Create an empty table, in which every lookup misses."""
        return cls(
            np.zeros(slots, np.int64),
            np.full(slots, -1, np.int16),
            np.zeros(slots, np.int64),
        )

    def vote(
        self, slots: np.ndarray, hashes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Apply one candidate's votes to each given slot. Return a mask of winners; the caller sets their lengths."""
        margins = self.leads[slots] + np.where(
            self.hashes[slots] == hashes, counts, -counts
        )
        self.leads[slots] = np.abs(margins)
        self.hashes[slots[margins < 0]] = hashes[margins < 0]
        return margins < 0


def build_length_table(
    docs: DataFrame, tokenizer: TokenizerFile, slots: int = TABLE_SLOTS
) -> LengthTable:
    """Build the first-tier table from the ``text`` column. It only affects speed, so other corpora can reuse it."""
    build_partition_table = partial(
        _select_frequent_pretokens,
        _broadcast_tokenizer(docs.sparkSession, tokenizer, LengthTable.empty(1)),
        slots,
    )
    tables = docs.select(text_bytes().alias("text")).mapInArrow(
        build_partition_table, _TABLE_ROW
    )
    table_count = tables.rdd.getNumPartitions()
    while table_count > 1:
        table_count = math.ceil(table_count / _TABLES_PER_MERGE)
        tables = tables.repartition(table_count).mapInArrow(
            lambda rows: [_to_record_batch(_merge_length_tables(rows, slots))],
            _TABLE_ROW,
        )
    return _merge_length_tables(tables.toArrow().to_batches(), slots)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, table: LengthTable
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, matching the tokenizer's count without special tokens.

    ``table`` must have been built with the same tokenizer. A null text counts as zero bytes and zero tokens.
    """
    shared = _broadcast_tokenizer(docs.sparkSession, tokenizer, table)

    def count_batch(texts: Texts) -> dict:
        return {
            "n_bytes": texts.ends - texts.starts,
            "n_tokens": get_or_build_per_worker(shared, _TieredTokenCounter).count(
                texts
            ),
        }

    return with_struct_fields(
        docs, make_text_udf(count_batch, "n_bytes long, n_tokens long")(text_bytes())
    )


class _TieredTokenCounter:
    """Per-worker lookup table, cache and tokenizer. The cache is direct-mapped: a miss overwrites its slot."""

    def __init__(
        self, suffix: str, content: bytes, hashes: np.ndarray, lengths: np.ndarray
    ):
        self.encoder = Encoder(suffix, content)
        self.table = (hashes, lengths)
        self.cache = np.zeros(CACHE_SLOTS, np.int64), np.full(CACHE_SLOTS, -1, np.int32)

    def count(self, texts: Texts) -> np.ndarray:
        pretokens = self.encoder.pretokens(texts)
        hashes = texts.hashes(pretokens).view(np.int64)
        lengths, misses = _look_up(hashes, *self.table)
        lengths[misses] = self.through_cache(hashes[misses], texts, pretokens, misses)
        return pretokens.sum_by_text(lengths)

    def through_cache(
        self, hashes: np.ndarray, texts: Texts, pretokens: Spans, indices: np.ndarray
    ) -> np.ndarray:
        lengths, misses = _look_up(hashes, *self.cache)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_indices = indices[misses[first_indices]]
        new_lengths = np.array(
            self.encoder.lengths(
                texts.pieces(pretokens.starts[new_indices], pretokens.ends[new_indices])
            ),
            np.int32,
        )
        for cache_array, values in zip(self.cache, (new_hashes, new_lengths)):
            cache_array[new_hashes % len(cache_array)] = values
        lengths[misses] = new_lengths[inverse]
        return lengths


def _look_up(
    query_hashes: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length stored in each query hash's slot, and the indices of the lookups that missed."""
    slots = query_hashes % len(hashes)
    slot_lengths = lengths[slots].astype(np.int32)
    return slot_lengths, np.flatnonzero(
        (hashes[slots] != query_hashes) | (slot_lengths < 0)
    )


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer: TokenizerFile, table: LengthTable
) -> Broadcast:
    return spark.sparkContext.broadcast(
        {**vars(tokenizer), "hashes": table.hashes, "lengths": table.lengths}
    )


def _select_frequent_pretokens(
    shared: Broadcast, slot_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = get_or_build_per_worker(shared, _TieredTokenCounter)
    table = LengthTable.empty(slot_count)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], _ELECTION_BYTES):
            pretokens = counter.encoder.pretokens(texts)
            hashes = texts.hashes(pretokens).view(np.int64)
            candidates, counts = _find_slot_candidates(hashes, pretokens, slot_count)
            winners = candidates[
                table.vote(hashes[candidates] % slot_count, hashes[candidates], counts)
            ]
            table.lengths[hashes[winners] % slot_count] = counter.through_cache(
                hashes[winners], texts, pretokens, winners
            )
    yield _to_record_batch(table)


def _find_slot_candidates(
    hashes: np.ndarray, pretokens: Spans, slot_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an occurrence index and the count of each slot's most frequent short pre-token seen at least twice."""
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(is_run_start(hashes[order]))
    indices = order[run_starts]
    counts = np.diff(run_starts, append=len(order))
    candidates = np.flatnonzero(
        (counts > 1)
        & (pretokens.ends[indices] - pretokens.starts[indices] <= _LONGEST_IN_TABLE)
    )
    candidates = candidates[np.argsort(-counts[candidates])]
    candidates = candidates[
        np.unique(hashes[indices[candidates]] % slot_count, return_index=True)[1]
    ]
    return indices[candidates], counts[candidates]


def _merge_length_tables(
    rows: Iterable[pa.RecordBatch], slot_count: int
) -> LengthTable:
    table = LengthTable.empty(slot_count)
    for batch in rows:
        for row in zip(*batch.columns):
            other = LengthTable(*(field.values.to_numpy() for field in row))
            is_replaced = table.vote(np.arange(slot_count), other.hashes, other.leads)
            table.lengths[is_replaced] = other.lengths[is_replaced]
    return table


def _to_record_batch(table: LengthTable) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.array([values]) for name, values in table._asdict().items()}
    )
