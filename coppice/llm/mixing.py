"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks of documents. Block ``k`` of a source with weight ``w`` is released at
slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each slot takes the released block with the earliest
deadline, so after any number of slots ``t`` every source is less than one block away from ``w * t``.

With weights expressed as integer shares of a period, the schedule repeats every period. ``pfair`` computes one period,
or as much of it as the corpus can fill, and documents are joined to that table by source and block.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftleft,
    shiftright,
    try_add,
    try_divide,
    try_multiply,
    when,
    xxhash64,
)

from coppice.llm.frames import private_name, shuffle_partitions, stored
from coppice.llm.pfair import FairOrder
from coppice.operators.skew import broadcast_if_small
from coppice.sources.tables import create_literal_table

BLOCK_DOCUMENTS = 4
# Weights are passed as a parameter and broadcast, so mixtures with more sources than this are rejected.
MAX_SOURCES = 100_000
# The longest period whose slot numbers fit in 64 bits with headroom.
MAX_PERIOD = 10**18
_CELLS_PER_TASK = 8

Weights = Mapping[str | None, float]


def compute_capped_weights(
    docs: DataFrame, keep: float = 0.8, block_documents: int = BLOCK_DOCUMENTS
) -> Weights:
    """Return the most uniform weights that use a fraction ``keep`` of all blocks without repeating any.

    The largest sources are capped at the same block count and the rest are kept in full. Null counts as its own source.
    """
    if not 0 < keep <= 1:
        raise ValueError(
            f"The share to keep must lie above 0 and at most at 1, not at {keep}."
        )
    counts_df = docs.groupBy(col("source").cast("string")).agg(
        ceil(F.count("*") / block_documents).alias("blocks")
    )
    block_counts = dict(counts_df.limit(MAX_SOURCES + 1).collect())
    _check_source_count(block_counts)
    caps = range(max(block_counts.values(), default=0) + 1)
    cap = bisect_left(
        caps,
        keep * sum(block_counts.values()),
        key=lambda limit: sum(min(n, limit) for n in block_counts.values()),
    )
    return {source: min(count, cap) for source, count in block_counts.items()}


def allocate_slots(weights: Weights) -> dict[str | None, int]:
    """Return each source's slots per period, sorted by name: exact if ``MAX_PERIOD`` allows, else rounded down."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    _check_source_count(weights)
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total = sum(exact_weights.values())
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights.values())),
        MAX_PERIOD,
    )
    sorted_sources = sorted(exact_weights, key=lambda source: (source is None, source))
    return {
        source: share
        for source in sorted_sources
        if (share := exact_weights[source] * period // total)
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a position in the mixture. Reads ``source``, and ``doc_id`` for the order within a source.

    Adds ``target_weight``; the row's ``block_no`` within its source, with that block's ``release``, ``deadline`` and
    ``slot``; the sort key ``mix_position``; and ``in_mix``. The mixture ends when an exhausted source would release
    its next block. Later rows have ``in_mix`` false but keep their slots, for callers that need every row. If a period
    has more slots than the corpus has blocks, slots beyond the block count are null. A source's last block may be
    partial.

    The weight of the null source is ``weights[None]``. Rows of an unweighted source are not in the mix and have nulls
    in the other added columns. Rows with duplicate or null ids get distinct positions, in arbitrary relative order.
    A weighted source with no rows makes the mixture empty. Existing columns with the same names are overwritten.
    """
    if block_documents < 1:
        raise ValueError("A block must hold at least one document.")
    spark = docs.sparkSession
    shares = allocate_slots(weights)
    scheduler = FairOrder(list(shares.values()))
    source_name, source_idx, share, rank, block_in_period, offset = map(
        private_name, ("name", "no", "share", "rank", "turn", "offset")
    )

    source_rows = [
        (source, i, count) for i, (source, count) in enumerate(shares.items())
    ]
    sources = create_literal_table(
        spark, source_rows, f"{source_name} string, {source_idx} long, {share} long"
    )
    rows = docs.join(
        broadcast(sources),
        col("source").cast("string").eqNullSafe(col(source_name)),
        "left",
    )
    rows, source_sizes = _with_rank(
        rows.fillna({source_idx: -1}), source_idx, xxhash64(lit(seed), "doc_id"), rank
    )

    block_counts = [
        -(-source_sizes.get(i, 0) // block_documents) for i in range(len(shares))
    ]
    end_slot = min(
        (
            count * scheduler.period // source_share
            for count, source_share in zip(block_counts, scheduler.shares)
        ),
        default=0,
    )
    schedule = stored(
        scheduler.table(spark, min(scheduler.period, sum(block_counts))), "mixing_order"
    ).toDF(source_idx, block_in_period, offset)
    block = f"({rank} div {block_documents})"
    period = f"{scheduler.period}BD"
    period_idx = (
        f"zeroifnull({block} div {share})"
        if scheduler.period <= sum(block_counts)
        else "0"
    )
    slot = expr(f"try_cast({period_idx} * {period} + {offset} AS long)")
    return (
        rows.withColumn(
            block_in_period, expr(f"{block} - {period_idx} * zeroifnull({share})")
        )
        .join(broadcast_if_small(schedule), [source_idx, block_in_period], "left")
        .withColumns(
            {
                "target_weight": try_divide(share, lit(scheduler.period)),
                "block_no": when(col(share).isNotNull(), expr(block)),
                "release": when(
                    slot.isNotNull(), expr(f"{block} * {period} div {share}")
                ),
                "deadline": when(
                    slot.isNotNull(),
                    expr(f"(({block} + 1) * {period} + {share} - 1) div {share}"),
                ),
                "slot": slot,
                "mix_position": try_add(
                    try_multiply(slot, lit(block_documents)),
                    col(rank) % block_documents,
                ),
                "in_mix": coalesce(slot < end_slot, lit(False)),
            }
        )
        .drop(source_name, source_idx, share, rank, block_in_period, offset)
    )


def _check_source_count(weights: Weights) -> None:
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"A mixture has at most {MAX_SOURCES} sources; map the smaller ones to common names first."
        )


def _with_rank(
    rows: DataFrame, group_col: str, draw: Column, rank: str
) -> tuple[DataFrame, dict[int, int]]:
    """Add a zero-based rank within each group, ordered by the 64-bit random key ``draw``; also return the group sizes.

    The key space is split into equal-width buckets. Each row is ranked within its group's bucket, then offset by the
    row count of earlier buckets. This spreads a group of any size over all tasks; ranks don't depend on bucket count.
    """
    bucket_col = private_name("cell")
    offset_col = private_name("before")
    bucket_bits = (_CELLS_PER_TASK * shuffle_partitions(rows)).bit_length()
    rows = rows.withColumn(
        bucket_col,
        shiftleft(group_col, bucket_bits) + shiftright(draw, 64 - bucket_bits),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - col("count")
    buckets = stored(
        rows.groupBy(group_col, bucket_col)
        .count()
        .withColumn(offset_col, preceding_count),
        "mixing_cells",
    )
    ranked_df = rows.join(
        broadcast_if_small(buckets.select(bucket_col, offset_col)), bucket_col
    ).withColumn(
        rank,
        col(offset_col)
        + row_number().over(Window.partitionBy(bucket_col).orderBy(draw))
        - 1,
    )
    return ranked_df.drop(bucket_col, offset_col), dict(
        buckets.groupBy(group_col).sum("count").collect()
    )
