"""Candidate verification for a similarity join, in bounded-size tiles and without materializing a row per pair.

Candidates are grouped by each of their bucket leaders. To compare each pair only once, it is assigned to its common
anchor or, failing that, to the leader of its first shared band. Each leader's members are hash-partitioned into blocks,
and a *tile* is a pair of blocks. A *party* is a set of members that need no comparison with each other here, because
they share a core or an anchor other than this leader. A leader with a single party needs no tiles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from coppice.llm.frames import flatten_lists, list_lengths, stored
from coppice.llm.minhash import intersection_sizes
from coppice.operators.skew import join_lookup

# Fixed overhead added to each set's n-gram count when sizing blocks, to bound the pairs in a tile of short texts.
_LOAD_PER_SET = 400
_LEFT_BATCH_SIZE = 64
_TILE_KEY = ("leader", "low_block", "high_block")


def find_cross_party_memberships(
    cores_df: DataFrame, block_load: int, work_dir: str
) -> DataFrame:
    """Return one row per (leader, member) pair, for leaders with more than one party."""
    party = struct(
        "anchor",
        when(col("anchor") == col("leader"), col("core")).otherwise(0).alias("core"),
    )
    memberships_df = cores_df.withColumn("leader", explode(array_distinct("leaders")))
    memberships_df = memberships_df.select(
        "doc_id",
        "leader",
        party.alias("party"),
        (col("size") + _LOAD_PER_SET).alias("load"),
    )
    return stored(
        _with_tile_layout(memberships_df, block_load, f"{work_dir}/all").select(
            memberships_df.columns
        ),
        "seats",
        work_dir,
    )


def assign_tiles(
    memberships_df: DataFrame,
    members_df: DataFrame,
    candidates_df: DataFrame,
    block_load: int,
    work_dir: str,
) -> DataFrame:
    """Assign ``members_df`` to tiles, returning one row per (tile, member) pair with the member's n-grams."""
    remaining_df = stored(
        memberships_df.join(members_df, "doc_id", "semi"), "remaining_seats", work_dir
    )
    num_mixed_blocks = col("mixed_blocks")
    num_blocks = col("blocks")
    num_eligible_blocks = when(col("party") == col("main_party"), num_blocks).otherwise(
        num_mixed_blocks
    )
    num_partner_blocks = when(col("block") < num_mixed_blocks, num_blocks).otherwise(
        num_mixed_blocks
    )
    return (
        _with_tile_layout(remaining_df, block_load, f"{work_dir}/remaining")
        .join(members_df, "doc_id")
        .join(candidates_df.select("doc_id", "ngrams"), "doc_id")
        .withColumn("block", pmod(xxhash64("doc_id"), num_eligible_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            *_TILE_KEY,
            "block",
            "doc_id",
            "copies",
            "core",
            "anchor",
            "leaders",
            "ngrams",
        )
    )


def compare_tiles(tiles_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Per tile, return each matched member's matching document count (``links``) and minimum reachable ID (``least``)."""

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, *(part.as_py() for part in key))

    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        compare, "doc_id long, links long, least long"
    )


def _with_tile_layout(
    memberships_df: DataFrame, block_load: int, work_dir: str
) -> DataFrame:
    """Add each leader's ``main_party`` and number of ``blocks``, dropping leaders with a single party.

    Members outside the main party go only to the first ``mixed_blocks`` blocks, so pairs of later blocks need no tile.
    """
    layouts_df = (
        memberships_df.groupBy("leader", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            max_by("party", "load").alias("main_party"),
            ceil((F.sum("load") - F.max("load")) / block_load).alias("mixed_blocks"),
            ceil(F.max("load") / block_load).alias("blocks"),
        )
        .where("mixed_blocks > 0")
        .withColumn("blocks", greatest("blocks", "mixed_blocks"))
    )
    return join_lookup(
        memberships_df,
        stored(layouts_df, "layouts", work_dir),
        "leader",
        "doc_id",
        "inner",
    )


def _compare_tile(
    tile: pa.Table, threshold: Fraction, leader: int, low_block: int, high_block: int
) -> pa.Table:
    """Count each member's matches within one tile and find the minimum ID in its connected component."""
    ids, blocks, copies, cores = (
        tile[name].to_numpy() for name in ("doc_id", "block", "copies", "core")
    )
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    pair_mask = _candidate_pair_mask(leader, tile, left, right) & (
        cores[left, None] != cores[right]
    )
    if low_block == high_block:
        pair_mask = np.triu(pair_mask)
    left_has_pair = pair_mask.any(1)
    right_has_pair = pair_mask.any(0)
    left = left[left_has_pair]
    right = right[right_has_pair]
    pair_mask = pair_mask[left_has_pair][:, right_has_pair]
    if pair_mask.size:
        sizes = list_lengths(tile["ngrams"])
        overlaps = intersection_sizes(flatten_lists(tile["ngrams"]), sizes, left, right)
        pair_mask &= (
            overlaps * threshold.denominator
            >= (sizes[left, None] - overlaps + sizes[right]) * threshold.numerator
        )
    rows, columns = np.nonzero(pair_mask)
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    match_counts = np.zeros_like(copies)
    np.add.at(match_counts, src, copies[dst])
    return pa.table(
        {
            "doc_id": ids,
            "links": match_counts,
            "least": _min_reachable_ids(ids, src, dst),
        }
    ).filter(match_counts > 0)


def _candidate_pair_mask(
    leader: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that share a bucket and are assigned to this leader."""
    anchors = tile["anchor"].to_numpy()
    leaders = flatten_lists(tile["leaders"]).reshape(len(tile), -1)
    pair_mask = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(left), _LEFT_BATCH_SIZE):
        left_batch = left[start : start + _LEFT_BATCH_SIZE]
        band_matches = leaders[left_batch, None] == leaders[right]
        first_shared_leaders = np.take_along_axis(
            leaders[left_batch], band_matches.argmax(2), 1
        )
        assigned_leaders = np.where(
            anchors[left_batch, None] == anchors[right],
            anchors[right],
            first_shared_leaders,
        )
        pair_mask[start : start + len(left_batch)] = band_matches.any(2) & (
            assigned_leaders == leader
        )
    return pair_mask


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    min_ids = ids.copy()
    while (min_ids[dst] < min_ids[src]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    return min_ids
