"""Repartition rows by open node, and grow the subtrees of nodes small enough for a single task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, spark_partition_id

from coppice.learning.blocks import (
    BLOCK_ROWS,
    blocks_with_trees,
    pack,
    split_block_columns,
    iter_rows_by_node,
    take_rows,
    unpack_all,
)
from coppice.learning.histograms import Histogram, ValueCounter
from coppice.learning.levels import GROWN_SCHEMA, GrowingTree, Level, concat_splits
from coppice.learning.scans import find_best_splits
from coppice.schema import CLASS_COUNT

_NODE_BLOCK_SCHEMA = (
    "tree_no int, place bigint, node_rows bigint, size_rank bigint, data binary"
)

# Each subtree level's histogram is held in chunks of about this size, so that no step copies all of it.
_COUNTS_PER_CHUNK = 131_072


def regroup_by_node(
    blocks: DataFrame, trees: Sequence[GrowingTree], path: str
) -> DataFrame:
    """Repartition the rows by node and write them to ``path``, so that each task reads only a few nodes.

    Map-side aggregation does not help when a task holds a few rows from each of thousands of nodes. Shuffling
    the rows once keeps the shuffles of later passes small. Each node's rows are salted across a number of
    tasks proportional to its size.
    """
    repartitioned = (
        blocks.mapInArrow(partial(_partition_by_node, trees), _NODE_BLOCK_SCHEMA)
        .withColumn("salt", spark_partition_id() % ceil(col("node_rows") / BLOCK_ROWS))
        .repartition(_task_count(blocks, trees), "tree_no", "place", "salt")
        .sortWithinPartitions("tree_no", "place")
        .select("tree_no", "data")
    )
    repartitioned.write.parquet(path)
    return blocks.sparkSession.read.schema(repartitioned.schema).parquet(path)


def finish_small_nodes(blocks: DataFrame, trees: Sequence[GrowingTree]) -> DataFrame:
    """Grow the subtree of every remaining open node. Nodes are assigned to tasks round-robin by size rank."""
    empty_trees = {tree.tree_no: replace(tree, levels=[]) for tree in trees}

    def grow_node_subtree(node_blocks: pa.Table) -> pa.Table:
        tree_no, place = (node_blocks[name][0].as_py() for name in ("tree_no", "place"))
        return grow_subtree(
            empty_trees[tree_no], place, unpack_all(node_blocks["data"].to_pylist())
        )

    num_tasks = min(_task_count(blocks, trees), len(_open_node_sizes(trees)))
    return (
        blocks.mapInArrow(partial(_partition_by_node, trees), _NODE_BLOCK_SCHEMA)
        .withColumn("task", (col("size_rank") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tree_no", "place")
        .applyInArrow(grow_node_subtree, GROWN_SCHEMA)
    )


def _open_node_sizes(trees: Sequence[GrowingTree]) -> np.ndarray:
    """Return the row counts of all open nodes in ascending order."""
    return np.sort(
        np.concatenate(
            [level.rows[level.is_open] for tree in trees for level in tree.levels]
        )
    )


def _task_count(blocks: DataFrame, trees: Sequence[GrowingTree]) -> int:
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return int(
        np.clip(_open_node_sizes(trees).sum() // BLOCK_ROWS, 2 * cores, 64 * cores)
    )


def _partition_by_node(
    trees: Sequence[GrowingTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a task's rows into one block per tree and open node, dropping rows that have reached a leaf."""
    sizes = _open_node_sizes(trees)
    for matrix, block_trees in blocks_with_trees(batches, trees):
        for tree in block_trees:
            open_nodes = {level.depth: level.is_open for level in tree.levels}
            for level, nodes, rows_by_node in iter_rows_by_node(
                tree, matrix, open_nodes
            ):
                yield pa.record_batch(
                    {
                        "tree_no": np.full(len(nodes), tree.tree_no, np.int32),
                        "place": level.place[nodes],
                        "node_rows": level.rows[nodes],
                        "size_rank": len(sizes)
                        - np.searchsorted(sizes, level.rows[nodes], side="right"),
                        "data": [
                            pack(take_rows(matrix, rows)) for rows in rows_by_node
                        ],
                    }
                )


def grow_subtree(tree: GrowingTree, place: int, matrix: np.ndarray) -> pa.Table:
    """Grow the subtree rooted at heap index ``place`` from all the rows that reach that node."""
    values, class_index, _ = split_block_columns(matrix)
    counter = ValueCounter.of(values, class_index).binned(tree.bin_edges)
    subtree = replace(tree, levels=[])
    node_tables = []
    subtree.add_level(
        place.bit_length() - 1,
        np.array([place]),
        np.bincount(class_index, None, CLASS_COUNT)[None],
    )
    rows = np.arange(len(values))
    node_indices = np.zeros(len(values), np.int64)
    chunks = (
        [counter.count(rows, node_indices, subtree.levels[0].place)]
        if subtree.has_open_nodes()
        else []
    )
    while subtree.is_growing():
        level, totals = subtree.levels[-1], subtree.last_class_counts.T
        histograms = (
            counter.with_zeros(chunk, totals, level.place, whole_nodes=True)
            for chunk in chunks
        )
        best_splits = concat_splits(
            [find_best_splits(histogram, tree.fit) for histogram in histograms]
        )
        node_tables.append(subtree.close_level(level.is_open, best_splits))
        rows, node_indices = level.descend(values, rows, node_indices)
        chunks = list(
            _compute_child_histograms(
                chunks, counter, subtree.levels[-1], rows, node_indices
            )
        )
    return pa.concat_tables(node_tables).combine_chunks()


def _compute_child_histograms(
    parent_chunks: list[Histogram],
    counter: ValueCounter,
    level: Level,
    rows: np.ndarray,
    node_indices: np.ndarray,
) -> Iterator[Histogram]:
    """Yield the histograms of a level's open nodes, emptying ``parent_chunks`` in the process.

    Uses histogram subtraction: only the smaller sibling is counted, and the larger is the parent minus the smaller.
    """
    is_counted = level.smaller_siblings(level.is_open)
    selected = np.flatnonzero(is_counted[node_indices])
    selected = selected[
        np.argsort(
            node_indices[selected].astype(np.min_scalar_type(len(level.place))),
            kind="stable",
        )
    ]
    rows = rows[selected]
    node_indices = node_indices[selected]
    parent_places = level.place[node_indices] >> 1
    while parent_chunks:
        chunk = parent_chunks.pop(0)
        if chunk.keys.size:
            row_slice = slice(
                *np.searchsorted(parent_places, chunk[[0, -1]].place + [0, 1])
            )
            smaller = counter.count(
                rows[row_slice], node_indices[row_slice], level.place
            )
            larger = chunk.remainders(smaller, level.place[level.is_open & ~is_counted])
            yield from larger.merged(
                smaller.of_nodes(level.place[level.is_open])
            ).by_nodes(_COUNTS_PER_CHUNK)
