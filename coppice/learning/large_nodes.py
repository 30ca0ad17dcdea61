"""Distributed split search for nodes that have too many rows for one task.

Each task pre-aggregates its rows by node, feature and value, so only counts are shuffled, never training rows.
While the large nodes have many rows, their counts are persisted for histogram subtraction: the next level counts
only the smaller of two siblings and derives the other from their parent.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, shiftright, spark_partition_id, sqrt

from coppice.learning.blocks import (
    BLOCK_ROWS,
    blocks_with_trees,
    pack,
    split_block_columns,
    iter_rows_by_node,
    take_rows,
    unpack,
)
from coppice.learning.histograms import Histogram, ValueCounter, sum_histograms
from coppice.learning.levels import GrowingTree, Splits
from coppice.learning.scans import find_best_splits, uniform_draws
from coppice.learning.settings import Fit
from coppice.learning.split_search import (
    LEFT_COLUMNS,
    best_split_per_group,
    candidate_splits,
)
from coppice.schema import CLASS_COLUMNS, typed
from coppice.sources.folders import temporary_folder

# Shuffle a node's counts as one binary value if its tree has at most this many distinct values across all features.
MAX_PACKED_VALUES = 250_000

# Above this many training rows, sum a node's counts with a salted two-stage aggregation instead of in one task.
ONE_STEP_ROWS = 64 * BLOCK_ROWS

# Up to this many rows in a level's large nodes, recomputing their counts is faster than persisting them.
MOST_RECOUNTED_ROWS = 32 * BLOCK_ROWS

_MOST_HELD_COUNTS = 500_000

_RULE_COLUMNS = ("place", "feature_no", "threshold", "left_mask", "gain")
_SPLIT_SCHEMA = (
    "tree_no int, place bigint, feature_no bigint, threshold double, left_mask bigint, gain double, "
    + typed(LEFT_COLUMNS, "bigint")
)
_PACKED_SCHEMA = "tree_no int, place bigint, node_rows bigint, data binary"
_COUNT_COLUMNS = ("place", "feature_no", "value", "class_index", "rows")
_COUNT_SCHEMA = f"tree_no int, draw double, {typed(_COUNT_COLUMNS, 'bigint')}"

# Maps each tree to a mask of the last-level nodes to count in a pass.
_CountedNodes = Mapping[GrowingTree, np.ndarray]


class ParentCounts:
    """The packed counts of the nodes that were searched last, if they are ``stored`` in the shared folder."""

    def __init__(self):
        self.stored: DataFrame | None = None
        self._folder = ExitStack()

    def store(self, nodes_df: DataFrame) -> DataFrame:
        """Materialize ``nodes_df``, then delete the previously stored level, which it may read from."""
        spark = nodes_df.sparkSession
        with self._folder.pop_all():
            folder = self._folder.enter_context(temporary_folder(spark, "node-counts"))
            nodes_df.write.parquet(f"{folder}/nodes")
        self.stored = spark.read.schema(nodes_df.schema).parquet(f"{folder}/nodes")
        return self.stored

    def close(self) -> None:
        """Delete the stored counts, so that the next pass counts every large node."""
        self.stored = None
        self._folder.close()


def search_large_nodes(
    blocks_df: DataFrame, trees: Sequence[GrowingTree], parent_counts: ParentCounts
) -> dict[int, Splits]:
    """Find the best splits of all large nodes in one pass, keyed by ``tree_no``. Collects one row per node.

    ``parent_counts`` holds the previous level's counts, if any, and is either updated with this level's or cleared.
    """
    fits = {tree.tree_no: tree.fit for tree in trees}
    is_low_cardinality = all(tree.cell_count <= MAX_PACKED_VALUES for tree in trees)
    total_rows = sum(tree.levels[-1].rows[tree.large_nodes()].sum() for tree in trees)
    persist_counts = is_low_cardinality and total_rows > MOST_RECOUNTED_ROWS
    if is_low_cardinality:
        splits_df = _search_packed_counts(
            blocks_df, trees, fits, parent_counts.stored, persist_counts
        )
    else:
        splits_df = _search_counts_by_value(blocks_df, trees, fits)
    if persist_counts:
        splits_df = parent_counts.store(splits_df)
    splits_table = (
        splits_df.select("tree_no", *_RULE_COLUMNS, *LEFT_COLUMNS)
        .toArrow()
        .sort_by("place")
    )
    if not persist_counts:
        parent_counts.close()
    left_counts = np.column_stack(
        [splits_table[name].to_numpy() for name in LEFT_COLUMNS]
    )
    splits = Splits(
        *[splits_table[name].to_numpy() for name in _RULE_COLUMNS], left_counts
    )
    return {
        tree_no: splits.only(splits_table["tree_no"].to_numpy() == tree_no)
        for tree_no in fits
    }


def _get_node_rows(
    tree: GrowingTree, node_mask: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _, node_indices, rows_by_node in iter_rows_by_node(
        tree, matrix, {tree.levels[-1].depth: node_mask}
    ):
        return np.concatenate(rows_by_node), np.repeat(
            node_indices, [*map(len, rows_by_node)]
        )
    return np.empty(0, np.int64), np.empty(0, np.int64)


def _iter_histograms(
    counted: _CountedNodes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[GrowingTree, Histogram]]:
    """Yield a histogram of the ``counted`` nodes for each block and tree in a task."""
    build_histograms = partial(_build_block_histograms, counted)
    return chain.from_iterable(
        starmap(build_histograms, blocks_with_trees(batches, list(counted)))
    )


def _build_block_histograms(
    counted: _CountedNodes, matrix: np.ndarray, trees: Sequence[GrowingTree]
) -> Iterator[tuple[GrowingTree, Histogram]]:
    """Yield each tree's histogram, encoding the block only once. If few rows are needed, filter to those first."""
    assignments = [
        (tree, *_get_node_rows(tree, counted[tree], matrix)) for tree in trees
    ]
    is_needed = np.zeros(len(matrix), bool)
    for _, row_indices, _ in assignments:
        is_needed[row_indices] = True
    if 2 * np.count_nonzero(is_needed) < len(matrix):
        matrix, new_indices = (
            take_rows(matrix, np.flatnonzero(is_needed)),
            np.cumsum(is_needed) - 1,
        )
        assignments = [
            (tree, new_indices[row_indices], node_indices)
            for tree, row_indices, node_indices in assignments
        ]
    counter = ValueCounter.of(*split_block_columns(matrix)[:2])
    binned_counter, edges = counter, None
    for tree, row_indices, node_indices in assignments:
        if row_indices.size:
            if tree.bin_edges is not edges:
                binned_counter = counter.binned(tree.bin_edges)
                edges = tree.bin_edges
            yield tree, binned_counter.histogram(
                row_indices, node_indices, tree.levels[-1].place
            )


def _aggregate_task_histograms(
    counted: _CountedNodes, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[GrowingTree, Histogram]]:
    """Sum each tree's histograms across a task's blocks, flushing a running total early if it grows too large.

    Merging copies the total, so histograms are buffered until their combined size is half that of the total.
    """
    buffers = {}
    for tree, histogram in _iter_histograms(counted, batches):
        buffers.setdefault(tree, []).append(histogram)
        if 2 * sum(len(hist.keys) for hist in buffers[tree][1:]) >= len(
            buffers[tree][0].keys
        ):
            buffers[tree] = [sum_histograms(buffers[tree])]
        if len(buffers[tree][0].keys) > _MOST_HELD_COUNTS:
            yield tree, sum_histograms(buffers.pop(tree))
    for tree, histograms in buffers.items():
        yield tree, sum_histograms(histograms)


def _packed_counts(
    counted: _CountedNodes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, histogram in _aggregate_task_histograms(counted, batches):
        level, node_histograms = tree.levels[-1], histogram.by_nodes()
        places = np.concatenate([hist[:1].place for hist in node_histograms])
        yield pa.record_batch(
            {
                "tree_no": np.full(len(places), tree.tree_no, np.int32),
                "place": places,
                "node_rows": level.rows[np.searchsorted(level.place, places)],
                "data": [pack(hist.as_matrix()) for hist in node_histograms],
            }
        )


def _total(batches: Iterable[pa.RecordBatch]) -> Histogram:
    return sum_histograms(
        Histogram(*unpack(data.as_py()).T)
        for batch in batches
        for data in batch["data"]
    )


def _merge_partial_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "tree_no": [key[0]],
            "place": [key[1]],
            "data": [pack(_total(batches).as_matrix())],
        }
    )


def _search_packed_counts(
    blocks_df: DataFrame,
    trees: Sequence[GrowingTree],
    fits: Mapping[int, Fit],
    parents_df: DataFrame | None,
    persist_counts: bool,
) -> DataFrame:
    """Shuffle each node's partial counts to one task, which sums them incrementally and finds the best split.

    If ``parents_df`` is given, the smaller sibling is grouped with its parent and the task searches both siblings.
    If ``persist_counts`` is set, each split includes its node's packed histogram in the ``data`` column.
    """
    large_places = {
        tree.tree_no: set(tree.levels[-1].place[tree.large_nodes()].tolist())
        for tree in trees
    }
    use_subtraction = parents_df is not None

    def find_group_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_no = key[0].as_py()
        node_histograms = _total(batches).by_nodes()
        if use_subtraction:
            node_histograms = [
                *node_histograms[1:],
                *map(node_histograms[0].other_child, node_histograms[1:]),
            ]
        for histogram in node_histograms:
            if histogram[:1].place.item() in large_places[tree_no]:
                *rule_columns, left_counts = find_best_splits(histogram, fits[tree_no])
                data = pa.scalar(
                    pack(histogram.as_matrix()) if persist_counts else None, pa.binary()
                )
                num_splits = len(left_counts)
                columns = [
                    pa.repeat(key[0], num_splits),
                    *rule_columns,
                    *left_counts.T,
                    pa.repeat(data, num_splits),
                ]
                yield pa.record_batch(
                    columns, ["tree_no", *_RULE_COLUMNS, *LEFT_COLUMNS, "data"]
                )

    if use_subtraction:
        smaller_siblings = {
            tree: tree.levels[-1].smaller_siblings(tree.large_nodes()) for tree in trees
        }
        children_df = _aggregate_counts_by_node(blocks_df, smaller_siblings).withColumn(
            "place", shiftright("place", 1)
        )
        counts_df = children_df.union(parents_df.select(children_df.columns))
    else:
        counts_df = _aggregate_counts_by_node(
            blocks_df, {tree: tree.large_nodes() for tree in trees}
        )
    return counts_df.groupBy("tree_no", "place").applyInArrow(
        find_group_splits, f"{_SPLIT_SCHEMA}, data binary"
    )


def _aggregate_counts_by_node(
    blocks_df: DataFrame, counted: _CountedNodes
) -> DataFrame:
    """Return packed partial counts per ``tree_no`` and ``place``, pre-aggregated enough for one task to sum."""
    counts_df = blocks_df.mapInArrow(partial(_packed_counts, counted), _PACKED_SCHEMA)
    if any(tree.train_rows > ONE_STEP_ROWS for tree in counted):
        salted_df = counts_df.withColumn(
            "salt", spark_partition_id() % ceil(sqrt(col("node_rows") / BLOCK_ROWS))
        )
        counts_df = salted_df.groupBy("tree_no", "place", "salt").applyInArrow(
            _merge_partial_counts, counts_df.drop("node_rows").schema
        )
    return counts_df.select("tree_no", "place", "data")


def _emit_value_counts(
    counted: _CountedNodes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, histogram in _aggregate_task_histograms(counted, batches):
        yield pa.record_batch(
            {
                "tree_no": np.full(len(histogram.keys), tree.tree_no, np.int32),
                "draw": uniform_draws(histogram, tree.fit.settings.seed),
                **{name: getattr(histogram, name) for name in _COUNT_COLUMNS},
            }
        )


def _search_counts_by_value(
    blocks_df: DataFrame, trees: Sequence[GrowingTree], fits: Mapping[int, Fit]
) -> DataFrame:
    """Shuffle one row per value and find splits in Spark SQL. Slower, but no task receives all of a node's values."""
    value_counts_df = (
        blocks_df.mapInArrow(
            partial(_emit_value_counts, {tree: tree.large_nodes() for tree in trees}),
            _COUNT_SCHEMA,
        )
        .groupBy("tree_no", "place", "feature_no", "value", "draw")
        .agg(
            *[
                expr(f"sum(IF(class_index = {index}, rows, 0)) AS {name}")
                for index, name in enumerate(CLASS_COLUMNS)
            ]
        )
    )
    return best_split_per_group(
        candidate_splits(value_counts_df, fits), "tree_no", "place"
    )
