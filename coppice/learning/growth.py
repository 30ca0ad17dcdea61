"""Level-wise training of multiple decision trees, with one pass over the examples per level.

The design follows PLANET (Panda et al., VLDB 2009). For a large node, each task builds a histogram of its rows by
feature value, and the histograms are shuffled and aggregated to select the split. Once a node is small enough, its
rows are shuffled to a single task that builds the whole subtree. Trees are trained in small batches that share
each pass. A row is shuffled once per tree in a batch, so the batch size bounds the shuffle size.

Only bin edges and the selected splits of large nodes are collected to the driver. Given the same examples and seed,
training is deterministic regardless of row order and partitioning.
"""

from collections.abc import Sequence
from contextlib import ExitStack, closing
from functools import reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from coppice.functions.classes import majority_class
from coppice.functions.features import name_at
from coppice.functions.impurity import impurity
from coppice.learning.bins import learn_bins
from coppice.learning.blocks import count_classes, estimate_distinct_values, to_blocks
from coppice.learning.histograms import MAX_COUNTED_ROWS
from coppice.learning.large_nodes import ParentCounts, search_large_nodes
from coppice.learning.levels import GROWN_SCHEMA, GrowingTree, Splits
from coppice.learning.settings import Fit
from coppice.learning.small_nodes import finish_small_nodes, regroup_by_node
from coppice.operators.splits import filter_subsets
from coppice.schema import CLASS_COLUMNS, MAX_SPLIT_CATEGORIES
from coppice.session import WIDE_PASS_SETTINGS, cached, over_all_cores, with_settings
from coppice.sources.folders import temporary_folder
from coppice.sources.tables import materialize
from coppice.trees.structure import NODE_COLUMNS, assign_node_numbers

# A single task builds a node's subtree if the node has at most this fraction of the tree's rows, up to a fixed cap.
# With multiple trees, fewer and larger nodes per tree are enough to keep all cores busy.
_SHARE_OF_ONLY_TREE = 1 / 4
_SHARE_OF_EACH_TREE = 1 / 2
_MOST_TASK_ROWS = 300_000

TREES_PER_WAVE = 4

# Rows are repartitioned by node whenever a tree's number of large nodes has grown by this factor.
REGROUP_AFTER = 128


def grow_trees(
    examples: DataFrame, fits: Sequence[Fit], task_rows: int | None = None
) -> DataFrame:
    """Fit one tree per entry of ``fits``, using the entry's index as the tree's ``run_id``.

    Examples need ``features`` (an array of integers without nulls), a label from 1 to 7 and, if a fit specifies
    subsets, a ``subset``. The result has the stored tree columns plus ``depth`` and ``place``, and is materialized
    in the shared directory. A fit with no rows produces no tree. ``task_rows`` overrides the maximum row count
    for building a subtree in a single task; it only affects performance.
    """
    with TreeGrower(task_rows=task_rows) as grower:
        return grower(examples, fits)


class TreeGrower(ExitStack):
    """A reusable version of ``grow_trees`` that caches packed examples and bin edges until it is closed.

    Calls that train on different subsets also share the packed rows if ``subsets`` lists them all up front.
    """

    def __init__(self, subsets: Sequence[str] = (), task_rows: int | None = None):
        super().__init__()
        self._subsets = subsets
        self._task_rows = task_rows
        self._prepared, self._preparing = {}, Lock()

    def __call__(self, examples: DataFrame, fits: Sequence[Fit]) -> DataFrame:
        if not fits:
            raise ValueError("There is no tree to fit.")
        subsets = tuple(
            sorted(
                {subset for fit in fits for subset in fit.subsets or ()}.union(
                    self._subsets
                )
            )
        )
        filter_to_subsets = not self._subsets and all(fit.subsets for fit in fits)
        with with_settings(examples.sparkSession, WIDE_PASS_SETTINGS):
            packed, class_counts, edge_cache = self._prepare(
                examples, subsets, filter_to_subsets
            )
            trees = _init_trees(fits, subsets, class_counts, self._task_rows)
            blocks = packed.select("tree_no", "data")
            learn_bins(
                blocks,
                [tree for tree in trees if tree.fit.settings.max_bins],
                edge_cache,
            )
            if unbinned_trees := [tree for tree in trees if tree.bin_edges is None]:
                distinct_count = estimate_distinct_values(packed)
                for tree in unbinned_trees:
                    tree.cell_count = distinct_count
            tree_batches = [
                trees[start : start + TREES_PER_WAVE]
                for start in range(0, len(trees), TREES_PER_WAVE)
            ]
            return reduce(
                DataFrame.union,
                [_grow_tree_batch(blocks, batch, fits) for batch in tree_batches],
            )

    def _prepare(
        self, examples: DataFrame, subsets: tuple[str, ...], filter_to_subsets: bool
    ) -> tuple[DataFrame, np.ndarray, dict]:
        """Return the cached blocks, their class counts and their bin edge cache, creating them on first use."""
        cache_key = examples, subsets, filter_to_subsets
        with self._preparing:
            if cache_key not in self._prepared:
                rows = (
                    filter_subsets(examples, *subsets)
                    if filter_to_subsets
                    else examples
                )
                packed = self.enter_context(
                    cached(to_blocks(over_all_cores(rows), subsets))
                )
                self._prepared[cache_key] = packed, count_classes(packed, subsets), {}
        return self._prepared[cache_key]


def _grow_tree_batch(
    blocks: DataFrame, trees: Sequence[GrowingTree], fits: Sequence[Fit]
) -> DataFrame:
    """Split large nodes until none remain, build the subtrees of small nodes, and materialize the trees."""
    spark, level_tables, active, last_regroup_width = blocks.sparkSession, [], trees, 1
    with ExitStack() as temp_dirs, closing(ParentCounts()) as parent_counts:
        while active:
            max_width = max(int(tree.large_nodes().sum()) for tree in active)
            if max_width >= last_regroup_width * REGROUP_AFTER:
                # Exiting this context deletes the output of the previous repartition.
                with temp_dirs.pop_all():
                    temp_dir = temp_dirs.enter_context(
                        temporary_folder(spark, "regrouped-rows")
                    )
                    blocks, last_regroup_width = (
                        regroup_by_node(blocks, trees, f"{temp_dir}/blocks"),
                        max_width,
                    )
                # Repartitioning drops leaf rows, so this level's leaves can't be subtracted from the parent counts.
                parent_counts.close()
            trees_to_split = [tree for tree in active if tree.large_nodes().any()]
            best = (
                search_large_nodes(blocks, trees_to_split, parent_counts)
                if trees_to_split
                else {}
            )
            level_tables += [
                tree.close_level(tree.large_nodes(), best.get(tree.tree_no, Splits()))
                for tree in active
            ]
            active = [tree for tree in active if tree.is_growing()]
        raw_nodes = spark.createDataFrame(
            pa.concat_tables(level_tables).combine_chunks(), GROWN_SCHEMA
        )
        if any(tree.has_open_nodes() for tree in trees):
            raw_nodes = finish_small_nodes(blocks, trees).union(raw_nodes)
        return materialize(_to_node_table(raw_nodes, fits), "grown_trees")


def _init_trees(
    fits: Sequence[Fit],
    subsets: Sequence[str],
    class_counts: np.ndarray,
    task_rows: int | None,
) -> list[GrowingTree]:
    """Initialize one tree per fit with only a root node, or with no nodes if the fit has no rows."""
    trees = []
    task_fraction = _SHARE_OF_ONLY_TREE if len(fits) == 1 else _SHARE_OF_EACH_TREE
    for tree_no, fit in enumerate(fits):
        subset_nos = [
            i
            for i, name in enumerate([None, *subsets])
            if not fit.subsets or name in fit.subsets
        ]
        root_counts = class_counts[subset_nos].sum(axis=0, keepdims=True)
        num_rows = int(root_counts.sum())
        max_task_rows = task_rows or min(int(num_rows * task_fraction), _MOST_TASK_ROWS)
        tree = GrowingTree(
            tree_no,
            fit,
            tuple(subset_nos),
            num_rows,
            min(max_task_rows, MAX_COUNTED_ROWS),
        )
        num_roots = 1 if num_rows else 0
        tree.add_level(0, np.ones(num_roots, np.int64), root_counts[:num_roots])
        trees.append(tree)
    return trees


def _to_node_table(raw_nodes: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    category_count_cases = " ".join(
        f"WHEN tree_no = {tree_no} AND feature_no = {feature_no} THEN {count}"
        for tree_no, fit in enumerate(fits)
        for feature_no, count in fit.categories.items()
    )
    left_categories_sql = f"filter(sequence(0, {MAX_SPLIT_CATEGORIES - 1}), no -> getbit(left_mask, no) = 1)"
    split_rule_sql = f"""struct(
        feature_no,
        CASE WHEN feature_no < 0 THEN array()
             WHEN left_mask = 0 THEN array(threshold)
             ELSE CAST({left_categories_sql} AS array<double>)
        END AS left_values,
        CASE WHEN left_mask = 0 THEN -1 {category_count_cases} END AS num_categories)"""
    nodes = (
        raw_nodes.withColumn("class_counts", array(*CLASS_COLUMNS))
        .withColumn(
            "criterion", name_at([fit.settings.criterion for fit in fits], "tree_no")
        )
        .select(
            col("tree_no").cast("bigint").alias("run_id"),
            majority_class("class_counts").cast("double").alias("prediction"),
            impurity(CLASS_COLUMNS).alias("impurity"),
            "class_counts",
            expr(" + ".join(CLASS_COLUMNS)).alias("raw_count"),
            "gain",
            expr(split_rule_sql).alias("split_rule"),
            "depth",
            "place",
        )
    )
    return assign_node_numbers(nodes).select(*NODE_COLUMNS, "depth", "place")
