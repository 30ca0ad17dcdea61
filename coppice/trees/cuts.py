"""Post-pruning of trained decision trees.

A maximum depth or minimum gain never changes which split is best at a node, only whether the node splits. Pruning
a tree trained with looser constraints therefore gives the tree for any stricter ones, without retraining.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from coppice.functions.classes import count_by_class
from coppice.functions.impurity import rounded_gain
from coppice.schema import CLASS_COLUMNS, CLASS_COUNT, CLASSES, MAX_STORED_DEPTH, typed
from coppice.trees.structure import (
    NODE_COLUMNS,
    preceding_nodes_window,
    is_leaf,
    subtree_start_position,
    assign_node_numbers,
    subtree_end_position,
    with_node_positions,
)


class SplitConstraints(NamedTuple):
    """Minimum thresholds for a split. The impurity ``decrease`` is the gain times the node's fraction of all rows."""

    gain: float = 0.0
    decrease: float = 0.0
    rows: int = 0


class PruningSpec(NamedTuple):
    """The maximum depth and split constraints to apply to a run's tree."""

    run_id: int
    max_depth: int
    minimums: SplitConstraints = SplitConstraints()


class TreeEvaluation(NamedTuple):
    """A tree's size, total and correctly predicted training row counts, and confusion matrix on evaluation rows."""

    depth: int = 0
    leaves: int = 0
    train_rows: int = 0
    train_hits: int = 0
    confusion: Sequence[int] = (0,) * CLASS_COUNT**2


OUTCOME_SCHEMA = "depth int, leaves bigint, train_rows bigint, train_hits bigint, confusion array<bigint>"

# Trees are partitioned into branches for scoring, one per node position at this depth.
BRANCH_DEPTH = 4


def prune(nodes: DataFrame, min_gain: float) -> DataFrame:
    """Collapse splits with gain below ``min_gain`` into leaves and renumber the nodes, retaining ``old_node_no``."""
    keep_split = ~is_leaf() & (col("gain") >= min_gain)
    leaf_rule = expr(
        "struct(-1 AS feature_no, CAST(array() AS array<double>) left_values, -1 AS num_categories)"
    )
    pruned_end_position = F.max(when(~keep_split, subtree_end_position())).over(
        preceding_nodes_window()
    )
    remaining_nodes = (
        with_node_positions(nodes)
        .withColumn(
            "remains", zeroifnull(pruned_end_position) <= subtree_start_position()
        )
        .where("remains")
        .withColumns(
            {
                "old_node_no": col("node_no"),
                "gain": when(keep_split, col("gain")).otherwise(-1.0),
                "split_rule": when(keep_split, col("split_rule")).otherwise(leaf_rule),
            }
        )
    )
    return assign_node_numbers(remaining_nodes).select(*NODE_COLUMNS, "old_node_no")


def count_at_leaves(predicted: DataFrame) -> DataFrame:
    """Count the scored rows of each class per leaf, identified by ``run_id`` and ``node_no``."""
    return predicted.groupBy("run_id", "node_no").agg(*count_by_class())


def score_pruned_trees(
    nodes: DataFrame, leaf_counts: DataFrame, specs: Sequence[PruningSpec]
) -> DataFrame:
    """Evaluate any number of pruning specs using the ``count_at_leaves`` output of a single prediction pass.

    Returns one row per spec whose tree exists, with the spec's index as ``cut_no`` and the ``TreeEvaluation`` fields.
    Each task receives one branch, its ancestors and a row of counts per leaf, regardless of how many rows were
    scored. Without the ``depth`` and ``place`` columns, a tree is processed as a single branch.
    """

    def score_branch(key: tuple[pa.Scalar, ...], branch_nodes: pa.Table) -> pa.Table:
        run_specs = {
            i: spec for i, spec in enumerate(specs) if spec.run_id == key[0].as_py()
        }
        tree = CountedTree(
            branch_nodes, branch_nodes.select(["node_no", *CLASS_COLUMNS]).drop_null()
        )
        return pa.Table.from_pylist(
            [
                {"cut_no": i, **tree.outcome(spec)._asdict()}
                for i, spec in run_specs.items()
            ]
        )

    bounds = (
        (subtree_start_position(), subtree_end_position() - 1)
        if {"depth", "place"} <= set(nodes.columns)
        else (lit(0), lit(0))
    )
    first_branch, last_branch = (
        shiftright(bound, MAX_STORED_DEPTH - BRANCH_DEPTH) for bound in bounds
    )
    confusion_sums = ", ".join(f"sum(confusion[{i}])" for i in range(CLASS_COUNT**2))
    return (
        _prepare_for_pruning(
            nodes, first_branch.alias("first"), last_branch.alias("last")
        )
        .join(leaf_counts.hint("merge"), ["run_id", "node_no"], "left")
        .withColumn("branch", explode(sequence("first", "last")))
        .withColumn("is_own", col("branch") == col("first"))
        .withColumns({name: when(col("is_own"), col(name)) for name in CLASS_COLUMNS})
        .groupBy("run_id", "branch")
        .applyInArrow(
            score_branch,
            f"{typed(('cut_no', *TreeEvaluation._fields[:-1]), 'bigint')}, confusion array<bigint>",
        )
        .groupBy("cut_no")
        .agg(
            F.max("depth"),
            *map(F.sum, TreeEvaluation._fields[1:-1]),
            expr(f"array({confusion_sums})"),
        )
        .toDF("cut_no", *TreeEvaluation._fields)
    )


def collect_counted_trees(
    nodes: DataFrame, leaf_counts: DataFrame
) -> dict[int, "CountedTree"]:
    """Collect a few trees and their ``count_at_leaves`` output to the driver, to score specs not known in advance."""
    nodes_table = _prepare_for_pruning(nodes).toArrow()
    counts_table = leaf_counts.where("node_no IS NOT NULL").toArrow()
    return {
        run_id: CountedTree(
            *(
                table.filter(pc.field("run_id") == run_id)
                for table in (nodes_table, counts_table)
            )
        )
        for run_id in nodes_table["run_id"].unique().to_pylist()
    }


def _prepare_for_pruning(nodes: DataFrame, *extra_columns: Column) -> DataFrame:
    derived_columns = rounded_gain().alias("gain"), lit(True).alias("is_own")
    return nodes.select(
        "run_id",
        "node_no",
        "right_child",
        "prediction",
        "class_counts",
        "raw_count",
        *derived_columns,
        *extra_columns,
    )


class CountedTree:
    """A tree's nodes in preorder, with class counts of the evaluation rows that reach each node.

    Can also represent a single branch and its ancestors. A shared ancestor has ``is_own`` set in only one branch,
    so per-branch results can be aggregated without double counting.
    """

    def __init__(self, nodes: pa.Table, leaf_counts: pa.Table):
        nodes = nodes.sort_by("node_no")
        node_no = nodes["node_no"].to_numpy()
        right_child = nodes["right_child"].to_numpy()
        self.is_split = right_child >= 0
        self.is_own = nodes["is_own"].to_numpy()
        children = np.stack([node_no + 1, right_child])
        # Children in other branches get index -1, which points to a sentinel row of zeros in ``routed``.
        self.children = np.where(
            np.isin(children, node_no), np.searchsorted(node_no, children), -1
        ).astype(np.int32)
        self.gain = nodes["gain"].to_numpy()
        self.rows = nodes["raw_count"].to_numpy()
        self.predicts = nodes["prediction"].to_numpy()[:, None] == CLASSES
        self.hits = pc.list_flatten(nodes["class_counts"]).to_numpy()[
            self.predicts.ravel()
        ]

        self.routed = np.zeros((len(nodes) + 1, CLASS_COUNT), np.int64)
        leaf_indices = np.searchsorted(node_no, leaf_counts["node_no"].to_numpy())
        self.routed[leaf_indices] = np.column_stack(
            leaf_counts.select(CLASS_COLUMNS).columns
        )
        for split_nodes, _ in reversed(
            self._levels(len(nodes), SplitConstraints(-np.inf, -np.inf))
        ):
            self.routed[split_nodes] = self.routed[self.children[:, split_nodes]].sum(
                axis=0
            )

    def outcome(self, spec: PruningSpec) -> TreeEvaluation:
        """Evaluate a pruning spec by aggregating over the leaves of the pruned tree."""
        levels = self._levels(spec.max_depth, spec.minimums)
        leaves = np.concatenate([level_leaves for _, level_leaves in levels])
        confusion = (self.routed[leaves].T @ self.predicts[leaves]).ravel().tolist()
        owned_leaves = leaves[self.is_own[leaves]]
        return TreeEvaluation(
            len(levels) - 1,
            len(owned_leaves),
            self.rows[owned_leaves].sum(),
            self.hits[owned_leaves].sum(),
            confusion,
        )

    def _levels(
        self, max_depth: int, constraints: SplitConstraints
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices of the split nodes and leaves at each depth of the pruned tree."""
        levels, frontier = [], np.array([0])
        while frontier.size:
            gain = self.gain[frontier]
            row_counts = self.rows[frontier]
            split_mask = (
                self.is_split[frontier]
                & (len(levels) < max_depth)
                & (row_counts >= constraints.rows)
            )
            split_mask &= (gain >= constraints.gain) & (
                gain * (row_counts / self.rows[0]) >= constraints.decrease
            )
            levels.append((frontier[split_mask], frontier[~split_mask]))
            children = self.children[:, frontier[split_mask]]
            frontier = children[children >= 0]
        return levels
