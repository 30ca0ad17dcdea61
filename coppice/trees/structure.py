"""Tree structure, computed with window functions instead of recursion.

A node's ``place`` is its binary heap index: 1 for the root, ``2 * place`` and ``2 * place + 1`` for a node's children.
Its bits encode the path from the root, so depths and ancestors can be derived arithmetically.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lead,
    raise_error,
    row_number,
    when,
    zeroifnull,
)

from coppice.schema import MAX_SPLIT_CATEGORIES, MAX_STORED_DEPTH

NODE_COLUMNS = (
    "run_id",
    "node_no",
    "prediction",
    "impurity",
    "class_counts",
    "raw_count",
    "gain",
    "left_child",
    "right_child",
    "split_rule",
)

_LEFT_CATEGORIES = """IF(split_rule.feature_no >= 0 AND split_rule.num_categories >= 0,
                         sort_array(CAST(split_rule.left_values AS array<int>)), NULL)"""


def is_leaf() -> Column:
    """Return true for a node that has no split."""
    return col("split_rule.feature_no") < 0


def runs_with_tree(nodes: DataFrame) -> DataFrame:
    """Return the ``run_id`` of every tree, reading only root nodes to avoid a ``distinct``."""
    return nodes.where("node_no = 0").select("run_id")


def filter_nodes_by_runs(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the nodes that belong to ``runs``, which may contain duplicate run IDs."""
    return nodes.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def preceding_nodes_window() -> WindowSpec:
    """Return a window over the nodes that precede the current node in its tree."""
    return (
        Window.partitionBy("run_id")
        .orderBy("node_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def value_at_root(column: str) -> Column:
    """Return the value of ``column`` at the root of the node's tree."""
    return first(column).over(
        preceding_nodes_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )


def with_tree_structure(nodes: DataFrame) -> DataFrame:
    """Add each node's ``depth``, ``place`` and ``last_no`` (the number of the last node in its subtree).

    In preorder, the number of left branches on a node's path equals the preceding splits minus the preceding leaves.
    Its subtree ends at the next leaf with the same count. Its depth is the number of subtrees still open before it,
    and its horizontal offset is the sum of ``0.5 ** depth`` over the preceding leaves.
    A tree deeper than ``MAX_STORED_DEPTH`` raises an error.
    """
    subtree_end_window = (
        Window.partitionBy("run_id", "left_turns")
        .orderBy(desc("node_no"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    subtrees_ended = when(
        is_leaf(), count("*").over(Window.partitionBy("run_id", "last_no"))
    )
    horizontal_offset = F.sum(when(is_leaf(), F.pow(0.5, "depth"))).over(
        preceding_nodes_window()
    )
    depth_error = raise_error(
        f"A stored tree can be at most {MAX_STORED_DEPTH} splits deep."
    )
    return (
        nodes.withColumn(
            "left_turns",
            col("node_no") - 2 * count_if(is_leaf()).over(preceding_nodes_window()),
        )
        .withColumn(
            "last_no", F.min(when(is_leaf(), col("node_no"))).over(subtree_end_window)
        )
        .withColumn("ended", subtrees_ended)
        .withColumn(
            "depth",
            (
                col("node_no")
                - zeroifnull(F.sum("ended").over(preceding_nodes_window()))
            ).cast("int"),
        )
        .withColumn(
            "depth",
            when(col("depth") <= MAX_STORED_DEPTH, col("depth")).otherwise(depth_error),
        )
        .withColumn(
            "place",
            ((1 + zeroifnull(horizontal_offset)) * F.pow(2.0, "depth")).cast("bigint"),
        )
        .drop("left_turns", "ended")
    )


def with_node_positions(nodes: DataFrame) -> DataFrame:
    """Add ``depth`` and ``place`` unless they are already present, as in newly trained trees."""
    return (
        nodes
        if {"depth", "place"} <= set(nodes.columns)
        else with_tree_structure(nodes).drop("last_no")
    )


def subtree_start_position() -> Column:
    """Return the inclusive start of the heap index range that a node's subtree covers at the maximum depth."""
    return expr(f"shiftleft(place, {MAX_STORED_DEPTH} - depth)")


def subtree_end_position() -> Column:
    """Return the exclusive end of the heap index range that a node's subtree covers at the maximum depth."""
    return expr(f"shiftleft(place + 1, {MAX_STORED_DEPTH} - depth)")


def assign_node_numbers(nodes: DataFrame) -> DataFrame:
    """Set ``node_no``, ``left_child`` and ``right_child`` from the nodes' heap indices."""
    preorder_window = Window.partitionBy("run_id").orderBy(
        subtree_start_position(), "depth"
    )
    right_spine_window = Window.partitionBy("run_id", subtree_end_position()).orderBy(
        "depth"
    )
    return nodes.withColumn(
        "node_no", row_number().over(preorder_window) - 1
    ).withColumns(
        {
            "left_child": when(is_leaf(), -1).otherwise(col("node_no") + 1),
            "right_child": lead("node_no", default=-1).over(right_spine_window),
        }
    )


def path() -> Column:
    """Return the path from the root to a node as a string of ``L`` and ``R``."""
    return expr("translate(substring(bin(place), 2), '01', 'LR')")


def leaf_id() -> Column:
    """Return a leaf's zero-based index among its tree's leaves, from left to right; null for split nodes."""
    return when(is_leaf(), count_if(is_leaf()).over(preceding_nodes_window())).cast(
        "int"
    )


def threshold() -> Column:
    """Return the threshold of a numeric split; null for other nodes."""
    return expr(
        "IF(split_rule.num_categories < 0, get(split_rule.left_values, 0), NULL)"
    )


def left_categories() -> Column:
    """Return the sorted categories that a categorical split sends left; null for other nodes."""
    return expr(_LEFT_CATEGORIES)


def left_mask() -> Column:
    """Encode ``left_categories`` as a bitmask. A category outside the mask's range raises an error."""
    return expr(
        f"""aggregate({_LEFT_CATEGORIES}, 0L, (mask, no) -> mask | IF(
        no >= 0 AND greatest(no + 1, split_rule.num_categories) <= {MAX_SPLIT_CATEGORIES},
        shiftleft(1L, no),
        raise_error('Leaf rules need categories from 0 to {MAX_SPLIT_CATEGORIES - 1}.')))"""
    )


def explode_paths(df: DataFrame) -> DataFrame:
    """Explode each row into one row per node on the path from the root to its ``place``.

    In the result, ``depth`` and ``place`` refer to the visited node, and ``turn`` is the branch taken there:
    ``left``, ``right``, or null at the end of the path.
    """
    passthrough_columns = [
        column for column in df.columns if column not in ("depth", "place")
    ]
    return df.selectExpr(
        "*", "explode(sequence(depth, 0, -1)) AS steps_left"
    ).selectExpr(
        *passthrough_columns,
        "CASE WHEN steps_left > 0 THEN IF(getbit(place, steps_left - 1) = 0, 'left', 'right') END AS turn",
        "depth - steps_left AS depth",
        "shiftright(place, steps_left) AS place",
    )


def aggregate_leaf_counts(nodes: DataFrame, leaf_counts: DataFrame) -> DataFrame:
    """Roll up counts keyed by ``run_id`` and leaf ``node_no`` to every ancestor; nodes without counts get 0."""
    count_columns = [
        column for column in leaf_counts.columns if column not in ("run_id", "node_no")
    ]
    nodes = with_node_positions(nodes)
    leaves = leaf_counts.join(
        nodes.select("run_id", "node_no", "depth", "place"), ["run_id", "node_no"]
    )
    totals = (
        explode_paths(leaves)
        .groupBy("run_id", "place")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return nodes.join(totals, ["run_id", "place"], "left").fillna(0, count_columns)
