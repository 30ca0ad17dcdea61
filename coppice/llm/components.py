"""Connected components of a graph that is too large for one machine."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from coppice.llm.frames import stored
from coppice.operators.skew import join_lookup


def find_connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge table to ``least``, the smallest node (root) of its component.

    Each iteration links a node's smaller neighbours to its minimum neighbour, then applies pointer jumping: every edge
    is redirected to its target's minimum neighbour, halving path lengths. The loop ends when all components are stars.
    Each iteration is written to ``checkpoint_dir``, so losing an executor only recomputes part of one iteration.
    """
    cols = edges.columns
    edges = edges.select(
        greatest(*cols).alias("node"), least(*cols).alias("target")
    ).where("node > target")
    for iteration in itertools.count():
        by_node = edges.groupBy("node").agg(
            F.min("target").alias("least"), F.max("target").alias("greatest")
        )
        neighbours = stored(by_node, f"neighbours_{iteration}", checkpoint_dir)
        parents = neighbours.select("node", "least")
        branching_nodes = neighbours.where("least < greatest").select("node", "least")
        non_root_parents = parents.selectExpr("least AS node").intersect(
            parents.select("node")
        )
        if branching_nodes.isEmpty() and non_root_parents.isEmpty():
            return parents
        relinked_edges = join_lookup(
            edges, branching_nodes, "node", "target", "inner"
        ).where("target > least")
        parent_edges = parents.toDF("node", "target").union(
            relinked_edges.select("target", "least")
        )
        with_grandparents = join_lookup(
            parent_edges, parents.toDF("target", "further"), "target", "node"
        )
        edges = with_grandparents.select(
            "node", coalesce("further", "target").alias("target")
        ).distinct()
        edges = stored(edges, f"edges_{iteration}", checkpoint_dir)
