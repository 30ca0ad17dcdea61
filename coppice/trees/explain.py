"""Human-readable views of trees: node lists, if/else text, leaf rules and feature importances.

``catalog`` is a lookup table of ``feature_no`` and ``feature_name``. It has one row per feature and is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lag,
    row_number,
    when,
)

from coppice.functions.features import name_at
from coppice.schema import CATALOG_FEATURES
from coppice.trees import structure
from coppice.trees.structure import (
    explode_paths,
    is_leaf,
    with_tree_structure,
    with_node_positions,
)


def with_feature_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``feature_name`` of each ``feature_no``; leaves get null."""
    return df.join(
        broadcast(catalog.select("feature_no", "feature_name")), "feature_no", "left"
    )


def list_nodes_by_path(nodes: DataFrame, with_categories: bool = False) -> DataFrame:
    """List one tree's nodes by their path from the root, optionally including ``left_categories``."""
    category_columns = (
        [structure.left_categories().alias("left_categories")]
        if with_categories
        else []
    )
    return (
        with_node_positions(nodes)
        .select("*", "split_rule.feature_no")
        .select(
            structure.path().alias("path"),
            name_at(CATALOG_FEATURES, "feature_no").alias("feature_name"),
            structure.threshold().alias("threshold"),
            *category_columns,
            when(~is_leaf(), col("gain")).alias("gain"),
            "class_counts",
            col("prediction").cast("int"),
        )
    )


def describe_nodes(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each node with its depth, parent, feature name, split rule and subtree leaf count."""
    branch = when(
        col("depth") > 0, when(col("place") % 2 == 0, "left").otherwise("right")
    )
    # A right child's subtree ends at the same node as its parent's.
    last_no_window = Window.partitionBy("run_id", "last_no").orderBy("node_no")
    parent_no = when(
        col("depth") > 0,
        coalesce(lag("node_no").over(last_no_window), col("node_no") - 1),
    )
    return with_feature_names(
        with_tree_structure(nodes).select("*", "split_rule.feature_no"), catalog
    ).select(
        "run_id",
        "node_no",
        "depth",
        parent_no.alias("parent_no"),
        branch.alias("branch"),
        "feature_name",
        structure.threshold().alias("threshold"),
        structure.left_categories().alias("left_categories"),
        col("prediction").cast("int"),
        structure.leaf_id().alias("leaf_id"),
        expr("(last_no - node_no) DIV 2 + 1").alias("leaves_below"),
    )


def render_trees(described_nodes: DataFrame) -> DataFrame:
    """Render each tree from ``describe_nodes`` as indented if/else ``text``, headed by its depth and node count."""
    line_expr = """concat(
        IF(branch = 'right', repeat('  ', depth - 1) || 'else\\n', ''),
        repeat('  ', depth),
        CASE WHEN leaf_id IS NOT NULL THEN 'predict ' || prediction
             WHEN threshold IS NOT NULL THEN 'if ' || feature_name || ' <= ' || threshold
             ELSE 'if ' || feature_name || ' in ' || string(left_categories) END)"""
    return (
        described_nodes.groupBy("run_id")
        .agg(
            expr(
                "'tree of depth ' || max(depth) || ' with ' || count(*) || ' nodes'"
            ).alias("heading"),
            expr(
                f"sort_array(collect_list(struct(node_no, {line_expr} AS line)))"
            ).alias("lines"),
        )
        .select("run_id", concat_ws("\n", "heading", "lines.line").alias("text"))
    )


def extract_leaf_rules(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the value range or categories that lead to each leaf, for each feature on its decision path."""
    nodes = with_node_positions(nodes)
    leaves = nodes.where(is_leaf()).select(
        "run_id", "node_no", "prediction", "raw_count", "depth", "place"
    )
    splits = nodes.where(~is_leaf()).select(
        "run_id",
        "place",
        "split_rule.feature_no",
        "split_rule.num_categories",
        structure.threshold().alias("threshold"),
        structure.left_mask().alias("left_mask"),
    )
    rules = (
        explode_paths(leaves)
        .join(splits, ["run_id", "place"])
        .groupBy("run_id", "node_no", "prediction", "raw_count", "feature_no")
        .agg(
            expr("int(count(*)) AS tests"),
            expr("max(IF(turn = 'right', threshold, NULL)) AS above"),
            expr("min(IF(turn = 'left', threshold, NULL)) AS at_most"),
            expr("bit_and(IF(turn = 'left', left_mask, ~left_mask)) AS mask"),
            expr("max(num_categories) AS num_categories"),
        )
    )
    return with_feature_names(rules, catalog).selectExpr(
        "run_id",
        "node_no",
        "feature_name",
        "tests",
        "above",
        "at_most",
        "IF(mask IS NULL, NULL, filter(sequence(0, num_categories - 1), no -> getbit(mask, no) = 1)) categories",
        "int(prediction) AS prediction",
        "raw_count",
    )


def _compute_importances(nodes: DataFrame) -> DataFrame:
    """Compute each split feature's fraction of its tree's impurity reduction, weighting gains by row count."""
    return (
        nodes.where(~is_leaf())
        .groupBy("run_id", "split_rule.feature_no")
        .agg(
            count("*").alias("splits"),
            F.sum(col("gain") * col("raw_count")).alias("weight"),
        )
        .where("weight > 0")
        .withColumn(
            "importance",
            col("weight") / F.sum("weight").over(Window.partitionBy("run_id")),
        )
    )


def rank_features(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank the features that each tree uses by importance, breaking ties by name in descending order."""
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("importance", 9).desc(), desc("feature_name")
    )
    return with_feature_names(_compute_importances(nodes), catalog).select(
        "run_id",
        "feature_name",
        "splits",
        "importance",
        row_number().over(rank_window).alias("importance_rank"),
    )


def importance_by_experiment(
    nodes: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate each feature's usage count and importance across the trees of each experiment."""
    # Count each tree only on its lowest feature number, so the counts sum to the experiment's number of trees.
    is_first_feature = col("feature_no") == F.min("feature_no").over(
        Window.partitionBy("run_id")
    )
    feature_stats = (
        _compute_importances(nodes)
        .withColumn("counts_tree", is_first_feature)
        .join(runs.select("run_id", "experiment_id"), "run_id")
        .groupBy("experiment_id", "feature_no")
        .agg(
            count_if("counts_tree").alias("trees_counted"),
            count("*").alias("trees_using"),
            F.sum("importance").alias("total_importance"),
            F.max("importance").alias("max_importance"),
        )
        .withColumn(
            "trees", F.sum("trees_counted").over(Window.partitionBy("experiment_id"))
        )
    )
    return with_feature_names(feature_stats, catalog).selectExpr(
        "experiment_id",
        "feature_name",
        "trees",
        "trees_using",
        "total_importance / trees AS mean_importance",
        "max_importance",
    )
