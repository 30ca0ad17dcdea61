"""Diagnostics for a single model on labelled parcels and incoming messages.

Rows are scored map-side and counted per leaf before any shuffle; the remaining work runs on the tree's nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    posexplode,
    try_divide,
    when,
)

from coppice.functions import scores
from coppice.functions.classes import majority_class
from coppice.operators.evaluation import class_metrics, compute_confusion_matrices
from coppice.operators.examples import filter_labelled
from coppice.schema import CLASS_COLUMNS, FLAG_GROUPS, LABEL, MAX_TREE_DEPTH
from coppice.trees import structure
from coppice.trees.cuts import PruningSpec, count_at_leaves, score_pruned_trees
from coppice.trees.explain import with_feature_names
from coppice.trees.model import Model
from coppice.trees.routing import MISSING_CATEGORY
from coppice.trees.structure import value_at_root, aggregate_leaf_counts


def evaluate_by_leaf(model: Model, parcels: DataFrame) -> DataFrame:
    """Return the labelled parcel counts and accuracy for each leaf."""
    leaf_counts = count_at_leaves(model.score(filter_labelled(parcels), LABEL))
    has_parcels = col("parcels") > 0
    return (
        model.nodes.select(
            structure.leaf_id().alias("leaf_id"),
            "node_no",
            col("prediction").cast("int"),
        )
        .where("leaf_id IS NOT NULL")
        .join(leaf_counts, "node_no", "left")
        .fillna(0, CLASS_COLUMNS)
        .select(
            "leaf_id",
            "node_no",
            "prediction",
            expr(" + ".join(CLASS_COLUMNS)).alias("parcels"),
            array(*CLASS_COLUMNS).alias("class_counts"),
        )
        .withColumn("majority_class", when(has_parcels, majority_class("class_counts")))
        .withColumn(
            "accuracy",
            when(has_parcels, expr("class_counts[prediction - 1] / parcels")),
        )
    )


def evaluate_by_depth(model: Model, parcels: DataFrame) -> DataFrame:
    """Return the leaf count and metrics of the tree pruned to each depth. Metrics are null if no rows are scored."""
    specs = [PruningSpec(model.run_id, depth) for depth in range(1, MAX_TREE_DEPTH + 1)]
    has_rows = scores.scored_rows() > 0
    return score_pruned_trees(
        model.nodes,
        count_at_leaves(model.score(filter_labelled(parcels), LABEL)),
        specs,
    ).select(
        expr("int(cut_no) + 1 AS max_depth"),
        "leaves",
        when(has_rows, scores.accuracy()).alias("accuracy"),
        when(has_rows, scores.weighted_f1()).alias("weighted_f1"),
        when(has_rows, scores.macro_f1()).alias("macro_f1"),
    )


def compare_with_baseline(model: Model, parcels: DataFrame) -> DataFrame:
    """Return the model's metrics on all valid parcels and its weighted F1 lift over the random baseline."""
    return (
        compute_confusion_matrices(
            model.score(filter_labelled(parcels), LABEL), "run_id"
        )
        .select(
            "run_id",
            scores.scored_rows().alias("scored_rows"),
            scores.accuracy().alias("accuracy"),
            scores.weighted_f1().alias("weighted_f1"),
            scores.macro_f1().alias("macro_f1"),
            scores.random_baseline_f1().alias("baseline_f1"),
        )
        .withColumn(
            "skipped_rows", parcels.agg(count("*")).scalar() - col("scored_rows")
        )
        .withColumn("lift", col("weighted_f1") / col("baseline_f1"))
        .select(
            "run_id",
            "scored_rows",
            "skipped_rows",
            "accuracy",
            "weighted_f1",
            "macro_f1",
            "baseline_f1",
            "lift",
        )
    )


def evaluate_by_class(model: Model, parcels: DataFrame) -> DataFrame:
    """Return the model's precision, recall (true-positive rate) and F1 for each class."""
    return class_metrics(
        compute_confusion_matrices(
            model.score(filter_labelled(parcels), LABEL), "run_id"
        ),
        "run_id",
    )


def evaluate_by_tract(model: Model, parcels: DataFrame) -> DataFrame:
    """Return the model's metrics and most common misclassification for each tract."""
    scored = model.score(
        filter_labelled(parcels).where("tract_id IS NOT NULL"), "tract_id", LABEL
    )
    return (
        compute_confusion_matrices(scored, "tract_id")
        .withColumn("mistake", scores.most_common_misclassification())
        .select(
            "tract_id",
            scores.scored_rows().alias("scored_rows"),
            scores.accuracy().alias("accuracy"),
            scores.weighted_f1().alias("weighted_f1"),
            "mistake.mistaken_class",
            "mistake.mistaken_for",
        )
    )


def traffic_by_node(model: Model, feed: DataFrame) -> DataFrame:
    """Compare the fraction of messages that reach each node with the fraction of training rows that reached it."""
    leaf_counts = (
        model.score(feed, "message_id")
        .groupBy("run_id", "node_no")
        .agg(count_distinct("message_id").alias("messages"))
    )
    return aggregate_leaf_counts(model.nodes, leaf_counts).select(
        "node_no",
        "depth",
        "messages",
        try_divide("messages", value_at_root("messages")).alias("feed_share"),
        (col("raw_count") / value_at_root("raw_count")).alias("training_share"),
    )


def trace_decisions(model: Model, feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per node on each message's decision path, with the feature value tested and the branch taken."""
    rules = with_feature_names(
        model.nodes.select("*", "split_rule.feature_no"), catalog
    ).select(
        "node_no",
        "feature_name",
        structure.threshold().alias("threshold"),
        col("prediction").cast("int"),
    )
    steps = (
        model.score(feed, "message_id", traced=True)
        .select("message_id", "node_path", "tested_values")
        .distinct()
        .select("*", posexplode("node_path").alias("depth", "node_no"))
        .selectExpr(
            "message_id",
            "depth",
            "node_no",
            "get(tested_values, depth) AS tested",
            "CASE get(node_path, depth + 1) = node_no + 1 WHEN true THEN 'left' WHEN false THEN 'right' END AS turn",
        )
    )
    is_missing = col("feature_name").isin(*FLAG_GROUPS) & (
        col("tested") == MISSING_CATEGORY
    )
    return (
        model.join_nodes(steps, rules)
        .withColumn("feature_value", when(~is_missing, col("tested")))
        .select(
            "message_id",
            "depth",
            "node_no",
            "feature_name",
            "feature_value",
            "threshold",
            "turn",
            "prediction",
        )
    )
