"""Explainability for stored trees and diagnostics for the deployed model."""

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs.deployment import load_deployed_model
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import read_table, read_tables, write_table
from coppice.trees import cuts, diagnostics, explain
from coppice.trees.permutation import importance_by_permutation

PRUNING_GAIN = 0.05


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored tree's features by their share of its total impurity decrease."""
    return explain.rank_features(
        *read_tables(spark, data_dir, "tree_nodes", "feature_catalog")
    )


def importance_across_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature importances across the trees of each experiment."""
    return explain.importance_by_experiment(
        *read_tables(spark, data_dir, "tree_nodes", "runs", "feature_catalog")
    )


def tree_description(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return node descriptions for every stored tree. Each tree is also written as if/else text."""
    output = output or new_scratch_path(spark, "descriptions")
    descriptions = explain.describe_nodes(
        *read_tables(spark, data_dir, "tree_nodes", "feature_catalog")
    )
    descriptions = write_table(descriptions, output, "node_descriptions")
    write_table(explain.render_trees(descriptions), output, "tree_texts")
    return descriptions


def tree_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every stored tree as indented if/else text."""
    return explain.render_trees(
        explain.describe_nodes(
            *read_tables(spark, data_dir, "tree_nodes", "feature_catalog")
        )
    )


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decision rule for each leaf of every stored tree: the required range or categories per feature."""
    return explain.extract_leaf_rules(
        *read_tables(spark, data_dir, "tree_nodes", "feature_catalog")
    )


def prune_by_min_gain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prune splits with gain below 0.05 from every stored tree, write the trees for scoring and return their nodes."""
    output = output or new_scratch_path(spark, "pruned")
    pruned = cuts.prune(read_table(spark, data_dir, "tree_nodes"), PRUNING_GAIN)
    return write_table(pruned, output, "tree_nodes").selectExpr(
        "run_id",
        "node_no",
        "old_node_no",
        "left_child",
        "right_child",
        "split_rule.feature_no",
        "int(prediction) AS prediction",
        "raw_count",
    )


def leaf_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and accuracy on labelled parcels for each leaf of the deployed tree."""
    return diagnostics.evaluate_by_leaf(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each message's path through the deployed tree, with the value tested and branch taken at each node."""
    feed, catalog = read_tables(spark, data_dir, "parcel_feed", "feature_catalog")
    return diagnostics.trace_decisions(
        load_deployed_model(spark, data_dir), feed, catalog
    )


def node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of messages reaching each node of the deployed tree with the share of training rows."""
    return diagnostics.traffic_by_node(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcel_feed")
    )


def depth_cutoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed tree truncated at each depth."""
    return diagnostics.evaluate_by_depth(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed tree on all valid parcels and compute its lift over the baseline."""
    return diagnostics.compare_with_baseline(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed tree's drop in macro F1 on current parcels when one measure or one-hot group is permuted."""
    return importance_by_permutation(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )


def deployed_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed tree's per-class precision, recall and F1 to show which cover types it misclassifies."""
    return diagnostics.evaluate_by_class(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )


def tract_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed tree's metrics and most frequent misclassification per tract."""
    return diagnostics.evaluate_by_tract(
        load_deployed_model(spark, data_dir), read_table(spark, data_dir, "parcels")
    )
