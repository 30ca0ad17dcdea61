"""Decision tree training and model comparison."""

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.impurity import rounded_gain
from coppice.jobs import comparisons, training
from coppice.learning.fitting import (
    STANDARD_TREE,
    fit_categorical_model,
    fit_shallow_model,
)
from coppice.learning.growth import grow_trees
from coppice.learning.settings import Fit, TreeSettings
from coppice.operators.categories import CategoryIndexer
from coppice.operators.examples import (
    assemble_feature_array,
    filter_decodable,
    filter_trainable,
)
from coppice.operators.splits import assign_holdout
from coppice.schema import DECODED_FEATURES, LABEL
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import read_table, table_path
from coppice.trees.explain import list_nodes_by_path


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_feature_array(
        filter_trainable(read_table(spark, data_dir, "parcels")), "parcel_id"
    )


def _fit_and_list_nodes(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> DataFrame:
    return list_nodes_by_path(grow_trees(_examples(spark, data_dir), [Fit(settings)]))


def onehot_tree_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the baseline, a shallow tree and a grid-tuned tree from raw CSV lines and return their test scores."""
    output = output or new_scratch_path(spark, "onehot")
    return training.train_on_flags(spark, table_path(data_dir, "parcel_lines"), output)


def categorical_tree_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a grid-tuned tree on unordered categories from raw CSV lines and return its test score."""
    output = output or new_scratch_path(spark, "categorical")
    lines_path = table_path(data_dir, "parcel_lines")
    return training.train_on_categories(spark, lines_path, output)


def tree_fit_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable depth-2 tree and return its nodes."""
    return list_nodes_by_path(fit_shallow_model(_examples(spark, data_dir)).nodes)


def tree_fit_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the grid's most expensive tree (depth 20, 300 bins, entropy) and return its nodes."""
    return _fit_and_list_nodes(
        spark, data_dir, TreeSettings(max_depth=20, max_bins=300, criterion="entropy")
    )


def tree_fit_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree by exhaustive split search with a minimum weighted impurity decrease of 0.01 and return its nodes."""
    nodes = _fit_and_list_nodes(
        spark, data_dir, TreeSettings(max_depth=20, min_impurity_decrease=0.01)
    )
    return nodes.withColumn("gain", rounded_gain())


def tree_fit_random_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-10 tree using one random candidate threshold per feature and return its nodes."""
    return _fit_and_list_nodes(
        spark, data_dir, TreeSettings(max_depth=10, splitter="random")
    )


def tree_fit_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree with categorical splits on wilderness area and soil and return its nodes."""
    examples = assemble_feature_array(
        filter_decodable(filter_trainable(read_table(spark, data_dir, "parcels"))),
        features=DECODED_FEATURES,
    )
    model = fit_categorical_model(
        examples, CategoryIndexer.fit(examples), STANDARD_TREE
    )
    return list_nodes_by_path(model.nodes, with_categories=True)


def fit_and_predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-2 tree on a 90% split and return every trainable parcel's leaf, probabilities and prediction."""
    examples = assign_holdout(_examples(spark, data_dir), "parcel_id")
    model = fit_shallow_model(examples, ("train",))
    return model.with_probabilities(model.predict(examples)).select(
        "parcel_id",
        LABEL,
        "subset",
        "leaf_id",
        "raw_prediction",
        "probability",
        "prediction",
    )


def onehot_vs_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trees trained on one-hot flags with trees trained on decoded categories."""
    return comparisons.compare_encodings(read_table(spark, data_dir, "parcels"))


def learner_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check score parity between the level-wise learner and Spark ML before switching implementations."""
    return comparisons.compare_learners(read_table(spark, data_dir, "parcels"))


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a 20-tree random forest with a single tree on the holdout set."""
    return comparisons.compare_with_forest(read_table(spark, data_dir, "parcels"))


def depth_overfit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation accuracy at each depth to show where trees start to overfit."""
    return comparisons.compare_depths(read_table(spark, data_dir, "parcels"))
