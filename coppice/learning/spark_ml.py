"""Wrappers for Spark ML's decision trees and random forests.

These suit shallow models. Spark ML keeps a dense table of all bins for every node in every task, which makes
deep trees slow, and it does not support unbinned or random splits; use ``growth.grow_trees`` for those cases.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from coppice.functions.classes import majority_class
from coppice.learning.settings import Fit, TreeSettings
from coppice.operators.splits import filter_subsets
from coppice.schema import CLASS_COUNT, LABEL, TABLE_SCHEMAS
from coppice.session import cached
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import create_literal_table
from coppice.trees.structure import NODE_COLUMNS

_LEAST_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000

_SAVED_NODE_SCHEMA = (
    "id int, impurity double, impurityStats array<double>, rawCount bigint, gain double, leftChild int, "
    "rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)


def _estimator_params(settings: TreeSettings) -> dict:
    if (
        settings.max_bins is None
        or settings.min_impurity_decrease
        or settings.min_samples_split > 2
    ):
        raise ValueError(
            f"Spark ML needs max_bins and has no min_impurity_decrease or min_samples_split: {settings}."
        )
    return {
        "featuresCol": "vector",
        "labelCol": "class_index",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "impurity": settings.criterion,
        "minInfoGain": settings.min_info_gain,
        "seed": settings.seed,
    }


def _fit(estimator, examples: DataFrame, categories: Mapping[int, int]):
    """Fit an estimator, or return None if ``examples`` is empty. Column metadata saves Spark ML two passes.

    Spark ML samples per partition for binning and bootstrapping. Rows are therefore partitioned and sorted by
    hash, with a partition count based on the row count, so the model is independent of input order and partitioning.
    """
    num_rows, num_features = examples.agg(F.count("*"), F.max(size("features"))).first()
    if not num_rows:
        return None
    nominal = [
        {"idx": feature_no, "num_vals": count}
        for feature_no, count in categories.items()
        if count > 1
    ]
    feature_metadata = {
        "num_attrs": num_features,
        **({"attrs": {"nominal": nominal}} if nominal else {}),
    }
    label_metadata = {"type": "nominal", "num_vals": CLASS_COUNT}
    vectors = (
        examples.select("features", LABEL, xxhash64(*examples.columns).alias("ticket"))
        .repartition(_LEAST_PARTITIONS + num_rows // _ROWS_PER_PARTITION, "ticket")
        .sortWithinPartitions("ticket")
        .select(
            array_to_vector(col("features")).alias(
                "vector", metadata={"ml_attr": feature_metadata}
            ),
            (col(LABEL) - 1.0).alias(
                "class_index", metadata={"ml_attr": label_metadata}
            ),
        )
    )
    with cached(vectors):
        # Warm the cache: Spark ML first reads a single row, which would cache one partition while other cores idle.
        vectors.count()
        return estimator.fit(vectors)


def import_saved_tree(
    spark: SparkSession, path: str, run_id: int, first_class: int = 1
) -> DataFrame:
    """Load a saved ``DecisionTreeClassificationModel`` as a node table. Supports any depth that Spark ML allows.

    ``first_class`` is the model's label for class 1.
    """
    count_exprs = [
        f"bigint(zeroifnull(get(impurityStats, {first_class + index})))"
        for index in range(CLASS_COUNT)
    ]
    return (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(
            f"{run_id}L AS run_id",
            "id AS node_no",
            "impurity",
            f"array({', '.join(count_exprs)}) AS class_counts",
            "rawCount AS raw_count",
            "gain",
            "leftChild AS left_child",
            "rightChild AS right_child",
            """struct(split.featureIndex AS feature_no, split.leftCategoriesOrThreshold AS left_values,
                      split.numCategories AS num_categories) AS split_rule""",
        )
        .withColumn("prediction", majority_class("class_counts").cast("double"))
        .select(*NODE_COLUMNS)
    )


def fit_spark_ml_trees(examples: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Train a ``DecisionTreeClassifier`` for each fit. Spark ML merges sibling leaves that predict the same class."""
    spark = examples.sparkSession
    trees = [create_literal_table(spark, [], TABLE_SCHEMAS["tree_nodes"])]
    for run_id, fit in enumerate(fits):
        train = filter_subsets(examples, *fit.subsets) if fit.subsets else examples
        model = _fit(
            DecisionTreeClassifier(**_estimator_params(fit.settings)),
            train,
            fit.categories,
        )
        if model is not None:
            path = new_scratch_path(spark, "spark-ml-tree")
            model.save(path)
            trees.append(import_saved_tree(spark, path, run_id, first_class=0))
    return reduce(DataFrame.union, trees)


def predict_with_forest(
    train: DataFrame,
    test: DataFrame,
    settings: TreeSettings,
    trees: int,
    features_per_node: int,
) -> DataFrame:
    """Fit a random forest on ``train`` and add the most probable class to ``test`` as ``prediction``."""
    forest = RandomForestClassifier(
        numTrees=trees,
        featureSubsetStrategy=str(features_per_node),
        bootstrap=True,
        **_estimator_params(settings),
    )
    model = _fit(forest, train, {})
    if model is None:
        return test.withColumn("prediction", lit(None).cast("int"))
    predictions = model.transform(
        test.withColumn("vector", array_to_vector(col("features")))
    )
    return predictions.select(
        *test.columns, (col("prediction").cast("int") + 1).alias("prediction")
    )
