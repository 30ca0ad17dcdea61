"""Helpers for fitting a single model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, nvl2, struct

from coppice.learning.growth import grow_trees
from coppice.learning.settings import Fit, Learner, TreeSettings
from coppice.operators.categories import CategoryIndexer
from coppice.schema import CATALOG_FEATURES, FEATURES, FLAG_GROUPS
from coppice.trees.model import Model
from coppice.trees.structure import left_categories

# Settings for the small, interpretable tree and the full-size production tree.
SHALLOW_TREE = TreeSettings(max_depth=2, max_bins=32)
STANDARD_TREE = TreeSettings(max_depth=20, max_bins=40)


def fit_model(
    examples: DataFrame,
    fit: Fit,
    learner: Learner = grow_trees,
    feature_order: Sequence[str] = FEATURES,
) -> Model:
    """Fit a tree on examples whose ``features`` are in ``feature_order``."""
    return Model(0, learner(examples, [fit]), feature_order)


def fit_shallow_model(
    examples: DataFrame,
    subsets: tuple[str, ...] | None = None,
    learner: Learner = grow_trees,
) -> Model:
    """Fit the depth-2 tree."""
    return fit_model(examples, Fit(SHALLOW_TREE, subsets), learner)


def fit_categorical_model(
    examples: DataFrame,
    indexer: CategoryIndexer,
    settings: TreeSettings,
    subsets: tuple[str, ...] | None = None,
) -> Model:
    """Fit a tree that treats the indexed features as unordered categories, returning a model that scores raw rows.

    The tree is trained on category indexes. Its splits are then mapped back to the original values and catalog
    feature numbers, as in any stored tree. The model keeps the category mappings to skip unseen categories.
    """
    tree = grow_trees(
        indexer.index(examples), [Fit(settings, subsets, indexer.category_counts)]
    )
    catalog_nos = [CATALOG_FEATURES.index(name) for name in indexer.names]
    cardinalities = [
        len(FLAG_GROUPS.get(name, indexer.values.get(i, ())))
        for i, name in enumerate(indexer.names)
    ]
    feature_no = col("split_rule.feature_no")
    values = indexer.original_values("split_rule.feature_no", "numbers")
    split_rule = struct(
        coalesce(get(lit(catalog_nos), feature_no), feature_no).alias("feature_no"),
        coalesce(values.cast("array<double>"), "split_rule.left_values").alias(
            "left_values"
        ),
        nvl2("numbers", get(lit(cardinalities), feature_no), lit(-1)).alias(
            "num_categories"
        ),
    )
    nodes = (
        tree.withColumn("numbers", left_categories())
        .withColumn("split_rule", split_rule)
        .drop("numbers")
    )
    return Model(
        0,
        nodes,
        CATALOG_FEATURES,
        {catalog_nos[i]: categories for i, categories in indexer.values.items()},
    )
