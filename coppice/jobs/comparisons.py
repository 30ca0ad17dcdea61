"""Experiments that compare model variants on the same data split."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED
from coppice.learning.fitting import STANDARD_TREE
from coppice.learning.growth import grow_trees
from coppice.learning.settings import TreeSettings
from coppice.learning.spark_ml import fit_spark_ml_trees, predict_with_forest
from coppice.operators.categories import CategoryIndexer
from coppice.operators.evaluation import compute_confusion_matrices
from coppice.operators.examples import (
    assemble_feature_array,
    filter_decodable,
    filter_trainable,
)
from coppice.operators.splits import assign_holdout, filter_subsets
from coppice.schema import DECODED_FEATURES, MAX_TREE_DEPTH
from coppice.search.grid import score_grid
from coppice.search.trials import Holdout, evaluate_settings, mark_best_trial
from coppice.session import WIDE_PASS_SETTINGS, run_concurrently, with_settings
from coppice.sources.tables import create_literal_table
from coppice.trees.cuts import OUTCOME_SCHEMA, TreeEvaluation

_TEST_HOLDOUT = Holdout(("train",), "test")

MEDIUM_TREE = TreeSettings(max_depth=10, max_bins=40)


def compare_encodings(parcels: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Evaluate the standard tree on one-hot features and on decoded, unordered categorical features."""
    split_df = assign_holdout(
        filter_decodable(filter_trainable(parcels)), "parcel_id", seed=seed
    )
    trials = [(STANDARD_TREE, _TEST_HOLDOUT)]

    def evaluate_categorical() -> list[TreeEvaluation]:
        examples = assemble_feature_array(split_df, "subset", features=DECODED_FEATURES)
        indexer = CategoryIndexer.fit(filter_subsets(examples, "train"))
        return evaluate_settings(
            indexer.index(examples), trials, categories=indexer.category_counts
        )

    evaluate_onehot = partial(
        evaluate_settings, assemble_feature_array(split_df, "subset"), trials
    )
    with with_settings(parcels.sparkSession, WIDE_PASS_SETTINGS):
        [onehot_result], [categorical_result], used_rows = run_concurrently(
            parcels.sparkSession, evaluate_onehot, evaluate_categorical, split_df.count
        )
    return create_literal_table(
        parcels.sparkSession,
        [
            ("onehot", used_rows, *onehot_result),
            ("categorical", used_rows, *categorical_result),
        ],
        f"encoding string, used_rows bigint, {OUTCOME_SCHEMA}",
    ).select(
        "encoding",
        "used_rows",
        "train_rows",
        (col("used_rows") - col("train_rows") - scores.scored_rows()).alias(
            "skipped_rows"
        ),
        expr("greatest(2 * leaves - 1, 0)").alias("nodes"),
        "confusion",
        scores.accuracy().alias("accuracy"),
        scores.weighted_f1().alias("weighted_f1"),
    )


def compare_learners(
    parcels: DataFrame, settings: TreeSettings = MEDIUM_TREE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the same hyperparameters with the level-wise learner and Spark ML, which computes bins from a sample."""
    examples = assign_holdout(
        assemble_feature_array(filter_trainable(parcels), "parcel_id"),
        "parcel_id",
        seed=seed,
    )
    learners = {"level_wise": grow_trees, "spark_ml": fit_spark_ml_trees}
    tasks = [
        partial(evaluate_settings, examples, [(settings, _TEST_HOLDOUT)], learner)
        for learner in learners.values()
    ]
    rows = [
        (name, *result)
        for name, [result] in zip(
            learners, run_concurrently(parcels.sparkSession, *tasks)
        )
    ]
    return create_literal_table(
        parcels.sparkSession, rows, f"learner string, {OUTCOME_SCHEMA}"
    ).withColumns({"accuracy": scores.accuracy(), "weighted_f1": scores.weighted_f1()})


def compare_with_forest(
    parcels: DataFrame,
    num_trees: int = 20,
    features_per_node: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a single tree and a random forest with the same tree hyperparameters."""
    examples = assign_holdout(
        assemble_feature_array(filter_trainable(parcels), "parcel_id"),
        "parcel_id",
        seed=seed,
    )
    train_df = filter_subsets(examples, "train")
    test_df = filter_subsets(examples, "test")

    def evaluate_forest() -> list[int]:
        predictions = predict_with_forest(
            train_df, test_df, MEDIUM_TREE, num_trees, features_per_node
        )
        return compute_confusion_matrices(predictions).first().confusion

    evaluate_tree = partial(
        evaluate_settings, examples, [(MEDIUM_TREE, _TEST_HOLDOUT)], fit_spark_ml_trees
    )
    [tree_result], forest_confusion, used_rows = run_concurrently(
        parcels.sparkSession, evaluate_tree, evaluate_forest, examples.count
    )
    return create_literal_table(
        parcels.sparkSession,
        [
            ("single", 1, used_rows, tree_result.train_rows, tree_result.confusion),
            (
                "ensemble",
                num_trees,
                used_rows,
                tree_result.train_rows,
                forest_confusion,
            ),
        ],
        "model string, trees int, used_rows bigint, train_rows bigint, confusion array<bigint>",
    ).withColumns({"weighted_f1": scores.weighted_f1(), "macro_f1": scores.macro_f1()})


def compare_depths(parcels: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute training and validation accuracy at every depth by truncating a single standard tree."""
    examples = assign_holdout(
        assemble_feature_array(filter_trainable(parcels), "parcel_id"),
        "parcel_id",
        "validation",
        seed=seed,
    )
    settings_by_depth = {
        depth: replace(STANDARD_TREE, max_depth=depth)
        for depth in range(1, MAX_TREE_DEPTH + 1)
    }
    validation_curve = score_grid(
        examples, settings_by_depth, [Holdout(("train",), "validation")]
    ).select(
        "trial_no",
        "max_depth",
        "used_rows",
        "train_rows",
        scores.scored_rows().alias("validation_rows"),
        "leaves",
        expr("train_hits / greatest(train_rows, 1)").alias("train_accuracy"),
        scores.accuracy().alias("validation_accuracy"),
    )
    return mark_best_trial(
        validation_curve, list(settings_by_depth.values()), "validation_accuracy"
    ).trials.drop("trial_no")
