"""Exhaustive hyperparameter grid search, evaluated by weighted F1."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col

from coppice.functions import scores
from coppice.learning.growth import grow_trees
from coppice.learning.settings import Learner, TreeSettings
from coppice.operators.splits import fold_names
from coppice.search.trials import (
    Holdout,
    SearchResult,
    evaluate_settings,
    mark_best_trial,
)
from coppice.sources.tables import create_literal_table
from coppice.trees.cuts import OUTCOME_SCHEMA


def build_settings_grid(**param_grid: Sequence) -> list[TreeSettings]:
    """Return every combination of the given ``TreeSettings`` field values, with the last field varying fastest."""
    return [
        TreeSettings(**dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]


# The default grid uses the endpoints of each hyperparameter's useful range.
TREE_GRID = build_settings_grid(
    max_depth=(1, 20),
    max_bins=(40, 300),
    criterion=("gini", "entropy"),
    min_info_gain=(0.0, 0.05),
)

GRID_COLUMNS = ("max_depth", "max_bins", "impurity", "min_info_gain")
GRID_SCHEMA = "max_depth int, max_bins int, impurity string, min_info_gain double"


def grid_values(settings: TreeSettings) -> tuple:
    """Return the hyperparameter values in ``GRID_COLUMNS`` order."""
    return (
        settings.max_depth,
        settings.max_bins,
        settings.criterion,
        settings.min_info_gain,
    )


def build_cv_holdouts(num_folds: int) -> list[Holdout]:
    """Build one holdout per fold that validates on that fold and trains on all the others."""
    folds = fold_names(num_folds)
    return [
        Holdout(tuple(fold for fold in folds if fold != val_fold), val_fold)
        for val_fold in folds
    ]


def score_grid(
    examples: DataFrame,
    settings_by_trial: Mapping[int, TreeSettings],
    holdouts: Sequence[Holdout],
    learner: Learner = grow_trees,
    categories: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the hyperparameters, outcome and ``weighted_f1`` per ``trial_no`` and holdout (1-based ``fold``)."""
    trials = list(product(settings_by_trial.items(), enumerate(holdouts, 1)))
    outcomes = evaluate_settings(
        examples,
        [(settings, holdout) for (_, settings), (_, holdout) in trials],
        learner,
        categories,
    )
    rows = [
        (trial_no, fold, *grid_values(settings), *outcome)
        for ((trial_no, settings), (fold, _)), outcome in zip(trials, outcomes)
    ]
    results_df = create_literal_table(
        examples.sparkSession,
        rows,
        f"trial_no int, fold int, {GRID_SCHEMA}, {OUTCOME_SCHEMA}",
    )
    return results_df.withColumns(
        {
            "used_rows": col("train_rows") + scores.scored_rows(),
            "weighted_f1": scores.weighted_f1(),
        }
    )


def search_grid(
    examples: DataFrame,
    holdouts: Sequence[Holdout],
    grid: Sequence[TreeSettings] = TREE_GRID,
    learner: Learner = grow_trees,
    categories: Mapping[int, int] | None = None,
) -> SearchResult:
    """Evaluate the full grid and select the configuration with the highest ``mean_f1`` across holdouts."""
    trial_window = (
        Window.partitionBy("trial_no")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    trials = score_grid(
        examples, dict(enumerate(grid, 1)), holdouts, learner, categories
    )
    return mark_best_trial(
        trials.withColumn("mean_f1", avg("weighted_f1").over(trial_window)),
        grid,
        "mean_f1",
    )
