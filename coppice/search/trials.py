"""Trial evaluation that reuses trained trees across hyperparameter settings.

Settings that differ only in depth or split constraints form a family: each member's tree is obtained by pruning
the family's least restrictive tree. A 16-point grid needs four trees, as does a search with any number of trials.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from coppice.learning.growth import grow_trees
from coppice.learning.settings import Fit, Learner, TreeSettings
from coppice.operators.splits import filter_subsets
from coppice.schema import MAX_TREE_NODES
from coppice.session import WIDE_PASS_SETTINGS, with_settings
from coppice.trees.cuts import (
    CountedTree,
    PruningSpec,
    SplitConstraints,
    TreeEvaluation,
    count_at_leaves,
    collect_counted_trees,
    score_pruned_trees,
)
from coppice.trees.routing import Router

# Maps each hyperparameter that pruning can apply to the function that selects its least restrictive value.
LOOSEST = {
    "max_depth": max,
    "min_info_gain": min,
    "min_impurity_decrease": min,
    "min_samples_split": min,
}

# Maximum nodes per batch of trees when routing held-out rows, to keep task memory low and avoid shuffling rows.
NODES_PER_ROUTING = MAX_TREE_NODES


class Holdout(NamedTuple):
    """The training subsets and the evaluation subset for a tree."""

    train: tuple[str, ...]
    judged: str


class SearchResult(NamedTuple):
    """Scored trials with an ``is_best`` flag, and the best trial's settings."""

    trials: DataFrame
    best: TreeSettings


def mark_best_trial(
    trials: DataFrame, settings: Sequence[TreeSettings], score: str
) -> SearchResult:
    """Flag the highest-scoring trial, breaking ties by the lowest 1-based ``trial_no``.

    Scores in the returned trials are materialized. Spark evaluates the columns of a small table during query
    planning, and array functions return wrong results if two threads plan from the same table concurrently.
    """
    scored = trials.sparkSession.createDataFrame(trials.toArrow())
    _, best_no = min(
        (-value, trial_no)
        for value, trial_no in scored.select(score, "trial_no").collect()
    )
    return SearchResult(
        scored.withColumn("is_best", col("trial_no") == best_no), settings[best_no - 1]
    )


def get_family_key(settings: TreeSettings) -> TreeSettings:
    """Return the family's grouping key: the settings with all pruning limits reset."""
    return replace(
        settings,
        max_depth=0,
        min_info_gain=0.0,
        min_impurity_decrease=0.0,
        min_samples_split=2,
    )


def _least_restrictive_settings(members: Sequence[TreeSettings]) -> TreeSettings:
    limits = {
        name: agg_fn(getattr(member, name) for member in members)
        for name, agg_fn in LOOSEST.items()
    }
    return replace(members[0], **limits)


def _build_pruning_spec(run_id: int, settings: TreeSettings) -> PruningSpec:
    constraints = SplitConstraints(
        settings.min_info_gain,
        settings.min_impurity_decrease,
        settings.min_samples_split,
    )
    return PruningSpec(run_id, settings.max_depth, constraints)


def _held_out_rows(examples: DataFrame, subset_by_run: Mapping[int, str]) -> DataFrame:
    """Explode each example into one row per ``run_id`` that is evaluated on its subset."""
    subsets = sorted(set(subset_by_run.values()))
    cases = [
        when(
            col("subset") == subset,
            lit([run_id for run_id, name in subset_by_run.items() if name == subset]),
        )
        for subset in subsets
    ]
    run_ids = coalesce(*cases).cast("array<bigint>")
    return filter_subsets(examples, *subsets).withColumn("run_id", explode(run_ids))


def _with_leaf_counts(
    nodes: DataFrame, examples: DataFrame, eval_subsets: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield batches of trees with their leaf counts, computed for each tree on ``eval_subsets[run_id]``."""
    batches, remaining_capacity = [], 0
    for run_id, node_count in sorted(nodes.groupBy("run_id").count().collect()):
        if node_count > remaining_capacity:
            batches.append({})
            remaining_capacity = NODES_PER_ROUTING
        batches[-1][run_id] = eval_subsets[run_id]
        remaining_capacity -= node_count
    for batch in batches:
        trees = nodes.where(col("run_id").isin(*batch))
        yield trees, count_at_leaves(
            Router(trees).route(_held_out_rows(examples, batch))
        )


def evaluate_settings(
    examples: DataFrame,
    trials: Sequence[tuple[TreeSettings, Holdout]],
    learner: Learner = grow_trees,
    categories: Mapping[int, int] | None = None,
) -> list[TreeEvaluation]:
    """Evaluate each trial, with results identical to training its tree independently.

    All families are trained together, and the held-out rows are routed once through each tree. One row per
    distinct trial is collected to the driver.
    """
    if not trials:
        return []
    distinct_trials = list(dict.fromkeys(trials))
    families: dict[tuple[TreeSettings, Holdout], list[TreeSettings]] = {}
    for settings, holdout in distinct_trials:
        families.setdefault((get_family_key(settings), holdout), []).append(settings)
    fits = [
        Fit(_least_restrictive_settings(members), holdout.train, categories or {})
        for (_, holdout), members in families.items()
    ]
    nodes = learner(examples, fits)

    run_ids = {key: run_id for run_id, key in enumerate(families)}
    pruning_specs = [
        _build_pruning_spec(run_ids[get_family_key(settings), holdout], settings)
        for settings, holdout in distinct_trials
    ]
    evaluations = {}
    with with_settings(examples.sparkSession, WIDE_PASS_SETTINGS):
        for trees, leaf_counts in _with_leaf_counts(
            nodes, examples, [holdout.judged for _, holdout in families]
        ):
            scored = score_pruned_trees(trees, leaf_counts, pruning_specs).collect()
            evaluations |= {
                distinct_trials[spec_index]: TreeEvaluation(*metrics)
                for spec_index, *metrics in scored
            }
    return [evaluations.get(trial, TreeEvaluation()) for trial in trials]


class TreeFamilyCache:
    """Evaluates trials incrementally, training each family's tree on first use.

    ``loosen`` returns the least restrictive settings that may be requested for a trial's family. Each tree is
    cached with its held-out leaf counts, so later trials in the family scan no data. The depth limit bounds its size.
    """

    def __init__(
        self,
        examples: DataFrame,
        holdout: Holdout,
        learner: Learner,
        loosen: Callable[[TreeSettings], TreeSettings],
    ):
        self._examples = examples
        self._holdout = holdout
        self._learner = learner
        self._loosen = loosen
        self._trees: dict[TreeSettings, CountedTree | None] = {}

    def evaluate(self, trials: Sequence[TreeSettings]) -> list[TreeEvaluation]:
        """Evaluate each trial, with results identical to training its tree independently."""
        if uncached := [
            settings
            for settings in dict.fromkeys(map(self._loosen, trials))
            if settings not in self._trees
        ]:
            nodes = self._learner(
                self._examples,
                [Fit(settings, self._holdout.train) for settings in uncached],
            )
            trees_by_run, eval_subsets = {}, [self._holdout.judged] * len(uncached)
            with with_settings(nodes.sparkSession, WIDE_PASS_SETTINGS):
                for tree_batch, leaf_counts in _with_leaf_counts(
                    nodes, self._examples, eval_subsets
                ):
                    trees_by_run |= collect_counted_trees(tree_batch, leaf_counts)
            self._trees |= {
                settings: trees_by_run.get(run_id)
                for run_id, settings in enumerate(uncached)
            }
        trees = [self._trees[self._loosen(trial)] for trial in trials]
        return [
            tree.outcome(_build_pruning_spec(0, trial)) if tree else TreeEvaluation()
            for tree, trial in zip(trees, trials)
        ]
