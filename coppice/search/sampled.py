"""Random and adaptive hyperparameter searches with a fixed trial budget."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from operator import getitem

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED
from coppice.learning.growth import grow_trees
from coppice.learning.settings import Learner, TreeSettings
from coppice.search import parzen
from coppice.search.space import (
    SEARCH_SPACE,
    TRIAL_BUDGET,
    SearchSpace,
    space_schema,
    space_values,
    with_sampled_settings,
)
from coppice.search.trials import (
    LOOSEST,
    TreeFamilyCache,
    Holdout,
    SearchResult,
    evaluate_settings,
    mark_best_trial,
)
from coppice.sources.tables import create_literal_table
from coppice.trees.cuts import OUTCOME_SCHEMA, TreeEvaluation

_DEV_HOLDOUT = Holdout(("train",), "dev")


@dataclass(frozen=True)
class SampledSearch(ABC):
    """Base class for searches that train on the ``train`` subset and evaluate on ``dev``.

    ``score`` builds the metric to maximize from a ``confusion`` column. Each trial stores the metric as
    ``f1_score`` and its negation as ``loss``.
    """

    budget: int = TRIAL_BUDGET
    space: SearchSpace = field(default_factory=lambda: SEARCH_SPACE)
    learner: Learner = grow_trees
    score: Callable[[], Column] = scores.macro_f1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.budget < 1:
            raise ValueError(
                f"A search needs at least one trial, got a budget of {self.budget}."
            )

    @abstractmethod
    def run(self, examples: DataFrame) -> SearchResult:
        """Run ``budget`` trials and return one row per 1-based ``trial_no``, with the best trial flagged."""

    def score_trials(self, examples: DataFrame, trials: DataFrame) -> DataFrame:
        """Add evaluation and score columns to a trials DataFrame of any size with one column per hyperparameter.

        Only distinct settings are collected and evaluated, so their count is bounded by the search space size.
        """
        distinct_settings = [
            self._settings(values)
            for values in sorted(trials.select(*self.space).distinct().collect())
        ]
        scored = self._table(
            examples.sparkSession,
            distinct_settings,
            self._evaluate(examples, distinct_settings),
        )
        return trials.join(broadcast(scored.drop("trial_no")), list(self.space))

    def _settings(self, values: Iterable) -> TreeSettings:
        return TreeSettings(**{"seed": self.seed, **dict(zip(self.space, values))})

    def _evaluate(
        self, examples: DataFrame, trials: Sequence[TreeSettings]
    ) -> dict[TreeSettings, TreeEvaluation]:
        return dict(
            zip(
                trials,
                evaluate_settings(
                    examples, [(trial, _DEV_HOLDOUT) for trial in trials], self.learner
                ),
            )
        )

    def _table(
        self,
        spark: SparkSession,
        trials: Sequence[TreeSettings],
        evaluations: Mapping[TreeSettings, TreeEvaluation],
    ) -> DataFrame:
        rows = [
            (trial_no, *space_values(trial, self.space), *evaluations[trial])
            for trial_no, trial in enumerate(trials, 1)
        ]
        return (
            create_literal_table(
                spark,
                rows,
                f"trial_no int, {space_schema(self.space)}, {OUTCOME_SCHEMA}",
            )
            .withColumns({"dev_rows": scores.scored_rows(), "f1_score": self.score()})
            .withColumn("loss", -col("f1_score"))
        )


@dataclass(frozen=True)
class RandomSearch(SampledSearch):
    """Samples each trial's hyperparameters independently."""

    def run(self, examples: DataFrame) -> SearchResult:
        spark = examples.sparkSession
        trial_nos = spark.range(1, self.budget + 1, numPartitions=1)
        sampled = with_sampled_settings(
            trial_nos, "id", space=self.space, seed=self.seed
        )
        trials = [self._settings(values) for _, *values in sorted(sampled.collect())]
        return mark_best_trial(
            self._table(spark, trials, self._evaluate(examples, trials)),
            trials,
            "f1_score",
        )


@dataclass(frozen=True)
class AdaptiveSearch(SampledSearch):
    """Proposes trials in batches of ``at_a_time``, based on the losses of all previous trials.

    Only proposed settings are evaluated, once each, so cost scales with the budget rather than the search space.
    The first trial in a tree family trains its least restrictive tree, and later trials prune that tree. Startup
    trials do not depend on any loss, so they are evaluated together and share each pass over the data.
    """

    at_a_time: int = 2

    def __post_init__(self):
        super().__post_init__()
        if self.at_a_time < 1:
            raise ValueError(f"at_a_time must be at least 1, got {self.at_a_time}.")

    def run(self, examples: DataFrame) -> SearchResult:
        spark = examples.sparkSession
        rng = np.random.default_rng(self.seed)
        tree_cache = TreeFamilyCache(examples, _DEV_HOLDOUT, self.learner, self._loosen)
        loss_col = -self.score()
        points, trials, evaluations, loss_by_trial = (
            np.empty((0, len(self.space)), int),
            [],
            {},
            {},
        )
        while remaining := self.budget - len(trials):
            losses = np.array([loss_by_trial.get(trial, np.nan) for trial in trials])
            proposed = parzen.propose_points(
                self.space, points, losses, min(self.at_a_time, remaining), rng
            )
            batch = [
                self._settings(map(getitem, self.space.values(), point))
                for point in proposed
            ]
            points, trials = np.vstack([points, proposed]), trials + batch
            if len(trials) < min(parzen.STARTUP_TRIALS, self.budget):
                continue
            if pending := [
                trial for trial in dict.fromkeys(trials) if trial not in evaluations
            ]:
                evaluations |= zip(pending, tree_cache.evaluate(pending))
                loss_rows = (
                    create_literal_table(
                        spark, map(evaluations.get, pending), OUTCOME_SCHEMA
                    )
                    .select(loss_col)
                    .collect()
                )
                loss_by_trial |= {
                    trial: loss for trial, (loss,) in zip(pending, loss_rows)
                }
        return mark_best_trial(
            self._table(spark, trials, evaluations), trials, "f1_score"
        )

    def _loosen(self, settings: TreeSettings) -> TreeSettings:
        limits = {
            name: LOOSEST[name](values)
            for name, values in self.space.items()
            if name in LOOSEST
        }
        return replace(settings, **limits)
