"""Hyperparameter tuning jobs that persist their trials and best models."""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED
from coppice.jobs.ingest import load_for_training
from coppice.learning.fitting import fit_model
from coppice.learning.growth import TreeGrower
from coppice.learning.settings import Fit, Learner, TreeSettings
from coppice.operators import tracking
from coppice.operators.compact import held_compactly
from coppice.operators.evaluation import compute_confusion_matrices
from coppice.operators.examples import assemble_feature_array, filter_trainable
from coppice.operators.splits import (
    TRAIN_DEV_TEST,
    assign_folds,
    assign_holdout,
    filter_subsets,
    stratify,
)
from coppice.operators.tracking import DEPLOYED_RUN_NAME, TEST_METRIC
from coppice.schema import LABEL
from coppice.search.grid import (
    GRID_COLUMNS,
    GRID_SCHEMA,
    TREE_GRID,
    build_cv_holdouts,
    score_grid,
    search_grid,
)
from coppice.search.sampled import AdaptiveSearch, RandomSearch, SampledSearch
from coppice.search.space import (
    SEARCH_SPACE,
    TRIAL_BUDGET,
    space_schema,
    space_values,
    with_sampled_settings,
)
from coppice.search.trials import Holdout, get_family_key
from coppice.session import WIDE_PASS_SETTINGS, cached, run_concurrently, with_settings
from coppice.sources.production import Production
from coppice.sources.run_log import RunLog
from coppice.sources.tables import (
    append_rows,
    read_or_empty,
    read_table,
    create_literal_table,
    write_table,
)
from coppice.trees.model import Model

_VALIDATION_HOLDOUT = Holdout(("train",), "validation")

_GRID_TRIAL_SCHEMA = f"trial_no int, {GRID_SCHEMA}, attempt int, confusion array<bigint>, weighted_f1 double"
_QUEUE_SCHEMA = f"search_id bigint, trial_no int, {space_schema()}"
_FINISHED_SCHEMA = f"{_QUEUE_SCHEMA}, f1_score double, loss double"
_TEST_SCHEMA = f"{space_schema()}, train_rows bigint, test_rows bigint, confusion array<bigint>, macro_f1 double"


def _examples(parcels: DataFrame) -> DataFrame:
    return assemble_feature_array(filter_trainable(parcels), "parcel_id")


def _search_and_refit(
    examples: DataFrame, holdouts: Sequence[Holdout], output: str
) -> DataFrame:
    log = RunLog(examples.sparkSession, output)
    with TreeGrower(
        [subset for holdout in holdouts for subset in holdout.train]
    ) as grower:
        search_result = search_grid(examples, holdouts, learner=grower)
        model = fit_model(examples, Fit(search_result.best), grower)
    log.log_fit(DEPLOYED_RUN_NAME, model, search_result.best)
    return write_table(search_result.trials, output, "trials")


def tune_on_validation(
    parcels: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a grid search on one validation split, write ``trials``, and log the best model refitted on all rows."""
    examples = assign_holdout(_examples(parcels), "parcel_id", "validation", seed=seed)
    return _search_and_refit(examples, [_VALIDATION_HOLDOUT], output)


def tune_with_cross_validation(
    parcels: DataFrame, output: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a cross-validated grid search, write ``trials``, and log the best model refitted on all rows."""
    examples = assign_folds(_examples(parcels), "parcel_id", folds, seed)
    return _search_and_refit(examples, build_cv_holdouts(folds), output)


def continue_grid_search(
    parcels: DataFrame,
    output: str,
    max_trials: int | None = None,
    learner: Learner | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resume a grid search, running up to ``max_trials`` trials that are missing from the ``trials`` table.

    Trials with the same depth and family are scored together by pruning one tree, and are written before the next
    tree is trained. Each row records the ``attempt`` that wrote it. Unless a custom ``learner`` is given, all trees
    in an attempt reuse the same packed rows. Returns the updated ``trials`` table.
    """
    read_trials = partial(
        read_or_empty, parcels.sparkSession, output, "trials", _GRID_TRIAL_SCHEMA
    )
    attempt_by_trial = dict(read_trials().select("trial_no", "attempt").collect())
    attempt = lit(1 + max(attempt_by_trial.values(), default=0))
    pending = [
        trial for trial in enumerate(TREE_GRID, 1) if trial[0] not in attempt_by_trial
    ][:max_trials]
    examples = assign_holdout(_examples(parcels), "parcel_id", "validation", seed=seed)
    with (
        with_settings(parcels.sparkSession, WIDE_PASS_SETTINGS),
        cached(filter_subsets(examples, _VALIDATION_HOLDOUT.judged)),
        TreeGrower() as grower,
    ):
        for _, trial_group in groupby(
            pending, key=lambda trial: (trial[1].max_depth, get_family_key(trial[1]))
        ):
            scored = score_grid(
                examples, dict(trial_group), [_VALIDATION_HOLDOUT], learner or grower
            )
            finished = scored.select(
                "trial_no",
                *GRID_COLUMNS,
                attempt.alias("attempt"),
                "confusion",
                "weighted_f1",
            )
            append_rows(finished.coalesce(1), output, "trials")
    return read_trials()


def _split_for_search(parcels: DataFrame, seed: int) -> DataFrame:
    return stratify(_examples(parcels), "parcel_id", TRAIN_DEV_TEST, seed)


def search_hyperparameters(
    parcels: DataFrame, output: str, search: SampledSearch
) -> DataFrame:
    """Run a search on a stratified split, write its ``trials`` and log them as runs.

    ``search`` defines the trial budget, search space, learner and scoring metric.
    """
    spark = parcels.sparkSession
    log = RunLog(spark, output)
    trials = search.run(_split_for_search(parcels, search.seed)).trials
    return run_concurrently(
        spark,
        partial(write_table, trials, output, "trials"),
        partial(log.log_search, trials),
    )[0]


def requeue_searches(
    runs: DataFrame, output: str, budget: int = TRIAL_BUDGET, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append the missing trials of unfinished searches to ``trial_queue``, skipping any already queued."""
    read_queue = partial(
        read_or_empty, runs.sparkSession, output, "trial_queue", _QUEUE_SCHEMA
    )
    unqueued = tracking.find_missing_trials(runs, budget).join(
        read_queue(), ["search_id", "trial_no"], "left_anti"
    )
    append_rows(
        with_sampled_settings(unqueued, "search_id", "trial_no", seed=seed),
        output,
        "trial_queue",
    )
    return read_queue()


def run_queue(
    queue: DataFrame, parcels: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Score the queued trials missing from ``finished_trials``, append the results, and return that table.

    Trials from all searches are scored together, using one tree per family.
    """
    read_finished = partial(
        read_or_empty, queue.sparkSession, output, "finished_trials", _FINISHED_SCHEMA
    )
    pending = queue.join(read_finished(), ["search_id", "trial_no"], "left_anti")
    scored = RandomSearch(seed=seed).score_trials(
        _split_for_search(parcels, seed), pending
    )
    append_rows(
        scored.select(*queue.columns, "f1_score", "loss"), output, "finished_trials"
    )
    return read_finished()


def _refit_and_test(
    examples: DataFrame, id_column: str, settings: TreeSettings, log: RunLog
) -> tuple[Model, DataFrame]:
    """Fit on ``train``, write ``test_predictions`` and log the run. Return the logged model and its test metrics."""
    model = fit_model(examples, Fit(settings, ("train",)))
    scored = model.with_probabilities(model.predict(filter_subsets(examples, "test")))
    predictions = write_table(
        scored.select(id_column, LABEL, "prediction", "probability"),
        log.folder,
        "test_predictions",
    )
    metrics = (
        compute_confusion_matrices(predictions)
        .select(
            zeroifnull(model.nodes.agg(F.max("raw_count")).scalar()).alias(
                "train_rows"
            ),
            scores.scored_rows().alias("test_rows"),
            "confusion",
            scores.macro_f1().alias("macro_f1"),
        )
        .first()
    )
    logged_model = log.log_fit(
        DEPLOYED_RUN_NAME, model, settings, {TEST_METRIC: metrics.macro_f1}
    )
    return logged_model, create_literal_table(
        log.spark, [(*space_values(settings), *metrics)], _TEST_SCHEMA
    )


def refit_best_trial(
    parcels: DataFrame, tracker_dir: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refit and test the tracker's best trial, and log the model as a new run in ``output``.

    Missing or unparseable hyperparameters fall back to their defaults. The result is empty if no trial has a score.
    """
    spark = parcels.sparkSession
    log = RunLog(spark, output)
    tracker_tables = [
        read_table(spark, tracker_dir, name)
        for name in ("runs", "run_params", "run_metrics")
    ]
    best = (
        tracking.build_trials_table(*tracker_tables)
        .where("f1_score IS NOT NULL")
        .orderBy("loss", "run_id")
        .first()
    )
    if best is None:
        return create_literal_table(spark, [], f"trial_id bigint, {_TEST_SCHEMA}")
    settings = TreeSettings(
        **{name: best[name] for name in SEARCH_SPACE if best[name] is not None},
        seed=seed,
    )
    with held_compactly(_examples(parcels)) as examples:
        _, metrics = _refit_and_test(
            stratify(examples, "parcel_id", TRAIN_DEV_TEST, seed),
            "parcel_id",
            settings,
            log,
        )
    return metrics.select(lit(best.run_id).cast("bigint").alias("trial_id"), "*")


def search_and_publish(
    spark: SparkSession,
    input_path: str,
    output: str,
    budget: int = TRIAL_BUDGET,
    publish: bool = True,
    strategy: type[SampledSearch] = AdaptiveSearch,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the end-to-end pipeline: ingest, tune, refit with the best settings, test once, log and publish.

    Writes ``examples``, ``quarantined_lines``, ``test_predictions``, the tracking tables (the search, its trials
    and the final run) and a single-row ``report``, which is returned. If ``publish`` is set, the model is also
    copied to its run directory under ``production`` and deployed there.
    """
    log = RunLog(spark, output)
    parcels = load_for_training(spark, input_path, output)
    examples = stratify(
        assemble_feature_array(parcels, "line_id"), "line_id", TRAIN_DEV_TEST, seed
    )
    trials, best_settings = strategy(budget, seed=seed).run(examples)
    (model, metrics), best_trial, _ = run_concurrently(
        spark,
        partial(_refit_and_test, examples, "line_id", best_settings, log),
        trials.where("is_best").first,
        partial(log.log_search, trials),
    )
    if publish:
        Production(spark, f"{output}/production").publish_model(
            DEPLOYED_RUN_NAME, model
        )
    report = metrics.select(
        lit(DEPLOYED_RUN_NAME).alias("run_name"),
        lit(budget).alias("trials"),
        "train_rows",
        lit(best_trial.dev_rows).cast("bigint").alias("dev_rows"),
        "test_rows",
        *SEARCH_SPACE,
        lit(best_trial.f1_score).alias("dev_macro_f1"),
        "confusion",
        col("macro_f1").alias("test_macro_f1"),
    )
    return write_table(report, output, "report")
