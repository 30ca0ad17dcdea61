"""Tests for hyperparameter search: trials that share a tree must score exactly like standalone fits."""

import math
from collections import Counter

import numpy as np
import pytest

from coppice.functions import scores
from coppice.jobs import tuning
from coppice.learning.growth import grow_trees
from coppice.learning.settings import TreeSettings
from coppice.operators.tracking import build_trials_table
from coppice.plans import searches
from coppice.search import parzen
from coppice.search.grid import GRID_COLUMNS, build_settings_grid
from coppice.search.sampled import AdaptiveSearch, RandomSearch
from coppice.search.space import SEARCH_SPACE, is_numeric_range, with_sampled_settings
from coppice.search.trials import Holdout, evaluate_settings, mark_best_trial
from coppice.session import run_concurrently
from coppice.sources.run_log import RunLog
from coppice.sources.tables import read_table, read_tables, create_literal_table
from coppice.trees.cuts import CountedTree
from tests import brute_force
from tests.support import (
    make_examples_df,
    make_noisy_rows,
    collect_sorted_rows,
    read_table_rows,
    read_valid_examples,
)

ROWS = make_noisy_rows()
TRAIN, DEV = ROWS[:180], ROWS[180:]
DEV_HOLDOUT = Holdout(("train",), "dev")


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples_df(spark, ROWS, ["train"] * len(TRAIN) + ["dev"] * len(DEV))


@pytest.fixture(scope="module")
def grid(spark, small_dir, tmp_path_factory):
    """Return the trials and output directory of an uninterrupted grid search."""
    output_dir = str(tmp_path_factory.mktemp("grid"))
    return (
        tuning.tune_on_validation(read_table(spark, small_dir, "parcels"), output_dir),
        output_dir,
    )


@pytest.fixture
def recording_learner():
    def learner(examples, fits):
        learner.calls.append([fit.settings for fit in fits])
        return grow_trees(examples, fits)

    learner.calls = []
    return learner


def compute_standalone_fit_metrics(settings: TreeSettings) -> tuple:
    nodes = {path: node for path, *node in brute_force.grow_tree(TRAIN, settings)}
    leaves = [
        counts for feature_index, _, counts in nodes.values() if feature_index is None
    ]

    def predict(values, path: str = "") -> int:
        feature_index, threshold, counts = nodes[path]
        if feature_index is None:
            return 1 + counts.index(max(counts))
        return predict(
            values, path + ("L" if values[feature_index] <= threshold else "R")
        )

    confusion = brute_force.confusion((label, predict(values)) for values, label in DEV)
    return (
        max(map(len, nodes)),
        len(leaves),
        len(TRAIN),
        sum(map(max, leaves)),
        confusion,
    )


def test_pruned_shared_trees_match_standalone_brute_force_fits(
    examples, recording_learner
):
    param_grid = build_settings_grid(
        criterion=("gini", "entropy"),
        max_bins=(None, 5),
        max_depth=(0, 2, 6),
        min_info_gain=(0.0, 0.06),
        min_impurity_decrease=(0.0, 0.02),
        min_samples_split=(2, 40),
    )
    outcomes = evaluate_settings(
        examples,
        [(settings, DEV_HOLDOUT) for settings in param_grid],
        recording_learner,
    )
    assert outcomes == [
        compute_standalone_fit_metrics(settings) for settings in param_grid
    ]
    assert [len(call) for call in recording_learner.calls] == [4]


def test_pruned_random_tree_matches_standalone_fit(examples):
    pruned = (
        TreeSettings(max_depth=4, splitter="random", min_impurity_decrease=0.01),
        DEV_HOLDOUT,
    )
    unpruned = TreeSettings(splitter="random"), DEV_HOLDOUT
    assert evaluate_settings(examples, [pruned, unpruned])[:1] == evaluate_settings(
        examples, [pruned]
    )


@pytest.mark.parametrize("strategy", [RandomSearch, AdaptiveSearch])
def test_search_uses_custom_budget_space_learner_and_metric(
    examples, recording_learner, strategy
):
    space = {
        "max_depth": (1, 2, 3, 4),
        "min_samples_split": (2, 30, 60),
        "criterion": ("entropy",),
    }
    trials, best_settings = strategy(25, space, recording_learner, scores.accuracy).run(
        examples
    )
    trials = sorted(trials.collect())
    assert [trial.trial_no for trial in trials] == list(range(1, 26))
    assert len(recording_learner.calls) == 1
    for trial in trials:
        *_, confusion = compute_standalone_fit_metrics(
            TreeSettings(**{name: trial[name] for name in space})
        )
        assert trial.loss == pytest.approx(-sum(confusion[::8]) / len(DEV))

    best_trial = min(trials, key=lambda trial: trial.loss)
    assert [trial for trial in trials if trial.is_best] == [best_trial]
    assert best_settings == TreeSettings(**{name: best_trial[name] for name in space})


@pytest.mark.parametrize("budget", [2, 30])
def test_adaptive_search_evaluates_only_proposed_points_in_large_space(
    examples, monkeypatch, budget
):
    evaluated = []
    original_outcome = CountedTree.outcome
    monkeypatch.setattr(
        CountedTree,
        "outcome",
        lambda tree, settings: evaluated.append(settings)
        or original_outcome(tree, settings),
    )
    gains = [step / 10**5 for step in range(10**4)]
    space = {
        "max_depth": range(1, 21),
        "min_samples_split": range(2, 502),
        "min_info_gain": gains,
    }
    trials = AdaptiveSearch(budget, space).run(examples).trials
    assert trials.count() == budget
    assert len(evaluated) == trials.select(*space).distinct().count()


def test_adaptive_search_converges_to_high_scoring_settings(spark, small_dir):
    trials = sorted(searches.adaptive_search_trials(spark, small_dir).collect())
    random_scores = [
        trial.macro_f1
        for trial in searches.random_search_trials(spark, small_dir).collect()
    ]
    assert len(trials) == 1000
    assert np.median([trial.macro_f1 for trial in trials[500:]]) >= np.quantile(
        random_scores, 0.9
    )


@pytest.mark.parametrize("arguments", [{"budget": 0}, {"at_a_time": 0}])
def test_search_rejects_zero_budget_or_batch_size(arguments):
    with pytest.raises(ValueError):
        AdaptiveSearch(**arguments)


@pytest.mark.parametrize("seed", range(5))
def test_proposals_find_optimum_of_880_points_within_150_trials(seed):
    rng = np.random.default_rng(seed)
    optimum = np.array([11, 0, 1, 2])
    points = np.empty((0, 4), int)
    losses = np.empty(0)
    while len(points) < 150:
        points = np.vstack(
            [points, parzen.propose_points(SEARCH_SPACE, points, losses, 2, rng)]
        )
        losses = np.abs(points - optimum).sum(axis=1)
    assert losses.min() == 0


def test_sampling_is_quantized_uniform_for_ranges_and_uniform_for_choices(spark):
    samples = with_sampled_settings(spark.range(20_000), "id").toArrow().to_pydict()
    for name, values in SEARCH_SPACE.items():
        weights = [
            0.5 if is_numeric_range(values) and value in (values[0], values[-1]) else 1
            for value in values
        ]
        counts = Counter(samples[name])
        assert set(counts) == set(values)
        for value, weight in zip(values, weights):
            expected = 20_000 * weight / sum(weights)
            assert abs(counts[value] - expected) <= 5 * math.sqrt(expected)


def test_marked_trials_support_concurrent_reads(spark):
    matrices = np.random.default_rng(0).integers(99, size=(300, 49)).tolist()
    trials = create_literal_table(
        spark, enumerate(matrices, 1), "trial_no int, confusion array<bigint>"
    )
    marked_df = mark_best_trial(
        trials.withColumn("f1", scores.macro_f1()), [TreeSettings()] * 300, "f1"
    ).trials
    for rows in run_concurrently(
        spark, *[lambda: marked_df.select("trial_no", "f1").collect()] * 8
    ):
        assert [f1 for _, f1 in sorted(rows)] == pytest.approx(
            list(map(brute_force.macro_f1, matrices))
        )


def test_grid_search_marks_best_trial_and_refits_on_all_rows(spark, small_dir, grid):
    trials = sorted(grid[0].collect())
    output_dir = grid[1]
    num_examples = len(read_valid_examples(small_dir))
    assert len({tuple(trial[name] for name in GRID_COLUMNS) for trial in trials}) == 16
    for trial in trials:
        assert trial.depth <= trial.max_depth
        assert (
            trial.train_rows + sum(trial.confusion) == trial.used_rows == num_examples
        )
        assert trial.weighted_f1 == pytest.approx(
            brute_force.weighted_f1(trial.confusion)
        )
    best_trial = max(trials, key=lambda trial: trial.weighted_f1)
    assert [trial for trial in trials if trial.is_best] == [best_trial]
    assert (
        RunLog(spark, output_dir)
        .find_model("best_tree")
        .nodes.where("node_no = 0")
        .first()
        .raw_count
        == num_examples
    )

    logged_params = dict(searches.best_model_parameters(spark, small_dir).collect())
    param_names = ("max_depth", "max_bins", "criterion", "min_info_gain")
    assert [logged_params[name] for name in param_names] == [
        str(best_trial[name]) for name in GRID_COLUMNS
    ]


def test_interrupted_grid_search_keeps_completed_trials(
    spark, small_dir, output, grid, recording_learner
):
    def interrupting_learner(examples, fits):
        if len(recording_learner.calls) == 6:
            raise InterruptedError
        return recording_learner(examples, fits)

    parcels = read_table(spark, small_dir, "parcels")
    assert (
        tuning.continue_grid_search(
            parcels, output, max_trials=8, learner=recording_learner
        ).count()
        == 8
    )
    with pytest.raises(InterruptedError):
        tuning.continue_grid_search(parcels, output, learner=interrupting_learner)
    for _ in range(2):
        resumed_df = tuning.continue_grid_search(
            parcels, output, learner=recording_learner
        )
    assert [
        [settings.max_depth for settings in call] for call in recording_learner.calls
    ] == [[1]] * 4 + [[20]] * 4
    assert collect_sorted_rows(resumed_df, "trial_no", "attempt") == list(
        enumerate([1] * 8 + [2] * 4 + [3] * 4, 1)
    )
    assert collect_sorted_rows(resumed_df.drop("attempt")) == collect_sorted_rows(
        grid[0], *resumed_df.drop("attempt").columns
    )


def test_folds_cover_every_row_once_for_every_setting(spark, odd_dir):
    folds_by_setting = {}
    for row in sorted(searches.cross_validation_trials(spark, odd_dir).collect()):
        folds_by_setting.setdefault(row[: len(GRID_COLUMNS)], []).append(row)
    assert len(folds_by_setting) == 16
    for folds in folds_by_setting.values():
        assert [row.fold for row in folds] == [1, 2, 3]
        assert (
            sum(sum(row.confusion) for row in folds)
            == folds[0].used_rows
            == len(read_valid_examples(odd_dir))
        )
        assert folds[0].mean_f1 == pytest.approx(
            np.mean([brute_force.weighted_f1(row.confusion) for row in folds])
        )
    best_scores = [
        row.mean_f1
        for folds in folds_by_setting.values()
        for row in folds
        if row.is_best
    ]
    assert (
        best_scores
        == [max(folds[0].mean_f1 for folds in folds_by_setting.values())] * 3
    )


def test_trials_round_trip_through_run_log(spark, medium_dir, output):
    trials = tuning.search_hyperparameters(
        read_table(spark, medium_dir, "parcels"), output, RandomSearch()
    )
    logged_df = build_trials_table(
        *read_tables(spark, output, "runs", "run_params", "run_metrics")
    )
    assert trials.count() == 1000
    assert collect_sorted_rows(logged_df, *SEARCH_SPACE, "loss") == collect_sorted_rows(
        trials, *SEARCH_SPACE, "loss"
    )

    [best_trial] = trials.where("is_best").collect()
    assert best_trial.f1_score == pytest.approx(
        brute_force.macro_f1(best_trial.confusion)
    )
    assert best_trial.f1_score >= 0.55


def test_queue_fills_remaining_budget_and_runs_each_trial_once(spark, odd_dir, output):
    runs, parcels = read_tables(spark, odd_dir, "runs", "parcels")
    num_finished = sum(
        (run["parent_run_id"], run["run_status"]) == (40, "FINISHED")
        for run in read_table_rows(odd_dir, "runs")
    )
    for budget in (num_finished + 5, num_finished + 60):
        queue = tuning.requeue_searches(runs, output, budget)
        finished_df = tuning.run_queue(queue, parcels, output)
        assert collect_sorted_rows(queue, "search_id", "trial_no") == [
            (40, trial_no) for trial_no in range(num_finished + 1, budget + 1)
        ]
        assert collect_sorted_rows(finished_df, *queue.columns) == collect_sorted_rows(
            queue
        )

    search_rows = collect_sorted_rows(
        searches.random_search_trials(spark, odd_dir), *SEARCH_SPACE, "loss"
    )
    loss_by_settings = {tuple(settings): loss for *settings, loss in search_rows}
    loss_pairs = [
        (loss, loss_by_settings.get(tuple(settings)))
        for *settings, loss in collect_sorted_rows(finished_df, *SEARCH_SPACE, "loss")
    ]
    assert {
        queue_loss == search_loss
        for queue_loss, search_loss in loss_pairs
        if search_loss is not None
    } == {True}


def test_adaptive_search_fits_startup_trials_in_one_batch(examples, recording_learner):
    AdaptiveSearch(22, {**SEARCH_SPACE, "max_depth": (1, 2)}, recording_learner).run(
        examples
    )
    assert [len(call) for call in recording_learner.calls] == [4]


def test_grid_search_packs_rows_once_per_attempt(spark, small_dir, output, monkeypatch):
    pack_calls = []
    monkeypatch.setattr(
        "coppice.learning.growth.over_all_cores", lambda df: pack_calls.append(df) or df
    )
    assert (
        tuning.continue_grid_search(
            read_table(spark, small_dir, "parcels"), output, max_trials=4
        ).count()
        == 4
    )
    assert len(pack_calls) == 1


def test_grid_search_refit_reuses_packed_rows(spark, small_dir, output, monkeypatch):
    pack_calls = []
    monkeypatch.setattr(
        "coppice.learning.growth.over_all_cores", lambda df: pack_calls.append(df) or df
    )
    assert (
        tuning.tune_on_validation(
            read_table(spark, small_dir, "parcels"), output
        ).count()
        == 16
    )
    assert len(pack_calls) == 1
