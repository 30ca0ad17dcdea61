"""End-to-end tests for jobs that train and evaluate models from raw lines or logged runs, and their artifacts."""

from collections import Counter
from pathlib import Path

import pytest

from coppice.jobs import training, tuning
from coppice.jobs.deployment import load_deployed_model
from coppice.operators import tracking
from coppice.plans.catalog import QUERIES
from coppice.search.grid import GRID_COLUMNS
from coppice.sources.models import load_model, read_saved_trees
from coppice.sources.tables import read_table, read_tables, table_path
from tests import brute_force, odd_tables
from tests.support import at, collect_sorted_rows, read_table_rows


@pytest.fixture(scope="module")
def examples(medium_dir):
    return brute_force.parse_valid_examples(read_table_rows(medium_dir, "parcel_lines"))


@pytest.fixture
def written(spark, output):
    return lambda name: spark.read.parquet(table_path(output, name))


@pytest.fixture
def held_out_lines(written):
    return lambda: written("examples").join(
        written("test_predictions"), "line_id", "left_semi"
    )


def compute_confusion_matrix(predictions_df) -> list[int]:
    return brute_force.confusion(
        collect_sorted_rows(predictions_df, "cover_type", "prediction")
    )


def test_onehot_trees_outperform_baseline(
    spark, medium_dir, output, examples, written, held_out_lines
):
    report_df = training.train_on_flags(
        spark, table_path(medium_dir, "parcel_lines"), output
    )
    baseline, shallow, tuned = sorted(report_df.collect())
    for row in (baseline, shallow, tuned):
        assert row.confusion == compute_confusion_matrix(
            written("test_predictions").where(f"model = '{row.model}'")
        )
        assert row.train_rows + sum(row.confusion) == row.used_rows == len(examples)
        assert row.weighted_f1 == pytest.approx(brute_force.weighted_f1(row.confusion))
    assert 0.2 <= baseline.weighted_f1 <= 0.35
    assert shallow.weighted_f1 >= 0.5
    assert tuned.weighted_f1 >= 0.6

    validation_scores_df = written("validation_scores")
    assert collect_sorted_rows(
        validation_scores_df.where("is_best"), *GRID_COLUMNS
    ) == collect_sorted_rows(report_df.dropna(), *GRID_COLUMNS)
    assert (
        collect_sorted_rows(validation_scores_df, "used_rows")
        == [(tuned.train_rows,)] * 16
    )
    assert written("quarantined_lines").count() == len(
        read_table_rows(medium_dir, "parcel_lines")
    ) - len(examples)
    report_names = ("preview", "column_summary", "shallow_description", "class_metrics")
    assert [written(name).count() for name in report_names] == [5, 55, 1, 21]
    assert sum(
        row.importance for row in written("shallow_importances").collect()
    ) == pytest.approx(1)
    assert (
        compute_confusion_matrix(
            load_deployed_model(spark, output).score(held_out_lines(), "cover_type")
        )
        == tuned.confusion
    )


def test_categorical_training_accounts_for_every_line(
    spark, medium_dir, output, examples, written, held_out_lines
):
    [row] = training.train_on_categories(
        spark, table_path(medium_dir, "parcel_lines"), output
    ).collect()
    assert row.used_rows == sum(
        None not in brute_force.decode(features) for features, _ in examples
    )
    assert row.used_rows == row.train_rows + row.skipped_rows + sum(row.confusion)
    assert 0 <= row.skipped_rows < 10
    assert row.confusion == compute_confusion_matrix(written("test_predictions"))
    assert row.weighted_f1 >= 0.6
    assert written("validation_scores").count() == 16

    scored_df = load_deployed_model(spark, output).score(held_out_lines(), "line_id")
    assert collect_sorted_rows(
        scored_df, "line_id", "prediction"
    ) == collect_sorted_rows(written("test_predictions"), "line_id", "prediction")


def test_tuned_model_is_logged_and_published(
    spark, medium_dir, output, examples, written, held_out_lines
):
    [row] = tuning.search_and_publish(
        spark, table_path(medium_dir, "parcel_lines"), output
    ).collect()
    class_sizes = Counter(label for _, label in examples).values()
    assert row.train_rows == sum(4 * size // 5 for size in class_sizes)
    assert (
        row.train_rows + row.dev_rows
        == sum(24 * size // 25 for size in class_sizes)
        == len(examples) - row.test_rows
    )
    assert row.confusion == compute_confusion_matrix(written("test_predictions"))
    assert row.test_macro_f1 >= 0.45

    runs_df, metrics_df, nodes_df = read_tables(
        spark, output, "runs", "run_metrics", "tree_nodes"
    )
    [best_trial] = tracking.get_best_trials(
        tracking.scored_trials(runs_df, metrics_df)
    ).collect()
    [final_run] = (
        tracking.get_latest_runs(runs_df, metrics_df, nodes_df)
        .where("has_tree")
        .collect()
    )
    assert (best_trial.scored_trials, best_trial.f1_score) == (
        row.trials,
        row.dev_macro_f1,
    )
    assert (final_run.run_name, final_run.test_f1) == (row.run_name, row.test_macro_f1)

    published_model = load_model(spark, f"{output}/production", final_run.run_id)
    assert (
        compute_confusion_matrix(published_model.score(held_out_lines(), "cover_type"))
        == row.confusion
    )


def test_refit_uses_defaults_for_unparseable_logged_params(
    spark, odd_dir, tmp_path, output
):
    trial = {
        "experiment_id": 1,
        "parent_run_id": 9,
        "run_status": "FINISHED",
        "started_at": at(0),
    }
    # Synthetic data: hyperparameters deliberately logged in nonstandard formats.
    raw_params = {
        "max_depth": "None",
        "criterion": " 1 ",
        "min_impurity_decrease": "0.0099999",
    }
    tracking_tables = {
        "runs": [
            trial | {"run_id": 1},
            trial | {"run_id": 2},
            trial | {"run_id": 3, "run_status": "KILLED"},
        ],
        "run_params": [
            {"run_id": 1, "param_name": name, "param_value": text}
            for name, text in raw_params.items()
        ],
        "run_metrics": [
            {
                "run_id": run_id,
                "metric_name": "f1_score",
                "metric_value": value,
                "logged_at": at(0),
            }
            for run_id, value in [(1, 0.5), (2, 0.5), (3, 0.9)]
        ],
    }
    parcels_df = read_table(spark, odd_dir, "parcels")
    [row] = tuning.refit_best_trial(
        parcels_df, odd_tables.write(tmp_path, tracking_tables), output
    ).collect()
    assert row[:5] == (1, 20, "best", "entropy", 0.01)
    assert collect_sorted_rows(
        read_table(spark, output, "run_metrics"), "metric_value"
    ) == [(row.macro_f1,)]
    assert collect_sorted_rows(
        read_saved_trees(spark, output).where("node_no = 0"), "raw_count"
    ) == [(row.train_rows,)]
    assert not Path(output, "production").exists()


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "bin_thresholds_approx": 0,
        "feature_cardinality_approx": 56,
        "split_stratified_exact": 0,
        "split_nested_union_audit": 0,
        "baseline_predict": 0,
        "trials_vs_baseline": 0,
        "tree_fit_exhaustive": 0,
        "tree_fit_categorical": 0,
        "fit_and_predict_rows": 0,
        "random_forest_holdout": 2,
        "grid_search_trials": 16,
        "run_queued_trials": 0,
        "refit_best_logged_trial": 0,
        "onehot_tree_job": 3,
        "categorical_tree_job": 1,
        "search_and_publish_job": 1,
        "train_register_score_job": 0,
        "retrain_and_challenge": 0,
        "categorical_model_serving_job": 0,
        "permutation_importances": 0,
    }.items(),
)
def test_queries_handle_empty_tables(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == rows
