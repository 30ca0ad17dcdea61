"""Tests that tuned and released models meet their quality thresholds on held-out data."""

import pytest

from coppice.jobs.tuning import refit_best_trial
from coppice.operators.tracking import parse_logged_settings
from coppice.plans import registry, searches
from coppice.sources.tables import read_table, read_tables, write_tables
from tests.support import read_table_rows


def compute_field_check_accuracy(data_dir: str, predictions: dict[int, int]) -> float:
    """Return the accuracy of predictions, keyed by message ID, against valid field checks for the same parcels."""
    parcel_id_by_message = {
        row["message_id"]: row["parcel_id"]
        for row in read_table_rows(data_dir, "parcel_feed")
    }
    labels_by_parcel = {}
    for check in read_table_rows(data_dir, "field_checks"):
        if check["cover_type"] in range(1, 8):
            labels_by_parcel.setdefault(check["parcel_id"], []).append(
                check["cover_type"]
            )
    is_correct = [
        label == prediction
        for message_id, prediction in predictions.items()
        for label in labels_by_parcel.get(parcel_id_by_message[message_id], ())
    ]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize(
    ("query", "score"),
    [
        (searches.grid_search_trials, "weighted_f1"),
        (searches.cross_validation_trials, "mean_f1"),
    ],
)
def test_best_grid_search_trial_meets_f1_threshold(spark, medium_dir, query, score):
    best_trial = query(spark, medium_dir).where("is_best").first()
    assert best_trial.max_depth == 20 and best_trial[score] >= 0.6


def test_refitted_trial_with_best_splitter_meets_f1_threshold(
    spark, medium_dir, tmp_path, output
):
    runs_df, params_df, metrics_df = read_tables(
        spark, medium_dir, "runs", "run_params", "run_metrics"
    )
    trials_df = runs_df.join(
        parse_logged_settings(params_df).where("splitter = 'best'"),
        "run_id",
        "left_semi",
    )
    write_tables(
        str(tmp_path), runs=trials_df, run_params=params_df, run_metrics=metrics_df
    )
    [row] = refit_best_trial(
        read_table(spark, medium_dir, "parcels"), str(tmp_path), output
    ).collect()
    assert row.splitter == "best" and row.macro_f1 >= 0.4


def test_retrained_tree_meets_f1_threshold(spark, medium_dir):
    assert (
        registry.retrain_and_challenge(spark, medium_dir)
        .where("model = 'retrained'")
        .first()
        .macro_f1
        >= 0.5
    )


def test_released_tree_meets_accuracy_threshold(spark, medium_dir):
    scored_df = registry.train_register_score_job(spark, medium_dir)
    assert (
        compute_field_check_accuracy(
            medium_dir, dict(scored_df.select("message_id", "prediction").collect())
        )
        >= 0.55
    )


def test_released_categorical_tree_meets_accuracy_thresholds(spark, medium_dir):
    scored_rows = (
        registry.categorical_model_serving_job(spark, medium_dir)
        .where("outcome = 'scored'")
        .collect()
    )
    labels = {
        row["parcel_id"]: row["cover_type"]
        for row in read_table_rows(medium_dir, "parcels")
    }
    is_correct = [
        row.prediction == labels[row.row_id]
        for row in scored_rows
        if row.source == "train"
    ]
    assert sum(is_correct) >= 0.75 * len(is_correct)
    assert (
        compute_field_check_accuracy(
            medium_dir,
            {row.row_id: row.prediction for row in scored_rows if row.source == "feed"},
        )
        >= 0.55
    )
