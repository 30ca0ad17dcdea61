"""Experiment tracking reports on logged runs and hyperparameter searches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import tracking
from coppice.sources.folders import new_scratch_path
from coppice.sources.inbox import backfill
from coppice.sources.tables import read_table, read_tables
from coppice.streaming.tracker import (
    track_latest_metrics,
    track_leaderboard,
    track_run_scores,
)


def _read_scored_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracking.scored_trials(*read_tables(spark, data_dir, "runs", "run_metrics"))


def trials_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per finished trial from the tracker's string parameters and metric log."""
    return tracking.build_trials_table(
        *read_tables(spark, data_dir, "runs", "run_params", "run_metrics")
    )


def best_trial_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each search."""
    return tracking.get_best_trials(_read_scored_trials(spark, data_dir))


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running minimum loss of each search to show when it plateaued."""
    return tracking.loss_history(_read_scored_trials(spark, data_dir))


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trial scores by max depth and split criterion across all searches."""
    return tracking.summarize_setting_effects(
        _read_scored_trials(spark, data_dir), read_table(spark, data_dir, "run_params")
    )


def latest_run_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per experiment and run name, with its test score and whether it saved a model."""
    return tracking.get_latest_runs(
        *read_tables(spark, data_dir, "runs", "run_metrics", "tree_nodes")
    )


def latest_metrics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest value per run and metric from the metric log in micro-batches."""
    output = output or new_scratch_path(spark, "latest-metrics")
    return backfill(
        spark,
        data_dir,
        ["run_metrics"],
        output,
        partial(track_latest_metrics, output=output),
    )


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each run's accuracy and F1 scores incrementally as its predictions arrive."""
    output = output or new_scratch_path(spark, "run-scores")
    return backfill(
        spark,
        data_dir,
        ["trial_predictions"],
        output,
        partial(track_run_scores, output=output),
    )


def stream_trial_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three trials of each search as metrics are logged."""
    output = output or new_scratch_path(spark, "leaderboard")
    job = partial(track_leaderboard, read_table(spark, data_dir, "runs"), output=output)
    return backfill(spark, data_dir, ["run_metrics"], output, job)
