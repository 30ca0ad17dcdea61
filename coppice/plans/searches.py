"""Queries for decision tree hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coppice.jobs import tuning
from coppice.operators.tracking import find_deployed_run
from coppice.search.grid import GRID_COLUMNS, TREE_GRID
from coppice.search.sampled import AdaptiveSearch, RandomSearch, SampledSearch
from coppice.search.space import SEARCH_SPACE
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import read_table, read_tables, table_path


def grid_search_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the 16 grid configurations on one validation split and flag the best."""
    output = output or new_scratch_path(spark, "grid")
    trials = tuning.tune_on_validation(read_table(spark, data_dir, "parcels"), output)
    return trials.select(
        *GRID_COLUMNS,
        "used_rows",
        "train_rows",
        "depth",
        "confusion",
        "weighted_f1",
        "is_best"
    )


def best_model_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the grid search and return all logged parameters of the best model."""
    output = output or new_scratch_path(spark, "grid")
    tuning.tune_on_validation(read_table(spark, data_dir, "parcels"), output)
    run_id = find_deployed_run(*read_tables(spark, output, "runs", "tree_nodes"))
    return (
        read_table(spark, output, "run_params")
        .where(col("run_id") == lit(run_id))
        .drop("run_id")
    )


def cross_validation_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the 16 grid configurations with 3-fold cross-validation and flag the best by mean F1."""
    output = output or new_scratch_path(spark, "folds")
    trials = tuning.tune_with_cross_validation(
        read_table(spark, data_dir, "parcels"), output
    )
    return trials.select(
        *GRID_COLUMNS,
        "fold",
        "used_rows",
        "confusion",
        "weighted_f1",
        "mean_f1",
        "is_best"
    )


def resume_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run half of the grid search, then resume it to run only the remaining trials."""
    output = output or new_scratch_path(spark, "resumed-grid")
    parcels = read_table(spark, data_dir, "parcels")
    tuning.continue_grid_search(parcels, output, max_trials=len(TREE_GRID) // 2)
    return tuning.continue_grid_search(parcels, output)


def _run_sampled_search(
    spark: SparkSession, data_dir: str, output: str | None, search: SampledSearch
) -> DataFrame:
    output = output or new_scratch_path(spark, "search")
    trials = tuning.search_hyperparameters(
        read_table(spark, data_dir, "parcels"), output, search
    )
    return trials.selectExpr(
        "trial_no",
        *SEARCH_SPACE,
        "train_rows",
        "dev_rows",
        "confusion",
        "f1_score AS macro_f1",
        "loss",
        "is_best"
    )


def random_search_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate 1,000 randomly sampled configurations by macro F1 on the dev set."""
    return _run_sampled_search(spark, data_dir, output, RandomSearch())


def adaptive_search_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate 1,000 configurations, proposed two at a time from earlier losses, by macro F1 on the dev set."""
    return _run_sampled_search(spark, data_dir, output, AdaptiveSearch())


def search_and_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune, test, log and publish a model, starting from the raw input lines."""
    output = output or new_scratch_path(spark, "publish")
    # Random search trials are known up front, so they all share the same passes over the data.
    return tuning.search_and_publish(
        spark, table_path(data_dir, "parcel_lines"), output, strategy=RandomSearch
    )


def requeue_stopped_searches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue sampled configurations for the remaining trials of unfinished searches."""
    output = output or new_scratch_path(spark, "queue")
    return tuning.requeue_searches(read_table(spark, data_dir, "runs"), output)


def run_queued_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the queued trials of all unfinished searches by macro F1 on the current dev set."""
    output = output or new_scratch_path(spark, "queued-trials")
    queue = requeue_stopped_searches(spark, data_dir, output)
    return tuning.run_queue(queue, read_table(spark, data_dir, "parcels"), output)


def refit_best_logged_trial(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the best logged trial on the current parcels and evaluate it once on the test set."""
    output = output or new_scratch_path(spark, "refit")
    return tuning.refit_best_trial(
        read_table(spark, data_dir, "parcels"), data_dir, output
    )
