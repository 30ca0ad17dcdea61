"""Run tracker queries: trials, their hyperparameters and metrics, and search results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    row_number,
    struct,
    when,
)

from coppice.functions.impurity import CRITERIA
from coppice.learning.settings import SPLITTERS
from coppice.operators.skew import OrderedRows
from coppice.schema import MAX_TREE_DEPTH
from coppice.search.space import MAX_IMPURITY_DECREASE
from coppice.trees.structure import runs_with_tree

# Run names, run status and metric names as recorded in the tracker.
SEARCH_RUN_NAME = "tree_search"
DEPLOYED_RUN_NAME = "best_tree"
FINISHED = "FINISHED"
TRIAL_METRIC = "f1_score"
TEST_METRIC = "f1_score_in_evaluation"


def has_finite_value() -> Column:
    """Return a predicate that is true when ``metric_value`` is not null, NaN or infinite."""
    return expr("coalesce(abs(metric_value) < double('infinity'), false)")


def get_latest_metric_values(metrics: DataFrame, *keys: str) -> DataFrame:
    """Return the latest finite ``metric_value`` and its ``logged_at`` per key, breaking ties by highest value."""
    return (
        metrics.where(has_finite_value())
        .groupBy(*keys)
        .agg(F.max(struct("logged_at", "metric_value")).alias("latest"))
        .select(*keys, "latest.metric_value", "latest.logged_at")
    )


def _get_latest_metric(metrics: DataFrame, metric_name: str, alias: str) -> DataFrame:
    latest = get_latest_metric_values(
        metrics.where(col("metric_name") == metric_name), "run_id"
    )
    return latest.select("run_id", col("metric_value").alias(alias))


def finished_trials(runs: DataFrame) -> DataFrame:
    """Return finished child runs, with the parent run ID as ``search_id``."""
    trials = runs.where(
        (col("run_status") == FINISHED) & col("parent_run_id").isNotNull()
    )
    return trials.select(
        "run_id", col("parent_run_id").alias("search_id"), "started_at"
    )


def scored_trials(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return finished trials with their latest finite ``f1_score``, excluding trials without one."""
    return finished_trials(runs).join(
        _get_latest_metric(metrics, TRIAL_METRIC, "f1_score"), "run_id"
    )


def _parse_decimal_param(name: str) -> Column:
    """Parse a parameter as an exact decimal, truncated to three places. Later digits can't affect rounding to two."""
    digits = regexp_extract(
        name, r"\A(?=[0-9]+(?:\.[0-9]+)?\z)0*([0-9]{1,9}(?![0-9])(?:\.[0-9]{1,3})?)", 1
    )
    return digits.try_cast("decimal(12, 3)")


def _parse_choice_param(name: str, choices: Sequence[str]) -> Column:
    """Parse a categorical parameter logged by name (case-insensitive) or by index."""
    matches = [
        when(col(name).rlike(rf"(?i)\A({choice}|{i})\z"), choice)
        for i, choice in enumerate(choices)
    ]
    return coalesce(*matches)


def parse_logged_settings(params: DataFrame) -> DataFrame:
    """Pivot each run's four hyperparameters into typed columns; missing, malformed or out-of-range values are null."""
    depth = floor(_parse_decimal_param("max_depth")).cast("int")
    decrease = F.round(_parse_decimal_param("min_impurity_decrease"), 2).cast("double")
    typed_cols = {
        "max_depth": when(depth.between(1, MAX_TREE_DEPTH), depth),
        "splitter": _parse_choice_param("splitter", SPLITTERS),
        "criterion": _parse_choice_param("criterion", CRITERIA),
        "min_impurity_decrease": when(decrease <= MAX_IMPURITY_DECREASE, decrease),
    }
    raw_cols = [
        expr(f"max(IF(param_name = '{name}', trim(param_value), NULL)) AS {name}")
        for name in typed_cols
    ]
    return (
        params.where(col("param_name").isin(*typed_cols))
        .groupBy("run_id")
        .agg(*raw_cols)
        .withColumns(typed_cols)
    )


def build_trials_table(
    runs: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Build one row per finished trial with its hyperparameters, score and loss, null where not logged."""
    return (
        finished_trials(runs)
        .drop("started_at")
        .join(parse_logged_settings(params), "run_id", "left")
        .join(_get_latest_metric(metrics, TRIAL_METRIC, "f1_score"), "run_id", "left")
        .withColumn("loss", -col("f1_score"))
    )


def get_top_trials(trials: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` trials per search by score, with their rank as ``place``; ties go to the earliest start.

    Spark applies the limit within each partition before the shuffle, which avoids a full sort of a large search.
    """
    rank_window = Window.partitionBy("search_id").orderBy(
        desc("f1_score"), "started_at", "run_id"
    )
    return (
        trials.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("search_id", "place", "run_id", "f1_score")
    )


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return the best trial per search, the number of trials tied for first, and the runner-up's score."""
    by_score = trials.groupBy("search_id", "f1_score").agg(
        count("*").alias("trials"),
        min_by("run_id", struct("started_at", "run_id")).alias("run_id"),
    )
    rank_window = Window.partitionBy("search_id").orderBy(desc("f1_score"))
    best_trials = (
        by_score.withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
        .withColumn("next_score", lead("f1_score").over(rank_window))
        .where("place = 1")
    )
    trial_counts = by_score.groupBy("search_id").agg(
        F.sum("trials").alias("scored_trials")
    )
    return best_trials.join(trial_counts, "search_id").selectExpr(
        "search_id",
        "run_id",
        "f1_score",
        "scored_trials",
        "trials AS tied_trials",
        "IF(trials > 1, f1_score, next_score) AS runner_up_f1",
    )


def loss_history(trials: DataFrame) -> DataFrame:
    """Number each search's trials by start time, with the running minimum loss and trials since it last improved."""
    trial_loss = struct("loss", "trial_no")
    ordered = (
        OrderedRows.of(
            trials.withColumn("loss", -col("f1_score")),
            "search_id",
            ["started_at", "run_id"],
        )
        .with_row_number("trial_no")
        .with_least_before("best_before", trial_loss)
    )
    return ordered.rows.withColumn("best", least("best_before", trial_loss)).selectExpr(
        "run_id",
        "search_id",
        "int(trial_no) AS trial_no",
        "loss",
        "best.loss AS best_loss",
        "best.trial_no = trial_no AS improved",
        "int(trial_no - best.trial_no) AS trials_since_best",
    )


def summarize_setting_effects(trials: DataFrame, params: DataFrame) -> DataFrame:
    """Aggregate scores and wins by depth and criterion across all searches.

    Trials are pre-aggregated to one row per search, depth and criterion, so a window partition has at most 63 rows.
    """
    setting_cols = ["max_depth", "criterion"]
    per_search = (
        trials.join(parse_logged_settings(params), "run_id", "left")
        .groupBy("search_id", *setting_cols, "f1_score")
        .agg(count("*").alias("trials"))
        .groupBy("search_id", *setting_cols)
        .agg(
            F.sum("trials").alias("trials"),
            F.sum(col("f1_score") * col("trials")).alias("f1_total"),
            F.max(struct("f1_score", "trials")).alias("top"),
        )
        .withColumn(
            "winning_score", F.max("top.f1_score").over(Window.partitionBy("search_id"))
        )
    )
    return (
        per_search.dropna(subset=setting_cols)
        .groupBy(*setting_cols)
        .agg(
            F.sum("trials").alias("trials"),
            count("*").alias("searches"),
            (F.sum("f1_total") / F.sum("trials")).alias("mean_f1"),
            F.max("top.f1_score").alias("best_f1"),
            expr("sum(IF(top.f1_score = winning_score, top.trials, 0))").alias("wins"),
        )
    )


def get_latest_runs(runs: DataFrame, metrics: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the most recently started run per experiment and name, its test score and whether it has a tree."""
    recency = struct("started_at", bitwise_not("run_id"))
    return (
        runs.where("run_name IS NOT NULL")
        .groupBy("experiment_id", "run_name")
        .agg(
            max_by(struct("run_id", "run_status", "started_at"), recency).alias(
                "newest"
            ),
            count("*").alias("runs_named"),
        )
        .select("experiment_id", "run_name", "newest.*", "runs_named")
        .join(_get_latest_metric(metrics, TEST_METRIC, "test_f1"), "run_id", "left")
        .join(runs_with_tree(nodes).withColumn("has_tree", lit(True)), "run_id", "left")
        .fillna(False, ["has_tree"])
        .select(
            "experiment_id",
            "run_name",
            "run_id",
            "run_status",
            "started_at",
            "runs_named",
            "test_f1",
            "has_tree",
        )
    )


def find_deployed_run(
    runs: DataFrame, nodes: DataFrame, run_name: str = DEPLOYED_RUN_NAME
) -> int | None:
    """Return the ID of the latest ``run_name`` run with a tree in the first experiment that has one, or None."""
    deployed_run = (
        runs.where(col("run_name") == run_name)
        .join(runs_with_tree(nodes), "run_id", "left_semi")
        .orderBy("experiment_id", desc("started_at"), "run_id")
        .select("run_id")
        .first()
    )
    return deployed_run.run_id if deployed_run else None


def find_missing_trials(runs: DataFrame, budget: int) -> DataFrame:
    """Return the ``search_id`` and ``trial_no`` of each trial remaining in an unfinished search's budget."""
    finished_counts = (
        finished_trials(runs).groupBy("search_id").agg(count("*").alias("done"))
    )
    return (
        runs.where(
            (col("run_name") == SEARCH_RUN_NAME) & (col("run_status") != FINISHED)
        )
        .select(col("run_id").alias("search_id"))
        .join(finished_counts, "search_id", "left")
        .fillna(0, ["done"])
        .where(col("done") < budget)
        .repartition(runs.sparkSession.sparkContext.defaultParallelism, "search_id")
        .selectExpr(
            "search_id", f"explode(sequence(int(done) + 1, {budget})) AS trial_no"
        )
    )
