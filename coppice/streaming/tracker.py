"""Incrementally update the experiment tracker and model registry from their log streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.functions import scores
from coppice.operators import tracking
from coppice.operators.evaluation import compute_confusion_matrices
from coppice.operators.skew import broadcast_if_small
from coppice.operators.staging import find_invalid_requests
from coppice.schema import TABLE_SCHEMAS
from coppice.session import cached
from coppice.sources.keyed_table import KeyedTable, id_range
from coppice.sources.registry import Registry
from coppice.sources.tables import read_as
from coppice.streaming.copies import deduplicate_stream
from coppice.streaming.sinks import (
    create_append_writer,
    run_until_caught_up,
    each_batch,
    write_batch,
)


def track_run_scores(predictions: DataFrame, output: str) -> DataFrame:
    """Update ``run_scores`` with each run's cumulative confusion matrix and the metrics derived from it."""
    table = KeyedTable(
        predictions.sparkSession,
        f"{output}/run_scores",
        "run_id bigint, scored_rows bigint, confusion array<bigint>, accuracy double, weighted_f1 double, "
        "macro_f1 double",
        key=["run_id"],
        locality=id_range("run_id"),
    )

    def merge_scores(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sum_expr = "zip_with(confusion, arrived, (before, more) -> before + more)"
        return (
            existing.join(
                incoming.withColumnRenamed("confusion", "arrived"), "run_id", "full"
            )
            .selectExpr(
                "run_id", f"coalesce({sum_expr}, confusion, arrived) AS confusion"
            )
            .withColumns(
                {
                    "scored_rows": scores.scored_rows(),
                    "accuracy": scores.accuracy(),
                    "weighted_f1": scores.weighted_f1(),
                    "macro_f1": scores.macro_f1(),
                }
            )
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        table.merge(
            compute_confusion_matrices(batch, "run_id"), merge_scores, batch_label
        )

    scored = predictions.select("run_id", "cover_type", "prediction")
    run_until_caught_up(
        predictions.sparkSession,
        each_batch(scored, output, "run_scores", process_batch),
    )
    return table.read()


def track_latest_metrics(metrics: DataFrame, output: str) -> DataFrame:
    """Upsert the latest value for each run and metric into ``latest_metrics``.

    Non-finite values are written to ``rejected_metrics``.
    """
    table = KeyedTable(
        metrics.sparkSession,
        f"{output}/latest_metrics",
        TABLE_SCHEMAS["run_metrics"],
        key=["run_id", "metric_name"],
        locality=id_range("run_id"),
    )

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return tracking.get_latest_metric_values(
            existing.unionByName(incoming), *table.key
        )

    valid_metrics = metrics.where(tracking.has_finite_value())
    run_until_caught_up(
        metrics.sparkSession,
        each_batch(
            valid_metrics,
            output,
            "latest_metrics",
            lambda batch, batch_label: table.merge(batch, keep_latest, batch_label),
        ),
        create_append_writer(
            metrics.where(~tracking.has_finite_value()), output, "rejected_metrics"
        ),
    )
    return table.read()


def track_leaderboard(
    runs: DataFrame, metrics: DataFrame, output: str, places: int = 3
) -> DataFrame:
    """Update ``leaderboard`` with the top trials of each search.

    A trial can re-enter the leaderboard when another's score drops, so ``trial_scores`` stores every trial's latest
    score. Only the searches affected by a batch are re-ranked.
    """
    spark = metrics.sparkSession
    search_locality = id_range("search_id")
    trial_scores = KeyedTable(
        spark,
        f"{output}/trial_scores",
        "search_id bigint, run_id bigint, started_at timestamp, metric_value double, logged_at timestamp",
        key=["search_id", "run_id", "started_at"],
        locality=search_locality,
    )
    leaderboard = KeyedTable(
        spark,
        f"{output}/leaderboard",
        "search_id bigint, place int, run_id bigint, f1_score double",
        key=["search_id", "place"],
        locality=search_locality,
    )

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return tracking.get_latest_metric_values(
            existing.unionByName(incoming), *trial_scores.key
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(
            tracking.get_latest_metric_values(batch, "run_id")
        ) as latest_metrics:
            with cached(
                tracking.finished_trials(runs).join(
                    broadcast_if_small(latest_metrics), "run_id"
                )
            ) as incoming:
                trial_scores.merge(incoming, keep_latest, batch_label)
                search_ids = broadcast_if_small(incoming.select("search_id").distinct())
                affected_trials = trial_scores.read_near(incoming).join(
                    search_ids, "search_id", "left_semi"
                )
                top_trials = tracking.get_top_trials(
                    affected_trials.withColumnRenamed("metric_value", "f1_score"),
                    places,
                )
                leaderboard.upsert(top_trials, batch_label)

    trial_metrics = metrics.where(col("metric_name") == tracking.TRIAL_METRIC)
    run_until_caught_up(
        spark, each_batch(trial_metrics, output, "leaderboard", process_batch)
    )
    return leaderboard.read()


def follow_stage_requests(registry: Registry, requests: DataFrame) -> DataFrame:
    """Apply each promotion request exactly once and return the registry's versions.

    Requests for unregistered versions are written to ``rejected_requests`` in the registry directory.
    """

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        batch_path = write_batch(
            batch, batch_label, registry.folder, "received_requests"
        )
        received = read_as(registry.spark, batch_path, "stage_requests")
        write_batch(
            find_invalid_requests(received, registry.versions()),
            batch_label,
            registry.folder,
            "rejected_requests",
        )
        registry.apply_requests(received, batch_label)

    run_until_caught_up(
        registry.spark,
        each_batch(
            deduplicate_stream(requests, "request_id"),
            registry.folder,
            "stage_requests",
            process_batch,
        ),
    )
    return registry.versions()
