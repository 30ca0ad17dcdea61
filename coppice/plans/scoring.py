"""Queries for batch and streaming scoring of the feed and for monitoring the deployed model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs.deployment import load_deployed_model, score_batch
from coppice.operators import serving
from coppice.operators.profile import compute_measure_means
from coppice.sources.folders import new_scratch_path
from coppice.sources.inbox import backfill
from coppice.sources.tables import read_table, read_tables, table_path, write_table
from coppice.streaming import field_checks, monitoring, scoring


def _backfill_with_deployed_model(
    spark: SparkSession, data_dir: str, output: str | None, job: Callable, *tables: str
) -> DataFrame:
    output = output or new_scratch_path(spark, job.__name__)
    return backfill(
        spark,
        data_dir,
        tables,
        output,
        partial(job, load_deployed_model(spark, data_dir), output=output),
    )


def deploy_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deployed model's prediction, class probabilities and decision path for each message."""
    output = output or new_scratch_path(spark, "batch-scores")
    return score_batch(spark, data_dir, table_path(data_dir, "parcel_feed"), output)


def deploy_stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed through the deployed model, scoring each message exactly once."""
    return _backfill_with_deployed_model(
        spark, data_dir, output, scoring.score_messages, "parcel_feed"
    )


def scheduled_scoring_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new messages incrementally and upsert each parcel's latest predicted cover type."""
    return _backfill_with_deployed_model(
        spark, data_dir, output, scoring.update_latest_cover, "parcel_feed"
    )


def score_by_registered_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each message with the production version of its requested model."""
    output = output or new_scratch_path(spark, "served")
    predictions = serving.score_with_production(
        *read_tables(spark, data_dir, "parcel_feed", "model_versions", "tree_nodes")
    )
    return write_table(predictions, output, "predictions")


def score_as_of_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions using the version that was in production when each message was received."""
    tables = read_tables(
        spark, data_dir, "parcel_feed", "stage_requests", "model_versions", "tree_nodes"
    )
    return serving.score_as_of_received_time(*tables)


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how predictions would change if each model's latest version replaced its production version."""
    return serving.compare_with_newest(
        *read_tables(spark, data_dir, "parcel_feed", "model_versions", "tree_nodes")
    )


def stream_prediction_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily prediction counts per class alongside the training class distribution."""
    return _backfill_with_deployed_model(
        spark, data_dir, output, monitoring.track_prediction_mix, "parcel_feed"
    )


def stream_feature_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily statistics for incoming numeric features alongside the training means to detect drift."""
    output = output or new_scratch_path(spark, "measures")
    job = partial(
        monitoring.track_measures,
        compute_measure_means(read_table(spark, data_dir, "parcels")),
        output=output,
    )
    return backfill(spark, data_dir, ["parcel_feed"], output, job)


def stream_field_check_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the deployed model's predictions to field check labels and return weekly confusion matrix counts."""
    return _backfill_with_deployed_model(
        spark,
        data_dir,
        output,
        field_checks.track_field_checks,
        "parcel_feed",
        "field_checks",
    )
