"""Queries that register, promote and publish model versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs import deployment
from coppice.jobs.serving import serve_messages
from coppice.operators.staging import (
    VERSION_KEY,
    last_requested,
    build_production_periods,
    production_versions,
)
from coppice.sources.folders import new_scratch_path
from coppice.sources.inbox import backfill
from coppice.sources.models import read_saved_trees
from coppice.sources.production import Production
from coppice.sources.registry import Registry
from coppice.sources.tables import materialize, read_table, read_tables
from coppice.streaming.tracker import follow_stage_requests


def _seed_registry(spark: SparkSession, data_dir: str, output: str | None) -> Registry:
    registry = Registry(spark, output or new_scratch_path(spark, "registry"))
    return registry.seed(read_table(spark, data_dir, "model_versions"))


def register_model_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register each unregistered saved model as the next version under its run name and return all versions."""
    registry = _seed_registry(spark, data_dir, output)
    before_df = registry.versions().selectExpr(*VERSION_KEY, "false AS is_new")
    registry.register_runs(*read_tables(spark, data_dir, "runs", "tree_nodes"))
    after_df = registry.versions().select(*VERSION_KEY, "run_id", "current_stage")
    return after_df.join(before_df, VERSION_KEY, "left").fillna(True, ["is_new"])


def promote_newest_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Promote each model's latest version to production and return every version's old and new stage."""
    registry = _seed_registry(spark, data_dir, output)
    before_df = registry.versions().selectExpr(
        *VERSION_KEY, "current_stage AS old_stage"
    )
    registry.promote_newest()
    return before_df.join(
        registry.versions().selectExpr(*VERSION_KEY, "current_stage AS new_stage"),
        VERSION_KEY,
    )


def apply_stage_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the promotion request log into the registry in micro-batches and return all versions."""
    registry = _seed_registry(spark, data_dir, output)
    versions = backfill(
        spark,
        data_dir,
        ["stage_requests"],
        registry.folder,
        partial(follow_stage_requests, registry),
    )
    return versions.selectExpr(
        *VERSION_KEY,
        "current_stage AS new_stage",
        "promotions",
        "last_request.requested_at AS last_promoted_at",
    )


def production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each requested version was in production."""
    return build_production_periods(
        *read_tables(spark, data_dir, "stage_requests", "model_versions")
    )


def publish_production_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy each model's production tree to the production directory and report models without one."""
    production = Production(
        spark, f"{output or new_scratch_path(spark, 'published')}/production"
    )
    versions = read_table(spark, data_dir, "model_versions")
    return deployment.publish_models(
        versions, read_saved_trees(spark, data_dir), production
    )


def train_register_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full model lifecycle: train, save, register, promote, load from production and score the feed."""
    parcels = read_table(spark, data_dir, "parcels")
    feed = read_table(spark, data_dir, "parcel_feed")
    registry = _seed_registry(spark, data_dir, output)
    return deployment.train_and_release(parcels, feed, registry, registry.folder)


def categorical_model_serving_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy a categorical tree with its decoding and mappings, then use it to score raw parcels and messages."""
    registry = Registry(spark, output or new_scratch_path(spark, "categorical-release"))
    parcels, feed = read_tables(spark, data_dir, "parcels", "parcel_feed")
    return deployment.train_and_release_categorical(
        parcels, feed, registry, registry.folder
    )


def serve_from_production_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish production versions, then the latest requested ones, and score the feed with the published models."""
    registry = _seed_registry(spark, data_dir, output)
    saved_trees = read_saved_trees(spark, data_dir)
    versions = registry.versions()
    requests = read_table(spark, data_dir, "stage_requests")
    registry.production.publish(production_versions(versions), saved_trees)
    requested_versions = materialize(
        last_requested(requests, versions), "requested_versions"
    )
    registry.promote(requested_versions)
    registry.production.publish(requested_versions, saved_trees)
    job = partial(serve_messages, registry.production, output=registry.folder)
    return backfill(spark, data_dir, ["parcel_feed"], registry.folder, job)


def retrain_and_challenge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with field check labels and publish the challenger only if it outperforms the deployed model."""
    output = output or new_scratch_path(spark, "challenge")
    return deployment.retrain_and_compare(
        deployment.load_deployed_model(spark, data_dir),
        read_table(spark, data_dir, "parcels"),
        *read_tables(spark, data_dir, "parcel_feed", "field_checks"),
        output=output,
    )
