"""Scoring messages with many registered models at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from coppice.functions.features import feature_array, is_complete
from coppice.operators import staging
from coppice.operators.examples import filter_complete
from coppice.operators.skew import (
    deduplicate_in_window,
    join_lookup,
    estimate_size_bytes,
    deduplicate_hot_buckets,
)
from coppice.schema import CATALOG_FEATURES
from coppice.sources.tables import materialize
from coppice.trees.routing import Router
from coppice.trees.structure import runs_with_tree, filter_nodes_by_runs


def to_scoring_requests(feed: DataFrame) -> DataFrame:
    """Select each message's id, requested model and ``features`` array, which is null if any feature is null."""
    features = when(is_complete(), feature_array(CATALOG_FEATURES))
    return feed.select("message_id", "model_name", features.alias("features"))


class ScoringService:
    """Scores requests with a production folder's ``deployed_models``, whose trees are in ``saved_nodes``."""

    def __init__(self, deployed_models: DataFrame, saved_nodes: DataFrame):
        trees = materialize(
            filter_nodes_by_runs(saved_nodes, deployed_models), "trees_in_service"
        )
        category_maps = trees.where("node_no = 0").select("run_id", "category_maps")
        self._models = materialize(
            deployed_models.join(category_maps, "run_id"), "models_in_service"
        )
        self._router = Router(trees)
        self._bytes = estimate_size_bytes(self._models)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score already deduplicated requests.

        If a request cannot be scored, ``outcome`` gives the reason: ``not_published``, ``incomplete`` or ``unseen``.
        """
        outcome_sql = """CASE WHEN run_id IS NULL THEN 'not_published'
            WHEN features IS NULL THEN 'incomplete'
            WHEN exists(category_maps, map -> NOT array_contains(map.seen, features[map.feature_no]) <=> true)
            THEN 'unseen' ELSE 'scored' END"""
        requests_with_model = (
            join_lookup(
                requests,
                self._models,
                "model_name",
                "message_id",
                lookup_bytes=self._bytes,
            )
            .withColumn("outcome", expr(outcome_sql))
            .withColumn("features", expr("IF(outcome = 'scored', features, NULL)"))
            .drop("category_maps")
        )
        scored = self._router.route(requests_with_model, traced=True)
        return scored.select(
            "message_id",
            "model_name",
            "version_no",
            "run_id",
            "outcome",
            "prediction",
            "node_path",
        )


def score_with_production(
    feed: DataFrame, versions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Score each message with its model's production version, or report in ``outcome`` why it was not scored."""
    saved_runs = runs_with_tree(nodes).withColumn("has_tree", lit(True))
    serving_versions = join_lookup(
        staging.production_versions(versions),
        saved_runs,
        "run_id",
        spread_by="model_name",
    )
    serving_versions = materialize(serving_versions, "serving_versions")
    outcome_sql = """CASE WHEN version_no IS NULL THEN 'no_model'
                      WHEN has_tree IS NULL THEN 'no_tree'
                      WHEN features IS NULL THEN 'incomplete'
                      ELSE 'scored' END AS outcome"""
    return (
        Router(filter_nodes_by_runs(nodes, serving_versions))
        .route(
            join_lookup(
                to_scoring_requests(feed).distinct(),
                serving_versions,
                "model_name",
                spread_by="message_id",
            )
        )
        .selectExpr(
            "message_id",
            "model_name",
            "version_no",
            "run_id",
            outcome_sql,
            "prediction",
        )
    )


def score_as_of_received_time(
    feed: DataFrame, requests: DataFrame, versions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Score each complete message with the version that was in production when it was received."""
    feed = deduplicate_hot_buckets(feed, "message_id")
    message_versions = materialize(
        staging.versions_at_receipt(feed, requests, versions), "versions_at_receipt"
    )
    # Materialize so that Spark knows this table is small before deciding whether to shuffle the trees.
    runs = materialize(message_versions.select("run_id").distinct(), "runs_at_receipt")
    messages = filter_complete(feed).select(
        "message_id", feature_array(CATALOG_FEATURES).alias("features")
    )
    messages = deduplicate_in_window(
        messages, Window.partitionBy("message_id").orderBy("features")
    )
    return (
        Router(filter_nodes_by_runs(nodes, runs))
        .route(messages.join(message_versions, "message_id"))
        .select("message_id", "model_name", "version_no", "request_id", "prediction")
    )


def compare_with_newest(
    feed: DataFrame, versions: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count each model's messages, grouped by the predictions of its production and latest versions."""

    def select_versions_with_tree(candidates: DataFrame, prefix: str) -> DataFrame:
        saved_versions = candidates.join(runs_with_tree(nodes), "run_id", "left_semi")
        return saved_versions.selectExpr(
            "model_name",
            f"version_no AS {prefix}_version_no",
            f"run_id AS {prefix}_run_id",
        )

    production = staging.production_versions(versions)
    latest = staging.get_latest_versions(versions)
    version_pairs = materialize(
        select_versions_with_tree(production, "old").join(
            select_versions_with_tree(latest, "new"), "model_name"
        ),
        "version_pairs",
    )
    router = Router(
        filter_nodes_by_runs(
            nodes,
            version_pairs.selectExpr(
                "explode(array(old_run_id, new_run_id)) AS run_id"
            ),
        )
    )
    messages = filter_complete(feed).select(
        "message_id", "model_name", feature_array(CATALOG_FEATURES).alias("features")
    )
    scored = join_lookup(
        messages.distinct(),
        version_pairs,
        "model_name",
        spread_by="message_id",
        how="inner",
    )
    for prefix in ("old", "new"):
        routed = router.route(scored.withColumn("run_id", col(f"{prefix}_run_id")))
        scored = routed.withColumnRenamed("prediction", f"{prefix}_prediction").drop(
            "node_no", "leaf_id"
        )
    return (
        scored.groupBy(
            "model_name",
            "old_prediction",
            "new_prediction",
            "old_version_no",
            "new_version_no",
        )
        .agg(count("*").alias("messages"))
        .withColumn(
            "model_share",
            col("messages") / F.sum("messages").over(Window.partitionBy("model_name")),
        )
    )
