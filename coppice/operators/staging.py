"""Model registry logic: version numbering, promotion and production history.

Model names are compared exactly. Versions and requests can be heavily skewed toward one model, so nothing here
puts all of a model's rows into one window partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    greatest,
    lit,
    max_by,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from coppice.operators.skew import OrderedRows, join_lookup
from coppice.trees.structure import runs_with_tree

# Stages assigned by the registry.
UNSTAGED = "None"
PRODUCTION = "production"
ARCHIVED = "archived"

VERSION_KEY = ["model_name", "version_no"]


def in_production() -> Column:
    """Return whether a version's stage is ``production`` (case-insensitive)."""
    return col("current_stage").rlike(rf"(?i)\A{PRODUCTION}\z")


def production_versions(versions: DataFrame) -> DataFrame:
    """Return one row per model with its number of production versions and the highest of them, if any."""
    return (
        versions.groupBy("model_name")
        .agg(
            count_if(in_production()).alias("production_versions"),
            F.max(when(in_production(), struct("version_no", "run_id"))).alias(
                "serving"
            ),
        )
        .select("model_name", "production_versions", "serving.*")
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest ``version_no`` and the corresponding ``run_id``."""
    return versions.groupBy("model_name").agg(
        F.max("version_no").alias("version_no"),
        max_by("run_id", "version_no").alias("run_id"),
    )


def promote(versions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Promote the ``chosen`` versions (at most one per model) to production and archive those they replace.

    Returns all versions with the updated ``current_stage`` and the previous stage as ``old_stage``.
    """
    targets = chosen.select("model_name", col("version_no").alias("promoted_no"))
    new_stage = (
        when(col("version_no") == col("promoted_no"), PRODUCTION)
        .when(col("promoted_no").isNotNull() & in_production(), ARCHIVED)
        .otherwise(col("current_stage"))
    )
    return (
        join_lookup(versions, targets, "model_name", spread_by="version_no")
        .withColumns({"old_stage": col("current_stage"), "current_stage": new_stage})
        .drop("promoted_no")
    )


def build_new_versions(
    versions: DataFrame, runs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build a new version for each named, unregistered run with a saved tree, numbered by start time."""
    unregistered_runs = (
        runs.where("run_name IS NOT NULL")
        .join(runs_with_tree(nodes), "run_id", "left_semi")
        .join(versions.select("run_id").distinct(), "run_id", "left_anti")
        .select(col("run_name").alias("model_name"), "started_at", "run_id")
    )
    numbered_runs = OrderedRows.of(
        unregistered_runs, "model_name", ["started_at", "run_id"]
    ).with_row_number("place")
    max_versions = versions.groupBy("model_name").agg(
        F.max("version_no").alias("highest_no")
    )
    return join_lookup(
        numbered_runs.rows, max_versions, "model_name", spread_by="run_id"
    ).select(
        "model_name",
        (zeroifnull("highest_no") + col("place")).alias("version_no"),
        "run_id",
        lit(UNSTAGED).alias("current_stage"),
        current_timestamp().alias("created_at"),
    )


def valid_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return deduplicated requests that reference an existing version, with that version's ``run_id``."""
    return requests.distinct().join(
        versions.select(*VERSION_KEY, "run_id"), VERSION_KEY
    )


def last_requested(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``version_no`` and ``run_id`` of each model's latest valid request, breaking ties by highest id."""
    latest_request = F.max(
        struct("requested_at", "request_id", "version_no", "run_id")
    ).alias("request")
    latest_by_model = (
        valid_requests(requests, versions).groupBy("model_name").agg(latest_request)
    )
    return latest_by_model.select("model_name", "request.version_no", "request.run_id")


def find_invalid_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return requests that reference a model or version missing from the registry."""
    return requests.join(versions, VERSION_KEY, "left_anti").select(*requests.columns)


def apply_requests(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Incrementally apply promotion requests to ``versions``. No request may have been applied before.

    Each version tracks its ``promotions`` count and ``last_request``. The version with a model's latest request
    is in production, and any other previously requested version is archived. The result is therefore the same
    as applying all requests chronologically, even if they arrive out of order.
    """
    request_stats = requests.groupBy(*VERSION_KEY).agg(
        count("*").alias("new_requests"),
        F.max(struct("requested_at", "request_id")).alias("new_last"),
    )
    updated_versions = versions.join(request_stats, VERSION_KEY, "left").withColumns(
        {
            "promotions": col("promotions") + zeroifnull("new_requests"),
            "last_request": greatest("last_request", "new_last"),
            "current_stage": nvl2("new_last", lit(PRODUCTION), "current_stage"),
        }
    )
    versions_to_promote = (
        updated_versions.groupBy("model_name")
        .agg(
            max_by("version_no", "last_request").alias("version_no"),
            count("new_last").alias("requested"),
        )
        .where("requested > 0")
    )
    return promote(updated_versions, versions_to_promote).select(*versions.columns)


def get_effective_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the valid request with the highest id for each model and timestamp."""
    return (
        valid_requests(requests, versions)
        .groupBy("model_name", "requested_at")
        .agg(F.max(struct("request_id", "version_no", "run_id")).alias("request"))
        .select("model_name", "requested_at", "request.*")
    )


def build_production_periods(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Build each model's production history from its requests, as consecutive validity intervals (SCD Type 2)."""
    periods = (
        OrderedRows.of(
            get_effective_requests(requests, versions), "model_name", ["requested_at"]
        )
        .with_greatest_before("previous", struct("requested_at", "version_no"))
        .where(expr("previous.version_no IS DISTINCT FROM version_no"))
        .with_least_after("valid_to", col("requested_at"))
    )
    return periods.rows.selectExpr(
        "model_name",
        "requested_at AS valid_from",
        "version_no",
        "valid_to",
        "coalesce(version_no < previous.version_no, false) AS is_rollback",
    )


def versions_at_receipt(
    feed: DataFrame, requests: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the model version that was in production when each message was received.

    This is an as-of join. Messages and promotions are merged into one timeline per model, starting with the
    registry's production version, and each message is matched to the latest preceding promotion. Duplicates of
    a message are dropped, but all land in one task first, so a feed that may contain many duplicates should be
    passed through ``deduplicate_hot_buckets`` beforehand.
    """
    initial_versions = production_versions(versions).where("version_no IS NOT NULL")
    promotions = (
        get_effective_requests(requests, versions)
        .unionByName(initial_versions, allowMissingColumns=True)
        .selectExpr(
            "model_name",
            "requested_at AS moment",
            "struct(requested_at, request_id, version_no, run_id) promotion",
        )
    )
    messages = feed.where("model_name IS NOT NULL").selectExpr(
        "model_name", "received_at AS moment", "message_id"
    )
    # Nulls sort first, so the initial version comes first and a promotion precedes messages with the same timestamp.
    timeline = OrderedRows.of(
        promotions.unionByName(messages, allowMissingColumns=True),
        "model_name",
        ["moment", "message_id"],
    ).with_greatest_before("serving", col("promotion"))
    return (
        timeline.without_copies()
        .rows.where("message_id IS NOT NULL AND serving IS NOT NULL")
        .select(
            "message_id",
            "model_name",
            "serving.version_no",
            "serving.request_id",
            "serving.run_id",
        )
    )
