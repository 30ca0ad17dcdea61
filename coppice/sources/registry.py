"""Persistent model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp

from coppice.operators import staging
from coppice.schema import TABLE_SCHEMAS
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.production import Production
from coppice.sources.tables import create_literal_table
from coppice.trees.model import Model

_LAST_REQUEST_TYPE = "struct<requested_at: timestamp, request_id: bigint>"
_SCHEMA = f"{TABLE_SCHEMAS['model_versions']}, promotions bigint, last_request {_LAST_REQUEST_TYPE}"


def _with_promotion_defaults(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "*", "0L AS promotions", f"CAST(NULL AS {_LAST_REQUEST_TYPE}) AS last_request"
    )


class Registry:
    """Stores model versions and their stages, with released models in a ``production`` directory.

    Every change is a single merge, so an interruption cannot archive a version without promoting its replacement.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.production = Production(spark, f"{folder}/production")
        self._table = KeyedTable(
            spark, f"{folder}/versions", _SCHEMA, staging.VERSION_KEY, "model_name"
        )

    def versions(self) -> DataFrame:
        """Return a snapshot of all versions, with their count of requested ``promotions`` and ``last_request``."""
        return self._table.read()

    def seed(self, versions: DataFrame) -> "Registry":
        """Import the versions of an existing registry. Subsequent calls are no-ops."""
        self._table.merge(
            _with_promotion_defaults(versions), DataFrame.unionByName, label="seed"
        )
        return self

    def register_runs(self, runs: DataFrame, nodes: DataFrame) -> None:
        """Register every named run that saved a tree and isn't registered yet."""
        new_versions = _with_promotion_defaults(
            staging.build_new_versions(self.versions(), runs, nodes)
        )
        self._table.merge(new_versions, DataFrame.unionByName)

    def promote(self, target_versions: DataFrame) -> None:
        """Promote the given versions (one per model) to production and archive the versions they replace."""
        self._table.merge(target_versions, staging.promote)

    def promote_newest(self, model_name: str | None = None) -> None:
        """Promote the latest version of the given model, or of all models, to production."""
        versions = self.versions()
        if model_name is not None:
            versions = versions.where(col("model_name") == model_name)
        self.promote(staging.get_latest_versions(versions))

    def apply_requests(self, requests: DataFrame, batch_label: str) -> None:
        """Idempotently apply a batch of promotion requests, which must be unique within and across batches."""
        self._table.merge(requests, staging.apply_requests, batch_label)

    def release(self, model_name: str, model: Model) -> None:
        """Publish a model, register it as the next version and make it the only production version.

        Does nothing if the run is already registered under this name.
        """
        versions = self.versions().where(col("model_name") == model_name)
        max_version, registered_count = versions.agg(
            F.max("version_no"), count_if(col("run_id") == model.run_id)
        ).first()
        if registered_count:
            return
        version_no = (max_version or 0) + 1
        self.production.publish_model(model_name, model, version_no)
        row = (model_name, version_no, model.run_id, staging.UNSTAGED, None)
        new_version = create_literal_table(
            self.spark, [row], TABLE_SCHEMAS["model_versions"]
        )
        self._table.merge(
            _with_promotion_defaults(
                new_version.withColumn("created_at", current_timestamp())
            ),
            lambda existing, incoming: staging.promote(
                existing.unionByName(incoming), incoming
            ),
        )
