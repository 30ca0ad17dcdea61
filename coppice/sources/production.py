"""The production model store: a self-contained directory for scoring jobs that holds only published models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.sources.keyed_table import KeyedTable
from coppice.sources.models import load_model, save_model, save_trees, read_saved_trees
from coppice.sources.tables import create_literal_table
from coppice.trees.model import Model
from coppice.trees.structure import runs_with_tree, filter_nodes_by_runs

_SCHEMA = "model_name string, version_no bigint, run_id bigint"


class Production:
    """Stores published models by run id, with an ``in_service`` table mapping each model name to its active run.

    A model is fully written before the table references it, so an interrupted publish leaves the previous one active.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._in_service = KeyedTable(
            spark, f"{folder}/in_service", _SCHEMA, ["model_name"], "model_name"
        )

    def in_service(self) -> DataFrame:
        """Return a snapshot of the active ``version_no`` and ``run_id`` for each ``model_name``."""
        return self._in_service.read()

    def trees(self) -> DataFrame:
        """Return all published trees in the ``read_saved_trees`` schema."""
        return read_saved_trees(self.spark, self.folder)

    def publish(self, versions: DataFrame, saved_trees: DataFrame) -> None:
        """Copy the trees of one version per model and activate them. Versions without a tree are skipped."""
        save_trees(filter_nodes_by_runs(saved_trees, versions), self.folder)
        copied_versions = versions.join(
            runs_with_tree(saved_trees), "run_id", "left_semi"
        )
        self._in_service.upsert(
            copied_versions.select("model_name", "version_no", "run_id")
        )

    def publish_model(
        self, model_name: str, model: Model, version_no: int | None = None
    ) -> None:
        """Copy one model and activate it. Only models from a registry have a version number."""
        if not model.nodes.isEmpty():
            save_model(model, self.folder)
            self._in_service.upsert(
                create_literal_table(
                    self.spark, [(model_name, version_no, model.run_id)], _SCHEMA
                )
            )

    def load(self, model_name: str) -> tuple[int | None, Model]:
        """Return the active version number and model for ``model_name``."""
        active_version = (
            self.in_service().where(col("model_name") == model_name).first()
        )
        if active_version is None:
            raise LookupError(f"No run of {model_name!r} is in production.")
        return active_version.version_no, load_model(
            self.spark, self.folder, active_version.run_id
        )
