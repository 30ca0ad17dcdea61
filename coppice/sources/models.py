"""Model persistence in a ``tree_nodes`` table partitioned by run id."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, split, when

from coppice.schema import CATALOG_FEATURES, TABLE_SCHEMAS
from coppice.sources.folders import exists
from coppice.sources.tables import read_or_empty, table_path
from coppice.trees.model import Model
from coppice.trees.structure import NODE_COLUMNS

# Model metadata is stored on the root node. Trees saved without it default to the catalog features.
_MAPS_TYPE = "array<struct<feature_no: int, seen: array<int>>>"
_SAVED_SCHEMA = f"{TABLE_SCHEMAS['tree_nodes']}, feature_order array<string>, category_maps {_MAPS_TYPE}"


def save_trees(trees: DataFrame, folder: str) -> None:
    """Write trees in the ``read_saved_trees`` schema as one file per run partition, leaving other runs untouched.

    Each partition is staged and then renamed into place, so saving again, even after an interruption, leaves
    one complete copy.
    """
    (
        trees.repartition(trees.sparkSession.sparkContext.defaultParallelism, "run_id")
        .sortWithinPartitions("run_id", "node_no")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(table_path(folder, "tree_nodes"), "overwrite", ["run_id"])
    )


def save_model(model: Model, folder: str) -> None:
    """Save one model with its feature order and category maps."""
    maps_json = json.dumps(
        [
            {"feature_no": feature_no, "seen": list(categories)}
            for feature_no, categories in model.category_maps.items()
        ]
    )
    metadata = {
        "feature_order": split(lit(",".join(model.feature_order)), ","),
        "category_maps": from_json(lit(maps_json), _MAPS_TYPE),
    }
    root_metadata = {
        name: when(col("node_no") == 0, value) for name, value in metadata.items()
    }
    save_trees(model.nodes.select(*NODE_COLUMNS).withColumns(root_metadata), folder)


def read_saved_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nodes of all trees in ``folder``, with ``feature_order`` and ``category_maps`` on the root nodes."""
    return read_or_empty(spark, folder, "tree_nodes", _SAVED_SCHEMA)


def model_from_saved_trees(nodes: DataFrame, run_id: int | None) -> Model:
    """Build a model from a single run's ``read_saved_trees`` rows."""
    feature_order, category_maps = nodes.where("node_no = 0").select(
        "feature_order", "category_maps"
    ).first() or (None, None)
    return Model(
        run_id,
        nodes.select(*NODE_COLUMNS),
        tuple(feature_order or CATALOG_FEATURES),
        dict(category_maps or ()),
    )


def load_model(spark: SparkSession, folder: str, run_id: int) -> Model:
    """Load a run's model, reading only that run's partition."""
    base_path = table_path(folder, "tree_nodes")
    if not exists(spark, partition_path := f"{base_path}/run_id={run_id}"):
        raise LookupError(f"{folder} holds no model of run {run_id}.")
    return model_from_saved_trees(
        spark.read.schema(_SAVED_SCHEMA)
        .option("basePath", base_path)
        .parquet(partition_path),
        run_id,
    )
