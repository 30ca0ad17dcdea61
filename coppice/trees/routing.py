"""Route rows through stored trees to their leaves.

Traversal is vectorized over Arrow batches. A SQL expression for a tree with thousands of nodes is too large to
compile, and one join per level is several times slower.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from coppice.operators.skew import salt_both
from coppice.schema import MAX_TREE_NODES
from coppice.trees.structure import left_categories, threshold

# About 150 MB of arrays. Any single tree trained by this library fits.
MAX_BROADCAST_NODES = 2 * MAX_TREE_NODES

# Up to this many split features, projecting them is cheaper than sending the full feature array to Python.
_MOST_PICKED_FEATURES = 16

_LEAF_SCHEMA = "node_no int, leaf_id int, prediction int"
_TRACED_SCHEMA = f"{_LEAF_SCHEMA}, node_path array<int>, tested_values array<int>"

# Only decoded features can be missing. Their categories are never negative, so this sentinel takes the right branch.
MISSING_CATEGORY = -1


def _check_lengths(lengths: pa.Array, needed: int = 0) -> None:
    unique_lengths = lengths.unique().drop_null().to_pylist()
    if len(unique_lengths) > 1:
        raise ValueError("All rows must have the same number of features.")
    if unique_lengths and unique_lengths[0] < needed:
        raise IndexError(
            f"A tree tests feature {needed - 1}, but the rows have only {unique_lengths[0]} features."
        )


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert equal-length integer arrays to a matrix with one row per array."""
    _check_lengths(features.value_lengths())
    values = features.flatten().fill_null(MISSING_CATEGORY).to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _encode_node_value_keys(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack each node index and 32-bit value into one key that sorts by node, then by value."""
    return (nodes.astype(np.int64) << 32) + values


def _rules_to_arrays(rules: pa.Table) -> dict[str, np.ndarray]:
    rules = rules.sort_by([("run_id", "ascending"), ("node_no", "ascending")])
    arrays = {
        name: rules[name].to_numpy()
        for name in rules.column_names
        if name != "left_categories"
    }
    is_leaf = arrays["feature_no"] < 0
    categories = rules["left_categories"].combine_chunks()
    arrays["leaves_before"] = np.cumsum(is_leaf, dtype=np.int32) - is_leaf
    arrays["left_pairs"] = _encode_node_value_keys(
        categories.value_parent_indices().to_numpy(), categories.flatten().to_numpy()
    )
    return arrays


def _select_projected_features(nodes: dict[str, np.ndarray]) -> list[int]:
    """Return a single tree's sorted split features if few enough to project, or an empty list to send all features."""
    used = np.unique(nodes["feature_no"][nodes["feature_no"] >= 0]).tolist()
    return (
        used
        if 0 < len(used) <= _MOST_PICKED_FEATURES
        and nodes["run_id"][0] == nodes["run_id"][-1]
        else []
    )


def _goes_left(
    nodes: dict[str, np.ndarray], node_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    thresholds = nodes["threshold"][node_idx]
    left_keys = nodes["left_pairs"]
    is_left = values <= thresholds
    categorical_idx = np.flatnonzero(np.isnan(thresholds))
    keys = _encode_node_value_keys(node_idx[categorical_idx], values[categorical_idx])
    is_left[categorical_idx] = np.searchsorted(left_keys, keys) < np.searchsorted(
        left_keys, keys, side="right"
    )
    return is_left


def _find_leaves(
    nodes: dict[str, np.ndarray], run_ids: pa.Array, features: pa.Array, traced: bool
) -> pa.Array:
    """Return the leaf that each row reaches in its run's tree; null if the features or the tree are missing."""
    row_run_ids = run_ids.fill_null(0).to_numpy()
    roots = np.searchsorted(nodes["run_id"], row_run_ids)
    routable = roots < np.searchsorted(nodes["run_id"], row_run_ids, side="right")
    routable &= np.asarray(run_ids.is_valid()) & np.asarray(features.is_valid())
    matrix = feature_matrix(features if routable.all() else features.filter(routable))
    roots = roots[routable]
    node_idx = roots.copy()
    active = np.arange(len(roots))
    steps = []
    while (active := active[nodes["feature_no"][node_idx[active]] >= 0]).size:
        node = node_idx[active]
        values = matrix[active, nodes["feature_no"][node]]
        node_idx[active] = np.where(
            _goes_left(nodes, node, values),
            node + 1,
            roots[active] + nodes["right_child"][node],
        )
        steps.append((active, node, values))
    leaf_fields = {
        "node_no": nodes["node_no"][node_idx],
        "leaf_id": nodes["leaves_before"][node_idx] - nodes["leaves_before"][roots],
        "prediction": nodes["prediction"][node_idx],
        **(_build_traces(nodes["node_no"], steps, node_idx) if traced else {}),
    }
    leaves = pa.StructArray.from_arrays(list(leaf_fields.values()), list(leaf_fields))
    return (
        leaves
        if routable.all()
        else leaves.take(pa.array(np.cumsum(routable) - 1, mask=~routable))
    )


def _build_traces(
    node_nos: np.ndarray, steps: list[tuple], leaf_idx: np.ndarray
) -> dict[str, pa.Array]:
    """Build each row's decision path and tested values from the (rows, nodes, values) of each traversal step."""
    paths = np.full((len(leaf_idx), len(steps) + 1), -1, np.int32)
    tested_values = np.zeros((len(leaf_idx), len(steps)), np.int32)
    paths[:, -1] = node_nos[leaf_idx]
    for depth, (rows, node_idx, values) in enumerate(steps):
        paths[rows, depth], tested_values[rows, depth] = node_nos[node_idx], values

    def to_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(1).cumsum()).astype(np.int32), matrix[mask]
        )

    return {
        "node_path": to_lists(paths, paths >= 0),
        "tested_values": to_lists(tested_values, paths[:, :-1] >= 0),
    }


class Router:
    """Routes rows through any number of stored trees.

    Trees with at most ``MAX_BROADCAST_NODES`` nodes in total are broadcast, which avoids a shuffle and also
    works on streams. Above that limit, rows are salted into groups of bounded size and cogrouped with their
    trees, and each tree is replicated to all of its groups.
    """

    def __init__(self, nodes: DataFrame):
        self._rules = nodes.select(
            "run_id",
            "node_no",
            "right_child",
            "split_rule.feature_no",
            col("prediction").cast("int"),
            coalesce(threshold(), lit(np.nan)).alias("threshold"),
            coalesce(left_categories(), array()).alias("left_categories"),
        )
        self.node_count = nodes.count()
        self._shared = None
        self._sent = []
        if self.node_count <= MAX_BROADCAST_NODES:
            arrays = _rules_to_arrays(self._rules.toArrow())
            self._sent = _select_projected_features(arrays)
            if self._sent:
                self._only_run = int(arrays["run_id"][0])
                arrays["feature_no"] = (
                    np.searchsorted(self._sent, arrays["feature_no"], "right").astype(
                        np.int8
                    )
                    - 1
                )
            self._shared = nodes.sparkSession.sparkContext.broadcast(arrays)

    def route(self, rows: DataFrame, traced: bool = False) -> DataFrame:
        """Add the ``node_no``, ``leaf_id`` and ``prediction`` of the leaf that ``features`` reach in ``run_id``.

        If ``traced``, also add the ``node_path`` from the root to that leaf, and the ``tested_values`` of its splits.
        All are null for a row whose features are null or whose run has no tree. If a shuffle is needed, rows are
        salted by a hash of all their columns, so include an ID column to distribute them evenly.
        """
        route_fn = (
            self._route_shuffled if self._shared is None else self._route_in_place
        )
        return route_fn(rows, traced).select(*rows.columns, "leaf.*")

    def route_thinned(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Route a stream, deduplicating by ``id_column`` within each Arrow batch and dropping ``features``."""
        broadcast_nodes = self._shared
        projected_features = self._sent
        schema = rows.drop("features").schema
        if broadcast_nodes is None:
            raise ValueError(
                f"A stream can be scored with at most {MAX_BROADCAST_NODES} nodes, not {self.node_count}."
            )

        def deduplicate_and_route(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes = broadcast_nodes.value
            if projected_features:
                # These feature arrays are not projected, so restore the splits' original feature numbers.
                nodes = nodes | {
                    "feature_no": np.int32([*projected_features, -1])[
                        nodes["feature_no"]
                    ]
                }
            for batch in batches:
                batch = batch.take(
                    np.unique(batch[id_column].to_numpy(), return_index=True)[1]
                )
                leaves = _find_leaves(
                    nodes, batch["run_id"], batch["features"], traced=False
                )
                yield batch.select(schema.names).append_column("leaf", leaves)

        return rows.mapInArrow(
            deduplicate_and_route, _with_leaf(schema, traced=False)
        ).select(*schema.names, "leaf.*")

    def _route_in_place(self, rows: DataFrame, traced: bool) -> DataFrame:
        broadcast_nodes = self._shared
        projected_features = self._sent
        inputs = [col("features")]
        if projected_features:
            projected_values = array(
                *[get("features", feature_no) for feature_no in projected_features]
            )
            is_routable = col("features").isNotNull() & (
                col("run_id") == self._only_run
            )
            inputs = [
                when(is_routable, projected_values),
                when(is_routable, size("features")),
            ]

        @arrow_udf(_TRACED_SCHEMA if traced else _LEAF_SCHEMA)
        def find_leaves_udf(
            run_ids: pa.Array, features: pa.Array, *full_lengths: pa.Array
        ) -> pa.Array:
            if projected_features:
                _check_lengths(*full_lengths, needed=projected_features[-1] + 1)
            return _find_leaves(broadcast_nodes.value, run_ids, features, traced)

        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it in every filter on the leaf.
        return rows.withColumn(
            "leaf", find_leaves_udf.asNondeterministic()("run_id", *inputs)
        )

    def _route_shuffled(self, rows: DataFrame, traced: bool) -> DataFrame:
        def route_group(group: pa.Table, rules: pa.Table) -> pa.Table:
            run_ids, features = (
                group[name].combine_chunks() for name in ("run_id", "features")
            )
            return group.append_column(
                "leaf", _find_leaves(_rules_to_arrays(rules), run_ids, features, traced)
            )

        rows, rules = salt_both(
            rows, self._rules, "run_id", spread_by=struct(*rows.columns)
        )
        groups = rows.groupBy("run_id", "salt").cogroup(rules.groupBy("run_id", "salt"))
        return groups.applyInArrow(
            route_group, _with_leaf(rows.schema.toNullable(), traced)
        ).drop("salt")


def _with_leaf(schema: StructType, traced: bool) -> StructType:
    return StructType(
        [
            *schema,
            StructField(
                "leaf", StructType.fromDDL(_TRACED_SCHEMA if traced else _LEAF_SCHEMA)
            ),
        ]
    )
