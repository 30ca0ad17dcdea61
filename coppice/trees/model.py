"""A fitted decision tree model for scoring rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from coppice.functions.classes import class_proportions
from coppice.functions.features import feature_array, is_complete, value_of
from coppice.operators.examples import filter_complete
from coppice.operators.skew import join_lookup
from coppice.schema import CATALOG_FEATURES
from coppice.sources.tables import create_literal_table
from coppice.trees.routing import Router
from coppice.trees.structure import is_leaf

# Upper bound on the size of one node's lookup row (numeric fields and names).
_BYTES_PER_NODE = 200

# Size of one leaf's lookup row (node number, class counts and total count).
_BYTES_PER_LEAF = 104


@dataclass(frozen=True, eq=False)
class Model:
    """The ``nodes`` of one run's tree and the feature names that its feature numbers map to.

    A tree fitted on categorical features has ``category_maps``, which maps each feature number to the values seen in
    training, ordered by category index. Rows with unseen values are skipped. A model without a run scores no rows.
    """

    run_id: int | None
    nodes: DataFrame
    feature_order: Sequence[str] = CATALOG_FEATURES
    category_maps: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def of_run(
        cls,
        nodes: DataFrame,
        run_id: int | None,
        feature_order: Sequence[str] = CATALOG_FEATURES,
    ) -> "Model":
        """Create the model for one run from a nodes table that holds multiple trees."""
        return cls(run_id, nodes.where(col("run_id") == lit(run_id)), feature_order)

    @cached_property
    def _router(self) -> Router:
        return Router(self.nodes)

    def feature_names(self) -> DataFrame:
        """Return the model's feature catalog: ``feature_no`` and ``feature_name``."""
        names = enumerate(self.feature_order)
        return create_literal_table(
            self.nodes.sparkSession, names, "feature_no bigint, feature_name string"
        )

    def accepts(self) -> Column:
        """Return true for a parcel or message with no null features and no unseen categories."""
        return is_complete() & self._has_seen()

    def features(self) -> Column:
        """Build a parcel's ``features`` array in model order; null unless the model ``accepts`` the parcel."""
        return when(self.accepts(), feature_array(self.feature_order)).alias("features")

    def examples(self, parcels: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns`` and ``features`` for the parcels or messages that the model accepts."""
        features = feature_array(self.feature_order).alias("features")
        return (
            filter_complete(parcels)
            .where(self._has_seen())
            .select(*passthrough_columns, features)
        )

    def predict(self, examples: DataFrame, traced: bool = False) -> DataFrame:
        """Add ``run_id`` and the leaf columns that ``Router.route`` derives from ``features``."""
        return self._router.route(self._with_run(examples), traced)

    def predict_thinned(self, examples: DataFrame, id_column: str) -> DataFrame:
        """Like ``predict``, but use ``Router.route_thinned``, for a stream that is deduplicated in the next step."""
        return self._router.route_thinned(self._with_run(examples), id_column)

    def score(
        self, parcels: DataFrame, *passthrough_columns: str, traced: bool = False
    ) -> DataFrame:
        """Build ``examples`` from raw parcels or messages and run ``predict`` on them."""
        return self.predict(self.examples(parcels, *passthrough_columns), traced)

    def with_probabilities(self, predictions: DataFrame) -> DataFrame:
        """Add the leaf's training class counts as ``raw_prediction`` and their proportions as ``probability``."""
        leaves = self.nodes.where(is_leaf()).selectExpr(
            "node_no", "class_counts raw_prediction", "raw_count leaf_rows"
        )
        lookup_bytes = (self._router.node_count + 1) // 2 * _BYTES_PER_LEAF
        joined = join_lookup(
            predictions,
            leaves,
            "node_no",
            struct(*predictions.columns),
            lookup_bytes=lookup_bytes,
        )
        has_leaf = expr("raw_prediction IS NOT NULL OR leaf_rows IS NOT NULL")
        probabilities = when(has_leaf, class_proportions("raw_prediction", "leaf_rows"))
        return joined.withColumn("probability", probabilities).drop("leaf_rows")

    def join_nodes(self, df: DataFrame, node_lookup: DataFrame) -> DataFrame:
        """Join a lookup table with one row per ``node_no``: broadcast if the tree is small enough, otherwise salted."""
        lookup_bytes = self._router.node_count * _BYTES_PER_NODE
        return join_lookup(
            df, node_lookup, "node_no", struct(*df.columns), lookup_bytes=lookup_bytes
        )

    def _has_seen(self) -> Column:
        all_seen = lit(True)
        for feature_no, categories in self.category_maps.items():
            all_seen &= (
                value_of(self.feature_order[feature_no])
                .isin(*categories)
                .eqNullSafe(True)
            )
        return all_seen

    def _with_run(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("run_id", lit(self.run_id).cast("bigint")).where(
            "run_id IS NOT NULL"
        )
