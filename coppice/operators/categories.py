"""Finding the categorical features, and replacing their values by category numbers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, row_number

from coppice.functions.features import name_at
from coppice.schema import DECODED_FEATURES
from coppice.session import WIDE_PASS_SETTINGS, with_settings

# A feature with at most this many distinct values is categorical.
MAX_CATEGORIES = 40

# A continuous feature usually exceeds the cardinality limit within this many rows. This only affects performance.
_PROBED_ROWS = 1000


def _count_leading_continuous_features(examples: DataFrame, max_categories: int) -> int:
    """Count the consecutive leading features that already exceed the cardinality limit in the first rows."""
    sample = [
        features or () for (features,) in examples.select("features").take(_PROBED_ROWS)
    ]
    return len(
        list(takewhile(lambda values: len(set(values)) > max_categories, zip(*sample)))
    )


def learn_category_maps(
    examples: DataFrame,
    feature_names: Sequence[str] = DECODED_FEATURES,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Return one row per categorical feature and value, indexed from 0: the value 0 first, then the rest ascending.

    One value over the limit proves that a feature is not categorical, so no task ranks more than that. Leading
    features that already exceed the limit in the first rows are skipped. All others are counted over the full input.
    """
    start_position = _count_leading_continuous_features(examples, max_categories)
    candidate_features = expr(
        f"slice(features, {start_position + 1}, greatest(size(features), 0))"
    )
    feature_window = Window.partitionBy("position")
    return (
        examples.select(
            posexplode(candidate_features).alias("offset", "category_value")
        )
        .groupBy((col("offset") + start_position).alias("position"), "category_value")
        .agg(count("*").alias("parcels"))
        .withColumn(
            "rank",
            row_number().over(
                feature_window.orderBy(expr("category_value != 0"), "category_value")
            ),
        )
        .where(col("rank") <= max_categories + 1)
        .withColumn(
            "is_categorical", F.max("rank").over(feature_window) <= max_categories
        )
        .where("is_categorical")
        .select(
            name_at(feature_names, "position").alias("feature_name"),
            "category_value",
            (col("rank") - 1).alias("category_index"),
            "parcels",
        )
    )


@dataclass(frozen=True)
class CategoryIndexer:
    """Applies category maps to the ``features`` column of any DataFrame, without a join or shuffle.

    ``values`` maps the position of each categorical feature to its values, ordered by category index.
    """

    names: Sequence[str]
    values: Mapping[int, Sequence[int]]

    @classmethod
    def from_maps(
        cls, category_maps: DataFrame, feature_names: Sequence[str] = DECODED_FEATURES
    ) -> "CategoryIndexer":
        """Build an indexer by collecting learned or saved maps, which have at most 40 rows per feature."""
        values: dict[int, list[int]] = {}
        for row in sorted(category_maps.collect(), key=lambda row: row.category_index):
            values.setdefault(feature_names.index(row.feature_name), []).append(
                row.category_value
            )
        return cls(feature_names, values)

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_names: Sequence[str] = DECODED_FEATURES
    ) -> "CategoryIndexer":
        """Learn the category maps from the given examples."""
        with with_settings(examples.sparkSession, WIDE_PASS_SETTINGS):
            return cls.from_maps(
                learn_category_maps(examples, feature_names), feature_names
            )

    @property
    def category_counts(self) -> dict[int, int]:
        """The cardinality of each categorical feature, keyed by position."""
        return {position: len(values) for position, values in self.values.items()}

    def index(self, rows: DataFrame) -> DataFrame:
        """Replace categorical values with their indices, dropping rows that contain an unseen value."""
        feature_exprs = [
            (
                f"int(array_position(array({self._listed(position)}), features[{position}])) - 1"
                if position in self.values
                else f"features[{position}]"
            )
            for position in range(len(self.names))
        ]
        return rows.where(self._all_seen()).withColumn(
            "features", expr(f"array({', '.join(feature_exprs)})")
        )

    def unseen_values(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``index`` drops, once per offending ``feature_name`` and ``unseen_value``."""
        conditions = [
            f"position = {position} AND unseen_value NOT IN ({self._listed(position)})"
            for position in self.values
        ]
        return (
            rows.where(~self._all_seen())
            .select("*", posexplode("features").alias("position", "unseen_value"))
            .where(" OR ".join(conditions) or "false")
            .withColumn("feature_name", name_at(self.names, "position"))
            .drop("features", "position")
        )

    def original_values(self, position_col: str, indices_col: str) -> Column:
        """The ascending values that an array of category numbers stands for, or null for other features."""
        map_entries = [
            f"{position}, array({self._listed(position)})" for position in self.values
        ]
        if not map_entries:
            return lit(None).cast("array<int>")
        values_sql = f"try_element_at(map({', '.join(map_entries)}), {position_col})"
        return expr(
            f"sort_array(transform({indices_col}, number -> {values_sql}[number]))"
        )

    def _listed(self, position: int) -> str:
        return ", ".join(map(str, self.values[position]))

    def _all_seen(self) -> Column:
        conditions = [
            f"features[{position}] IN ({self._listed(position)})"
            for position in self.values
        ]
        return expr(" AND ".join(conditions) or "true")
