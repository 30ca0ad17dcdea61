"""Find the best splits in Spark SQL, for features of any cardinality.

The input is a table of class counts by ``tree_no``, ``place``, ``feature_no`` and ``value``. It has one row per
distinct value, regardless of the number of examples in a node. Cumulative sums over a feature's values give the
left-side counts of every candidate split at once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, desc, expr, row_number

from coppice.functions.classes import majority_class
from coppice.functions.features import name_at
from coppice.functions.impurity import CRITERIA, gain, rounded_gain
from coppice.learning.settings import Fit, TreeSettings
from coppice.operators.skew import with_cumulative_sums
from coppice.schema import CLASS_COLUMNS, CLASS_COUNT, FEATURES
from coppice.sources.tables import materialize

LEFT_COLUMNS = tuple(f"{name}_so_far" for name in CLASS_COLUMNS)
_NODE_COLUMNS = tuple(f"{name}_total" for name in CLASS_COLUMNS)
_RIGHT_COUNTS = tuple(
    f"({total} - {left})" for total, left in zip(_NODE_COLUMNS, LEFT_COLUMNS)
)

_THRESHOLD = """CASE
    WHEN is_categorical THEN double('NaN')
    WHEN thresholds = 'midpoint' THEN (double(value) + next_value) / 2
    WHEN thresholds = 'bin_edge' THEN value + 0.5D
    ELSE least_value + draw * (double(greatest_value) - least_value) END"""


def _setting_by_tree(name: str, fits: Mapping[int, Fit]) -> Column:
    cases = " ".join(
        f"WHEN {tree_no} THEN '{getattr(fit.settings, name)}'"
        for tree_no, fit in fits.items()
    )
    return expr(f"CASE tree_no {cases} END")


def candidate_splits(
    value_counts: DataFrame, fits: Mapping[int, Fit], max_values: int = 2**32
) -> DataFrame:
    """Return the candidate splits for each ``tree_no``: ``threshold`` or ``left_mask``, left counts and ``gain``.

    Numeric features are scanned in value order. Categorical features are scanned once per class, ordered by that
    class's proportion in each category, which finds the best one-vs-rest split without enumerating all subsets.
    The random splitter considers only the interval that contains the feature's uniform ``draw``.
    """
    categorical_predicates = [
        f"tree_no = {tree_no} AND feature_no IN ({', '.join(map(str, fit.categories))})"
        for tree_no, fit in fits.items()
        if fit.categories
    ]
    class_proportion = (
        f"array({', '.join(CLASS_COLUMNS)})[scan] / ({' + '.join(CLASS_COLUMNS)})"
    )
    scans = (
        value_counts.withColumn(
            "is_categorical", expr(" OR ".join(categorical_predicates) or "false")
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(is_categorical, {CLASS_COUNT - 1}, 0))) AS scan",
        )
        .selectExpr(
            "*",
            f"IF(is_categorical, {class_proportion}, value) AS position",
            "IF(is_categorical, shiftleft(1L, int(value)), 0L) AS category_bit",
        )
    )
    partition_keys = ["tree_no", "place", "feature_no", "scan"]
    sum_columns = [*CLASS_COLUMNS, "category_bit"]
    return (
        with_cumulative_sums(
            scans, partition_keys, sum_columns, "position, value", max_values
        )
        .withColumnRenamed("category_bit_so_far", "left_mask")
        .withColumns(
            {name: _setting_by_tree(name, fits) for name in ("criterion", "thresholds")}
        )
        .withColumn("threshold", expr(_THRESHOLD))
        .where(
            "next_value IS NOT NULL AND (is_categorical OR value <= threshold AND threshold < next_value)"
        )
        .withColumn("gain", gain(_NODE_COLUMNS, LEFT_COLUMNS, _RIGHT_COUNTS))
    )


def best_split_per_group(candidates: DataFrame, *keys: str) -> DataFrame:
    """Return each group's highest-gain candidate, breaking ties by lowest feature index, then lowest threshold."""
    rank_window = Window.partitionBy(*keys).orderBy(
        rounded_gain().desc(), "feature_no", "scan", "position", "value"
    )
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .where("rank = 1")
        .drop("rank")
    )


def best_rule_per_feature(
    class_counts: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the best threshold for each feature and criterion, given class counts by feature and value."""
    materialized = materialize(class_counts, "classes_by_value")
    value_counts = materialized.selectExpr(
        "*",
        f"explode(sequence(0, {len(CRITERIA) - 1})) AS tree_no",
        "1 AS place",
        "0D AS draw",
    )
    fits = {
        tree_no: Fit(TreeSettings(criterion=name))
        for tree_no, name in enumerate(CRITERIA)
    }
    rank_window = Window.partitionBy("criterion").orderBy(desc("gain"), "feature_no")
    return (
        best_split_per_group(
            candidate_splits(value_counts, fits, materialized.count()),
            "tree_no",
            "feature_no",
        )
        .withColumns(
            {
                "gain": rounded_gain(),
                "left_counts": array(*LEFT_COLUMNS),
                "right_counts": array(*map(expr, _RIGHT_COUNTS)),
            }
        )
        .select(
            "criterion",
            name_at(feature_names, "feature_no").alias("feature_name"),
            "threshold",
            "gain",
            expr(" + ".join(LEFT_COLUMNS)).alias("left_rows"),
            expr(" + ".join(_RIGHT_COUNTS)).alias("right_rows"),
            majority_class("left_counts").alias("left_class"),
            majority_class("right_counts").alias("right_class"),
            (row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
