"""Data profiling before training: summary statistics, class distributions and data quality checks.

Per-column statistics unpivot the rows and aggregate by column. This reads each column once and keeps the
generated code small, whereas hundreds of aggregate expressions in one query would not be compiled at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    desc,
    element_at,
    expr,
    lit,
    posexplode,
    row_number,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from coppice.functions.classes import count_by_class, is_valid_class
from coppice.functions.features import feature_array, name_at, raised_flags, value_of
from coppice.operators.categories import MAX_CATEGORIES
from coppice.operators.examples import filter_decodable, filter_labelled
from coppice.schema import (
    CATALOG_FEATURES,
    CLASS_COLUMNS,
    CLASSES,
    FEATURES,
    FLAG_GROUPS,
    FLAGS,
    LABEL,
    LINE_FIELDS,
    MEASURES,
)
from coppice.sources.tables import create_literal_table

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Distinct counts are exact up to 2**_SKETCH_SIZE_BITS values, and within about 1% beyond that.
_SKETCH_SIZE_BITS = 14


def _explode_features(names: Sequence[str]) -> Column:
    return posexplode(feature_array(names)).alias("position", "value")


def _weighted_values(
    parcels: DataFrame, *derived_columns: Column, id_column: str = "NULL"
) -> DataFrame:
    """Unpivot the 54 features, followed by ``derived_columns``, into ``position`` and ``value`` rows.

    Each output row represents ``parcels`` input rows with the same label, and ``first_id`` is their minimum id.
    There are few distinct flag combinations, so flags are pre-aggregated before unpivoting. Derived columns may
    reference only the flags and the label.
    """
    measures = parcels.select(
        LABEL,
        expr("1L AS parcels"),
        expr(f"{id_column} AS first_id"),
        _explode_features(MEASURES),
    )
    flags = (
        parcels.groupBy(LABEL, *FLAGS)
        .agg(expr("count(*) AS parcels"), expr(f"min(bigint({id_column})) AS first_id"))
        .withColumn("values", concat(feature_array(FLAGS), array(*derived_columns)))
        .selectExpr(
            LABEL, "parcels", "first_id", "posexplode(values) AS (position, value)"
        )
        .withColumn("position", col("position") + len(MEASURES))
    )
    return measures.unionByName(flags)


def _join_column_names(
    stats_by_position: DataFrame, names: Sequence[str], name_column: str
) -> DataFrame:
    """Join column names to per-position statistics, keeping a row for each name even when the input is empty."""
    name_lookup = create_literal_table(
        stats_by_position.sparkSession,
        enumerate(names),
        f"position int, {name_column} string",
    )
    return name_lookup.join(stats_by_position, "position", "left")


def preview(
    parcels: DataFrame, id_column: str = "parcel_id", num_rows: int = 5
) -> DataFrame:
    """Return the rows with the lowest ids, along with the table's row and column counts.

    The cutoff id is computed first, from the id column alone, so that the wide scan can skip row groups.
    """
    cutoff_id = (
        parcels.select(id_column)
        .orderBy(id_column)
        .limit(num_rows)
        .agg(F.max(id_column))
        .scalar()
    )
    return parcels.where(col(id_column) <= cutoff_id).select(
        id_column,
        feature_array(MEASURES).alias("measures"),
        feature_array(FLAGS).alias("flags"),
        col(LABEL).cast("double"),
        parcels.agg(count("*")).scalar().alias("total_rows"),
        lit(len(LINE_FIELDS)).alias("total_columns"),
    )


def summarize_columns(parcels: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max for every feature and the label.

    Sums use exact decimals. Squares are centered on the integer part of the mean (``whole``) to avoid
    catastrophic cancellation.
    """
    sums = (
        _weighted_values(parcels, col(LABEL))
        .groupBy("position", "value")
        .agg(F.sum("parcels").alias("parcels"))
        .groupBy("position")
        .agg(
            expr("sum(IF(value IS NULL, NULL, parcels)) AS value_count"),
            expr("sum(IF(value IS NULL, parcels, NULL)) AS null_count"),
            expr("sum(decimal(value) * parcels) AS total"),
            expr("sum(decimal(value) * value * parcels) AS squares"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .selectExpr(
            "*", "total DIV value_count AS whole", "total % value_count AS rest"
        )
    )
    squared_deviations = (
        "double(squares - whole * (total + rest)) - pow(rest, 2) / value_count"
    )
    return _join_column_names(sums, LINE_FIELDS, "column_name").selectExpr(
        "column_name",
        "zeroifnull(value_count) AS value_count",
        "zeroifnull(null_count) AS null_count",
        "double(total) / value_count AS mean",
        f"sqrt(try_divide({squared_deviations}, value_count - 1)) AS stddev",
        "min_value",
        "max_value",
    )


def summarize_by_class(parcels: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max for each measure by class."""
    return (
        filter_labelled(parcels)
        .select(LABEL, _explode_features(MEASURES))
        .groupBy(LABEL, "position")
        .agg(
            name_at(MEASURES, "position").alias("feature_name"),
            count("value").alias("value_count"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .drop("position")
    )


def classes_by_value(parcels: DataFrame) -> DataFrame:
    """Count rows per class for every ``feature_no`` and ``value``."""
    class_counts = [
        expr(f"sum(IF({LABEL} = {label}, parcels, 0)) AS {name}")
        for label, name in zip(CLASSES, CLASS_COLUMNS)
    ]
    return (
        _weighted_values(parcels)
        .groupBy(col("position").alias("feature_no"), "value")
        .agg(*class_counts)
    )


def compute_measure_means(parcels: DataFrame) -> dict[str, float | None]:
    """Return the mean of each of the ten measures."""
    return parcels.agg(*[avg(name).alias(name) for name in MEASURES]).first().asDict()


def label_distribution(parcels: DataFrame) -> DataFrame:
    """Return each label's fraction of all rows and, for valid classes, its share of the labelled rows."""
    counts = parcels.groupBy(LABEL).agg(count("*").alias("parcels"))
    # The seven valid classes share one window partition; each invalid label gets its own.
    class_window = Window.partitionBy(
        when(is_valid_class(), CLASSES[0]).otherwise(col(LABEL))
    )
    labelled_count = when(is_valid_class(), F.sum("parcels").over(class_window))
    return counts.select(
        LABEL,
        "parcels",
        (col("parcels") / counts.agg(F.sum("parcels")).scalar()).alias("fraction"),
        (col("parcels") / labelled_count).alias("class_share"),
        (F.sum("parcels").over(class_window.orderBy(LABEL)) / labelled_count).alias(
            "cumulative_share"
        ),
    )


def class_distribution_by_tract(parcels: DataFrame) -> DataFrame:
    """Return each class's share within every tract, along with its share of all labelled rows."""
    counts = (
        filter_labelled(parcels)
        .groupBy("tract_id", LABEL)
        .agg(count("*").alias("parcels"))
    )
    overall_shares = [
        expr(f"sum(IF({LABEL} = {label}, parcels, 0)) / sum(parcels)")
        for label in CLASSES
    ]
    tract_window = Window.partitionBy("tract_id")
    return counts.where("tract_id IS NOT NULL").select(
        "*",
        (col("parcels") / F.sum("parcels").over(tract_window)).alias("tract_share"),
        element_at(counts.agg(array(*overall_shares)).scalar(), col(LABEL)).alias(
            "overall_share"
        ),
        (row_number().over(tract_window.orderBy(desc("parcels"), LABEL)) == 1).alias(
            "is_commonest"
        ),
    )


def count_classes_by_category(parcels: DataFrame) -> DataFrame:
    """Count rows per class for every combination of wilderness area and soil type."""
    return (
        filter_decodable(filter_labelled(parcels))
        .groupBy(*[value_of(group).alias(group) for group in FLAG_GROUPS])
        .agg(*count_by_class(), count("*").alias("parcels"))
    )


def count_rule_failures(parcels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the number of failing parcels and their minimum id for each validation rule.

    Every rule is a range check: the catalog bounds for a feature, the valid classes for the label, and exactly
    one flag set for a one-hot group. The 57 ranges are broadcast, and only failures reach the shuffle.
    """
    extra_rules = [
        (LABEL, CLASSES[0], CLASSES[-1]),
        *[(group, 1, 1) for group in FLAG_GROUPS],
    ]
    valid_ranges = (
        catalog.where(col("feature_no") < len(FEATURES))
        .selectExpr(
            "int(feature_no) AS position",
            "feature_name AS subject",
            "lowest",
            "highest",
        )
        .unionByName(
            create_literal_table(
                parcels.sparkSession,
                [
                    (position, *rule)
                    for position, rule in enumerate(extra_rules, len(FEATURES))
                ],
                "position int, subject string, lowest int, highest int",
            )
        )
        .withColumn("is_group", col("subject").isin(*FLAG_GROUPS))
    )
    failed_rule_sql = """IF(is_group, IF(value = 0, 'no_flag', 'several_flags'),
                                  IF(value IS NULL, 'missing', 'out_of_range'))"""
    failures = (
        _weighted_values(
            parcels, col(LABEL), *map(raised_flags, FLAG_GROUPS), id_column="parcel_id"
        )
        .join(broadcast(valid_ranges), "position")
        .where("value IS NULL OR value < lowest OR value > highest")
        .groupBy("subject", expr(failed_rule_sql).alias("rule_name"))
        .agg(
            F.sum("parcels").alias("failed_rows"),
            F.min("first_id").alias("first_parcel_id"),
        )
    )
    rules = valid_ranges.selectExpr(
        "subject",
        "explode(IF(is_group, array('no_flag', 'several_flags'), array('missing', 'out_of_range'))) rule_name",
    )
    return rules.join(failures, ["subject", "rule_name"], "left").fillna(
        0, ["failed_rows"]
    )


def quantile_thresholds(parcels: DataFrame, bin_counts: Sequence[int]) -> DataFrame:
    """Compute approximate equal-frequency cut points for each measure, sharing one sketch across bin counts."""
    cut_points = sorted(
        (cut_no / num_bins, num_bins, cut_no)
        for num_bins in bin_counts
        for cut_no in range(1, num_bins)
    )
    quantiles_sql = ", ".join(f"{quantile!r}D" for quantile, _, _ in cut_points)
    cut_lookup = create_literal_table(
        parcels.sparkSession,
        [
            (index, num_bins, cut_no)
            for index, (_, num_bins, cut_no) in enumerate(cut_points)
        ],
        "cut_index int, max_bins int, cut_no int",
    )
    return (
        parcels.select(_explode_features(MEASURES))
        .groupBy("position")
        .agg(
            expr(
                f"percentile_approx(value, array({quantiles_sql}), {_QUANTILE_ACCURACY})"
            ).alias("cuts"),
            count("value").alias("value_count"),
        )
        .select(
            "position",
            "value_count",
            posexplode("cuts").alias("cut_index", "threshold"),
        )
        .join(cut_lookup, "cut_index")
        .select(
            name_at(MEASURES, "position").alias("feature_name"),
            "max_bins",
            "cut_no",
            col("threshold").cast("double"),
            "value_count",
        )
    )


def estimate_cardinalities(parcels: DataFrame) -> DataFrame:
    """Estimate the number of distinct values of each feature using fixed-size theta sketches."""
    estimate = theta_sketch_estimate(theta_sketch_agg("value", _SKETCH_SIZE_BITS))
    estimates = (
        _weighted_values(parcels, *map(value_of, FLAG_GROUPS))
        .where("value IS NOT NULL")
        .groupBy("position")
        .agg(F.sum("parcels").alias("value_count"), estimate.alias("distinct_estimate"))
    )
    return (
        _join_column_names(estimates, CATALOG_FEATURES, "feature_name")
        .drop("position")
        .fillna(0)
        .withColumn("is_categorical", col("distinct_estimate") <= MAX_CATEGORIES)
    )
