"""Compute confusion matrices from scored rows.

Rows are aggregated once, by true and predicted class, before any shuffle. Every score is then derived from at most
49 counts per group, regardless of group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    log,
    size,
    when,
)

from coppice.functions import scores
from coppice.functions.classes import is_valid_class
from coppice.schema import CLASS_COUNT, CLASSES, LABEL

# Probabilities are clipped to this minimum before taking the logarithm.
_MIN_PROBABILITY = 1e-15


def _is_scorable() -> Column:
    return coalesce(is_valid_class(LABEL) & is_valid_class("prediction"), lit(False))


def count_confusion_cells(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count each group's ``scored_rows`` by true and predicted class, excluding rows where either is invalid."""
    return (
        predictions.where(_is_scorable())
        .groupBy(
            *keys,
            col(LABEL).cast("int").alias(LABEL),
            col("prediction").cast("int").alias("prediction"),
        )
        .agg(count("*").alias("scored_rows"))
    )


def count_excluded_rows(predictions: DataFrame) -> DataFrame:
    """Count the rows that ``count_confusion_cells`` includes and excludes."""
    return predictions.agg(
        count_if(_is_scorable()).alias("used_rows"),
        count_if(~_is_scorable()).alias("left_out_rows"),
    )


def pack_confusion_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Pack cells into one ``confusion`` array per group. Without keys, always return one row (zeros if no cells)."""
    entry_sql = f"struct(({LABEL} - 1) * {CLASS_COUNT} + prediction, scored_rows)"
    confusion_sql = f"transform(sequence(1, {CLASS_COUNT**2}), cell -> coalesce(try_element_at(cells, cell), 0L))"
    return (
        cells.groupBy(*keys)
        .agg(expr(f"map_from_entries(collect_list({entry_sql}))").alias("cells"))
        .select(*keys, expr(confusion_sql).alias("confusion"))
    )


def compute_confusion_matrices(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return one ``confusion`` array per group: 49 counts ordered by true class, then predicted class."""
    return pack_confusion_cells(count_confusion_cells(predictions, *keys), *keys)


def with_confusion_matrix(
    groups: DataFrame, predictions: DataFrame, key: str
) -> DataFrame:
    """Add a ``confusion`` column to ``groups``, filled with zeros for groups that have no scored rows."""
    zeros = expr(f"array_repeat(0L, {CLASS_COUNT**2})")
    joined = groups.join(compute_confusion_matrices(predictions, key), key, "left")
    return joined.withColumn("confusion", coalesce("confusion", zeros))


def with_class_share(cells: DataFrame, *keys: str) -> DataFrame:
    """Add ``class_share``: each cell's count as a fraction of its group's rows with the same true class."""
    class_total = F.sum("scored_rows").over(Window.partitionBy(*keys, LABEL))
    return cells.withColumn("class_share", col("scored_rows") / class_total)


def pivot_confusion(predictions: DataFrame, *keys: str) -> DataFrame:
    """Return each group's confusion matrix with one row per true class and columns ``pred_1`` to ``pred_7``."""
    return (
        predictions.where(_is_scorable())
        .groupBy(*keys, col(LABEL).cast("int").alias(LABEL))
        .agg(
            *[
                expr(f"count_if(prediction = {label}) AS pred_{label}")
                for label in CLASSES
            ]
        )
    )


def class_metrics(matrices: DataFrame, *keys: str) -> DataFrame:
    """Return per-class precision, recall (true-positive rate) and F1, as seven rows per confusion matrix."""
    return matrices.select(*keys, inline(scores.class_scores()))


def compute_log_loss(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's log loss over the rows that have a valid probability for their true class."""
    is_valid = is_valid_class(LABEL) & (size("probability") == CLASS_COUNT)
    true_class_prob = when(is_valid, element_at("probability", col(LABEL).cast("int")))
    loss = when(
        true_class_prob.between(0, 1),
        -log(greatest(true_class_prob, lit(_MIN_PROBABILITY))),
    )
    return (
        predictions.select(*keys, loss.alias("loss"))
        .groupBy(*keys)
        .agg(
            count("loss").alias("scored_rows"),
            count_if(isnull("loss")).alias("skipped_rows"),
            avg("loss").alias("log_loss"),
        )
    )
