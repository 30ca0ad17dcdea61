"""Monitor a deployed model's predictions and input features.

Each table stores mergeable aggregates, so a batch is aggregated independently and then merged into the affected
days. Late rows count towards the day they were measured.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
)

from coppice.functions.classes import class_proportions
from coppice.functions.dates import utc_day
from coppice.functions.features import feature_array, name_at
from coppice.schema import MEASURES
from coppice.sources.keyed_table import KeyedTable
from coppice.streaming.copies import deduplicate_stream
from coppice.streaming.sinks import run_until_caught_up, each_batch
from coppice.trees.model import Model


def track_prediction_mix(model: Model, feed: DataFrame, output: str) -> DataFrame:
    """Update ``prediction_mix`` with the daily distribution of predicted classes and their training proportions."""
    table = KeyedTable(
        feed.sparkSession,
        f"{output}/prediction_mix",
        "measured_day date, prediction int, messages bigint, day_share double, training_share double",
        key=["measured_day", "prediction"],
        locality="trunc(measured_day, 'month')",
    )
    root = (
        model.nodes.where("node_no = 0")
        .select(class_proportions("class_counts", "raw_count"))
        .first()
    )
    training_shares = lit(root[0] if root else None).cast("array<double>")

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(F.sum("messages").alias("messages"))
            .withColumn(
                "day_share",
                col("messages")
                / F.sum("messages").over(Window.partitionBy("measured_day")),
            )
            .withColumn(
                "training_share", element_at(training_shares, col("prediction"))
            )
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        table.merge(
            batch.groupBy(*table.key).agg(count("*").alias("messages")),
            merge_counts,
            batch_label,
        )

    dated_messages = feed.where("measured_at IS NOT NULL").withColumn(
        "measured_day", utc_day("measured_at")
    )
    scored = model.predict_thinned(
        model.examples(dated_messages, "message_id", "measured_day"), "message_id"
    )
    deduplicated = scored.select("message_id", *table.key).dropDuplicates(
        ["message_id"]
    )
    run_until_caught_up(
        feed.sparkSession,
        each_batch(deduplicated, output, "prediction_mix", process_batch),
    )
    return table.read()


def track_measures(
    training_means: Mapping[str, float | None], feed: DataFrame, output: str
) -> DataFrame:
    """Update ``measure_summary`` with each measure's daily counts, mean and range, alongside its training mean."""
    table = KeyedTable(
        feed.sparkSession,
        f"{output}/measure_summary",
        "measured_day date, feature_name string, value_count bigint, null_count bigint, mean double, "
        "min_value int, max_value int, training_mean double, value_sum bigint",
        key=["measured_day", "feature_name"],
        locality="trunc(measured_day, 'month')",
    )
    training_mean_map = map_from_arrays(
        lit(list(training_means)),
        lit(list(training_means.values())).cast("array<double>"),
    )

    def aggregate_stats(partial_stats: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("value_count", "null_count", "value_sum")
        ]
        min_max_exprs = [
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        ]
        return partial_stats.groupBy(*table.key).agg(*sum_exprs, *min_max_exprs)

    def merge_stats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return aggregate_stats(
            existing.unionByName(incoming, allowMissingColumns=True)
        ).withColumns(
            {
                "mean": try_divide("value_sum", "value_count"),
                "training_mean": training_mean_map[col("feature_name")],
            }
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        table.merge(aggregate_stats(batch), merge_stats, batch_label)

    dated_messages = feed.where("measured_at IS NOT NULL").select(
        "message_id",
        utc_day("measured_at").alias("measured_day"),
        feature_array(MEASURES).alias("measures"),
    )
    value_stats = (
        deduplicate_stream(dated_messages, "message_id")
        .select("measured_day", posexplode("measures").alias("position", "value"))
        .withColumn("feature_name", name_at(MEASURES, "position"))
        .selectExpr(
            *table.key,
            "int(value IS NOT NULL) AS value_count",
            "int(value IS NULL) AS null_count",
            *[f"value AS {name}" for name in ("value_sum", "min_value", "max_value")],
        )
    )
    run_until_caught_up(
        feed.sparkSession,
        each_batch(value_stats, output, "measure_summary", process_batch),
    )
    return table.read().drop("value_sum")
