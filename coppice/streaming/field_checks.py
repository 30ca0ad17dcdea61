"""Compare a deployed model's streaming predictions with a stream of ground-truth field checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
)

from coppice.functions.dates import DAY_MICROS, utc_day_number, utc_week_start
from coppice.operators.examples import filter_labelled
from coppice.operators.skew import MAX_BROADCAST_BYTES, broadcast_if_small
from coppice.schema import LABEL
from coppice.session import cached
from coppice.sources.keyed_table import KeyedTable
from coppice.sources.tables import materialize, read_or_empty
from coppice.streaming.copies import deduplicate_within_batches
from coppice.streaming.sinks import run_until_caught_up, each_batch, write_batch
from coppice.trees.model import Model

# Lookback window: a check matches predictions for measurements taken up to this many days before it.
CHECK_WINDOW_DAYS = 14

# Target number of a parcel's rows per task on each side of the join, since a message can match many checks.
ROWS_PER_SALT = 500

# Size of a row containing only a parcel ID.
_BYTES_PER_PARCEL = 16

_PREDICTION = ("message_id", "measured_at", "prediction")
_CHECK = ("check_id", "checked_at", LABEL)


def track_field_checks(
    model: Model, feed: DataFrame, checks: DataFrame, output: str
) -> DataFrame:
    """Write each prediction-check pair to ``matched_pairs`` exactly once and update ``weekly_confusion``.

    Either side can arrive arbitrarily late. Rows are therefore buffered in the ``observations`` table rather than
    in a stream-stream join, whose state could never be evicted.
    """
    spark = feed.sparkSession
    table = KeyedTable(
        spark,
        f"{output}/weekly_confusion",
        "week_start date, cover_type int, prediction int, pairs bigint",
        key=["week_start", LABEL, "prediction"],
        locality="trunc(week_start, 'quarter')",
    )

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy(*table.key)
            .agg(F.sum("pairs").alias("pairs"))
        )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        observations = read_or_empty(
            spark, output, "observations", f"{batch.schema.toDDL()}, batch string"
        )
        # Exclude rows written by a previous attempt at this batch.
        history = observations.where(col("batch") != batch_label).drop("batch")
        batch_path = write_batch(
            batch.sortWithinPartitions("period"), batch_label, output, "observations"
        )
        incoming = spark.read.schema(batch.schema).parquet(batch_path)
        with cached(incoming), cached(
            _filter_relevant_history(history, incoming)
        ) as candidates:
            combined = incoming.withColumn("is_new", lit(True)).unionByName(
                candidates.withColumn("is_new", lit(False))
            )
            pairs = _join_new_pairs(*salt_join_sides(combined))
            stored_pairs = spark.read.schema(pairs.schema).parquet(
                write_batch(pairs, batch_label, output, "matched_pairs")
            )
        weekly_groups = stored_pairs.withColumn(
            "week_start", utc_week_start("checked_at")
        ).groupBy(*table.key)
        table.merge(
            weekly_groups.agg(count("*").alias("pairs")), merge_counts, batch_label
        )

    run_until_caught_up(
        spark,
        each_batch(
            _build_observations(model, feed, checks),
            output,
            "weekly_confusion",
            process_batch,
        ),
    )
    return table.read()


def _build_observations(model: Model, feed: DataFrame, checks: DataFrame) -> DataFrame:
    """Union and deduplicate predictions and valid checks, adding a window-sized time bucket as ``period``."""
    messages = model.examples(
        feed.where("measured_at IS NOT NULL"), "message_id", "parcel_id", "measured_at"
    )
    valid_checks = (
        filter_labelled(checks)
        .where("parcel_id IS NOT NULL")
        .select("parcel_id", *_CHECK)
    )
    day_number = coalesce(utc_day_number("measured_at"), utc_day_number("checked_at"))
    return (
        model.predict_thinned(messages, "message_id")
        .select("parcel_id", *_PREDICTION)
        .unionByName(
            deduplicate_within_batches(valid_checks, "check_id"),
            allowMissingColumns=True,
        )
        .dropDuplicates(["message_id", "check_id"])
        .withColumn("period", floor(day_number / CHECK_WINDOW_DAYS))
    )


def _filter_relevant_history(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter earlier observations to the incoming batch's parcels, in the same or adjacent periods."""
    counts_by_period = dict(incoming.groupBy("period").count().collect())
    periods = {
        period + offset
        for period in counts_by_period
        if period is not None
        for offset in (-1, 0, 1)
    }
    parcels = incoming.select("parcel_id").distinct()
    # The row count is an upper bound on the parcel count, so only large batches need a size check to broadcast.
    can_broadcast = (
        sum(counts_by_period.values()) * _BYTES_PER_PARCEL <= MAX_BROADCAST_BYTES
    )
    parcels = broadcast(parcels) if can_broadcast else broadcast_if_small(parcels)
    return history.where(col("period").isin(sorted(periods))).join(
        parcels, "parcel_id", "left_semi"
    )


def salt_join_sides(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return predictions and checks, with skewed parcels salted so that each pair of salt buckets joins once."""
    salt_counts = [
        ceil(count(f"{side}_id") / ROWS_PER_SALT).alias(f"{side}_salts")
        for side in ("message", "check")
    ]
    skewed_parcels = (
        observations.groupBy("parcel_id")
        .agg(*salt_counts)
        .where("message_salts > 1 OR check_salts > 1")
    )
    with_salt_counts = observations.join(
        broadcast_if_small(materialize(skewed_parcels, "crowded_parcels")),
        "parcel_id",
        "left",
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        return with_salt_counts.where(f"{side}_id IS NOT NULL").selectExpr(
            "*",
            f"pmod(xxhash64({side}_id), greatest({side}_salts, 1)) AS {side}_salt",
            f"explode(sequence(0, greatest({other_side}_salts, 1) - 1)) AS {other_side}_salt",
        )

    return salt_side("message", "check"), salt_side("check", "message")


def _join_new_pairs(predictions: DataFrame, checks: DataFrame) -> DataFrame:
    """Join each check to its parcel's predictions within the lookback window, where at least one side is new.

    Matching predictions can only fall in the check's period or the previous one.
    """
    join_keys = ["parcel_id", "message_salt", "check_salt", "period"]
    checks = checks.withColumn("period", expr("explode(array(period - 1, period))"))

    def join_subsets(
        prediction_subset: DataFrame, check_subset: DataFrame
    ) -> DataFrame:
        return prediction_subset.select(*join_keys, *_PREDICTION).join(
            check_subset.select(*join_keys, *_CHECK), join_keys
        )

    return (
        join_subsets(predictions, checks.where("is_new"))
        .union(join_subsets(predictions.where("is_new"), checks.where("NOT is_new")))
        .where(
            f"unix_micros(checked_at) - unix_micros(measured_at) BETWEEN 0 AND {CHECK_WINDOW_DAYS * DAY_MICROS}"
        )
        .select("parcel_id", *_PREDICTION, *_CHECK)
    )
