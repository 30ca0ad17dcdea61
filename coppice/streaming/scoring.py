"""Streaming inference on incoming messages.

Messages are scored before deduplication: identical features give identical predictions, and the shuffle then
moves only a few columns instead of all the features.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from coppice.functions.features import feature_array, feature_column_exprs
from coppice.schema import FEATURES
from coppice.session import cached
from coppice.sources.keyed_table import KeyedTable, id_range
from coppice.sources.tables import read_or_empty
from coppice.streaming.sinks import (
    BatchHandler,
    run_until_caught_up,
    each_batch,
    write_batch,
)
from coppice.trees.model import Model

_MESSAGE = ("message_id", "parcel_id", "measured_at")
_LEAF = ("run_id", "prediction", "leaf_id")
_PREDICTION_SCHEMA = "message_id bigint, parcel_id bigint, measured_at timestamp, run_id bigint, prediction int, leaf_id int"


def _score_or_quarantine(
    model: Model,
    feed: DataFrame,
    output: str,
    name: str,
    write_predictions: BatchHandler,
) -> None:
    """In one pass over the feed, write each unique message's prediction and leaf, or quarantine the full message."""
    metadata_columns = [column for column in feed.columns if column not in FEATURES]
    full_message = struct(*metadata_columns, feature_array().alias("features"))
    messages = feed.select(
        *_MESSAGE,
        model.features(),
        when(~model.accepts(), full_message).alias("refused"),
    )
    original_columns = [
        f"refused.{column}" for column in metadata_columns
    ] + feature_column_exprs("refused.features")

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            quarantined = batch.where("refused IS NOT NULL").selectExpr(
                *original_columns
            )
            write_batch(quarantined, batch_label, output, "quarantined_messages")
            write_predictions(
                batch.where("refused IS NULL").drop("refused"), batch_label
            )

    scored = model.predict_thinned(messages, "message_id").select(
        *_MESSAGE, *_LEAF, "refused"
    )
    run_until_caught_up(
        feed.sparkSession,
        each_batch(scored.dropDuplicates(["message_id"]), output, name, process_batch),
    )


def score_messages(model: Model, feed: DataFrame, output: str) -> DataFrame:
    """Append each message exactly once to ``predictions`` or ``quarantined_messages``, and return the predictions."""
    _score_or_quarantine(
        model,
        feed,
        output,
        "predictions",
        partial(write_batch, output=output, name="predictions"),
    )
    return read_or_empty(feed.sparkSession, output, "predictions", _PREDICTION_SCHEMA)


def _merge_latest_per_parcel(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(
            arrived.selectExpr(*_MESSAGE, "prediction", "1L AS messages")
        )
        .groupBy("parcel_id")
        .agg(
            F.max(struct("measured_at", "message_id", "prediction")).alias("latest"),
            F.sum("messages").alias("messages"),
        )
        .select("parcel_id", "latest.*", "messages")
    )


def update_latest_cover(model: Model, feed: DataFrame, output: str) -> DataFrame:
    """Upsert each parcel's latest prediction (by ``measured_at``) and message count into ``latest_cover``.

    A null ``measured_at`` sorts as the oldest. Incomplete messages are written to ``quarantined_messages``.
    """
    table = KeyedTable(
        feed.sparkSession,
        f"{output}/latest_cover",
        "parcel_id bigint, message_id bigint, measured_at timestamp, prediction int, messages bigint",
        key=["parcel_id"],
        locality=id_range("parcel_id"),
    )

    def upsert_batch(scored: DataFrame, batch_label: str) -> None:
        table.merge(scored, _merge_latest_per_parcel, batch_label)

    _score_or_quarantine(model, feed, output, "latest_cover", upsert_batch)
    return table.read()
