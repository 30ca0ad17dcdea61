"""Batch and streaming jobs that score messages with the models in a production directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.operators.serving import ScoringService, to_scoring_requests
from coppice.sources.inbox import read_inbox
from coppice.sources.production import Production
from coppice.sources.tables import read_as, read_or_empty, write_table
from coppice.streaming.copies import deduplicate_stream
from coppice.streaming.sinks import run_until_caught_up, each_batch, write_batch

_ANSWER_SCHEMA = (
    "message_id bigint, model_name string, version_no bigint, run_id bigint, outcome string, prediction int, "
    "node_path array<int>"
)


def serve(
    spark: SparkSession,
    production_dir: str,
    input_path: str,
    output: str,
    as_stream: bool = False,
    model_name: str | None = None,
) -> DataFrame:
    """Run ``serve_messages`` on Parquet files. In streaming mode, only files added since the last run are read.

    If given, ``model_name`` overrides the model requested by each message.
    """
    feed = (read_inbox if as_stream else read_as)(spark, input_path, "parcel_feed")
    if model_name is not None:
        feed = feed.withColumn("model_name", lit(model_name))
    return serve_messages(Production(spark, production_dir), feed, output)


def serve_messages(production: Production, feed: DataFrame, output: str) -> DataFrame:
    """Write one row per message to ``predictions``, using the published model for its ``model_name``.

    Models are read only from the production directory, so a promotion has no effect until it is published.
    A stream picks up the new version on restart.
    """
    service = ScoringService(production.in_service(), production.trees())
    requests = to_scoring_requests(feed)
    if not feed.isStreaming:
        return write_table(service.answer(requests.distinct()), output, "predictions")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        write_batch(service.answer(batch_df), batch_label, output, "predictions")

    run_until_caught_up(
        feed.sparkSession,
        each_batch(
            deduplicate_stream(requests, "message_id"), output, "served", process_batch
        ),
    )
    return read_or_empty(feed.sparkSession, output, "predictions", _ANSWER_SCHEMA)
