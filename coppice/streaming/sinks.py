"""Exactly-once sinks and helpers for running streaming queries over all available data."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coppice.session import is_single_machine, with_settings
from coppice.sources.tables import table_path

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_STATE_PARTITIONS = 64

BatchHandler = Callable[[DataFrame, str], object]


def _create_checkpointed_writer(
    rows: DataFrame, output: str, name: str
) -> DataStreamWriter:
    return rows.writeStream.option("checkpointLocation", f"{output}/checkpoints/{name}")


def create_append_writer(rows: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet table. Readers only see files from committed batches."""
    return (
        _create_checkpointed_writer(rows, output, name)
        .format("parquet")
        .option("path", table_path(output, name))
    )


def each_batch(
    rows: DataFrame, output: str, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` with each micro-batch and a label that is stable across retries."""
    return _create_checkpointed_writer(rows, output, name).foreachBatch(
        lambda batch, batch_id: handler(batch, f"{name}_{batch_id}")
    )


def write_batch(rows: DataFrame, label: str, output: str, name: str) -> str:
    """Write a batch idempotently by overwriting the table's ``batch=<label>`` partition, and return its path."""
    partition_path = f"{table_path(output, name)}/batch={label}"
    rows.write.parquet(partition_path, "overwrite")
    return partition_path


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that store state on disk and reuse generated code across query starts.

    The number of state partitions is fixed on a query's first run, so clusters get extra partitions to allow for
    scaling out.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(
            cores if is_single_machine(spark) else max(cores, _MIN_STATE_PARTITIONS)
        ),
        "spark.sql.artifact.isolation.enabled": "false",
    }


def run_until_caught_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until they have processed all available data.

    A query copies the session config when it starts, so the streaming defaults are only set during startup.
    """
    with ExitStack() as stack:
        queries = []
        with with_settings(spark, _stream_defaults(spark)):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
