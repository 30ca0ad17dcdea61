"""Streaming reads from inboxes: landing directories for incoming Parquet files."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from coppice.schema import TABLE_SCHEMAS
from coppice.sources.folders import exists, make_folder, move
from coppice.sources.tables import read_table

# Maximum input size per micro-batch. A batch always includes at least one file, however large.
MAX_BATCH_BYTES = 16 * 2**30

Result = TypeVar("Result")


def read_inbox(
    spark: SparkSession, inbox: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using the declared schema of ``table``."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet(inbox)


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    work_dir: str,
    job: Callable[..., Result],
    starts: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Result:
    """Replay stored tables, in full and unmodified, through a streaming job, simulating scheduled runs.

    ``job`` takes one stream per table. Regardless of file layout, each table is split into ``starts`` deliveries under
    ``work_dir``, and the job is restarted after each one. Each run processes its delivery in size-limited batches.
    Reusing ``work_dir`` resumes the previous replay. Returns the result of the last run.
    """
    table_dirs = [f"{work_dir}/deliveries/{table}" for table in tables]
    for table, table_dir in zip(tables, table_dirs):
        if not exists(spark, f"{table_dir}/inbox"):
            _split_into_deliveries(
                read_table(spark, data_dir, table), table_dir, starts
            )
    streams = [
        read_inbox(spark, f"{path}/inbox", table, max_batch_bytes)
        for table, path in zip(tables, table_dirs)
    ]
    for delivery in range(starts):
        for table_dir in table_dirs:
            if exists(spark, staged_path := f"{table_dir}/waiting/delivery={delivery}"):
                move(spark, staged_path, f"{table_dir}/inbox/delivery-{delivery}")
        result = job(*streams)
    return result


def _split_into_deliveries(
    rows: DataFrame, table_dir: str, num_deliveries: int
) -> None:
    delivery_no = pmod(
        col("_metadata.row_index") + F.hash("_metadata.file_name"), lit(num_deliveries)
    )
    rows.withColumn("delivery", delivery_no).write.partitionBy("delivery").parquet(
        f"{table_dir}/waiting", "overwrite"
    )
    make_folder(rows.sparkSession, f"{table_dir}/inbox")
