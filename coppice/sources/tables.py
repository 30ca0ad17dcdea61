"""Read and write Parquet tables stored at ``<folder>/<name>.parquet``.

Inputs and outputs share this layout, so one job's output directory can be another's input.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.schema import TABLE_SCHEMAS
from coppice.session import WIDE_PASS_SETTINGS, run_concurrently, with_settings
from coppice.sources.folders import exists, move, new_scratch_path

log = logging.getLogger(__name__)

# With one open writer per output partition, a task doesn't have to buffer and sort all its rows before writing.
_WRITE_SETTINGS = {
    **WIDE_PASS_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the schema's columns, in schema order, regardless of how the table is partitioned."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the named table's declared schema, avoiding schema inference."""
    return _read(spark, path, StructType.fromDDL(TABLE_SCHEMAS[name]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input table from ``folder``."""
    return read_as(spark, table_path(folder, name), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, folder, name) for name in names]


def read_or_empty(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    """Read the columns in ``schema`` from a table, or return an empty DataFrame if it doesn't exist yet."""
    path = table_path(folder, name)
    if not exists(spark, path):
        return create_literal_table(spark, [], schema)
    return _read(spark, path, StructType.fromDDL(schema))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    with with_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_by)
        )
    log.info("Wrote %s", path)
    return _read(rows.sparkSession, path, rows.schema)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, using each keyword as the table name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def append_rows(rows: DataFrame, folder: str, name: str) -> None:
    """Atomically append rows to a table, creating it if needed.

    Rows are written to a staging directory and then moved in as a new partition. Spark's built-in appends share one
    temporary directory, where a concurrent writer or leftovers from an interrupted one could lose or duplicate rows.
    """
    path = table_path(folder, name)
    partition_name = f"part_{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/_unfinished/{partition_name}")
    move(
        rows.sparkSession,
        f"{path}/_unfinished/{partition_name}",
        f"{path}/appended={partition_name}",
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to shared scratch storage and read them back, to truncate lineage and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return _read(rows.sparkSession, path, rows.schema)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of constants that is embedded in the query plan and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
