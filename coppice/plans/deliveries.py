"""Ingestion, validation and export of CSV deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.jobs import ingest
from coppice.sources.folders import new_scratch_path
from coppice.sources.inbox import backfill
from coppice.sources.tables import read_table, table_path
from coppice.streaming.loading import load_lines


def load_parcel_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed table of examples, quarantining malformed lines."""
    output = output or new_scratch_path(spark, "load")
    return ingest.load_deliveries(spark, table_path(data_dir, "parcel_lines"), output)


def stream_load_parcel_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines as a stream and count loaded and quarantined lines per file."""
    output = output or new_scratch_path(spark, "stream-load")
    return backfill(
        spark, data_dir, ["parcel_lines"], output, partial(load_lines, output=output)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that are invalid for training and return them with the reason and offending field."""
    output = output or new_scratch_path(spark, "quarantine")
    return ingest.quarantine_lines(spark, table_path(data_dir, "parcel_lines"), output)


def export_class_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export labelled parcels in the source CSV format, partitioned by class, and return the exported lines."""
    output = output or new_scratch_path(spark, "export")
    return ingest.export_by_class(read_table(spark, data_dir, "parcels"), output)
