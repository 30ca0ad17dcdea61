"""Streaming ingestion of raw input lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from coppice.functions.classes import count_by_class
from coppice.schema import CLASS_COLUMNS, LABEL
from coppice.session import cached
from coppice.sources.lines import classify_lines, with_rejection_reason, is_well_formed
from coppice.sources.tables import read_or_empty
from coppice.streaming.sinks import run_until_caught_up, each_batch, write_batch


def load_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append well-formed lines to ``examples`` and malformed lines to ``quarantined_lines`` in a single pass.

    Returns per-file counts of loaded lines, quarantined lines and lines by class, computed from the two tables.
    """

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        with cached(batch):
            write_batch(
                batch.where("is_loaded").drop("is_loaded", "line_text"),
                batch_label,
                output,
                "examples",
            )
            write_batch(
                with_rejection_reason(batch.where("NOT is_loaded")),
                batch_label,
                output,
                "quarantined_lines",
            )

    spark = lines.sparkSession
    run_until_caught_up(
        spark,
        each_batch(
            classify_lines(lines, is_well_formed()), output, "lines", process_batch
        ),
    )
    loaded = read_or_empty(
        spark, output, "examples", f"file_name string, {LABEL} double"
    )
    quarantined = read_or_empty(spark, output, "quarantined_lines", "file_name string")
    return (
        loaded.withColumn("is_loaded", lit(True))
        .unionByName(
            quarantined.withColumn("is_loaded", lit(False)), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            expr("count_if(is_loaded) AS loaded_lines"),
            expr("count_if(NOT is_loaded) AS quarantined_lines"),
            *count_by_class(),
        )
        .select(
            "file_name",
            "loaded_lines",
            "quarantined_lines",
            array(*CLASS_COLUMNS).alias("class_counts"),
        )
    )
