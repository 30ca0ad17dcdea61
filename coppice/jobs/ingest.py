"""Jobs that ingest raw CSV files into tables and export examples back to CSV."""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.examples import filter_labelled
from coppice.schema import LABEL, LINE_FIELDS
from coppice.sources.folders import make_folder, move
from coppice.sources.lines import (
    classify_lines,
    with_rejection_reason,
    format_line,
    is_trainable,
    is_well_formed,
    read_lines,
)
from coppice.sources.tables import read_as, table_path, write_table


def _write_and_quarantine(classified_df: DataFrame, output: str) -> DataFrame:
    """Write all lines in one pass, then move the rejected partition to a hidden directory that table reads skip."""
    spark = classified_df.sparkSession
    path = table_path(output, "examples")
    write_table(classified_df, output, "examples", partition_by=["is_loaded"])
    make_folder(spark, f"{path}/is_loaded=false")
    move(spark, f"{path}/is_loaded=false", f"{path}/_set_aside/lines")
    write_table(
        with_rejection_reason(
            read_as(spark, f"{path}/_set_aside/lines", "parcel_lines")
        ),
        output,
        "quarantined_lines",
    )
    return (
        spark.read.schema(classified_df.schema)
        .parquet(path)
        .select("line_id", *LINE_FIELDS)
    )


def load_deliveries(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Load well-formed lines into the typed table ``examples`` and all others into ``quarantined_lines``.

    Values are not validated here: empty fields, invalid labels and invalid one-hot groups are all loaded.
    """
    return _write_and_quarantine(
        classify_lines(read_lines(spark, input_path), is_well_formed()), output
    )


def quarantine_lines(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write lines that are unusable for training to ``quarantined_lines`` with their rejection reason."""
    rejected_df = with_rejection_reason(
        read_lines(spark, input_path).where(~is_trainable())
    )
    return write_table(rejected_df, output, "quarantined_lines")


def load_for_training(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Parse complete, labelled lines once into ``examples`` and write the rest to ``quarantined_lines``."""
    return _write_and_quarantine(
        classify_lines(read_lines(spark, input_path), is_trainable(), as_doubles=()),
        output,
    )


def export_by_class(parcels: DataFrame, output: str) -> DataFrame:
    """Export labelled parcels in the input CSV format to ``classes/cover_type=<class>``, overwriting prior exports.

    Returns the ID, class and CSV line of each exported parcel.
    """
    lines = filter_labelled(parcels).select(
        "parcel_id", LABEL, format_line().alias("line_text")
    )
    # The lines are already formatted as CSV. Use a delimiter they never contain so the writer doesn't quote them.
    writer = (
        lines.drop("parcel_id")
        .write.partitionBy(LABEL)
        .option("partitionOverwriteMode", "static")
    )
    writer.csv(f"{output}/classes", mode="overwrite", sep="\t", header=False)
    return lines
