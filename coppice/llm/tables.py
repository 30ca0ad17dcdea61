"""Reader for the tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``.

    The schema is inferred from the Parquet files, so ``item_id`` may be numeric or a string.
    """
    return spark.read.parquet(table_path(data_dir, name))
