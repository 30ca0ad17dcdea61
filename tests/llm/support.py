"""Helpers for building small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "12 345 !!! ...",
    "nul\x00byte no break wide \x1c\x85 ▁mark",
    "naïve Straße 中文 текст 🌲🌲 é",
    "x" * 5000,
    "again " * 300,
]


def generate_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_literal_table(
        spark, list(rows), "doc_id long, text string"
    ).repartition(3)


def read_shards(directory: str) -> dict[int, list[dict]]:
    """Read each shard's rows in file name order, as a data loader would."""
    shards = {}
    for file in sorted(Path(directory).glob("shard=*/*.parquet")):
        shards.setdefault(int(file.parent.name.removeprefix("shard=")), []).extend(
            pq.read_table(file).to_pylist()
        )
    return shards


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "a.b c"], lit("mine")))
