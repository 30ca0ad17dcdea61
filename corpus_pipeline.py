"""Build a deduplicated, decontaminated, mixed and sharded training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; ``sf_dir`` is the folder of the other tables.
Each returns the five ``documents`` columns and drops any others, regardless of name; the last stage also adds
``shard``. Texts are never truncated, and every stage accepts an empty table. Only the second stage removes
duplicates; the others evaluate each row independently.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.llm.decontamination import find_contamination
from coppice.llm.frames import stored
from coppice.llm.jaccard_join import JaccardJoin
from coppice.llm.language_id import fit_language_model, has_letter, identify_languages
from coppice.llm.mixing import compute_capped_weights, mix_sources
from coppice.llm.sharding import assign_shards, write_shards
from coppice.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from coppice.session import start_session
from coppice.sources.folders import temporary_folder

# Set below 0.5 so that valid bilingual texts are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or clearly match no language.

    Documents with a null ``lang`` are scored like any other. If every ``lang`` is null, all texts with a letter are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(has_letter())
    return (
        identify_languages(docs, model)
        .where(col("score") >= MIN_LANGUAGE_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (the lowest ``doc_id``) per group of exact and near duplicates. Rows without words or ID are kept."""
    return JaccardJoin().drop_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table. Texts without words are kept."""
    flagged = find_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample the largest sources until 80% of the documents remain, and sort the result in mixture order.

    Documents with a null source are treated as a separate source.
    """
    return _build_mixture(docs).orderBy("mix_position").select(*DOCUMENT_COLUMNS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard``. Equal IDs map to the same shard, as do null IDs."""
    return assign_shards(docs.select(*DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS, "shard"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result in the shared folder.

    Only the final result is kept.
    """
    *earlier_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark, "corpus_pipeline") as temp_dir:
        return stored(
            last_stage(
                spark, _apply_stages(earlier_stages, spark, sf_dir, temp_dir), sf_dir
            ),
            last_name,
        )


def write_corpus(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write the rows that ``run`` produces to a new folder, each shard in mixture order, and return the shard sizes.

    Rows keep their ``mix_position``, so merging the shards on it restores the global order. Mixing and sharding share
    a single sort and write here.
    """
    *cleaning_stages, _, _ = STAGES
    with temporary_folder(spark, "corpus_pipeline") as temp_dir:
        mixture = _build_mixture(
            _apply_stages(cleaning_stages, spark, sf_dir, temp_dir)
        )
        return write_shards(assign_shards(mixture), output, order="mix_position")


def _apply_stages(
    stages: Sequence[tuple[str, Callable]],
    spark: SparkSession,
    sf_dir: str,
    temp_dir: str,
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name, temp_dir)
    return docs


def _build_mixture(docs: DataFrame) -> DataFrame:
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        mix_sources(docs, compute_capped_weights(docs))
        .where("in_mix")
        .select(*DOCUMENT_COLUMNS, "mix_position")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the shards of a training corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder, which gets a subfolder per shard")
    args = parser.parse_args()
    write_corpus(start_session("corpus pipeline"), args.data, args.output).orderBy(
        "shard"
    ).show()
