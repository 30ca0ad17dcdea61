"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from coppice.llm.decontamination import find_contamination
from coppice.llm.frames import stored
from coppice.llm.html_extraction import extract_main_text
from coppice.llm.jaccard_join import JaccardJoin
from coppice.llm.language_id import fit_language_model, identify_languages
from coppice.llm.mixing import compute_capped_weights, mix_sources
from coppice.llm.pretokens import TokenizerFile
from coppice.llm.quality_classifier import fit_quality_model, score_quality
from coppice.llm.quality_rules import estimate_accuracies, apply_quality_rules
from coppice.llm.sharding import assign_shards
from coppice.llm.substring_dedup import remove_repeated_passages
from coppice.llm.tables import read_corpus_table
from coppice.llm.text_measures import MEASURES, measure_texts
from coppice.llm.token_counts import count_tokens, build_length_table

__all__ = [
    "decontamination",
    "html_extraction",
    "language_id",
    "ngram_jaccard_join",
    "quality_classifier",
    "quality_rules",
    "sharding",
    "source_mixing",
    "substring_dedup",
    "token_counts",
]

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    """Return whether a document is in the held-out fold, based on the CRC-32 of its ID cast to a string."""
    return crc32(col("doc_id").cast("string")) % num_folds == held_out_fold


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, slot and position in the most balanced mixture that uses 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_capped_weights(docs))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels, holding out the rest."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(3, 1)
    scored_df = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a lookup table slot and to one of 256 shards."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard threshold of 0.8 on five-word shingles."""
    clusters_df = JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents, holding out the rest."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4, 2)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.read(TOKENIZER)
    counts_df = count_tokens(docs, tokenizer, build_length_table(docs, tokenizer))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by weighted rule votes. Very short or highly repetitive texts are always rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    measures_df = stored(
        measure_texts(docs).select("doc_id", *MEASURES), "text_measures"
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return apply_quality_rules(measures_df, estimate_accuracies(measures_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "quality_probability",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the characters removed as repeated on its host or marked boilerplate."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "repeated_chars", "marked_chars"
    )
