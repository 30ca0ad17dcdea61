"""Tests for the predefined queries and the corpus pipeline on stored tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from coppice.llm import queries, queries_sql
from coppice.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from coppice.sources.tables import create_literal_table, write_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_shards,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_language_id import generate_sentence
from tests.support import collect_sorted_rows, read_table_rows

TABLES = ("documents", "labels", "benchmark", "pages")


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return {
        next(iter(row.values())): row[column]
        for row in read_table_rows(data_dir, table)
    }


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in TABLES:
        write_table(read_corpus_table(spark, small_dir, name).limit(0), data_dir, name)
    return data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.decontamination, queries_sql.DECONTAMINATION),
    ],
    ids=["substring dedup", "decontamination"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_jaccard_join_matches_brute_force(spark, small_dir):
    expected = brute_force_jaccard_join(
        read_column_by_id(small_dir, "documents", "text").items()
    )
    assert collect_sorted_rows(queries.ngram_jaccard_join(spark, small_dir)) == expected


def test_language_id_is_accurate_on_holdout(spark, medium_dir):
    rows = queries.language_id(spark, medium_dir).collect()
    languages = read_column_by_id(medium_dir, "documents", "lang")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages
    }
    correct = [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_classifier_is_accurate_on_holdout(spark, medium_dir):
    rows = queries.quality_classifier(spark, medium_dir).collect()
    labels = read_column_by_id(medium_dir, "labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
    )


def test_quality_rules_agree_with_unseen_labels(spark, medium_dir):
    rows = queries.quality_rules(spark, medium_dir).collect()
    labels = read_column_by_id(medium_dir, "labels", "quality")
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_html_extraction_returns_article_text(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    articles = {
        page_id: extract_article(page)
        for page_id, page in read_column_by_id(medium_dir, "pages", "html").items()
    }
    actual = collect_sorted_rows(
        queries.html_extraction(spark, medium_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in articles.items()
    )


@pytest.mark.parametrize(
    "query", [queries.source_mixing, queries.sharding, queries.token_counts]
)
def test_returns_one_row_per_document(spark, small_dir, query):
    assert collect_sorted_rows(query(spark, small_dir), "doc_id") == [
        (doc_id,)
        for doc_id in sorted(read_column_by_id(small_dir, "documents", "lang"))
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_classifier,
        queries.token_counts,
        queries.quality_rules,
        queries.html_extraction,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, output):
    texts = {
        doc_id: generate_sentence(("aa", "cc")[doc_id % 2], doc_id, 120)
        for doc_id in range(100)
    }
    texts |= {
        100: texts[0],
        101: texts[1] + " жу",
        102: f"{generate_sentence('aa', 102)} {generate_sentence('aa', 999, 20)}",
    }
    sources = ["books", None] * 16 + ["web"] * 71
    rows = [
        (doc_id, text, ("aa", "cc")[doc_id % 2], sources[doc_id], len(text))
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        *((200 + i, EDGE_CASE_TEXTS[i], None, "web", None) for i in (0, 1, 5)),
    ]
    write_table(
        create_literal_table(
            spark, [(1, generate_sentence("aa", 999, 20))], "item_id long, text string"
        ),
        output,
        "benchmark",
    )

    docs, ids_by_stage = create_literal_table(spark, rows, DOCUMENT_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        conflicting_df = with_conflicting_columns(
            docs, "score", "class_id", "contaminated", "in_mix", "slot", "shard"
        )
        docs = write_table(stage(spark, conflicting_df, output), output, name)
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["language_id"] == sorted([2, *range(103)])
    assert ids_by_stage["ngram_jaccard_join"] == [*range(100), 102]
    assert ids_by_stage["decontamination"] == list(range(100))
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assert collect_sorted_rows(docs.groupBy("source").count()) == [
        (None, 16),
        ("books", 16),
        ("web", 48),
    ]
    assert (
        docs.columns == [*DOCUMENT_COLUMNS, "shard"]
        and docs.select("shard").distinct().count() > 50
    )


def test_write_corpus_writes_pipeline_output_in_mix_order(spark, small_dir, output):
    shard_sizes = corpus_pipeline.write_corpus(spark, small_dir, output)
    shards = read_shards(output)
    assert collect_sorted_rows(shard_sizes, "shard", "rows") == sorted(
        (shard, len(rows)) for shard, rows in shards.items()
    )
    written_rows = sorted(
        (row["doc_id"], row["text"], shard)
        for shard, rows in shards.items()
        for row in rows
    )
    assert written_rows == collect_sorted_rows(
        corpus_pipeline.run(spark, small_dir), "doc_id", "text", "shard"
    )
    positions = [[row["mix_position"] for row in rows] for rows in shards.values()]
    assert max(map(len, positions)) > 2 and all(
        shard_positions == sorted(set(shard_positions)) for shard_positions in positions
    )


@pytest.mark.parametrize(
    ("name", "kept_rows"),
    # 4 of the 12 texts contain no letters. Each text appears twice with its ID and once with all other columns null.
    {
        "language_id": 24,
        "ngram_jaccard_join": 24,
        "decontamination": 36,
        "source_mixing": 32,
        "sharding": 36,
    }.items(),
)
def test_stage_handles_nulls_duplicates_and_extreme_text_lengths(
    spark, small_dir, name, kept_rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence("aa", 1, 200_000),
        generate_sentence("aa", 2),
    ]
    rows = [(doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(texts)] * 2
    docs = create_literal_table(
        spark,
        rows + [(None, text, None, None, None) for text in texts],
        DOCUMENT_SCHEMA,
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir).count() == kept_rows
    )
