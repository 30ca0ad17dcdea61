"""Tests that token counts from pre-token lookups match full-text encoding."""

from random import Random

import pytest
import sentencepiece
import tokenizers

from coppice.llm import token_counts
from coppice.llm.pretokens import Encoder, TokenizerFile
from coppice.llm.token_counts import LengthTable, count_tokens, build_length_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows

TEXT_FRAGMENTS = [
    "the",
    "é",
    "'s",
    "7",
    "!",
    "中",
    "🌲",
    "▁",
    " ",
    " ",
    "<s>",
    "<|endoftext|>",
    "\n",
    "\r",
    "\t",
    " " * 19,
]
TEXT_FRAGMENTS += [" "] * 8


def make_edge_case_texts() -> list[str | None]:
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ",
        " ".join(generate_words(0, 30_000)),
        *random_texts,
    ]


def encoded_lengths(tokenizer: TokenizerFile, texts: list[str]) -> list[int]:
    if tokenizer.suffix == ".model":
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_proto=tokenizer.content
                ).encode(texts),
            )
        )
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return [len(model.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "_TABLES_PER_MERGE", 2)
    tokenizer = TokenizerFile.read(name)
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(corpus(spark, enumerate(texts)), "n_tokens")
    filled_texts = [text or "" for text in texts]
    length_table = build_length_table(docs, tokenizer, slots=256)
    assert (length_table.lengths >= 0).mean() > 0.9
    expected = zip(
        range(len(filled_texts)),
        [len(text.encode()) for text in filled_texts],
        encoded_lengths(tokenizer, filled_texts),
    )
    assert collect_sorted_rows(
        count_tokens(docs, tokenizer, length_table), "doc_id", "n_bytes", "n_tokens"
    ) == list(expected)


def test_counting_requires_no_shuffle_length_table_or_cache(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_SLOTS", 1)
    tokenizer = TokenizerFile.read("piece_bpe_32k.model")
    counts_df = count_tokens(
        spark.range(3).selectExpr("'a tall tree' AS text"),
        tokenizer,
        LengthTable.empty(1),
    )
    assert "Exchange" not in executed_plan(counts_df)
    assert collect_sorted_rows(counts_df, "n_tokens") == [(3,)] * 3


def test_rejects_cross_word_merges_and_unsupported_tokenizer_formats():
    cross_word_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    )
    with pytest.raises(ValueError, match="do not add up"):
        Encoder(".json", cross_word_tokenizer.to_str().encode())
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.read("byte_bpe_50k.tiktoken")
