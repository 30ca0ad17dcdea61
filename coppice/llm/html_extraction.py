"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages (words plus the markup between blocks) are concatenated, and a suffix array finds
long substrings shared by distinct pages. A block covered by these substrings is boilerplate if it appears on nearly all
pages, or if its DOM path nearly always holds repeated text, as in a rotating ad slot. A sentence that a few articles
happen to share meets neither condition and is kept. This leaves the runs of unique text. Repetition cannot distinguish
user comments from the article and gives no signal for single-page hosts, so markup-based filtering is applied next.

Pages are parsed before the shuffle, so only their compressed blocks are shuffled. A host too large for one suffix array
is partitioned into groups of a few hundred pages, and ``large_hosts`` aggregates their counts to get the same result.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from coppice.llm.frames import stored, text_bytes, make_text_udf
from coppice.llm.host_template import PageGroup
from coppice.llm.html_blocks import ARTICLE, FURNITURE, Block, parse_blocks
from coppice.llm.large_hosts import LargeHosts
from coppice.llm.words import Texts
from coppice.operators.skew import broadcast_if_small
from coppice.sources.folders import new_scratch_path

MIN_REPEAT_TOKENS = 5
GROUP_BYTES = 2**22
# Fixed overhead added to each page's HTML size, which also bounds the number of pages per group.
_BYTES_PER_PAGE = 2**13
# An ancestor of the headline is treated as the article if it holds at least this fraction of the page's unique text.
_ARTICLE_FRACTION = 0.2

_MARKUP_SCHEMA = (
    "path long, parent int, joint int, mark int, is_headline boolean, is_link boolean"
)
_PARSED_SCHEMA = f"content long, texts binary, markup array<struct<{_MARKUP_SCHEMA}>>"
_RESULT_SCHEMA = (
    "page_id long, url string, text string, repeated_chars long, marked_chars long"
)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = MIN_REPEAT_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Extract the main ``text`` from each page's ``html`` and return it with ``page_id`` and ``url``.

    Blocks stay in document order and are joined by two newlines. ``repeated_chars`` counts characters removed as
    repeated, and ``marked_chars`` counts additional characters removed based on markup. Null HTML or a page with no
    main text yields an empty string. Pages whose URL is null or has no host are filtered by markup only. Pages with
    identical content are counted once, so duplicate rows do not turn their own text into boilerplate. Other columns are
    ignored. ``group_bytes`` limits the page data held by a task and does not affect the result.
    """
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("html"),
        coalesce(host, lit("")).alias("host"),
    )
    num_groups = ceil(
        F.sum(zeroifnull(octet_length("html")) + _BYTES_PER_PAGE) / group_bytes
    ).alias("groups")
    split_hosts = stored(
        pages.groupBy("host").agg(num_groups).where("groups > 1"), "divided_hosts"
    )
    pages = pages.join(broadcast_if_small(split_hosts), "host", "left").fillna(
        {"groups": 1}
    )
    is_large = expr("groups > 1 AND host != ''")
    rebatch = partial(_coalesce_batches, most_bytes=4 * group_bytes)

    def extract(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            group = PageGroup(batch, min_tokens)
            can_compare = key[0].as_py() and len(batch) > 1
            repeated = (
                group.boilerplate_of_whole_host()
                if can_compare
                else np.zeros(len(group.blocks.text), bool)
            )
            yield pa.record_batch(_extract_group_texts(group, repeated))

    extracted = _parse_and_group(pages.where(~is_large)).applyInArrow(
        extract, _RESULT_SCHEMA
    )
    if split_hosts.where(is_large).isEmpty():
        return extracted
    scratch_dir = new_scratch_path(pages.sparkSession, "large_hosts")
    large_hosts = LargeHosts(
        _parse_and_group(pages.where(is_large)), rebatch, min_tokens, scratch_dir
    )
    return extracted.union(large_hosts.apply(_extract_group_texts, _RESULT_SCHEMA))


def _parse_and_group(pages: DataFrame) -> GroupedData:
    salt = pmod(F.hash("page_id", "url", "html"), "groups").alias("number")
    parsed = make_text_udf(_parse, _PARSED_SCHEMA)("html").alias("parsed")
    pages = pages.select(
        "host", salt, "page_id", "url", xxhash64("html").alias("variant"), parsed
    )
    return pages.select("*", "parsed.*").drop("parsed").groupBy("host", "number")


def _parse(pages: Texts) -> dict:
    parsed = [
        parse_blocks(page.decode("utf-8-sig", "replace"))
        for page in pages.pieces(pages.starts, pages.ends)
    ]
    contents = (
        " ".join(block.text for block in blocks if block.mark != FURNITURE)
        for blocks in parsed
    )
    return {
        "content": np.frombuffer(
            b"".join(hashlib.sha256(text.encode()).digest()[:8] for text in contents),
            "<i8",
        ),
        "texts": [
            zlib.compress("\n".join(block.text for block in blocks).encode())
            for blocks in parsed
        ],
        "markup": [[block[1:] for block in blocks] for blocks in parsed],
    }


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress and merge a group's batches. Only duplicate-row skew, which hashing cannot spread, yields several."""
    buffered = []
    for batch in batches:
        if sum(chunk.nbytes for chunk in buffered) > most_bytes:
            yield pa.concat_batches(buffered)
            buffered = []
        texts = pa.array(
            map(zlib.decompress, batch["texts"].to_pylist()), pa.large_binary()
        )
        buffered.append(batch.drop_columns("texts").append_column("texts", texts))
    yield pa.concat_batches(buffered)


def _extract_group_texts(group: PageGroup, repeated: np.ndarray) -> dict:
    blocks = group.blocks._replace(
        text=np.array([*map(bytes.decode, group.blocks.text)], object)
    )
    pages = group.pages
    lengths = np.fromiter(map(len, blocks.text), np.int64, len(blocks.text))
    mask = ~repeated & (blocks.mark != FURNITURE)
    texts = []
    for page in map(slice, pages.bounds, pages.bounds[1:]):
        if mask[page].any() and ARTICLE not in blocks.mark[page]:
            mask[page] &= ~blocks.is_link[page] | blocks.is_headline[page]
            mask[page] &= _find_main_content_blocks(
                lengths[page] * mask[page], Block(*(col[page] for col in blocks))
            )
        texts.append("\n\n".join(blocks.text[page][mask[page]]))
    return {
        "page_id": group.rows["page_id"],
        "url": group.rows["url"],
        "text": pa.array(texts, pa.string()),
        "repeated_chars": pages.sum_by_text(lengths * repeated),
        "marked_chars": pages.sum_by_text(lengths * ~(mask | repeated)),
    }


def _find_main_content_blocks(unique_chars: np.ndarray, blocks: Block) -> np.ndarray:
    """Return a mask of the blocks most likely to be the article on a page without article markup.

    Start from the sibling blocks with the most unique text, near the headline if there is one. Extend the range from
    the first and last such block to the nearest boilerplate or the boundary of their common ancestor.
    """
    weights = unique_chars * ~blocks.is_headline
    headlines = np.flatnonzero(unique_chars * blocks.is_headline)
    if not weights.any():
        return unique_chars > 0

    def find_best_paragraph(scores: np.ndarray) -> int:
        parent = np.bincount(blocks.parent, scores).argmax()
        return (scores * (blocks.parent == parent)).argmax()

    headline = headlines[headlines < find_best_paragraph(weights)][-1:]
    if len(headline):
        depths = _common_ancestor_depths(blocks.joint, headline[0])
        subtree_chars = np.cumsum(np.bincount(depths, weights)[::-1])[::-1]
        weights = weights * (
            depths
            >= np.flatnonzero(subtree_chars >= _ARTICLE_FRACTION * weights.sum())[-1]
        )
    paragraph = find_best_paragraph(weights)
    is_sibling = blocks.parent == blocks.parent[paragraph]
    seed_blocks = np.append(
        headline,
        np.flatnonzero(
            weights * (is_sibling | (blocks.path == blocks.path[paragraph]))
        ),
    )
    depths = _common_ancestor_depths(blocks.joint, paragraph)
    run_ids = np.cumsum(unique_chars == 0)
    in_range = (run_ids >= run_ids[seed_blocks].min()) & (
        run_ids <= run_ids[seed_blocks].max()
    )
    return in_range & (depths >= depths[seed_blocks].min())


def _common_ancestor_depths(depths: np.ndarray, index: int) -> np.ndarray:
    """Count the ancestors each block shares with the block at ``index``, which itself gets the highest value."""
    before = np.minimum.accumulate(depths[index:0:-1])[::-1]
    after = np.minimum.accumulate(depths[index + 1 :])
    return np.concatenate([before, [depths.max() + 1], after])
