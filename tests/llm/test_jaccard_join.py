"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from coppice.llm import jaccard_join
from coppice.llm.components import find_connected_components
from coppice.llm.jaccard_join import JaccardJoin
from coppice.llm.minhash import Banding, shingle_hashes
from coppice.llm.tiles import compare_tiles
from coppice.llm.words import Texts
from coppice.operators import skew
from coppice.sources.tables import create_literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    split_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def apply_random_edits(words: list[str], n_edits: int, rng: Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def fill_template(
    template: list[str], positions: tuple[int, ...], value: object
) -> list[str]:
    return [
        f"field{i}:{value}" if i in positions else word
        for i, word in enumerate(template)
    ]


def make_template_variants() -> list[list[str]]:
    """Build variants that match each other, only their base template, or nothing. Some are duplicated."""
    field_layouts = [(0,), (10,), (10, 30), (10, 50), (10, 30, 50), (10, 30, 50, 70)]
    texts = [
        fill_template(generate_words(6, 160), positions, f"{layout_id}-{i}")
        for layout_id, positions in enumerate(field_layouts)
        for i in range(5)
    ]
    texts += [fill_template(generate_words(7, 104), (10, 30, 50), i) for i in range(5)]
    at_and_below_threshold = [
        fill_template(generate_words(length, length), (10, 30), i)
        for length in (94, 93)
        for i in range(4)
    ]
    return [generate_words(6, 160), *texts, *texts[::4], *at_and_below_threshold]


def make_mixed_corpus() -> list[tuple[int, str | None]]:
    """Build near-duplicates around the threshold, an edit chain, template variants, exact duplicates and edge cases."""
    rng = Random(1)
    chain = [generate_words(2, 120)]
    shared_passage = generate_words(3, 60)
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    near_duplicates = [
        apply_random_edits(generate_words(1, 200), rng.randrange(5), rng)
        for _ in range(90)
    ]
    at_threshold = [generate_words(4, length) for length in (104, 84, 83)]
    with_passage = [shared_passage + generate_words(100 + i, i) for i in range(2, 40)]
    with_passage += [[*words, "too"] for words in with_passage[::5]]
    long_docs = [
        generate_words(5, 30_000),
        apply_random_edits(generate_words(5, 30_000), 300, rng),
    ]
    texts = [
        " ".join(words)
        for words in chain
        + near_duplicates
        + near_duplicates[:20]
        + at_threshold
        + with_passage
        + long_docs
        + make_template_variants()
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\nwords"]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_jaccard_join(rows) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    neighbours = {doc_id: [] for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            neighbours[left_id].append(right_id)
            neighbours[right_id].append(left_id)
    class_ids = {}
    for min_id in sorted(shingles):
        stack = [min_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = min_id
                stack += neighbours[doc_id]
    return [
        (doc_id, class_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize(
    "spread_out",
    [False, True],
    ids=["one tile per leader", "many tiles and no broadcast"],
)
def test_classes_and_link_counts_match_brute_force(spark, monkeypatch, spread_out):
    if spread_out:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rows = make_mixed_corpus()
    join = JaccardJoin(block_load=6000) if spread_out else JaccardJoin()
    assert collect_sorted_rows(
        join.classes(corpus(spark, rows)), "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_join(rows)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of rows each join passes to compare_tiles."""

    def count_and_compare(tiles, threshold):
        counts.append(tiles.count())
        return compare_tiles(tiles, threshold)

    counts = []
    monkeypatch.setattr(jaccard_join, "compare_tiles", count_and_compare)
    return counts


def test_large_template_groups_skip_pairwise_comparison_above_and_below_threshold(
    spark, compared
):
    similar = [fill_template(generate_words(1, 104), (10, 30), i) for i in range(3000)]
    dissimilar = [
        fill_template(generate_words(2, 104), (10, 30, 50), i) for i in range(3000)
    ]
    classes = JaccardJoin(block_load=50_000).classes(
        corpus(spark, enumerate(map(" ".join, similar + dissimilar)))
    )
    assert collect_sorted_rows(classes, "class_id", "n_links") == [(0, 2999)] * 3000 + [
        (i, 0) for i in range(3000, 6000)
    ]
    assert compared == [0]


def test_large_near_duplicate_and_shared_passage_groups_skip_pairwise_comparison(
    spark, compared
):
    near_duplicates = [[*generate_words(1, 100), f"stamp{i}"] for i in range(3000)]
    with_passage = [
        generate_words(2, 104) + generate_words(i, 30, 10**6) for i in range(3000)
    ]
    classes = JaccardJoin(block_load=50_000).classes(
        corpus(spark, enumerate(map(" ".join, near_duplicates + with_passage)))
    )
    assert collect_sorted_rows(classes, "class_id", "n_links") == [(0, 2999)] * 3000 + [
        (i, 0) for i in range(3000, 6000)
    ]
    assert compared == [0]


def test_drop_duplicates_keeps_min_doc_id_per_class(spark):
    rows = make_mixed_corpus()
    deduplicated = JaccardJoin(block_load=6000).drop_duplicates(corpus(spark, rows))
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,)
        for doc_id, class_id, _ in brute_force_jaccard_join(rows)
        if doc_id == class_id
    ]


def test_drop_duplicates_keeps_one_row_per_class_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 100))
    other_text = " ".join(generate_words(2, 100))
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*rows, (10, "one text"), (10, "another")]),
        "class_id",
        "digest",
        "n_rows",
    )
    deduplicated = JaccardJoin().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "class_id") == [
        (doc_id, "mine") for doc_id in (None, None, 5, 7, 8, 9, 10)
    ]


def test_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.99999, 256) == Banding(bands=38, rows=6)
    with pytest.raises(ValueError):
        Banding.for_recall(0.5, 0.99999, 8)

    banding = Banding.for_recall(0.8, 0.9, 48)
    texts = Texts.of(
        [
            " ".join(generate_words(seed, length, 10**6)).encode()
            for seed in range(1500)
            for length in (104, 84)
        ]
    )
    keys = banding.keys(*shingle_hashes(texts, 5))
    assert (keys[::2] == keys[1::2]).any(1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


def test_connected_components_handles_long_chains(spark, output):
    chains = np.random.default_rng(1).permutation(300).reshape(2, -1).tolist()
    edges = create_literal_table(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a long, b long",
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    )
    assert collect_sorted_rows(find_connected_components(edges, output)) == expected
