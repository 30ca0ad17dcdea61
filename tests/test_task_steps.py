"""Tests comparing the learner's per-task steps with a brute-force reference on many small edge-case datasets."""

import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest

from coppice.learning import scans
from coppice.learning.blocks import pack, unpack
from coppice.learning.histograms import ValueCounter, sum_histograms, encode_cell
from coppice.learning.levels import GrowingTree
from coppice.learning.settings import Fit, TreeSettings
from coppice.learning.small_nodes import grow_subtree
from coppice.schema import CLASS_COLUMNS
from tests import brute_force

VALUE_POOLS = [
    [0],
    [7],
    [0, 0, 0, 1],
    [-3, -2, -1],
    range(-4, 5),
    [-(2**31), 0, 1, 2**31 - 1],
    range(0, 900, 30),
]


def generate_rows(rng: Random) -> list[tuple[list[int], int]]:
    pools = rng.choices(VALUE_POOLS, k=rng.randint(1, 4))
    labels = rng.choices(range(1, 8), k=4)
    return [
        ([*map(rng.choice, pools)], rng.choice(labels))
        for _ in range(rng.randint(1, 50))
    ]


def as_block(rows) -> np.ndarray:
    return np.array(
        [[*values, label - 1, 0] for values, label in rows], np.int32, order="F"
    )


def as_listed(node: dict) -> tuple:
    path = f"{node['place']:b}"[1:].replace("0", "L").replace("1", "R")
    split_rule = (
        (None, None)
        if node["feature_no"] < 0
        else (node["feature_no"], node["threshold"])
    )
    return path, *split_rule, tuple(node[name] for name in CLASS_COLUMNS)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("max_bins", [None, 2, 5])
def test_subtrees_match_brute_force(monkeypatch, criterion, max_bins):
    monkeypatch.setattr(scans, "_COUNTS_AT_ONCE", 20)
    settings = TreeSettings(max_bins=max_bins, criterion=criterion)
    for seed in range(100):
        rows = generate_rows(Random(seed))
        tree = GrowingTree(0, Fit(settings), (0,), len(rows), len(rows))
        if max_bins:
            columns = enumerate(zip(*[values for values, _ in rows]))
            tree.bin_edges = np.concatenate(
                [
                    encode_cell(feature_no, brute_force.bin_edges(column, max_bins))
                    for feature_no, column in columns
                ]
            )
        nodes = grow_subtree(tree, 1, as_block(rows)).to_pylist()
        assert sorted(map(as_listed, nodes)) == brute_force.grow_tree(
            rows, settings
        ), seed


@pytest.mark.parametrize("level_width", [4, 2**19])
def test_partial_histograms_sum_to_brute_force_counts(level_width):
    node_positions = np.arange(level_width, 2 * level_width)
    high_cardinality_rows = [([i, -i], 1 + i % 7) for i in range(1500)]
    for rows in [
        high_cardinality_rows,
        *[generate_rows(Random(seed)) for seed in range(8)],
    ]:
        block, node_indices = as_block(rows), np.resize(
            [0, 2, level_width - 1], len(rows)
        )
        counter = ValueCounter.of(block[:, :-2], block[:, -2])
        merged = sum_histograms(
            counter.histogram(chunk, node_indices[chunk], node_positions)
            for chunk in np.array_split(np.arange(len(rows)), 18)
        )
        expected = Counter(
            (position, feature_no, value, label - 1)
            for position, (values, label) in zip(node_positions[node_indices], rows)
            for feature_no, value in enumerate(values)
        )
        keys = zip(merged.place, merged.feature_no, merged.value, merged.class_index)
        assert list(zip(keys, merged.rows)) == sorted(expected.items())


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_pack_unpack_round_trip_is_lossless(kind):
    matrix = np.array([[np.iinfo(kind).min, 0, 1], [np.iinfo(kind).max, -1, 0]], kind)
    assert np.array_equal(unpack(pack(matrix)), matrix)


def one_hot_block(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    one_hot_flags = np.eye(44)[rng.integers(44, size=num_rows)]
    columns = [
        rng.integers(1, 300, (num_rows, 10)),
        one_hot_flags,
        rng.integers(7, size=num_rows),
        np.zeros(num_rows),
    ]
    return np.asfortranarray(np.column_stack(columns), np.int32)


def test_histogram_peak_memory_is_below_block_size():
    block = one_hot_block(50_000)
    row_indices = np.arange(len(block))
    tracemalloc.start()
    try:
        ValueCounter.of(block[:, :-2], block[:, -2]).histogram(
            row_indices, np.zeros_like(row_indices), np.array([1])
        )
        assert tracemalloc.get_traced_memory()[1] < block.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_feature_screening_does_not_change_splits(monkeypatch, criterion):
    block = one_hot_block(3000)
    tree = GrowingTree(
        0, Fit(TreeSettings(criterion=criterion)), (0,), len(block), len(block)
    )
    with_screening = grow_subtree(tree, 1, block).drop_columns("gain")
    monkeypatch.setattr(scans, "_MOST_ESTIMATED_ROWS", 0)
    assert str(with_screening.to_pylist()) == str(
        grow_subtree(tree, 1, block).drop_columns("gain").to_pylist()
    )
