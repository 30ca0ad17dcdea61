"""Tests for histogram subtraction on large nodes: counting only the smaller sibling must yield the same trees."""

from pathlib import Path

import numpy as np
import pytest

from coppice.learning import growth, large_nodes
from coppice.learning.growth import grow_trees
from coppice.learning.histograms import ValueCounter, encode_cell
from coppice.learning.settings import Fit, TreeSettings
from tests.support import make_examples_df, make_noisy_rows, collect_sorted_rows

# Each split isolates one of classes 2 to 4 in a pure leaf, in descending order of class size.
IMBALANCED_ROWS = [
    ([int(label == 2), int(label == 3), int(label == 4)], label)
    for label, num_rows in {1: 200, 2: 30, 3: 20, 4: 10}.items()
    for _ in range(num_rows)
]
IMBALANCED_NODES = [(1, 260), (2, 230), (3, 30), (4, 210), (5, 20), (8, 200), (9, 10)]


def count_node_count_checkpoints(spark) -> int:
    return len(
        list(Path(spark.conf.get("spark.checkpoint.dir")).glob("coppice/node-counts-*"))
    )


def test_counts_only_root_and_smaller_siblings(spark, monkeypatch):
    original_packed_counts = large_nodes._packed_counts
    rows_counted = spark.sparkContext.accumulator(0)

    def packed_counts_spy(*args):
        for batch in original_packed_counts(*args):
            counts = [
                large_nodes.unpack(data)[:, 1].sum()
                for data in batch["data"].to_pylist()
            ]
            rows_counted.add(int(sum(counts)) // 3)
            yield batch

    monkeypatch.setattr(large_nodes, "MOST_RECOUNTED_ROWS", 0, raising=False)
    monkeypatch.setattr(large_nodes, "_packed_counts", packed_counts_spy)
    nodes = grow_trees(
        make_examples_df(spark, IMBALANCED_ROWS), [Fit(TreeSettings())], task_rows=50
    )
    assert collect_sorted_rows(nodes, "place", "raw_count") == IMBALANCED_NODES
    assert rows_counted.value == 260 + 30 + 20
    assert count_node_count_checkpoints(spark) == 0


def test_counts_stay_correct_after_regrouping_drops_leaf_rows(spark, monkeypatch):
    monkeypatch.setattr(large_nodes, "MOST_RECOUNTED_ROWS", 0)
    monkeypatch.setattr(growth, "REGROUP_AFTER", 1)
    nodes = grow_trees(
        make_examples_df(spark, IMBALANCED_ROWS), [Fit(TreeSettings())], task_rows=50
    )
    assert collect_sorted_rows(nodes, "place", "raw_count") == IMBALANCED_NODES


@pytest.mark.parametrize("one_step_rows", [0, large_nodes.ONE_STEP_ROWS])
def test_histogram_subtraction_matches_full_recount(spark, monkeypatch, one_step_rows):
    examples = make_examples_df(spark, make_noisy_rows())
    fits = [
        Fit(TreeSettings(max_depth=5, criterion="entropy")),
        Fit(TreeSettings(max_depth=5, max_bins=3)),
        Fit(TreeSettings(max_depth=4, splitter="random")),
        Fit(TreeSettings(max_depth=3, max_bins=8), categories={3: 6}),
    ]
    expected = collect_sorted_rows(grow_trees(examples, fits, task_rows=20))
    monkeypatch.setattr(large_nodes, "MOST_RECOUNTED_ROWS", 0)
    monkeypatch.setattr(large_nodes, "ONE_STEP_ROWS", one_step_rows)
    assert collect_sorted_rows(grow_trees(examples, fits, task_rows=20)) == expected


def test_subtraction_handles_bin_with_zero_and_nonzero_values():
    values = np.array([[0], [0], [0], [0], [1], [1], [5]])
    counter = ValueCounter.of(values, np.zeros(7, int)).binned(
        encode_cell(0, np.array([1, 5]))
    )
    parent = counter.histogram(np.arange(7), np.zeros(7, int), np.array([1]))
    left = counter.histogram(np.array([0, 4]), np.zeros(2, int), np.array([2]))
    right = parent.other_child(left)
    assert list(zip(right.place, right.value, right.rows)) == [(3, 1, 4), (3, 5, 1)]
