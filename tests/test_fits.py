"""Tests for the predefined fit queries, validating each output node against the parcels routed to it."""

import numpy as np
import pytest

from coppice.learning.growth import grow_trees
from coppice.learning.settings import Fit, TreeSettings
from coppice.plans import fits
from coppice.schema import DECODED_FEATURES, FEATURES
from tests import brute_force
from tests.support import make_examples_df, collect_sorted_rows, read_valid_examples


def decode_examples(examples) -> list[tuple[list[int], int]]:
    rows = [(brute_force.decode(features), label) for features, label in examples]
    return [(features, label) for features, label in rows if None not in features]


def verify_tree_and_get_accuracy(
    tree_df,
    examples,
    feature_names=FEATURES,
    criterion: str = "gini",
    max_depth: int = 20,
) -> float:
    """Assert that a tree's class counts, predictions and gains are correct, and return its training accuracy."""
    unvisited_nodes = {node.path: node.asDict() for node in tree_df.collect()}
    features, labels = map(np.array, zip(*examples))

    def verify_subtree(path: str, row_indices: np.ndarray) -> tuple[int, float]:
        node = unvisited_nodes.pop(path)
        node_labels = labels[row_indices].tolist()
        counts = brute_force.class_counts(node_labels)
        impurity = brute_force.impurity(node_labels, criterion)
        assert node_labels and len(path) <= max_depth
        assert (tuple(node["class_counts"]), node["prediction"]) == (
            counts,
            1 + counts.index(max(counts)),
        )
        if node["feature_name"] is None:
            assert node["threshold"] is node["gain"] is None
            return max(counts), impurity * len(node_labels)
        split_values = features[row_indices, feature_names.index(node["feature_name"])]
        left_mask = (
            np.isin(split_values, node["left_categories"])
            if node["threshold"] is None
            else split_values <= node["threshold"]
        )
        num_correct, weighted_child_impurity = map(
            sum,
            zip(
                verify_subtree(path + "L", row_indices[left_mask]),
                verify_subtree(path + "R", row_indices[~left_mask]),
            ),
        )
        assert node["gain"] == pytest.approx(
            impurity - weighted_child_impurity / len(node_labels), abs=1e-9
        )
        return num_correct, impurity * len(node_labels)

    num_correct, _ = verify_subtree("", np.arange(len(labels)))
    assert not unvisited_nodes
    return num_correct / len(labels)


@pytest.fixture(scope="module")
def examples(medium_dir):
    return list(read_valid_examples(medium_dir).values())


def test_shallow_tree(spark, medium_dir, examples):
    tree_df = fits.tree_fit_shallow(spark, medium_dir)
    assert verify_tree_and_get_accuracy(tree_df, examples, max_depth=2) >= 0.6

    nodes = {node.path: node for node in tree_df.collect()}
    root_branches = [
        "LR"[features[FEATURES.index(nodes[""].feature_name)] > nodes[""].threshold]
        for features, _ in examples
    ]
    unbinned_fits = [
        Fit(TreeSettings(max_depth=1), subsets) for subsets in (None, ("L",), ("R",))
    ]
    best_gains = collect_sorted_rows(
        grow_trees(
            make_examples_df(spark, examples, root_branches), unbinned_fits
        ).where("node_no = 0"),
        "run_id",
        "gain",
    )
    assert all(
        nodes[path].gain >= 0.8 * gain
        for path, (_, gain) in zip(("", "L", "R"), best_gains, strict=True)
    )


def test_deep_tree(spark, medium_dir, examples):
    tree_df = fits.tree_fit_deep(spark, medium_dir)
    assert verify_tree_and_get_accuracy(tree_df, examples, criterion="entropy") >= 0.75
    threshold_counts_df = (
        tree_df.select("feature_name", "threshold")
        .distinct()
        .groupBy("feature_name")
        .count()
    )
    assert max(count for _, count in threshold_counts_df.collect()) <= 299


def test_categorical_tree(spark, medium_dir, examples):
    tree_df = fits.tree_fit_categorical(spark, medium_dir)
    assert (
        verify_tree_and_get_accuracy(
            tree_df, decode_examples(examples), DECODED_FEATURES
        )
        >= 0.75
    )
    assert set(
        collect_sorted_rows(
            tree_df.where("left_categories IS NOT NULL"), "feature_name"
        )
    ) == {("wilderness",), ("soil",)}


def test_categorical_splits_report_original_category_values(spark, odd_dir):
    tree_df = fits.tree_fit_categorical(spark, odd_dir)
    verify_tree_and_get_accuracy(
        tree_df,
        decode_examples(read_valid_examples(odd_dir).values()),
        DECODED_FEATURES,
    )
    assert {
        value
        for (categories,) in collect_sorted_rows(tree_df, "left_categories")
        for value in categories or ()
    } & {-1, 9, 38, 39}


def test_random_splitter_handles_extreme_values(spark, odd_dir):
    verify_tree_and_get_accuracy(
        fits.tree_fit_random_splitter(spark, odd_dir),
        read_valid_examples(odd_dir).values(),
        max_depth=10,
    )


def test_exhaustive_tree_matches_brute_force(spark, odd_dir):
    expected = brute_force.grow_tree(
        list(read_valid_examples(odd_dir).values()),
        TreeSettings(min_impurity_decrease=0.01),
    )
    assert collect_sorted_rows(
        fits.tree_fit_exhaustive(spark, odd_dir),
        "path",
        "feature_name",
        "threshold",
        "class_counts",
    ) == [
        (path, None if feature_no is None else FEATURES[feature_no], *rest)
        for path, feature_no, *rest in expected
    ]


def test_leaf_class_counts_use_only_training_rows(spark, medium_dir, examples):
    rows = fits.fit_and_predict_rows(spark, medium_dir).collect()
    assert len({row.parcel_id for row in rows}) == len(rows) == len(examples)
    for leaf in {row.leaf_id: row for row in rows}.values():
        leaf_rows = [row for row in rows if row.leaf_id == leaf.leaf_id]
        counts = brute_force.class_counts(
            row.cover_type for row in leaf_rows if row.subset == "train"
        )
        assert {(tuple(row.raw_prediction), row.prediction) for row in leaf_rows} == {
            (counts, 1 + counts.index(max(counts)))
        }
        assert leaf.probability == pytest.approx(
            [count / sum(counts) for count in counts]
        )
    assert (
        np.mean(
            [row.prediction == row.cover_type for row in rows if row.subset == "test"]
        )
        >= 0.58
    )


def test_both_encodings_use_same_train_test_split(spark, medium_dir, examples):
    categorical, onehot = sorted(
        fits.onehot_vs_categorical(spark, medium_dir).collect()
    )
    assert (categorical.train_rows, onehot.skipped_rows) == (onehot.train_rows, 0)
    for row in (categorical, onehot):
        assert (
            row.train_rows + row.skipped_rows + sum(row.confusion)
            == row.used_rows
            == len(decode_examples(examples))
        )
        assert row.weighted_f1 == pytest.approx(brute_force.weighted_f1(row.confusion))
        assert row.weighted_f1 >= 0.6


def test_forest_and_single_tree_use_same_train_test_split(spark, medium_dir, examples):
    models = fits.random_forest_holdout(spark, medium_dir).collect()
    assert {row.model: row.trees for row in models} == {"single": 1, "ensemble": 20}
    for row in models:
        assert row.train_rows + sum(row.confusion) == row.used_rows == len(examples)
        assert row.macro_f1 == pytest.approx(brute_force.macro_f1(row.confusion))
        assert row.weighted_f1 >= 0.55


def test_deeper_trees_fit_better_and_then_overfit(spark, medium_dir, examples):
    curve = sorted(fits.depth_overfit_curve(spark, medium_dir).collect())
    assert [row.max_depth for row in curve] == list(range(1, 21))
    assert [row.train_accuracy for row in curve] == sorted(
        row.train_accuracy for row in curve
    )
    assert all(row.leaves <= 2**row.max_depth for row in curve)
    assert {row.train_rows + row.validation_rows for row in curve} == {len(examples)}

    best = max(curve, key=lambda row: row.validation_accuracy)
    assert [row for row in curve if row.is_best] == [best]
    assert best.validation_accuracy >= max(0.65, curve[0].validation_accuracy + 0.1)
    assert best.validation_accuracy > curve[-1].validation_accuracy
