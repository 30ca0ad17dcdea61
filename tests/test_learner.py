"""Tests for each execution path of the tree learner against a brute-force reference implementation."""

from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from coppice.learning import blocks, growth, large_nodes, small_nodes
from coppice.learning.growth import grow_trees
from coppice.learning.settings import Fit, TreeSettings
from coppice.operators import skew
from coppice.trees import structure
from tests import brute_force
from tests.support import make_examples_df, make_noisy_rows, collect_sorted_rows

BEST_SPLIT_SETTINGS = [
    TreeSettings(max_depth=6),
    TreeSettings(max_depth=5, criterion="entropy", min_info_gain=0.12),
    TreeSettings(max_depth=20, min_impurity_decrease=0.01),
    TreeSettings(max_depth=5, max_bins=6),
    TreeSettings(max_depth=4, max_bins=16, criterion="entropy"),
    TreeSettings(max_depth=8, min_samples_split=30),
    TreeSettings(max_depth=0),
]
RANDOM_FIT = Fit(TreeSettings(max_depth=5, splitter="random"))
CATEGORICAL_FIT = Fit(TreeSettings(max_depth=4, max_bins=8), categories={3: 6})
ALL_FITS = [*map(Fit, BEST_SPLIT_SETTINGS), RANDOM_FIT, CATEGORICAL_FIT]
ROWS = make_noisy_rows()


def listed(nodes_df, run_id: int) -> list[tuple]:
    tree_df = nodes_df.where(f"run_id = {run_id}").withColumns(
        {"path": structure.path(), "threshold": structure.threshold()}
    )
    return collect_sorted_rows(
        tree_df.selectExpr(
            "path", "nullif(split_rule.feature_no, -1)", "threshold", "class_counts"
        )
    )


def group_rows_by_node(nodes: list[dict], rows) -> dict[int, list]:
    rows_by_node = {node["node_no"]: [] for node in nodes}
    for row in rows:
        for node_no in brute_force.get_decision_path(nodes, row[0]):
            rows_by_node[node_no].append(row)
    return rows_by_node


def get_tree_nodes(nodes_df, fit: Fit) -> list[dict]:
    return nodes_df.where(f"run_id = {ALL_FITS.index(fit)}").toArrow().to_pylist()


@pytest.fixture(scope="module")
def grown(spark):
    return grow_trees(make_examples_df(spark, ROWS), ALL_FITS)


@pytest.mark.parametrize("run_id", range(len(BEST_SPLIT_SETTINGS)))
def test_best_splits_match_brute_force(grown, run_id):
    assert listed(grown, run_id) == brute_force.grow_tree(
        ROWS, BEST_SPLIT_SETTINGS[run_id]
    )


@pytest.mark.parametrize(
    ("module", "limit", "value"),
    [
        pytest.param(
            large_nodes, "ONE_STEP_ROWS", large_nodes.ONE_STEP_ROWS, id="packed counts"
        ),
        pytest.param(
            large_nodes, "ONE_STEP_ROWS", 0, id="packed counts added in two steps"
        ),
        pytest.param(large_nodes, "MAX_PACKED_VALUES", 0, id="counts searched in SQL"),
        pytest.param(growth, "REGROUP_AFTER", 2, id="rows regrouped by node"),
        pytest.param(blocks, "BLOCK_ROWS", 16, id="many blocks per task"),
        pytest.param(skew, "MAX_WINDOW_ROWS", 0, id="bins summed by stretches"),
    ],
)
def test_trees_are_independent_of_partitioning_and_execution_strategy(
    spark, grown, monkeypatch, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    nodes_df = grow_trees(
        make_examples_df(spark, ROWS[::-1]).repartition(5, "example_no"),
        ALL_FITS,
        task_rows=60,
    )
    assert collect_sorted_rows(nodes_df.drop("gain")) == collect_sorted_rows(
        grown.drop("gain")
    )


def test_tree_batches_are_bounded_and_keep_one_checkpoint_of_regrouped_rows(
    spark, monkeypatch
):
    def count_checkpoints() -> int:
        return len(
            list(
                Path(spark.conf.get("spark.checkpoint.dir")).glob(
                    "coppice/regrouped-rows-*/blocks"
                )
            )
        )

    def regroup_spy(rows, trees, path):
        calls.append((len(trees), count_checkpoints()))
        return small_nodes.regroup_by_node(rows, trees, path)

    calls = []
    monkeypatch.setattr(growth, "REGROUP_AFTER", 2)
    monkeypatch.setattr(growth, "regroup_by_node", regroup_spy)
    grow_trees(
        make_examples_df(spark, ROWS), [Fit(TreeSettings(max_depth=5))] * 5, task_rows=2
    )
    assert calls == [(4, 0), (4, 1), (4, 1), (1, 0), (1, 1), (1, 1)]
    assert count_checkpoints() == 0


def test_trees_are_unchanged_when_cache_is_cleared_before_every_pass(
    spark, grown, monkeypatch
):
    def clear_cache_and_search(*args):
        spark.catalog.clearCache()
        return large_nodes.search_large_nodes(*args)

    monkeypatch.setattr(growth, "search_large_nodes", clear_cache_and_search)
    nodes_df = grow_trees(make_examples_df(spark, ROWS), ALL_FITS, task_rows=120)
    assert collect_sorted_rows(nodes_df.drop("gain")) == collect_sorted_rows(
        grown.drop("gain")
    )


@pytest.mark.parametrize("fit", ALL_FITS)
def test_node_counts_and_gains_match_routed_rows(grown, fit):
    nodes = get_tree_nodes(grown, fit)
    rows_by_node = group_rows_by_node(nodes, ROWS)
    for node in nodes:
        rows = rows_by_node[node["node_no"]]
        labels = [label for _, label in rows]
        assert tuple(node["class_counts"]) == brute_force.class_counts(labels)
        assert node["prediction"] == max(sorted(set(labels)), key=labels.count)
        assert node["impurity"] == pytest.approx(
            brute_force.impurity(labels, fit.settings.criterion)
        )
        if node["left_child"] >= 0:
            left_features = [
                features for features, _ in rows_by_node[node["left_child"]]
            ]
            assert node["gain"] == pytest.approx(
                brute_force.gain(
                    rows, left_features.__contains__, fit.settings.criterion
                )
            )


def test_random_splitter_gains_at_least_binary_split_and_never_stops_early(grown):
    nodes = get_tree_nodes(grown, RANDOM_FIT)
    rows_by_node = group_rows_by_node(nodes, ROWS)
    for node in nodes:
        rows = rows_by_node[node["node_no"]]
        can_split = (
            len({label for _, label in rows}) > 1
            and len({tuple(features) for features, _ in rows}) > 1
        )
        assert (node["left_child"] >= 0) == (
            can_split and node["depth"] < RANDOM_FIT.settings.max_depth
        )
        if node["left_child"] >= 0:
            assert (
                node["gain"]
                >= brute_force.gain(rows, lambda features: features[1] == 0) - 1e-9
            )


def test_random_thresholds_are_uniform_over_seeds(spark, monkeypatch):
    monkeypatch.setattr(growth, "TREES_PER_WAVE", 60)
    fits = [
        Fit(TreeSettings(max_depth=1, splitter="random", seed=seed))
        for seed in range(60)
    ]
    roots_df = grow_trees(make_examples_df(spark, [([0], 1), ([1000], 2)]), fits).where(
        "node_no = 0"
    )
    thresholds = [
        threshold
        for (threshold,) in collect_sorted_rows(roots_df.select(structure.threshold()))
    ]
    assert len(set(thresholds)) == 60
    assert (
        max(abs(threshold / 1000 - i / 60) for i, threshold in enumerate(thresholds))
        < 0.2
    )


def test_two_class_categorical_split_is_optimal_over_all_subsets(spark):
    rng = Random(5)
    probabilities = [0.9, 0.1, 0.6, 0.2, 0.8, 0.45]
    rows = [
        ([i % 6], 1 if rng.random() < probabilities[i % 6] else 2) for i in range(300)
    ]
    root_df = grow_trees(
        make_examples_df(spark, rows), [Fit(TreeSettings(1, 8), categories={0: 6})]
    ).where("node_no = 0")
    subsets = [
        set(subset) for size in range(1, 6) for subset in combinations(range(6), size)
    ]
    best_gain = max(brute_force.gain(rows, subset.issuperset) for subset in subsets)
    assert root_df.first().gain == pytest.approx(best_gain)


def test_each_fit_trains_only_on_its_selected_subsets(spark):
    subsets = ["abc"[i % 3] for i in range(len(ROWS))]
    settings = TreeSettings(max_depth=3, max_bins=5)
    subsets_per_fit = [("a",), ("c", "a"), None, ("absent",)]
    nodes_df = grow_trees(
        make_examples_df(spark, ROWS, subsets),
        [Fit(settings, train_subsets) for train_subsets in subsets_per_fit],
        task_rows=50,
    )
    for run_id, train_subsets in enumerate(["a", "ac", "abc"]):
        train_rows = [
            row for row, subset in zip(ROWS, subsets) if subset in train_subsets
        ]
        assert listed(nodes_df, run_id) == brute_force.grow_tree(train_rows, settings)
    assert listed(nodes_df, 3) == []


def test_identical_features_with_different_labels_produce_single_leaf(spark):
    nodes_df = grow_trees(
        make_examples_df(spark, [([0, 4], 5), ([0, 4], 2)]),
        [Fit(TreeSettings())],
        task_rows=1,
    )
    assert collect_sorted_rows(
        nodes_df, "node_no", "prediction", "raw_count", "left_child"
    ) == [(0, 2.0, 2, -1)]


@pytest.mark.parametrize(
    "row", [([1, None], 1), (None, 1), ([1, 2], 8), ([1, 2], None)]
)
def test_rejects_missing_features_and_invalid_labels(spark, row):
    with pytest.raises(PythonException, match="needs all its features"):
        grow_trees(make_examples_df(spark, [row]), [Fit(TreeSettings())])


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 21},
        {"criterion": "mse"},
        {"splitter": "worst"},
        {"max_bins": 1},
        {"min_info_gain": float("nan")},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        TreeSettings(**settings)


def test_rejects_inconsistent_feature_counts(spark):
    with pytest.raises(PythonException, match="same number of features"):
        grow_trees(
            make_examples_df(spark, [([1], 1), ([1, 2, 3], 2)]).coalesce(1),
            [Fit(TreeSettings())],
        )


def test_rejects_unindexed_categories(spark):
    with pytest.raises(PythonException, match="category numbers"):
        grow_trees(
            make_examples_df(spark, [([-1], 1), ([70], 2)]),
            [Fit(TreeSettings(), categories={0: 2})],
        )
