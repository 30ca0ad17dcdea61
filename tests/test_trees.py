"""Tests for routing rows through stored trees and for tree rendering and pruning."""

import pytest
from pyspark.errors import PySparkException

from coppice.plans import inspection
from coppice.schema import CATALOG_FEATURES, FEATURES
from coppice.sources.tables import read_table
from coppice.trees import cuts, diagnostics, explain, routing
from coppice.trees.model import Model
from coppice.trees.routing import Router
from tests import brute_force
from tests.support import (
    executed_plan,
    make_feature_row,
    collect_sorted_rows,
    read_table_rows,
    make_tree_node_rows,
    table,
)

SHAPE = (0, 100.0, 0.4, (55, [39, 0], 0.01, 2, (1, 5.5, 0.3, 3, 4)), 7)


@pytest.fixture(scope="module")
def model(spark) -> Model:
    return Model(1, table(spark, "tree_nodes", make_tree_node_rows(1, SHAPE)[::-1]))


@pytest.mark.parametrize(
    "broadcast_limit", [routing.MAX_BROADCAST_NODES, 0], ids=["in place", "shuffled"]
)
def test_routing_matches_brute_force_traversal(
    spark, odd_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", broadcast_limit)
    nodes_by_run = {}
    for node in read_table_rows(odd_dir, "tree_nodes"):
        nodes_by_run.setdefault(node["run_id"], []).append(node)
    run_ids = [*nodes_by_run, -1, 2**62, None]
    rows = []
    for row_no, parcel in enumerate(read_table_rows(odd_dir, "parcels")):
        values = [*map(parcel.get, FEATURES)]
        features = None if None in values else values + brute_force.decode(values)[-2:]
        rows.append((row_no, run_ids[row_no % len(run_ids)], features))

    router = Router(read_table(spark, odd_dir, "tree_nodes"))
    routed_df = router.route(
        spark.createDataFrame(rows, "no int, run_id bigint, features array<int>")
    )
    assert collect_sorted_rows(routed_df, "no", "node_no") == [
        (
            row_no,
            (
                brute_force.get_decision_path(nodes_by_run[run_id], values)[-1]
                if values and run_id in nodes_by_run
                else None
            ),
        )
        for row_no, run_id, values in rows
    ]


def test_value_at_threshold_goes_left_and_missing_category_goes_right(spark, model):
    parcels = [
        make_feature_row(parcel_id=1, soil=40),
        make_feature_row(parcel_id=2, soil_type_1=0, aspect=5),
        make_feature_row(parcel_id=3, elevation=101),
        make_feature_row(parcel_id=4, elevation=101, slope=None),
    ]
    scored_df = model.score(table(spark, "parcels", parcels), "parcel_id", traced=True)
    assert "Exchange" not in executed_plan(scored_df)
    assert collect_sorted_rows(
        scored_df, "parcel_id", "prediction", "leaf_id", "node_path"
    ) == [
        (1, 2, 0, (0, 1, 2)),
        (2, 3, 1, (0, 1, 3, 4)),
        (3, 7, 3, (0, 6)),
    ]


def test_tree_is_rendered_as_nested_conditions(model):
    assert explain.render_trees(
        explain.describe_nodes(model.nodes, model.feature_names())
    ).first().text == (
        "tree of depth 3 with 7 nodes\n"
        "if elevation <= 100.0\n"
        "  if soil in [0, 39]\n"
        "    predict 2\n"
        "  else\n"
        "    if aspect <= 5.5\n"
        "      predict 3\n"
        "    else\n"
        "      predict 4\n"
        "else\n"
        "  predict 7"
    )


def test_rendered_trees_list_all_nodes_in_order(spark, odd_dir):
    expected = {}
    for node in sorted(
        read_table_rows(odd_dir, "tree_nodes"), key=lambda node: node["node_no"]
    ):
        feature_no = node["split_rule"]["feature_no"]
        tokens = (
            ["predict", str(int(node["prediction"]))]
            if feature_no < 0
            else ["if", CATALOG_FEATURES[feature_no]]
        )
        expected.setdefault(node["run_id"], []).append(tokens)
    assert expected == {
        run_id: [
            line.split()[:2] for line in text.splitlines()[1:] if line.strip() != "else"
        ]
        for run_id, text in inspection.tree_texts(spark, odd_dir).collect()
    }


def test_pruning_is_idempotent_and_pruned_tree_can_score(spark, model):
    pruned_df = cuts.prune(model.nodes, 0.05)
    assert collect_sorted_rows(pruned_df, "node_no", "old_node_no", "right_child") == [
        (0, 0, 2),
        (1, 1, -1),
        (2, 6, -1),
    ]
    assert collect_sorted_rows(
        cuts.prune(pruned_df, 0.05).drop("old_node_no")
    ) == collect_sorted_rows(pruned_df.drop("old_node_no"))

    parcels_df = table(
        spark, "parcels", [make_feature_row(), make_feature_row(elevation=101)]
    )
    assert collect_sorted_rows(
        Model(1, pruned_df).score(parcels_df), "node_no", "prediction"
    ) == [(1, 4), (2, 7)]


def make_chain_tree(depth: int):
    """Build a right-skewed tree whose split at depth d sends elevation <= d to class 1; the last leaf is class 5."""
    shape = 5
    for level in reversed(range(depth)):
        shape = (0, float(level), 0.1, 1, shape)
    return shape


def test_tree_beyond_max_training_depth_keeps_all_nodes_and_rows(spark):
    model = Model(
        1, table(spark, "tree_nodes", make_tree_node_rows(1, make_chain_tree(23)))
    )
    elevations = [0] * 10 + [99] * 90
    parcels_df = table(
        spark,
        "parcels",
        [
            make_feature_row(elevation=elevation, cover_type=5 if elevation else 1)
            for elevation in elevations
        ],
    )
    assert collect_sorted_rows(
        cuts.prune(model.nodes, 0.0).drop("old_node_no")
    ) == collect_sorted_rows(model.nodes)
    assert (
        collect_sorted_rows(
            diagnostics.evaluate_by_depth(model, parcels_df), "accuracy"
        )
        == [(0.1,)] * 20
    )
    assert diagnostics.compare_with_baseline(model, parcels_df).first().accuracy == 1
    with pytest.raises(PySparkException, match="at most 30 splits deep"):
        cuts.prune(
            table(spark, "tree_nodes", make_tree_node_rows(1, make_chain_tree(31))), 0.0
        ).collect()


def test_out_of_range_categories_are_routed_correctly_but_rejected_in_leaf_rules(spark):
    nodes = make_tree_node_rows(1, (2, 0.0, 0.1, 3, 4))
    nodes[0]["split_rule"] |= {"left_values": [-7, 1, 70], "num_categories": 80}
    model = Model(1, table(spark, "tree_nodes", nodes))
    parcels_df = table(
        spark,
        "parcels",
        [make_feature_row(slope=slope) for slope in (-7, 1, 6, 57, 65, 70)],
    )
    assert collect_sorted_rows(
        model.score(parcels_df, "slope").where("prediction = 3"), "slope"
    ) == [(-7,), (1,), (70,)]
    with pytest.raises(PySparkException, match="categories from 0 to 62"):
        explain.extract_leaf_rules(model.nodes, model.feature_names()).collect()
