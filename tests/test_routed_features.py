"""Tests that unused features are pruned before routing when a tree splits on only a few of them."""

import pytest
from pyspark.errors import PythonException

from coppice.trees import routing
from coppice.trees.model import Model
from tests.support import collect_sorted_rows, make_tree_node_rows, table


@pytest.fixture
def model(spark) -> Model:
    return Model(
        1,
        table(
            spark,
            "tree_nodes",
            make_tree_node_rows(1, (40, 45.0, 0.2, (3, 3.5, 0.1, 1, 2), 5)),
        ),
    )


def test_tasks_receive_only_split_features(spark, model, monkeypatch):
    original_find_leaves = routing._find_leaves

    def assert_pruned_and_find_leaves(nodes, run_ids, features, traced):
        assert set(features.value_lengths().to_pylist()) <= {2, None}
        return original_find_leaves(nodes, run_ids, features, traced)

    monkeypatch.setattr(routing, "_find_leaves", assert_pruned_and_find_leaves)
    rows = [(start, list(range(start, start + 54))) for start in (0, 1, 9)] + [
        (10, None)
    ]
    predictions_df = model.predict(
        spark.createDataFrame(rows, "id int, features array<int>"), traced=True
    )
    actual = sorted(
        map(tuple, predictions_df.select("id", "prediction", "tested_values").collect())
    )
    assert actual == [(0, 1, [40, 3]), (1, 2, [41, 4]), (9, 5, [49]), (10, None, None)]
    assert collect_sorted_rows(
        predictions_df.where("id = 0").selectExpr("size(features)")
    ) == [(54,)]


@pytest.mark.parametrize(
    "lengths, message",
    [((54, 55), "same number of features"), ((40, 40), "only 40 features")],
)
def test_rejects_invalid_feature_array_lengths(spark, model, lengths, message):
    features_df = spark.createDataFrame(
        [([0] * length,) for length in lengths], "features array<int>"
    ).coalesce(1)
    with pytest.raises(PythonException, match=message):
        model.predict(features_df).collect()
