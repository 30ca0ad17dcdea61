"""Tests that scored rows are not shuffled when a tree's leaves are small enough to broadcast."""

from coppice.operators import skew
from coppice.trees.model import Model
from tests.support import make_examples_df, make_tree_node_rows, table


def test_only_leaf_nodes_count_toward_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 250)
    monkeypatch.delattr(skew, "salt_both")
    model = Model(
        1, table(spark, "tree_nodes", make_tree_node_rows(1, (0, 5.0, 0.2, 1, 3)))
    )
    scored_df = model.with_probabilities(
        model.predict(make_examples_df(spark, [([1], 1), ([9], 3)]))
    )
    assert scored_df.columns[-2:] == ["raw_prediction", "probability"]
    assert [tuple(row[-2:]) for row in sorted(scored_df.collect())] == [
        ([2, 1, 0, 0, 0, 0, 0], [2 / 3, 1 / 3, 0, 0, 0, 0, 0]),
        ([0, 0, 3, 1, 0, 0, 0], [0, 0, 3 / 4, 1 / 4, 0, 0, 0]),
    ]
