"""Tests for scoring many large trees without loading all trees, or an entire tree, into a single task."""

from coppice.learning.settings import TreeSettings
from coppice.search import trials
from coppice.trees import cuts
from coppice.trees.routing import Router
from tests.support import make_examples_df, make_noisy_rows


def test_results_are_independent_of_routing_batch_size_and_branch_depth(
    spark, monkeypatch
):
    def spy_router(nodes):
        trees_per_batch.append(nodes.select("run_id").distinct().count())
        return Router(nodes)

    rows, trees_per_batch = make_noisy_rows(), []
    examples = make_examples_df(spark, rows, ["ab"[i % 2] for i in range(len(rows))])
    holdouts = [trials.Holdout(("a",), "b"), trials.Holdout(("b",), "a")]
    settings = [
        (TreeSettings(max_depth=depth), holdout)
        for depth in (0, 2, 4, 7)
        for holdout in holdouts
    ]
    monkeypatch.setattr(trials, "Router", spy_router)
    baseline = trials.evaluate_settings(examples, settings)
    monkeypatch.setattr(trials, "NODES_PER_ROUTING", 1)
    monkeypatch.setattr(cuts, "BRANCH_DEPTH", 0)
    assert trials.evaluate_settings(examples, settings) == baseline
    assert trees_per_batch == [2, 1, 1]
