"""Tests that jobs fitting multiple trees read their examples and pack them into blocks only once."""

from unittest.mock import Mock

import pytest

from coppice.learning import growth
from coppice.learning.settings import Fit, TreeSettings
from tests.support import make_examples_df, make_noisy_rows, collect_sorted_rows


@pytest.fixture
def packing(monkeypatch) -> Mock:
    monkeypatch.setattr(growth, "to_blocks", Mock(wraps=growth.to_blocks))
    return growth.to_blocks


def test_fits_on_different_subsets_reuse_blocks_and_match_standalone_fits(
    spark, packing
):
    rows = make_noisy_rows()
    examples = make_examples_df(spark, rows, ["abc"[i % 3] for i in range(len(rows))])
    subset_fit, full_fit = (
        Fit(TreeSettings(max_depth=1, max_bins=5), subsets)
        for subsets in (("a",), None)
    )
    with growth.TreeGrower(["a"]) as grower:
        shared_results = [
            collect_sorted_rows(grower(examples, [fit]))
            for fit in (subset_fit, full_fit)
        ]
    assert packing.call_count == 1
    assert shared_results == [
        collect_sorted_rows(growth.grow_trees(examples, [fit]))
        for fit in (subset_fit, full_fit)
    ]
