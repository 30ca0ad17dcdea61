"""Tests that category counting skips known continuous features and includes values absent from the probed rows."""

from coppice.operators import categories
from tests.support import make_examples_df, collect_sorted_rows


def test_category_maps_are_exact_when_probed_rows_are_unrepresentative(
    spark, monkeypatch
):
    monkeypatch.setattr(categories, "_PROBED_ROWS", 10)
    feature_names = ["measure", "varies_late", "gains_one_late", "last_measure"]
    examples = make_examples_df(
        spark, [([i, max(i, 50), 7 if i == 59 else i % 2, i], 1) for i in range(60)]
    )
    assert categories._count_leading_continuous_features(examples, 3) == 1
    assert collect_sorted_rows(
        categories.learn_category_maps(examples, feature_names, 3)
    ) == [
        ("gains_one_late", 0, 0, 30),
        ("gains_one_late", 1, 1, 29),
        ("gains_one_late", 7, 2, 1),
    ]
