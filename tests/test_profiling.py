"""Tests for approximate profiling accuracy, excluded-row reports and query plan efficiency."""

import statistics
from bisect import bisect_left, bisect_right

import pytest

from coppice.operators import evaluation, examples, profile
from coppice.operators.categories import CategoryIndexer
from coppice.plans import metrics, profiling, tracker
from coppice.schema import CATALOG_FEATURES, FEATURES, MEASURES
from tests import brute_force
from tests.support import (
    make_examples_df,
    executed_plan,
    make_feature_row,
    collect_sorted_rows,
    read_table_rows,
    table,
)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_bin_thresholds_approximate_exact_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parcels = read_table_rows(data_dir, "parcels")
    sorted_values = {
        name: sorted(row[name] for row in parcels if row[name] is not None)
        for name in MEASURES
    }
    cut_points = collect_sorted_rows(profiling.bin_thresholds_approx(spark, data_dir))
    assert len(cut_points) == len(MEASURES) * (39 + 299)
    for name, num_bins, cut_no, threshold, count in cut_points:
        lower_rank = bisect_left(sorted_values[name], threshold)
        upper_rank = bisect_right(sorted_values[name], threshold)
        assert count == len(sorted_values[name])
        assert lower_rank < upper_rank
        assert lower_rank <= (cut_no / num_bins + 0.001) * count + 1
        assert upper_rank >= (cut_no / num_bins - 0.001) * count - 1


def test_low_cardinality_estimates_are_exact(spark, odd_dir):
    features = [
        [*map(row.get, FEATURES)] for row in read_table_rows(odd_dir, "parcels")
    ]
    columns = zip(*[values + brute_force.decode(values)[-2:] for values in features])
    non_null_columns = [
        [value for value in column if value is not None] for column in columns
    ]
    expected = [
        (name, len(values), len(set(values)), len(set(values)) <= 40)
        for name, values in zip(CATALOG_FEATURES, non_null_columns)
    ]
    assert collect_sorted_rows(
        profiling.feature_cardinality_approx(spark, odd_dir)
    ) == sorted(expected)


def test_high_cardinality_estimate_is_within_tolerance(spark):
    constant_exprs = [f"0 AS {name}" for name in (*FEATURES[1:], "cover_type")]
    parcels_df = spark.range(200_000).selectExpr(
        "int(id % 100000) AS elevation", *constant_exprs
    )
    elevation_stats = (
        profile.estimate_cardinalities(parcels_df)
        .where("feature_name = 'elevation'")
        .first()
    )
    assert elevation_stats.distinct_estimate == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("offset", [2**31 - 10, -(2**31)])
def test_stddev_is_numerically_stable_with_large_mean(spark, offset):
    values = [offset + delta for delta in (0, 1, 1, 5)]
    parcels_df = table(
        spark, "parcels", [make_feature_row(elevation=value) for value in values]
    )
    summary = (
        profile.summarize_columns(parcels_df).where("column_name = 'elevation'").first()
    )
    assert summary.mean == statistics.mean(values)
    assert summary.stddev == pytest.approx(statistics.stdev(values), rel=1e-12)


def test_excluded_rows_are_reported(spark):
    parcels_df = table(
        spark,
        "parcels",
        [
            make_feature_row(),
            make_feature_row(soil_type_1=2),
            make_feature_row(soil_type_1=None),
            {},
        ],
    )
    assert collect_sorted_rows(examples.count_undecodable(parcels_df)) == [
        ("soil", 3),
        ("wilderness", 1),
    ]

    pairs = [(1.0, 7.0), (1.5, 1.0), (None, 1.0), (1.0, float("nan"))]
    scored_df = table(
        spark,
        "trial_predictions",
        [
            {"cover_type": label, "prediction": prediction}
            for label, prediction in pairs
        ],
    )
    assert collect_sorted_rows(evaluation.count_excluded_rows(scored_df)) == [(1, 3)]

    indexer = CategoryIndexer(["height", "area", "soil"], {1: [0, -1], 2: [4]})
    messages_df = make_examples_df(
        spark, [([9, -1, 4], 1), ([9, 3, 4], 1), ([9, 2, 5], 1)]
    )
    assert collect_sorted_rows(
        indexer.index(messages_df), "example_no", "features"
    ) == [(0, (9, 1, 0))]
    unseen_values = collect_sorted_rows(
        indexer.unseen_values(messages_df), "example_no", "feature_name", "unseen_value"
    )
    assert unseen_values == [(1, "area", 3), (2, "area", 2), (2, "soil", 5)]


@pytest.mark.parametrize(
    ("query", "in_plan"),
    [
        (profiling.class_distribution, "ReadSchema: struct<cover_type:int>"),
        (
            metrics.macro_metrics,
            "ReadSchema: struct<run_id:bigint,cover_type:double,prediction:double>",
        ),
        (tracker.best_trial_per_search, "EqualTo(metric_name,f1_score)"),
        (tracker.best_trial_per_search, "WindowGroupLimit"),
    ],
)
def test_plans_apply_column_pruning_and_pushdown(spark, small_dir, query, in_plan):
    assert in_plan in executed_plan(query(spark, small_dir))
