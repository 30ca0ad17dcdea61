"""Tests that the handling of hot keys and large lookup tables distributes work without changing results."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from coppice.operators import skew
from coppice.operators.skew import (
    OrderedRows,
    join_lookup,
    salt_both,
    with_cumulative_sums,
)
from coppice.plans.catalog import QUERIES
from coppice.trees import routing
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.test_sql_agreement import get_sql_statement


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are ``hot`` and a sixth are null."""
    rng = Random(1)
    keys = [
        key
        for i in range(100)
        for key in ("hot", "hot", None, f"a{i % 7}", f"b{i % 7}", f"c{i % 7}")
    ]
    values = [(i, key, rng.randrange(99)) for i, key in enumerate(keys)]
    return spark.createDataFrame(values, "id bigint, key string, amount int").cache()


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [("hot", 1), ("a1", 2), ("b2", 3), ("unused", 4)], "key string, found int"
    )


@pytest.fixture
def low_limits(monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 60)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)


def test_salting_splits_only_hot_keys(rows, lookup, low_limits):
    salted_df, replicated_df = salt_both(rows, lookup, "key", "id")
    assert (
        max(Counter(collect_sorted_rows(salted_df, "key", "salt")).values())
        <= 2 * skew.ROWS_PER_SALT
    )
    assert Counter(collect_sorted_rows(replicated_df, "key")) == {
        ("hot",): 10,
        ("a1",): 1,
        ("b2",): 1,
        ("unused",): 1,
    }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(rows, lookup, low_limits, how):
    assert collect_sorted_rows(
        join_lookup(rows, lookup, "key", "id", how)
    ) == collect_sorted_rows(rows.join(lookup, "key", how))


def test_running_aggregates_across_partitions_match_per_key_windows(spark, rows):
    non_null_df = rows.dropna()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = OrderedRows.of(non_null_df, "key", ["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(set(collect_sorted_rows(ordered.rows.where("key = 'hot'"), "slice_no")))
        >= 3
    )

    amount = col("amount")
    result = ordered.with_row_number("no").with_least_before("least", amount)
    result = result.with_greatest_before("greatest", amount).with_least_after(
        "later", amount
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = non_null_df.select(
        "id",
        row_number().over(window),
        F.min(amount).over(preceding_window),
        F.max(amount).over(preceding_window),
        F.min(amount).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted_rows(
        result.rows, "id", "no", "least", "greatest", "later"
    ) == collect_sorted_rows(expected_df)


def test_bucketed_cumulative_sums_match_single_window(spark):
    values = [-(2**31), -65_537, -65_536, -1, 0, 1, 65_535, 65_536, 900_000, 2**31 - 1]
    counts = [(key, value, value % 7) for key in (1, 2) for value in values[::key]]
    df = spark.createDataFrame(counts, "key int, value int, amount bigint")
    single_window_df = with_cumulative_sums(
        df, ["key"], ["amount"], most_values=len(values)
    )
    assert collect_sorted_rows(
        with_cumulative_sums(df, ["key"], ["amount"]), *single_window_df.columns
    ) == collect_sorted_rows(single_window_df)


@pytest.mark.parametrize(
    "name",
    [
        "score_by_registered_model",
        "score_as_of_promotion",
        "promotion_impact",
        "serve_from_production_job",
        "decision_paths",
        "deploy_batch_scoring",
    ],
)
def test_serving_queries_match_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, low_limits, name
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, odd_dir)),
        collect_sorted_rows(run_sql(odd_dir, get_sql_statement(name))),
    )
