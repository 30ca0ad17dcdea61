"""Tests that backfill scoring deduplicates messages without a dedicated shuffle."""

from collections import Counter

import pytest

from coppice.operators import serving, skew
from coppice.sources.tables import materialize, read_tables
from tests.support import (
    at,
    executed_plan,
    make_feature_row,
    collect_sorted_rows,
    make_tree_node_rows,
    table,
)


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffles in the executed plan whose input includes the column."""
    plan_nodes = [
        node.splitlines() for node in executed_plan(df).split("\n\n") if node.strip()
    ]
    return sum(
        node[0].endswith(") Exchange") and f"{column}#" in node[1]
        for node in plan_nodes
    )


def test_messages_are_shuffled_once_for_ordering_and_once_with_features(
    spark, odd_dir, monkeypatch
):
    materialized = {}

    def materialize_spy(df, name):
        materialized[name] = df
        return materialize(df, name)

    monkeypatch.setattr(skew, "materialize", materialize_spy)
    tables = read_tables(
        spark, odd_dir, "parcel_feed", "stage_requests", "model_versions", "tree_nodes"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            count_shuffles_with_column(
                serving.score_as_of_received_time(*tables), "features"
            )
            == 1
        )
        assert (
            count_shuffles_with_column(materialized["ordered_rows"], "message_id") == 1
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("flood", [0, 2000])
def test_scoring_drops_exact_duplicates_and_handles_edge_cases(spark, flood):
    def make_message(message_id, hours, model_name="m", **features) -> dict:
        received_at = None if hours is None else at(hours)
        return make_feature_row(
            message_id=message_id,
            model_name=model_name,
            received_at=received_at,
            **features,
        )

    feed = [
        *[make_message(1, 0)] * (2 + flood),
        *[make_message(2, 5, soil_type_1=0)] * 3,
        make_message(3, None),
        make_message(None, 5),
        make_message(4, 5, model_name=None),
        make_message(5, 5, model_name="unknown"),
        make_message(6, 5, slope=None),
        # Rows that share a message_id but differ in other columns.
        *[make_message(7, 0, elevation=elevation) for elevation in (1, 2, 999, 1)],
        *[make_message(8, hours) for hours in (0, 1, 9)],
    ]
    versions = [
        dict(model_name="m", version_no=1, run_id=1, current_stage="Production"),
        dict(model_name="m", version_no=2, run_id=2),
        dict(model_name="m", version_no=3, run_id=None),
    ]
    requests = [
        dict(request_id=20, model_name="m", version_no=2, requested_at=at(5)),
        dict(request_id=30, model_name="m", version_no=3, requested_at=at(9)),
    ]
    scored_df = serving.score_as_of_received_time(
        materialize(table(spark, "parcel_feed", feed), "feed"),
        table(spark, "stage_requests", requests * 2),
        table(spark, "model_versions", versions),
        table(
            spark,
            "tree_nodes",
            make_tree_node_rows(1, (0, 500.0, 0.1, 4, 5)) + make_tree_node_rows(2, 6),
        ),
    )
    assert collect_sorted_rows(
        scored_df, "message_id", "version_no", "request_id", "prediction"
    ) == [
        (1, 1, None, 4),
        (2, 2, 20, 6),
        (3, 1, None, 4),
        *[(7, 1, None, prediction) for prediction in (4, 4, 5)],
        *[(8, 1, None, 4)] * 2,
        (8, 3, 30, None),
    ]


def test_deduplication_shuffles_only_hot_buckets(spark):
    uniform_df = spark.range(10_000).selectExpr("id DIV 2 AS message_id")
    assert (
        count_shuffles_with_column(
            skew.deduplicate_hot_buckets(uniform_df, "message_id"), "message_id"
        )
        == 0
    )

    skewed_df = spark.range(10_000).selectExpr(
        "IF(id % 5 = 0, NULL, id) AS message_id", "id % 2 AS variant"
    )
    row_counts = Counter(
        collect_sorted_rows(skew.deduplicate_hot_buckets(skewed_df, "message_id"))
    )
    assert row_counts == Counter(collect_sorted_rows(skewed_df.distinct()))
    assert skew.deduplicate_hot_buckets(skewed_df.limit(0), "message_id").isEmpty()
