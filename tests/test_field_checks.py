"""Tests that each batch of predictions and field checks is read and counted once, and invalid rows never match."""

import re

import pytest

from coppice.sources.inbox import read_inbox
from coppice.sources.tables import table_path
from coppice.streaming import field_checks, sinks
from coppice.trees.model import Model
from tests.support import (
    at,
    write_to_inbox,
    make_feature_row,
    collect_sorted_rows,
    make_tree_node_rows,
    table,
)


def message(
    message_id: int, parcel_id: int | None, hours: float | None, **features
) -> dict:
    measured_at = None if hours is None else at(hours)
    return make_feature_row(
        message_id=message_id, parcel_id=parcel_id, measured_at=measured_at, **features
    )


def check(
    check_id: int,
    parcel_id: int | None,
    hours: float | None,
    cover_type: int | None = 1,
) -> dict:
    checked_at = None if hours is None else at(hours)
    return dict(
        check_id=check_id,
        parcel_id=parcel_id,
        checked_at=checked_at,
        cover_type=cover_type,
    )


INPUT_BATCHES = [
    (
        [
            message(1, 7, 0),
            message(1, 7, 0),
            message(2, None, 0),
            message(3, 7, None),
            message(4, 7, 0, slope=None),
        ],
        [
            check(1, 7, 10),
            check(2, None, 10),
            check(3, 7, None),
            check(4, 7, 10, None),
            check(5, 8, 336),
        ],
    ),
    (
        [
            message(1, 7, 0),
            message(5, 7, 10),
            message(6, 8, 0),
            message(7, 8, -0.01),
            message(8, None, 0),
        ],
        [
            check(1, 7, 10),
            check(6, 7, 336),
            check(6, 7, 336),
            check(7, 7, 336.01),
            check(8, None, 10),
        ],
    ),
    ([message(5, 7, 10)], []),
]


@pytest.fixture(scope="module")
def tracked(spark, tmp_path_factory):
    """Process all input batches and return the weekly counts, matched pairs and per-batch join plans."""
    base_dir = tmp_path_factory.mktemp("field_checks")
    plans = []
    model = Model(1, table(spark, "tree_nodes", make_tree_node_rows(1, 3)))
    table_names = ("parcel_feed", "field_checks")

    def capture_plan_and_write(batch_df, label, output, name):
        if name == "matched_pairs":
            plans.append(batch_df._jdf.queryExecution().optimizedPlan().toString())
        return sinks.write_batch(batch_df, label, output, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(field_checks, "write_batch", capture_plan_and_write)
        for batch in INPUT_BATCHES:
            for name, rows in zip(table_names, batch):
                write_to_inbox(base_dir / name, name, rows)
            streams = [
                read_inbox(spark, str(base_dir / name), name) for name in table_names
            ]
            weekly_counts_df = field_checks.track_field_checks(
                model, *streams, str(base_dir)
            )
    return (
        weekly_counts_df,
        spark.read.parquet(table_path(str(base_dir), "matched_pairs")),
        plans,
    )


def test_nulls_duplicates_and_duplicate_only_batches_add_no_matches(tracked):
    weekly_counts_df, pairs_df, _ = tracked
    assert collect_sorted_rows(pairs_df, "message_id", "check_id") == [
        (1, 1),
        (1, 6),
        (5, 1),
        (5, 6),
        (5, 7),
        (6, 5),
    ]
    assert collect_sorted_rows(weekly_counts_df) == [
        (at(0).date(), 1, 3, 2),
        (at(336).date(), 1, 3, 4),
    ]


def test_join_does_not_aggregate_parcels_or_rescan_observations(tracked):
    *_, plans = tracked
    assert len(plans) == len(INPUT_BATCHES)
    for plan in plans:
        assert not re.search(r"\bAggregate\b", plan)
        assert not re.search(r"\bRelation \[.*period", plan)


def test_batch_is_not_semi_joined_with_its_own_parcels(tracked):
    *_, (first_plan, second_plan, _) = tracked
    assert "LeftSemi" not in first_plan
    assert "LeftSemi" in second_plan
