"""Tests for shard assignment using the lookup table."""

from collections import Counter

import pytest

from coppice.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    fill_lookup_table,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    read_shards,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 101), (256, TABLE_SIZE)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(fill_lookup_table(range(shards), size))
    assert (len(slot_counts), slot_counts.total()) == (shards, size)
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = fill_lookup_table(range(100))
    after = fill_lookup_table(set(range(100)) - {37})
    assert (
        sum(old not in (37, new) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 100), (0, 101), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        fill_lookup_table(range(shards), size)


def test_assigns_shards_evenly_without_python_udfs_or_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000).toDF("doc_id"), range(8), table_size=1009
    )
    plan = executed_plan(sharded_df)
    shard_by_slot = fill_lookup_table(range(8), 1009)
    assert "BroadcastHashJoin" in plan
    assert not [
        operator
        for operator in ("Python", "Arrow", "RDD", ") Exchange")
        if operator in plan
    ]
    assert collect_sorted_rows(sharded_df.select("slot", "shard").distinct()) == list(
        enumerate(shard_by_slot)
    )
    assert all(
        4700 < row_count < 5300
        for _, row_count in sharded_df.groupBy("shard").count().collect()
    )


def test_edge_case_rows_are_written_once_and_equal_keys_share_a_shard(spark, output):
    docs = with_conflicting_columns(
        corpus(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a"), (None, "b")]
        ),
        "slot",
        "shard",
    )
    sharded_df = assign_shards(docs, range(4), table_size=101)
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert collect_sorted_rows(
        write_shards(sharded_df, output), "shard", "rows"
    ) == collect_sorted_rows(sharded_df.groupBy("shard").count())
    assert collect_sorted_rows(spark.read.parquet(output)) == collect_sorted_rows(
        sharded_df.drop("slot")
    )


def test_each_shard_is_sorted_across_files(spark, output):
    docs = spark.range(3000, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "id * 7 % 3000 AS turn"
    )
    sharded_df = assign_shards(docs, range(3), table_size=101)
    assert all(
        shard.files > 1
        for shard in write_shards(
            sharded_df, output, rows_per_file=200, order="turn"
        ).collect()
    )
    written_rows = [
        (shard, row["turn"])
        for shard, rows in read_shards(output).items()
        for row in rows
    ]
    assert written_rows == collect_sorted_rows(sharded_df, "shard", "turn")


def test_empty_input_writes_no_shards(spark, output):
    assert write_shards(assign_shards(corpus(spark, [])), output).collect() == []
