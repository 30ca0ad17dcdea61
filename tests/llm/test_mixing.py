"""Test source mixing with proportionate-fair (Pfair) scheduling."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from coppice.llm import mixing
from coppice.llm.mixing import (
    MAX_PERIOD,
    compute_capped_weights,
    mix_sources,
    allocate_slots,
)
from coppice.llm.pfair import FairOrder
from coppice.sources.tables import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

SOURCE_SIZES = {"web": 200, "books": 61, None: 30, "unlisted": 9}
SOURCE_WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "muted": 0}


@pytest.fixture(scope="module")
def docs(spark):
    return create_literal_table(
        spark,
        list(enumerate(Counter(SOURCE_SIZES).elements())),
        "doc_id long, source string",
    )


@pytest.mark.parametrize("seed", range(20))
def test_each_source_stays_within_one_block_of_target_share(seed):
    rng = Random(seed)
    shares = [rng.choice([1, 1, 2, 7, 50, 333]) for _ in range(rng.randint(1, 12))]
    period = sum(shares)
    schedule = list(FairOrder(shares).turns([0] * len(shares), 0, period))
    slots_by_source = [
        [slot for source, _, slot in schedule if source == i]
        for i in range(len(shares))
    ]
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for share, slots in zip(shares, slots_by_source):
        for allocated, slot in enumerate(slots):
            assert abs(allocated - Fraction(share * slot, period)) < 1
            assert abs(allocated + 1 - Fraction(share * (slot + 1), period)) < 1


def test_carried_counts_match_sequential_scheduling():
    rng = Random(0)
    for _ in range(300):
        shares = [
            rng.choice([1, 2, 3, 7, 50, 333, rng.randint(1, 999)])
            for _ in range(rng.randint(1, 12))
        ]
        scheduler, allocated, start = FairOrder(shares), [0] * len(shares), 0
        for end in sorted(rng.sample(range(1, 600), rng.choice([3, 40, 200]))):
            chunk_counts = Counter(
                source for source, _, _ in scheduler.turns(allocated, start, end)
            )
            expected = [
                count + chunk_counts[source] for source, count in enumerate(allocated)
            ]
            allocated, start = (
                scheduler.carry(
                    allocated, start, end, scheduler.free_slots(start, end)
                ),
                end,
            )
            assert allocated == expected


def test_chunked_schedule_matches_single_pass_schedule(spark):
    scheduler = FairOrder([1, 2, 900, 37, 411, 5])
    assert collect_sorted_rows(
        scheduler.table(spark, 1000, stretch_slots=64)
    ) == sorted(scheduler.turns([0] * 6, 0, 1000))


def test_respects_weights_when_period_exceeds_corpus_size(docs):
    weights = {"web": 2 / 3, "books": 1 / math.pi, None: 1e-9}
    rows = mix_sources(docs, weights, block_documents=1).collect()
    total_weight = sum(weights.values())
    mixed = sorted((row.slot, row.source) for row in rows if row.in_mix)
    allocated = Counter()
    assert len(rows) == sum(SOURCE_SIZES.values())
    assert [slot for slot, _ in mixed] == list(
        range(int(SOURCE_SIZES["books"] / weights["books"] * total_weight))
    )
    for slot, source in mixed:
        allocated[source] += 1
        assert all(
            abs(allocated[name] - weight / total_weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        compute_capped_weights(docs)


def test_mixture_matches_sequential_scheduling(docs):
    rows = mix_sources(docs, SOURCE_WEIGHTS, block_documents=3).collect()
    weights = {"books": Fraction(3, 10), "web": Fraction(1, 2), None: Fraction(1, 5)}
    allocated = Counter()
    expected = []
    while all(
        weight * (len(expected) + 1) <= math.ceil(SOURCE_SIZES[source] / 3)
        for source, weight in weights.items()
    ):
        eligible = [
            source
            for source, weight in weights.items()
            if allocated[source] // weight <= len(expected)
        ]
        source = min(
            eligible, key=lambda name: math.ceil((allocated[name] + 1) / weights[name])
        )
        expected.append((len(expected), source, allocated[source]))
        allocated[source] += 1
    assert (
        sorted({(row.slot, row.source, row.block_no) for row in rows if row.in_mix})
        == expected
    )

    scheduled_rows = [row for row in rows if row.source != "unlisted"]
    assert len(rows) == sum(SOURCE_SIZES.values())
    assert len({row.mix_position for row in scheduled_rows}) == len(scheduled_rows)
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == SOURCE_WEIGHTS[row.source]
        for row in scheduled_rows
    )
    assert {row[2:] for row in rows if row.source == "unlisted"} == {
        (None,) * 6 + (False,)
    }


def test_positions_do_not_depend_on_partitioning(spark, docs):
    expected = collect_sorted_rows(mix_sources(docs, SOURCE_WEIGHTS))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "1")
    reordered = create_literal_table(
        other_session, docs.collect()[::-1], "doc_id long, source string"
    ).repartition(5)
    assert collect_sorted_rows(mix_sources(reordered, SOURCE_WEIGHTS)) == expected


def test_capped_weights_downsample_only_largest_source(docs):
    weights = compute_capped_weights(docs, keep=0.7, block_documents=1)
    assert weights == SOURCE_SIZES | {"web": 110}
    mixed = mix_sources(docs, weights, block_documents=1).where("in_mix")
    assert dict(mixed.groupBy("source").count().collect()) == weights


def test_assigns_positions_to_duplicate_and_null_ids_and_preserves_other_columns(spark):
    docs = create_literal_table(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (None, "a")],
        "doc_id long, source string",
    )
    mixed = mix_sources(
        with_conflicting_columns(docs, "slot", "count", "rank"), {"a": 2}
    )
    assert collect_sorted_rows(mixed, "mix_position", "slot", "count", "a.b c") == [
        (i, 0, "mine", "mine") for i in range(4)
    ]


def test_mix_is_empty_when_rows_weights_or_weighted_source_are_missing(docs):
    assert (
        mix_sources(docs.limit(0), compute_capped_weights(docs.limit(0))).collect()
        == []
    )
    assert collect_sorted_rows(mix_sources(docs, {}).groupBy("in_mix").count()) == [
        (False, 300)
    ]
    assert (
        mix_sources(docs, {"web": 3, "zines": 1}, block_documents=1)
        .where("in_mix")
        .count()
        == 0
    )


def test_rounds_weights_down_when_period_exceeds_maximum():
    assert allocate_slots({"a": 0.25, "b": 0.75}) == {"a": 1, "b": 3}
    assert allocate_slots({"a": 10**9, "b": 1}) == {"a": 10**9, "b": 1}
    assert allocate_slots({"a": 10**30, "b": 1}) == {"a": MAX_PERIOD - 1}


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        allocate_slots({"a": weight})
