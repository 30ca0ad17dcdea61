"""Tests that dataset splits and random sampling are exact where guaranteed, unbiased and independent of row order."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from coppice.jobs import preparation
from coppice.operators import splits
from coppice.operators.baseline import Baseline
from coppice.operators.splits import TRAIN_AND_OTHER, TRAIN_DEV_TEST
from coppice.plans import features, metrics
from coppice.schema import CLASSES, FEATURES
from coppice.sources.tables import read_table
from tests import brute_force
from tests.support import (
    executed_plan,
    collect_sorted_rows,
    read_table_rows,
    read_valid_examples,
)

CLASS_SIZES = {1: 6000, 2: 1, 3: 2, 4: 24, 5: 25, 7: 3001}


@pytest.fixture(scope="module")
def rows(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    ids = [-(2**63), 2**63 - 1, *range(-7, len(labels) - 9)]
    return spark.createDataFrame(
        zip(ids, labels), "parcel_id bigint, cover_type int"
    ).cache()


def three_way_split_sizes(labels) -> Counter:
    sizes = Counter()
    for label, size in Counter(labels).items():
        train = 4 * size // 5
        train_and_dev = 24 * size // 25
        sizes.update({(label, "train"): train, (label, "dev"): train_and_dev - train})
        sizes[label, "test"] = size - train_and_dev
    return +sizes


def read_labels(data_dir: str) -> dict[int, int]:
    parcels = read_table_rows(data_dir, "parcels")
    return {
        row["parcel_id"]: row["cover_type"]
        for row in parcels
        if row["cover_type"] in CLASSES
    }


@pytest.mark.parametrize("bits_per_pass", [10, 3])
def test_stratified_split_is_exact_for_any_number_of_passes(
    rows, monkeypatch, bits_per_pass
):
    monkeypatch.setattr(splits, "_BITS_PER_PASS", bits_per_pass)
    split_df = splits.stratify(rows, "parcel_id", TRAIN_DEV_TEST)
    assert Counter(
        collect_sorted_rows(split_df, "cover_type", "subset")
    ) == three_way_split_sizes(Counter(CLASS_SIZES).elements())
    assert "Exchange" not in executed_plan(split_df)


@pytest.mark.parametrize(
    ("split", "subset", "share"),
    [
        (
            lambda df, seed: splits.stratify(df, "parcel_id", TRAIN_AND_OTHER, seed),
            "train",
            0.8,
        ),
        (
            lambda df, seed: splits.assign_holdout(df, "parcel_id", seed=seed),
            "test",
            0.1,
        ),
        (
            lambda df, seed: splits.hold_out_twice(df, "parcel_id", seed=seed),
            "validation",
            0.09,
        ),
        (
            lambda df, seed: splits.assign_folds(df, "parcel_id", 3, seed),
            "fold_3",
            1 / 3,
        ),
    ],
    ids=["exact", "by chance", "nested", "folds"],
)
def test_split_is_deterministic_per_seed_and_unbiased_across_ids(
    rows, split, subset, share
):
    assignments = collect_sorted_rows(split(rows, 42))
    assert assignments == collect_sorted_rows(
        split(
            rows.repartition(3, "cover_type").sortWithinPartitions(-rows.cover_type), 42
        )
    )
    assert assignments != collect_sorted_rows(split(rows, 43))
    for start in range(0, 9000, 900):
        subset_count = sum(
            name == subset for _, _, name in assignments[start : start + 900]
        )
        assert abs(subset_count - 900 * share) < 2 * math.sqrt(900)


def test_split_fractions_must_sum_to_one(rows):
    with pytest.raises(ValueError, match="add up to 1"):
        splits.stratify(
            rows, "parcel_id", {"train": Fraction(1, 2), "test": Fraction(1, 3)}
        )


def test_stored_two_way_splits_contain_every_labelled_parcel_once(spark, odd_dir):
    labels = read_labels(odd_dir)
    exact_df = features.split_stratified_exact(spark, odd_dir)
    for split_df in (features.split_per_class_random(spark, odd_dir), exact_df):
        assert collect_sorted_rows(split_df, "parcel_id", "cover_type") == sorted(
            labels.items()
        )
    train_counts = Counter(
        label
        for label, subset in collect_sorted_rows(exact_df, "cover_type", "subset")
        if subset == "train"
    )
    assert train_counts == {
        label: 4 * size // 5 for label, size in Counter(labels.values()).items()
    }


def test_search_splits_store_features_separately_from_label(spark, odd_dir, output):
    examples = read_valid_examples(odd_dir)
    stored_df = preparation.write_search_splits(
        read_table(spark, odd_dir, "parcels"), output
    )
    assert tuple(stored_df.schema["features"].dataType.names) == FEATURES
    expected = sorted(
        (parcel_id, tuple(values), label)
        for parcel_id, (values, label) in examples.items()
    )
    assert (
        collect_sorted_rows(stored_df, "parcel_id", "features", "cover_type")
        == expected
    )

    sizes = Counter(
        collect_sorted_rows(
            features.split_three_way(spark, odd_dir), "cover_type", "subset"
        )
    )
    assert sizes == three_way_split_sizes(label for _, label in examples.values())


def test_union_of_nested_subsets_preserves_class_counts(spark, small_dir):
    audit = features.split_nested_union_audit(spark, small_dir).collect()
    assert {row.cover_type: row.input_rows for row in audit} == Counter(
        read_labels(small_dir).values()
    )
    for row in audit:
        counts = row.fit_rows, row.validation_rows, row.test_rows
        assert sum(counts) == row.union_rows == row.distinct_parcels == row.input_rows
        for count, fraction in zip(counts, (0.81, 0.09, 0.1)):
            assert (
                abs(count - fraction * row.input_rows)
                <= 2 * math.sqrt(row.input_rows) + 3
            )


def test_baseline_samples_from_class_priors_regardless_of_true_label(rows):
    pair_counts = Counter(
        collect_sorted_rows(
            Baseline.fit(rows).predict(rows, "parcel_id"), "cover_type", "prediction"
        )
    )
    assert 6 not in {prediction for _, prediction in pair_counts}
    for label, label_count in CLASS_SIZES.items():
        for prediction, size in CLASS_SIZES.items():
            expected = label_count * size / sum(CLASS_SIZES.values())
            assert (
                abs(pair_counts[label, prediction] - expected)
                <= 5 * math.sqrt(expected) + 5
            )


def test_baseline_predicts_every_labelled_parcel(spark, odd_dir):
    predictions_df = metrics.baseline_predict(spark, odd_dir)
    assert collect_sorted_rows(predictions_df, "parcel_id", "cover_type") == sorted(
        read_labels(odd_dir).items()
    )


def test_baseline_f1_is_close_to_expected_value_for_each_run(spark, medium_dir):
    labels = list(read_labels(medium_dir).values())
    priors = {label: count / len(labels) for label, count in Counter(labels).items()}
    pairs_by_run = {}
    for row in read_table_rows(medium_dir, "trial_predictions"):
        if row["cover_type"] in CLASSES and row["prediction"] in CLASSES:
            pairs_by_run.setdefault(row["run_id"], []).append(
                (row["cover_type"], row["prediction"])
            )

    comparisons = metrics.trials_vs_baseline(spark, medium_dir).collect()
    assert {row.run_id: row.scored_rows for row in comparisons} == {
        run_id: len(pairs) for run_id, pairs in pairs_by_run.items()
    }
    for row in comparisons:
        class_freqs = {
            label: n / row.scored_rows
            for label, n in Counter(
                true_label for true_label, _ in pairs_by_run[row.run_id]
            ).items()
        }
        assert row.trial_f1 == pytest.approx(
            brute_force.weighted_f1(brute_force.confusion(pairs_by_run[row.run_id]))
        )
        assert row.expected_f1 == pytest.approx(
            sum(
                2 * freq * freq / (1 + freq / priors[label])
                for label, freq in class_freqs.items()
            )
        )
        assert abs(row.baseline_f1 - row.expected_f1) <= 3 / math.sqrt(row.scored_rows)
