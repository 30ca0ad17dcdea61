"""Tests on small datasets with hand-computed expected results."""

import pytest

from coppice.plans.catalog import QUERIES
from coppice.schema import DECODED_FEATURES
from coppice.sources.tables import table_path
from coppice.trees.model import Model
from coppice.trees.permutation import importance_by_permutation
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    at,
    make_feature_row,
    collect_sorted_rows,
    make_tree_node_rows,
    table,
)

# 0: elevation <= 100 ? (1: soil in {0, 39} ? leaf 2, class 2 : leaf 3, class 3) : leaf 4, class 7
# The leaves have 3, 4 and 5 training rows.
SHAPE = (0, 100.0, 0.4, (55, [0, 39], 0.2, 2, 3), 7)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    def make_run(run_id: int, **columns) -> dict:
        return dict(
            run_id=run_id,
            experiment_id=1,
            run_status="FINISHED",
            started_at=at(run_id),
            **columns,
        )

    def make_message(message_id: int, hours: int, **features) -> dict:
        return make_feature_row(
            message_id=message_id,
            parcel_id=9,
            model_name="m",
            received_at=at(hours),
            **features,
        )

    trials = [
        (11, 10, "3", "gini", 0.5),
        (12, 10, "3.0", "0", 0.7),
        (13, 10, "5", "1", 0.7),
        (21, 20, "3", "0", 0.3),
    ]
    tables = {
        "parcels": [
            make_feature_row(parcel_id=1, elevation=10, cover_type=2),
            make_feature_row(parcel_id=2, elevation=20, soil=5, cover_type=3),
            make_feature_row(parcel_id=3, elevation=200, cover_type=7),
            make_feature_row(parcel_id=4, elevation=300, cover_type=7),
            make_feature_row(
                parcel_id=5,
                elevation=None,
                soil_type_1=0,
                wilderness_area_2=1,
                cover_type=9,
            ),
        ],
        "parcel_feed": [
            make_message(1, 5),
            make_message(2, 10, soil=7),
            make_message(2, 10, soil=7),
            make_message(3, 35, elevation=200),
        ],
        "runs": [
            make_run(1, run_name="best_tree"),
            *[
                make_run(run_id, parent_run_id=parent_id)
                for run_id, parent_id, *_ in trials
            ],
        ],
        "run_params": [
            dict(run_id=run_id, param_name=name, param_value=value)
            for run_id, _, *param_values, _ in trials
            for name, value in zip(("max_depth", "criterion"), param_values)
        ],
        "run_metrics": [
            dict(
                run_id=run_id, metric_name="f1_score", metric_value=f1, logged_at=at(0)
            )
            for run_id, *_, f1 in trials
        ],
        "tree_nodes": make_tree_node_rows(1, SHAPE) + make_tree_node_rows(2, 6),
        "model_versions": [
            dict(
                model_name="m",
                version_no=version_no,
                run_id=version_no,
                current_stage=stage,
                created_at=at(0),
            )
            for version_no, stage in [(1, "Production"), (2, "None")]
        ],
        "stage_requests": [
            dict(
                request_id=hours,
                model_name="m",
                version_no=version_no,
                requested_at=at(hours),
            )
            for hours, version_no in [(10, 2), (20, 2), (25, 8), (30, 1)]
        ],
        "trial_predictions": [
            dict(run_id=1, parcel_id=1, cover_type=label, prediction=1.0)
            for label in (1.0, 1.0, 4.0, 8.0, None)
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("worked"), tables)


EXPECTED_RESULTS = {
    # Gini impurity drops from 1 - (1 + 1 + 4) / 16 to 0.5 * 0.5, and entropy from 1.5 bits to 0.5 * 1.
    "root_split_by_feature": (
        "is_best",
        [
            ("gini", "elevation", 110.0, 0.375, 2, 2, 2, 7, True),
            ("entropy", "elevation", 110.0, 1.0, 2, 2, 2, 7, True),
        ],
    ),
    "validate_parcels": (
        "failed_rows BETWEEN 1 AND 4",
        [
            ("elevation", "missing", 1, 5),
            ("elevation", "out_of_range", 2, 3),
            ("cover_type", "out_of_range", 1, 5),
            ("soil", "no_flag", 1, 5),
            ("wilderness", "several_flags", 1, 5),
        ],
    ),
    "leaf_rules": (
        "true",
        [
            (1, 2, "elevation", 1, None, 100.0, None, 2, 3),
            (1, 2, "soil", 1, None, None, (0, 39), 2, 3),
            (1, 3, "elevation", 1, None, 100.0, None, 3, 4),
            (1, 3, "soil", 1, None, None, tuple(range(1, 39)), 3, 4),
            (1, 4, "elevation", 1, 100.0, None, None, 7, 5),
        ],
    ),
    "decision_paths": (
        "message_id > 1",
        [
            (2, 0, 0, "elevation", 100, 100.0, "left", 3),
            (2, 1, 1, "soil", 6, None, "right", 3),
            (2, 2, 3, None, None, None, None, 3),
            (3, 0, 0, "elevation", 200, 100.0, "right", 3),
            (3, 1, 4, None, None, None, None, 7),
        ],
    ),
    "node_traffic": (
        "true",
        [
            (0, 0, 3, 1.0, 1.0),
            (1, 1, 2, 2 / 3, 7 / 12),
            (2, 2, 1, 1 / 3, 3 / 12),
            (3, 2, 1, 1 / 3, 4 / 12),
            (4, 1, 1, 1 / 3, 5 / 12),
        ],
    ),
    # At depth 1 the class 2 parcel is misclassified as class 3, so the F1 for class 3 is 2 / 3.
    "depth_cutoff_scores": (
        "max_depth IN (1, 2, 20)",
        [
            (1, 2, 0.75, 2 / 3, 5 / 21),
            (2, 3, 1.0, 1.0, 3 / 7),
            (20, 3, 1.0, 1.0, 3 / 7),
        ],
    ),
    "production_history": (
        "true",
        [("m", at(10), 2, at(30), False), ("m", at(30), 1, None, True)],
    ),
    "score_as_of_promotion": (
        "true",
        [(1, "m", 1, None, 2), (2, "m", 2, 10, 6), (3, "m", 1, 30, 7)],
    ),
    "promotion_impact": (
        "true",
        [("m", old_prediction, 6, 1, 2, 1, 1 / 3) for old_prediction in (2, 3, 7)],
    ),
    "parameter_effects": (
        "true",
        [(3, "gini", 3, 2, 0.5, 0.7, 2), (5, "entropy", 1, 1, 0.7, 0.7, 1)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, worked_dir, name):
    condition, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, worked_dir).where(condition)), expected
    )


@pytest.mark.parametrize(
    ("name", "side_table", "expected"),
    [
        ("decode_onehot", "rows_without_flag", [("soil", 1), ("wilderness", 0)]),
        (
            "index_skip_unseen",
            "skipped_messages",
            [("elevation", 100, 2), ("soil", 6, 1)],
        ),
        ("confusion_counts", "left_out_rows", [(3, 2)]),
        (
            "tree_description",
            "tree_texts",
            [
                (
                    1,
                    "tree of depth 2 with 5 nodes\nif elevation <= 100.0\n  if soil in [0, 39]\n    predict 2\n"
                    "  else\n    predict 3\nelse\n  predict 7",
                ),
                (2, "tree of depth 0 with 1 nodes\npredict 6"),
            ],
        ),
    ],
)
def test_side_table_contains_expected_rows(
    spark, worked_dir, output, name, side_table, expected
):
    QUERIES[name](spark, worked_dir, output)
    assert (
        collect_sorted_rows(spark.read.parquet(table_path(output, side_table)))
        == expected
    )


def test_baseline_samples_one_prediction_per_scored_row_from_parcel_classes(
    spark, worked_dir, output
):
    QUERIES["trials_vs_baseline"](spark, worked_dir, output)
    confusion_df = spark.read.parquet(table_path(output, "baseline_confusion"))
    assert collect_sorted_rows(
        confusion_df.groupBy("run_id", "cover_type").sum("scored_rows")
    ) == [(1, 1, 2), (1, 4, 1)]
    assert set(collect_sorted_rows(confusion_df, "prediction")) <= {(2,), (3,), (7,)}


def test_permutation_importance_matches_chance_and_is_nonzero_only_for_split_features(
    spark,
):
    template_rows = [
        make_feature_row(cover_type=2),
        make_feature_row(soil=5, cover_type=3),
        *[make_feature_row(elevation=200, cover_type=7)] * 2,
    ]
    parcels_df = table(
        spark,
        "parcels",
        [parcel | {"parcel_id": i} for i, parcel in enumerate(template_rows * 2500)],
    )
    model = Model(1, table(spark, "tree_nodes", make_tree_node_rows(1, SHAPE)))
    importance_df = importance_by_permutation(model, parcels_df)
    assert collect_sorted_rows(importance_df) == collect_sorted_rows(
        importance_by_permutation(model, parcels_df.repartition(3))
    )

    rows_by_feature = {row.feature_name: row for row in importance_df.collect()}
    assert set(rows_by_feature) == set(DECODED_FEATURES)
    assert {name for name, row in rows_by_feature.items() if row.importance} == {
        "elevation",
        "soil",
    }
    assert {
        (row.scored_rows, round(row.macro_f1 * 7, 9))
        for row in rows_by_feature.values()
    } == {(10_000, 3)}
    # A permutation uses each elevation exactly once, so the number of class 7 predictions is unchanged.
    # A quarter of the soil values route to class 3.
    assert sum(rows_by_feature["elevation"].confusion[6::7]) == 5000
    assert rows_by_feature["elevation"].confusion[48] == pytest.approx(2500, abs=150)
    assert rows_by_feature["soil"].confusion[8:10] == pytest.approx(
        [1875, 625], abs=100
    )
