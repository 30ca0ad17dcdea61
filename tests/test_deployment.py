"""Tests for model registration, promotion, release and champion/challenger comparison, including job reruns."""

from pathlib import Path

import pytest

from coppice.jobs import deployment
from coppice.learning.fitting import STANDARD_TREE, fit_model
from coppice.learning.settings import Fit
from coppice.operators.examples import (
    assemble_feature_array,
    label_parcels_from_checks,
    filter_trainable,
)
from coppice.sources import keyed_table
from coppice.sources.models import read_saved_trees
from coppice.sources.production import Production
from coppice.sources.registry import Registry
from coppice.sources.tables import read_table, read_tables, table_path
from coppice.trees.model import Model
from tests.support import (
    at,
    make_feature_row,
    collect_sorted_rows,
    make_tree_node_rows,
    table,
)


@pytest.fixture
def registry(spark, odd_dir, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path / "registry")).seed(
        read_table(spark, odd_dir, "model_versions")
    )


def get_version_stages(registry: Registry) -> list[tuple]:
    return collect_sorted_rows(
        registry.versions(), "model_name", "version_no", "run_id", "current_stage"
    )


def test_seed_register_and_promote_are_idempotent(spark, odd_dir, registry):
    states = []
    for _ in range(2):
        registry.seed(read_table(spark, odd_dir, "model_versions"))
        registry.register_runs(*read_tables(spark, odd_dir, "runs", "tree_nodes"))
        registry.promote_newest()
        states.append(get_version_stages(registry))
    assert states[0] == states[1]


def test_promotion_does_not_affect_similarly_named_models(registry):
    initial_stages = get_version_stages(registry)
    registry.promote_newest("best_tree")
    assert {
        name for name, *_ in set(get_version_stages(registry)) - set(initial_stages)
    } == {"best_tree"}


def test_promotion_after_a_large_seed_rewrites_one_bucket(spark, output, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 30_000)
    versions = [
        {"model_name": f"model {i // 4}", "version_no": i, "created_at": at(0)}
        for i in range(4000)
    ]
    registry = Registry(spark, output).seed(table(spark, "model_versions", versions))
    initial_files = set(registry.versions().inputFiles())
    registry.promote_newest("model 7")
    assert (
        len(initial_files),
        len(set(registry.versions().inputFiles()) - initial_files),
    ) == (16, 1)


def test_publish_models_is_idempotent(spark, odd_dir, output):
    versions_df = read_table(spark, odd_dir, "model_versions")
    nodes_df = read_saved_trees(spark, odd_dir)
    production = Production(spark, output)
    for _ in range(2):
        published_df = deployment.publish_models(
            versions_df, nodes_df, production
        ).where("outcome = 'published'")
    assert (
        collect_sorted_rows(production.trees())
        == collect_sorted_rows(nodes_df.join(published_df, "run_id", "left_semi"))
        != []
    )
    assert collect_sorted_rows(production.in_service()) == collect_sorted_rows(
        published_df, "model_name", "version_no", "run_id"
    )


def test_batch_scoring_writes_model_feature_importances(spark, odd_dir, output):
    deployment.score_batch(spark, odd_dir, table_path(odd_dir, "parcel_feed"), output)
    importances = spark.read.parquet(
        table_path(output, "feature_importances")
    ).collect()
    assert {row.run_id for row in importances} == {0}
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_interrupted_release_trains_and_registers_once_across_restarts(
    spark, odd_dir, output, registry, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    parcels_df, feed_df = read_tables(spark, odd_dir, "parcels", "parcel_feed")
    initial_stages = get_version_stages(registry)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(registry, "release", raise_interrupted)
        deployment.train_and_release(parcels_df, feed_df, registry, output)
    monkeypatch.setattr(deployment, "fit_model", raise_interrupted)
    for _ in range(2):
        predictions_df = deployment.train_and_release(
            parcels_df, feed_df, registry, output
        )

    expected_version = 1 + max(
        version_no for name, version_no, *_ in initial_stages if name == "best_tree"
    )
    production_df = registry.versions().where(
        "model_name = 'best_tree' AND lower(current_stage) = 'production'"
    )
    assert len(get_version_stages(registry)) == len(initial_stages) + 1
    assert (
        collect_sorted_rows(production_df, "version_no")
        == collect_sorted_rows(predictions_df.select("version_no").distinct())
        == [(expected_version,)]
    )

    expected_df = fit_model(
        assemble_feature_array(filter_trainable(parcels_df)), Fit(STANDARD_TREE)
    ).score(feed_df.distinct(), "message_id")
    assert collect_sorted_rows(
        predictions_df, "message_id", "prediction"
    ) == collect_sorted_rows(expected_df, "message_id", "prediction")


def test_load_raises_for_model_not_in_production(registry):
    with pytest.raises(LookupError):
        registry.production.load("no such model")


def test_labelling_uses_latest_complete_message_and_latest_valid_check(spark):
    message_data = [
        (1, 1, 10),
        (2, 1, 20),
        (2, 1, 20),
        (3, 1, None),
        (4, 2, 40),
        (5, 3, None),
    ]
    check_data = [(1, 1, 2), (2, 1, 5), (3, 1, 8), (4, 3, 1), (5, None, 1)]
    feed = [
        make_feature_row(
            message_id=message_id, parcel_id=parcel_id, elevation=elevation
        )
        for message_id, parcel_id, elevation in message_data
    ]
    checks = [
        {"check_id": check_id, "parcel_id": parcel_id, "cover_type": label}
        for check_id, parcel_id, label in check_data
    ]
    labelled_df = label_parcels_from_checks(
        table(spark, "parcel_feed", feed), table(spark, "field_checks", checks)
    )
    assert collect_sorted_rows(labelled_df, "parcel_id", "elevation", "cover_type") == [
        (1, 20, 5)
    ]


@pytest.mark.parametrize(
    ("deployed_shape", "winner"),
    [(1, "retrained"), ((0, 0.5, 0.5, 1, 2), "deployed")],
    ids=["worse", "tied"],
)
def test_retrained_model_is_published_only_if_it_outperforms_deployed_model(
    spark, output, deployed_shape, winner
):
    parcels = [
        make_feature_row(parcel_id=i, elevation=i % 2, cover_type=1 + i % 2)
        for i in range(150)
    ]
    messages = [
        parcel | {"message_id": i, "received_at": at(0)}
        for i, parcel in enumerate(parcels)
    ]
    checks = [
        parcel | {"check_id": i, "checked_at": at(1)}
        for i, parcel in enumerate(parcels)
    ]
    comparison_df = deployment.retrain_and_compare(
        Model(3, table(spark, "tree_nodes", make_tree_node_rows(3, deployed_shape))),
        table(spark, "parcels", parcels[:20]),
        table(spark, "parcel_feed", messages),
        table(spark, "field_checks", checks),
        output,
    )
    assert collect_sorted_rows(
        comparison_df.where("is_winner"), "model", "old_rows", "new_rows"
    ) == [(winner, 20, 150)]
    assert len({sum(row.confusion) for row in comparison_df.collect()}) == 1
    assert collect_sorted_rows(
        read_table(spark, output, "run_metrics"), "metric_value"
    ) == [(pytest.approx(2 / 7),)]
    assert Path(output, "production").exists() == (winner == "retrained")
