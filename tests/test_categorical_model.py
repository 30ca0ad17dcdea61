"""Tests that a categorical tree is a self-contained model that scores raw rows wherever it is saved or served."""

from collections import Counter

import pytest

from coppice.jobs import deployment
from coppice.jobs.serving import serve_messages
from coppice.learning.fitting import STANDARD_TREE, fit_model
from coppice.learning.settings import Fit
from coppice.operators.categories import CategoryIndexer
from coppice.operators.examples import assemble_feature_array
from coppice.schema import DECODED_FEATURES
from coppice.sources.models import read_saved_trees
from coppice.sources.registry import Registry
from coppice.sources.tables import read_tables
from tests import brute_force
from tests.support import at, make_feature_row, collect_sorted_rows, table

# Use non-contiguous soil and slope values so that no value equals its category index.
SOIL_SLOPE_PAIRS = [
    (soil, slope) for soil in (2, 3, 17, 40) for slope in (-9999, 0, 70)
]
PARCELS = [
    make_feature_row(
        soil=soil,
        slope=slope,
        elevation=i,
        parcel_id=i,
        cover_type=1 + (soil + slope + (i > 70)) % 7,
    )
    for i, (soil, slope) in enumerate(SOIL_SLOPE_PAIRS * 12)
]
MESSAGES = {
    "scored": make_feature_row(soil=17, slope=70, elevation=1000),
    "unseen": make_feature_row(soil=16, slope=70),
    "also unseen": make_feature_row(soil=17, slope=6),
    "incomplete": make_feature_row(soil=17, slope=None),
    "also incomplete": make_feature_row(soil_type_1=0, slope=70),
}


@pytest.fixture(scope="module")
def feed(spark):
    envelope = {"parcel_id": 1, "model_name": "categorical_tree", "received_at": at(0)}
    rows = [
        message | envelope | {"message_id": i}
        for i, message in enumerate(MESSAGES.values())
    ]
    return table(spark, "parcel_feed", rows * 2)


@pytest.fixture(scope="module")
def release(spark, feed, tmp_path_factory):
    """Run the release job twice and return the registry and the predictions."""
    registry = Registry(spark, str(tmp_path_factory.mktemp("release")))
    for _ in range(2):
        predictions = deployment.train_and_release_categorical(
            table(spark, "parcels", PARCELS), feed, registry, registry.folder
        )
    return registry, predictions


def test_released_model_matches_tree_fit_on_indexed_categories(spark, release):
    examples = assemble_feature_array(
        table(spark, "parcels", PARCELS), "parcel_id", features=DECODED_FEATURES
    )
    indexer = CategoryIndexer.fit(examples)
    indexed_df = indexer.index(examples)
    expected = fit_model(
        indexed_df, Fit(STANDARD_TREE, categories=indexer.category_counts)
    ).predict(indexed_df)
    train_predictions = release[1].where("source = 'train'")
    leaf_columns = "leaf_id", "prediction"
    assert collect_sorted_rows(
        train_predictions, "row_id", *leaf_columns
    ) == collect_sorted_rows(expected, "parcel_id", *leaf_columns)

    rows = train_predictions.collect()
    for row in rows:
        labels = [
            PARCELS[other.row_id]["cover_type"]
            for other in rows
            if other.leaf_id == row.leaf_id
        ]
        assert tuple(row.class_counts) == brute_force.class_counts(labels)


def test_messages_are_processed_once_and_rerun_adds_no_version(release):
    registry, predictions = release
    assert collect_sorted_rows(
        predictions.where("source = 'feed'"), "row_id", "outcome", "prediction"
    ) == [
        (i, name.split()[-1], 5 if name == "scored" else None)
        for i, name in enumerate(MESSAGES)
    ]
    assert collect_sorted_rows(registry.versions(), "version_no", "current_stage") == [
        (1, "production")
    ]


def test_logged_model_preserves_category_maps_across_registries(
    spark, feed, release, output
):
    tracker_dir = release[0].folder
    registry = Registry(spark, output)
    registry.register_runs(*read_tables(spark, tracker_dir, "runs", "tree_nodes"))
    registry.promote_newest()
    deployment.publish_models(
        registry.versions(), read_saved_trees(spark, tracker_dir), registry.production
    )
    served_rows = collect_sorted_rows(
        serve_messages(registry.production, feed, output), "outcome", "prediction"
    )
    assert Counter(served_rows) == {
        ("scored", 5): 1,
        ("unseen", None): 3,
        ("incomplete", None): 1,
    }
