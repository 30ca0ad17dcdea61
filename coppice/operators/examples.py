"""Convert parcels to training examples: an id, a ``features`` array and the label."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, max_by

from coppice.functions.classes import is_valid_class
from coppice.functions.features import (
    feature_array,
    feature_column_exprs,
    is_decodable,
    one_hot,
    value_of,
)
from coppice.schema import DECODED_FEATURES, FEATURES, FLAG_GROUPS, FLAGS, LABEL
from coppice.session import WIDE_PASS_SETTINGS, cached, with_settings


def filter_labelled(parcels: DataFrame) -> DataFrame:
    """Return the parcels with a valid class label."""
    return parcels.where(is_valid_class())


def filter_complete(parcels: DataFrame) -> DataFrame:
    """Return the parcels or messages with no null features."""
    return parcels.dropna(subset=FEATURES)


def filter_trainable(parcels: DataFrame) -> DataFrame:
    """Return the parcels usable for training a tree: those with a valid label and no null features."""
    return filter_complete(filter_labelled(parcels))


def filter_decodable(parcels: DataFrame) -> DataFrame:
    """Return the parcels that have a flag set to 1 in both one-hot groups."""
    return parcels.where(is_decodable())


def assemble_feature_array(
    parcels: DataFrame, *kept: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the ``kept`` columns, the features assembled into one ordered array, and the label."""
    return parcels.select(*kept, feature_array(features).alias("features"), LABEL)


def decode_flags(parcels: DataFrame) -> DataFrame:
    """Replace the 44 flags by the category numbers ``wilderness`` and ``soil``."""
    return parcels.withColumns({group: value_of(group) for group in FLAG_GROUPS}).drop(
        *FLAGS
    )


@contextmanager
def decoded_examples(parcels: DataFrame, *kept: str) -> Iterator[DataFrame]:
    """Like ``assemble_feature_array`` on the twelve decoded features, but cached so flags are read and decoded once."""
    decoded = decode_flags(parcels).select(*kept, *DECODED_FEATURES, LABEL)
    with with_settings(parcels.sparkSession, WIDE_PASS_SETTINGS), cached(decoded):
        # Materialize the cache now, so that concurrent passes don't each decode the same rows.
        decoded.count()
        yield decoded.select(*kept, array(*DECODED_FEATURES).alias("features"), LABEL)


def count_undecodable(parcels: DataFrame) -> DataFrame:
    """For each flag group, count the rows in which no flag equals 1."""
    counts = parcels.agg(
        *[count_if(value_of(group).isNull()).alias(group) for group in FLAG_GROUPS]
    )
    return counts.unpivot([], list(FLAG_GROUPS), "flag_group", "rows_without_flag")


def encode_flags(checks: DataFrame) -> DataFrame:
    """One-hot encode each field check's codes as the 44 flags. Deduplicate first, while rows are still narrow."""
    codes = checks.select(
        "check_id", "parcel_id", "wilderness_area", "soil_type"
    ).distinct()
    return codes.select(
        "check_id",
        "parcel_id",
        *one_hot("wilderness_area", "wilderness"),
        *one_hot("soil_type", "soil")
    )


def label_parcels_from_checks(feed: DataFrame, checks: DataFrame) -> DataFrame:
    """Join each parcel's latest complete message to its latest valid label from the field checks."""
    latest_features = (
        filter_complete(feed)
        .select("parcel_id", "message_id", feature_array().alias("features"))
        .groupBy("parcel_id")
        .agg(max_by("features", "message_id").alias("features"))
    )
    latest_labels = (
        filter_labelled(checks)
        .groupBy("parcel_id")
        .agg(max_by(LABEL, "check_id").alias(LABEL))
    )
    return latest_features.join(latest_labels, "parcel_id").selectExpr(
        "parcel_id", *feature_column_exprs("features"), LABEL
    )
