"""Feature engineering and dataset splits for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from coppice.functions.features import feature_array
from coppice.jobs import preparation
from coppice.operators import examples, splits
from coppice.operators.categories import CategoryIndexer, learn_category_maps
from coppice.operators.examples import (
    assemble_feature_array,
    filter_complete,
    filter_decodable,
    filter_labelled,
    filter_trainable,
)
from coppice.schema import DECODED_FEATURES, FLAG_GROUPS, LABEL, MEASURES
from coppice.sources.folders import new_scratch_path
from coppice.sources.tables import read_table, write_table

_ASSIGNMENT = ("parcel_id", LABEL, "subset")


def split_per_class_random(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each labelled parcel to ``test`` with probability 0.1, else to ``train``, and return the assignments."""
    output = output or new_scratch_path(spark, "random-split")
    split = splits.assign_holdout(
        filter_labelled(read_table(spark, data_dir, "parcels")), "parcel_id"
    )
    return preparation.write_subsets(split, output).select(*_ASSIGNMENT)


def split_stratified_exact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an exact 80/20 ``train``/``other`` split, stratified by class, and return the assignments."""
    output = output or new_scratch_path(spark, "exact-split")
    split = splits.stratify(
        filter_labelled(read_table(spark, data_dir, "parcels")),
        "parcel_id",
        splits.TRAIN_AND_OTHER,
    )
    return preparation.write_subsets(split, output).select(*_ASSIGNMENT)


def split_three_way(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an exact stratified 80/16/4 split for hyperparameter search and return the assignments."""
    output = output or new_scratch_path(spark, "search-sets")
    parcels = read_table(spark, data_dir, "parcels")
    return preparation.write_search_splits(parcels, output).select(*_ASSIGNMENT)


def split_nested_union_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fit, validation and test splits, and reconcile their union with the input for each class."""
    output = output or new_scratch_path(spark, "nested-split")
    parcels = read_table(spark, data_dir, "parcels")
    return preparation.audit_nested_split(parcels, output)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable parcel's 54 features as an ordered vector, with its label."""
    assembled = assemble_feature_array(
        filter_trainable(read_table(spark, data_dir, "parcels")), "parcel_id"
    )
    return assembled.selectExpr(
        "parcel_id", "CAST(features AS array<double>)", f"double({LABEL}) AS label"
    )


def decode_onehot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The parcels with two category numbers in place of the flags. Groups without a 1 are counted aside."""
    output = output or new_scratch_path(spark, "decode")
    parcels = read_table(spark, data_dir, "parcels")
    write_table(examples.count_undecodable(parcels), output, "rows_without_flag")
    category_exprs = [f"double({group}) AS {group}" for group in FLAG_GROUPS]
    return examples.decode_flags(parcels).selectExpr(
        "parcel_id", *MEASURES, *category_exprs, LABEL
    )


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the category codes in ``field_checks`` for use as model input."""
    return examples.encode_flags(read_table(spark, data_dir, "field_checks"))


def category_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify the categorical features and write their value-to-index mappings."""
    output = output or new_scratch_path(spark, "categories")
    decoded = assemble_feature_array(
        filter_decodable(filter_trainable(read_table(spark, data_dir, "parcels"))),
        features=DECODED_FEATURES,
    )
    return write_table(learn_category_maps(decoded), output, "category_maps")


def index_skip_unseen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the category maps to the feed, skipping messages with unseen values. Skip counts are written separately."""
    output = output or new_scratch_path(spark, "index")
    indexer = CategoryIndexer.from_maps(category_maps(spark, data_dir, output))
    feed = filter_decodable(filter_complete(read_table(spark, data_dir, "parcel_feed")))
    messages = feed.select(
        "message_id", "parcel_id", feature_array(DECODED_FEATURES).alias("features")
    ).distinct()
    skipped = indexer.unseen_values(messages).groupBy("feature_name", "unseen_value")
    write_table(skipped.agg(count("*").alias("messages")), output, "skipped_messages")
    return indexer.index(messages).selectExpr(
        "message_id", "parcel_id", "CAST(features AS array<double>) indexed"
    )
