"""Data profiling queries for the labelled parcels."""

from pyspark.sql import DataFrame, SparkSession

from coppice.learning.split_search import best_rule_per_feature
from coppice.operators import profile
from coppice.operators.examples import filter_trainable
from coppice.search.grid import TREE_GRID
from coppice.sources.tables import read_table


def preview_and_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five parcels with the lowest IDs and the shape of the table."""
    return profile.preview(read_table(spark, data_dir, "parcels"))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation and range for every feature and the label."""
    return profile.summarize_columns(read_table(spark, data_dir, "parcels"))


def validate_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels with a missing or out-of-range value in each column, or an invalid one-hot group."""
    catalog = read_table(spark, data_dir, "feature_catalog")
    return profile.count_rule_failures(read_table(spark, data_dir, "parcels"), catalog)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct label values with the class proportions used by the baseline."""
    return profile.label_distribution(read_table(spark, data_dir, "parcels"))


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each measure by class to show which measures separate the classes."""
    return profile.summarize_by_class(read_table(spark, data_dir, "parcels"))


def tract_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tract's class distribution with the overall distribution."""
    return profile.class_distribution_by_tract(read_table(spark, data_dir, "parcels"))


def category_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts by wilderness area and soil."""
    return profile.count_classes_by_category(read_table(spark, data_dir, "parcels"))


def bin_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quantile thresholds for the grid's bin counts, to help choose ``max_bins``."""
    bin_counts = sorted({settings.max_bins for settings in TREE_GRID})
    return profile.quantile_thresholds(
        read_table(spark, data_dir, "parcels"), bin_counts
    )


def feature_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to identify categorical features."""
    return profile.estimate_cardinalities(read_table(spark, data_dir, "parcels"))


def root_split_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best root split for each feature under the Gini and entropy criteria."""
    return best_rule_per_feature(
        profile.classes_by_value(
            filter_trainable(read_table(spark, data_dir, "parcels"))
        )
    )
