"""Jobs that write and audit dataset splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from coppice.functions.draws import DEFAULT_SEED
from coppice.operators.examples import filter_labelled, filter_trainable
from coppice.operators.splits import TRAIN_DEV_TEST, hold_out_twice, stratify
from coppice.schema import FEATURES, LABEL
from coppice.sources.tables import write_table


def write_subsets(split_df: DataFrame, output: str) -> DataFrame:
    """Write all columns of a split dataset to ``subsets`` in a single pass, partitioned by subset."""
    return write_table(split_df, output, "subsets", partition_by=["subset"])


def write_search_splits(
    parcels: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write exactly stratified train, dev and test sets with a ``features`` struct and a separate label column."""
    split_df = stratify(filter_trainable(parcels), "parcel_id", TRAIN_DEV_TEST, seed)
    features_sql = f"struct({', '.join(FEATURES)}) AS features"
    return write_subsets(
        split_df.selectExpr("parcel_id", features_sql, LABEL, "subset"), output
    )


def audit_nested_split(
    parcels: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write fit, validation and test subsets, then return per-class input and output counts for reconciliation."""
    labelled_df = filter_labelled(parcels)
    split_df = write_subsets(
        hold_out_twice(labelled_df, "parcel_id", seed=seed), output
    )
    output_counts = split_df.groupBy(LABEL).agg(
        *[
            count_if(col("subset") == name).alias(f"{name}_rows")
            for name in ("fit", "validation", "test")
        ],
        count("*").alias("union_rows"),
        count_distinct("parcel_id").alias("distinct_parcels"),
    )
    input_counts = labelled_df.groupBy(LABEL).agg(count("*").alias("input_rows"))
    return input_counts.join(output_counts, LABEL, "full").fillna(0)
