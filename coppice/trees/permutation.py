"""Permutation importance: the drop in a model's score when a feature's values are permuted across rows.

Rows are randomly assigned to buckets of a few thousand, and values are cyclically shifted by one row in each bucket.
Every value is therefore used once and is equally likely to come from any other row. This needs one shuffle for all
features and avoids a global sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lead, lit, pmod

from coppice.functions import scores
from coppice.functions.draws import DEFAULT_SEED, random_bits
from coppice.operators.evaluation import compute_confusion_matrices
from coppice.operators.examples import filter_labelled
from coppice.schema import DECODED_FEATURES, FLAG_GROUPS, LABEL
from coppice.sources.tables import materialize
from coppice.trees.model import Model

_RING_ROWS = 4096


def importance_by_permutation(
    model: Model, parcels: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the confusion matrix and macro F1 after permuting each numeric feature or flag group (as a unit).

    ``importance`` is the original macro F1 minus the permuted one. The result is empty if there are no rows to score.
    """
    examples = model.examples(filter_labelled(parcels), "parcel_id", LABEL)
    bucket_no = pmod(
        random_bits("ring", seed, "parcel_id"), lit(examples.count() // _RING_ROWS + 1)
    )
    bucket_window = Window.partitionBy(bucket_no).orderBy(
        random_bits("seat", seed, "parcel_id")
    )
    first_features = first("features").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    paired = examples.withColumn(
        "neighbour", coalesce(lead("features").over(bucket_window), first_features)
    )

    def permute_feature(name: str) -> str:
        permuted_features = (name, *FLAG_GROUPS.get(name, ()))
        sources = [
            "neighbour" if feature in permuted_features else "features"
            for feature in model.feature_order
        ]
        return f"array({', '.join(f'{source}[{i}]' for i, source in enumerate(sources))}) AS {name}"

    names = ["nothing", *DECODED_FEATURES]
    variants = paired.selectExpr(LABEL, *map(permute_feature, names)).unpivot(
        LABEL, names, "feature_name", "features"
    )
    matrices = materialize(
        compute_confusion_matrices(model.predict(variants), "feature_name"),
        "shuffled_confusion",
    )
    return (
        matrices.where("feature_name != 'nothing'")
        .select(
            "feature_name",
            scores.scored_rows().alias("scored_rows"),
            matrices.where("feature_name = 'nothing'")
            .select(scores.macro_f1())
            .scalar()
            .alias("macro_f1"),
            "confusion",
            scores.macro_f1().alias("shuffled_f1"),
        )
        .withColumn("importance", col("macro_f1") - col("shuffled_f1"))
    )
