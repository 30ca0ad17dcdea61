"""Classification metrics computed from ``confusion``, a 7x7 matrix flattened by true, then predicted class.

Division by zero yields zero. Weighted metrics weight each class by its support; macro metrics average over
all seven classes, including those absent from the data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit

from coppice.schema import CLASS_COUNT

# Per-class SQL fragments, where k is the zero-based class index.
_TRUE_POSITIVES = f"confusion[k * {CLASS_COUNT + 1}]"
_ACTUAL_COUNT = (
    "("
    + " + ".join(f"confusion[k * {CLASS_COUNT} + {j}]" for j in range(CLASS_COUNT))
    + ")"
)
_PREDICTED_COUNT = (
    "("
    + " + ".join(f"confusion[k + {i * CLASS_COUNT}]" for i in range(CLASS_COUNT))
    + ")"
)
_PRECISION = f"({_TRUE_POSITIVES} / greatest({_PREDICTED_COUNT}, 1))"
_RECALL = f"({_TRUE_POSITIVES} / greatest({_ACTUAL_COUNT}, 1))"
_F1 = f"(2 * {_TRUE_POSITIVES} / greatest({_ACTUAL_COUNT} + {_PREDICTED_COUNT}, 1))"

_CLASS_INDEXES = f"sequence(0, {CLASS_COUNT - 1})"


def _sum_over_classes(term: str) -> Column:
    return expr(f"aggregate({_CLASS_INDEXES}, 0D, (total, k) -> total + {term})")


def _divide_by_row_count(numerator: Column) -> Column:
    return numerator / greatest(scored_rows(), lit(1))


def scored_rows() -> Column:
    """Return the total number of predictions in the confusion matrix."""
    return expr("aggregate(confusion, 0L, (total, cell) -> total + cell)")


def accuracy() -> Column:
    """Return the fraction of correctly classified rows."""
    return _divide_by_row_count(_sum_over_classes(_TRUE_POSITIVES))


def hamming_loss() -> Column:
    """Return the fraction of misclassified rows."""
    return _divide_by_row_count(
        _sum_over_classes(f"{_ACTUAL_COUNT} - {_TRUE_POSITIVES}")
    )


def weighted_f1() -> Column:
    """Return the support-weighted F1 score, which grid search maximizes."""
    return _divide_by_row_count(_sum_over_classes(f"{_ACTUAL_COUNT} * {_F1}"))


def macro_precision() -> Column:
    """Return the unweighted mean precision over all seven classes."""
    return _sum_over_classes(_PRECISION) / CLASS_COUNT


def macro_recall() -> Column:
    """Return the unweighted mean recall over all seven classes."""
    return _sum_over_classes(_RECALL) / CLASS_COUNT


def macro_f1() -> Column:
    """Return the unweighted mean F1 over all seven classes, which random and adaptive search maximize."""
    return _sum_over_classes(_F1) / CLASS_COUNT


def random_baseline_f1() -> Column:
    """Return the expected weighted F1 of a stratified random classifier: the sum of squared class proportions."""
    return _divide_by_row_count(
        _divide_by_row_count(_sum_over_classes(f"pow({_ACTUAL_COUNT}, 2)"))
    )


def class_scores() -> Column:
    """Return an array with one struct per class, holding its row counts, precision, recall and F1."""
    return expr(
        f"""transform({_CLASS_INDEXES}, k -> struct(
            k + 1 AS cover_type, {_ACTUAL_COUNT} AS true_rows, {_PREDICTED_COUNT} AS predicted_rows, {_TRUE_POSITIVES} AS hits,
            {_PRECISION} AS class_precision, {_RECALL} AS class_recall, {_F1} AS class_f1))"""
    )


def most_common_misclassification() -> Column:
    """Return the most frequent error as ``mistaken_class`` and ``mistaken_for``, breaking ties by lowest labels."""
    cells_sql = f"""transform(confusion, (n, cell) -> struct(
        -n AS rank, int(cell DIV {CLASS_COUNT}) + 1 AS mistaken_class, cell % {CLASS_COUNT} + 1 AS mistaken_for
    ))"""
    return expr(
        f"array_min(filter({cells_sql}, c -> c.rank < 0 AND c.mistaken_class != c.mistaken_for))"
    )
