"""Column expressions for class labels and per-class count arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coppice.schema import CLASS_COLUMNS, CLASS_COUNT, CLASSES, LABEL


def is_valid_class(column: str = LABEL) -> Column:
    """Return whether the value is an integer from 1 to 7, or null for null input."""
    return expr(f"{column} IN {CLASSES}")


def count_by_class() -> list[Column]:
    """Return the aggregates ``class_1`` to ``class_7``, which count the rows with each label."""
    return [
        expr(f"count_if({LABEL} = {label}) AS {name}")
        for label, name in zip(CLASSES, CLASS_COLUMNS)
    ]


def majority_class(counts_column: str) -> Column:
    """Return the class with the highest count, breaking ties by lowest label."""
    return expr(f"int(array_position({counts_column}, array_max({counts_column})))")


def class_proportions(counts_column: str, total: str) -> Column:
    """Return an array of the class counts divided by the total."""
    return expr(
        f"array({', '.join(f'{counts_column}[{index}] / {total}' for index in range(CLASS_COUNT))})"
    )
