"""Compute impurity and information gain from class counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

CRITERIA = ("gini", "entropy")

# Compare gains to nine decimal places so floating-point error never breaks a tie between splits.
GAIN_SCALE = 1e9


def _rows(counts: Sequence[str]) -> str:
    return f"({' + '.join(counts)})"


def _weighted_impurity(counts: Sequence[str], criterion: str) -> str:
    """Return SQL for the impurity multiplied by the row count. Entropy is in bits."""
    total = _rows(counts)
    if criterion == "gini":
        return f"({total} - ({' + '.join(f'double({n}) * {n}' for n in counts)}) / {total})"
    return f"(({total} * ln({total}) - ({' + '.join(f'{n} * ln(greatest({n}, 1))' for n in counts)})) / ln(2))"


def _gain_by_criterion(formulas: dict[str, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{criterion}' THEN {formula}" for criterion, formula in formulas.items()
    )
    return expr(f"greatest(CASE criterion {when_clauses} END, 0D)")


def impurity(counts: Sequence[str]) -> Column:
    """Compute a node's impurity from its class counts, using the row's ``criterion``."""
    return _gain_by_criterion(
        {
            name: f"{_weighted_impurity(counts, name)} / {_rows(counts)}"
            for name in CRITERIA
        }
    )


def gain(parent: Sequence[str], left: Sequence[str], right: Sequence[str]) -> Column:
    """Compute the parent's impurity minus the row-weighted impurity of its children, using the row's ``criterion``."""

    def build_gain_sql(criterion: str) -> str:
        impurity_decrease = " - ".join(
            _weighted_impurity(counts, criterion) for counts in (parent, left, right)
        )
        return f"({impurity_decrease}) / {_rows(parent)}"

    return _gain_by_criterion(
        {criterion: build_gain_sql(criterion) for criterion in CRITERIA}
    )


def rounded_gain() -> Column:
    """Round the ``gain`` column to the precision used to compare splits."""
    return floor(col("gain") * GAIN_SCALE + 0.5) / GAIN_SCALE
