"""Column expressions for parcel features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coppice.schema import FEATURES, FLAG_GROUPS


def is_complete() -> Column:
    """Return whether all 54 features are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def is_decodable() -> Column:
    """Return whether both one-hot groups have at least one flag set to 1."""
    return expr(
        " AND ".join(f"1 IN ({', '.join(flags)})" for flags in FLAG_GROUPS.values())
    )


def _value_sql(name: str) -> str:
    if name not in FLAG_GROUPS:
        return name
    when_clauses = " ".join(
        f"WHEN {flag} = 1 THEN {index}" for index, flag in enumerate(FLAG_GROUPS[name])
    )
    return f"CASE {when_clauses} END"


def value_of(name: str) -> Column:
    """Return a feature's value. A one-hot group decodes to the zero-based index of its first 1, or null if none."""
    return expr(_value_sql(name))


def feature_array(feature_names: Sequence[str] = FEATURES) -> Column:
    """Assemble the features into an array, decoding ``wilderness`` and ``soil`` from their one-hot columns."""
    return expr(f"array({', '.join(map(_value_sql, feature_names))})")


def feature_column_exprs(array_column: str) -> list[str]:
    """Return SQL expressions that unpack a feature array into the 54 named columns."""
    return [f"{array_column}[{index}] AS {name}" for index, name in enumerate(FEATURES)]


def raised_flags(group: str) -> Column:
    """Count the flags set to 1 in a one-hot group. A valid group has exactly one."""
    return expr(" + ".join(f"int({flag} <=> 1)" for flag in FLAG_GROUPS[group]))


def one_hot(code_column: str, group: str) -> list[Column]:
    """One-hot encode a one-based category code. A null or unknown code produces all zeros."""
    return [
        expr(f"int({code_column} <=> {value}) AS {flag}")
        for value, flag in enumerate(FLAG_GROUPS[group], 1)
    ]


def name_at(names: Sequence[str], index_expr: str) -> Column:
    """Return the name at a zero-based index, or null if out of bounds (such as a leaf's feature index of -1)."""
    names_sql = ", ".join(f"'{name}'" for name in names)
    return expr(f"get(array({names_sql}), {index_expr})")
