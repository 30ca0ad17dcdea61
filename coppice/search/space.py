"""Hyperparameter search spaces for random and adaptive searches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, get, lit

from coppice.functions.draws import DEFAULT_SEED, uniform
from coppice.functions.impurity import CRITERIA
from coppice.learning.settings import SPLITTERS, TreeSettings
from coppice.schema import MAX_TREE_DEPTH

# Maps ``TreeSettings`` fields to their candidate values. Numeric values are the ascending steps of a range.
SearchSpace = Mapping[str, Sequence[int] | Sequence[float] | Sequence[str]]

TRIAL_BUDGET = 1000

# Default search space: depths 1 to 20, and impurity decreases 0 to 0.1 in steps of 0.01.
SEARCH_SPACE: SearchSpace = {
    "max_depth": tuple(range(1, MAX_TREE_DEPTH + 1)),
    "splitter": SPLITTERS,
    "criterion": CRITERIA,
    "min_impurity_decrease": tuple(step / 100 for step in range(11)),
}

MAX_IMPURITY_DECREASE = max(SEARCH_SPACE["min_impurity_decrease"])

_COLUMN_TYPES = {int: "int", float: "double", str: "string"}


def space_schema(space: SearchSpace = SEARCH_SPACE) -> str:
    """Return a DDL schema string with one column per hyperparameter in ``space``."""
    return ", ".join(
        f"{name} {_COLUMN_TYPES[type(values[-1])]}" for name, values in space.items()
    )


def space_values(settings: TreeSettings, space: SearchSpace = SEARCH_SPACE) -> list:
    """Return the values of the searched hyperparameters in ``space_schema`` order."""
    return [getattr(settings, name) for name in space]


def is_numeric_range(values: Sequence) -> bool:
    """Return whether a hyperparameter is a numeric range rather than categorical."""
    return not isinstance(values[0], str)


def with_sampled_settings(
    trials: DataFrame,
    *keys: str,
    space: SearchSpace = SEARCH_SPACE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each hyperparameter independently for every row.

    Categorical values are equally likely. Numeric values are sampled uniformly over their range and rounded to
    the nearest step, so the endpoints are half as likely as the interior steps.
    """

    def sample_value(name: str, values: Sequence) -> Column:
        draw = uniform(name, seed, *keys)
        index = floor(
            draw * (len(values) - 1) + 0.5
            if is_numeric_range(values)
            else draw * len(values)
        )
        return get(lit(list(values)), index.cast("int"))

    return trials.withColumns(
        {name: sample_value(name, values) for name, values in space.items()}
    )
