"""Hyperparameters and training configuration for tree learners."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from coppice.functions.draws import DEFAULT_SEED
from coppice.functions.impurity import CRITERIA
from coppice.schema import MAX_SPLIT_CATEGORIES, MAX_TREE_DEPTH

SPLITTERS = ("best", "random")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one decision tree.

    The ``best`` splitter evaluates every midpoint between adjacent feature values in a node or, if ``max_bins``
    is set, the edges of that many equal-frequency bins. The ``random`` splitter evaluates one random threshold
    per feature and node. A split requires at least ``min_samples_split`` rows and a gain of at least
    ``min_info_gain``. Its gain, weighted by the node's fraction of all rows, must reach ``min_impurity_decrease``.
    """

    max_depth: int = MAX_TREE_DEPTH
    max_bins: int | None = None
    criterion: str = "gini"
    min_info_gain: float = 0.0
    splitter: str = "best"
    min_impurity_decrease: float = 0.0
    min_samples_split: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must be from 0 to {MAX_TREE_DEPTH}, got {self.max_depth}."
            )
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {CRITERIA}, got {self.criterion!r}."
            )
        if self.splitter not in SPLITTERS:
            raise ValueError(
                f"splitter must be one of {SPLITTERS}, got {self.splitter!r}."
            )
        if self.max_bins is not None and (self.max_bins < 2 or self.splitter != "best"):
            raise ValueError(
                "max_bins must be at least 2, and applies to the 'best' splitter only."
            )
        if not (self.min_info_gain >= 0 and self.min_impurity_decrease >= 0):
            raise ValueError(
                "min_info_gain and min_impurity_decrease must not be negative."
            )
        if self.min_samples_split < 2:
            raise ValueError(
                f"min_samples_split must be at least 2, got {self.min_samples_split}."
            )

    @property
    def thresholds(self) -> str:
        """The threshold strategy: ``midpoint``, ``bin_edge`` or ``random``."""
        if self.splitter == "random":
            return "random"
        return "midpoint" if self.max_bins is None else "bin_edge"


@dataclass(frozen=True)
class Fit:
    """Training configuration for one tree: its settings and the ``subsets`` to train on (None for all examples).

    ``categories`` maps each categorical feature's index to its cardinality. The values of these features must
    be zero-based category indices.
    """

    settings: TreeSettings
    subsets: tuple[str, ...] | None = None
    categories: Mapping[int, int] = field(default_factory=dict)

    def __post_init__(self):
        if max(self.categories.values(), default=0) > MAX_SPLIT_CATEGORIES:
            raise ValueError(
                f"A feature can have at most {MAX_SPLIT_CATEGORIES} categories, got {self.categories}."
            )


# A learner returns the nodes of all its trees; a tree's run_id is the index of its Fit in the input sequence.
Learner = Callable[[DataFrame, Sequence[Fit]], DataFrame]
