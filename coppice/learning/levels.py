"""Level-wise state of a tree during training. Stores only nodes, never training rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.functions.impurity import GAIN_SCALE
from coppice.learning.settings import Fit
from coppice.schema import CLASS_COLUMNS, CLASS_COUNT, MAX_SPLIT_CATEGORIES, typed

GROWN_SCHEMA = (
    "tree_no int, depth int, place bigint, feature_no int, threshold double, left_mask bigint, gain double, "
    + typed(CLASS_COLUMNS, "bigint")
)


def round_gain(gain: np.ndarray) -> np.ndarray:
    """Round gains to the precision used for comparisons."""
    return np.floor(gain * GAIN_SCALE + 0.5) / GAIN_SCALE


def _goes_left(
    values: np.ndarray, thresholds: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Return which values go to the left child. Numeric splits have a zero mask, categorical ones a NaN threshold."""
    is_left = values <= thresholds
    if masks.any():
        is_left |= ((masks >> values.clip(0, MAX_SPLIT_CATEGORIES)) & 1).astype(bool)
    return is_left


class Splits(NamedTuple):
    """Candidate node splits in columnar form. Each has either a ``threshold`` or a ``left_mask`` of categories."""

    place: np.ndarray = np.empty(0, np.int64)
    feature_no: np.ndarray = np.empty(0, np.int64)
    threshold: np.ndarray = np.empty(0)
    left_mask: np.ndarray = np.empty(0, np.int64)
    gain: np.ndarray = np.empty(0)
    left_counts: np.ndarray = np.empty((0, CLASS_COUNT), np.int64)

    def only(self, selection: np.ndarray) -> "Splits":
        """Select splits by boolean mask or index array."""
        return Splits(*(column[selection] for column in self))


def concat_splits(chunks: list[Splits]) -> Splits:
    """Concatenate zero or more ``Splits`` in order."""
    return Splits(*map(np.concatenate, zip(Splits(), *chunks)))


class Level:
    """The nodes at one depth and the split rules that route rows through them. Nodes start as leaves."""

    def __init__(
        self, depth: int, place: np.ndarray, rows: np.ndarray, is_open: np.ndarray
    ):
        self.depth = depth
        self.place = place
        self.rows = rows
        # Whether each node's split search is still pending.
        self.is_open = is_open
        self.feature_no = np.full(len(place), -1, np.int32)
        self.threshold = np.full(len(place), np.nan)
        self.left_mask = np.zeros(len(place), np.int64)

    def smaller_siblings(self, node_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the smaller sibling in each pair that has at least one node in ``node_mask``."""
        left_is_smaller = self.rows[::2] <= self.rows[1::2]
        is_smaller = np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()
        return is_smaller & np.repeat(node_mask.reshape(-1, 2).any(axis=1), 2)

    def descend(
        self, values: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route ``rows`` down one level, dropping those at leaves. Return the rest and their new node indices."""
        is_split = self.feature_no >= 0
        if not is_split.all():
            active = np.flatnonzero(is_split[node_indices])
            rows = rows[active]
            node_indices = node_indices[active]
        column_offsets = self.feature_no.astype(np.int64) * len(values)
        right_child = 2 * np.cumsum(is_split) - 1
        feature_values = values.T.ravel()[column_offsets[node_indices] + rows]
        masks = (
            self.left_mask[node_indices] if self.left_mask.any() else self.left_mask[:0]
        )
        return rows, right_child[node_indices] - _goes_left(
            feature_values, self.threshold[node_indices], masks
        )

    def divide(
        self,
        values: np.ndarray,
        rows_by_node: Mapping[int, np.ndarray],
        child_mask: np.ndarray,
    ) -> dict[int, np.ndarray]:
        """Partition the rows of a few nodes among their children in ``child_mask``, keyed by child index."""
        left_child = 2 * np.cumsum(self.feature_no >= 0) - 2
        rows_by_child = {}
        for node, rows in rows_by_node.items():
            if self.feature_no[node] >= 0:
                feature_values = values[:, self.feature_no[node]][rows]
                is_left = _goes_left(
                    feature_values, self.threshold[node], self.left_mask[node]
                )
                for child, row_mask in enumerate([is_left, ~is_left], left_child[node]):
                    if child_mask[child] and row_mask.any():
                        rows_by_child[child] = rows.compress(row_mask)
        return rows_by_child


@dataclass(eq=False)
class GrowingTree:
    """The training state and configuration of a tree or subtree."""

    tree_no: int
    fit: Fit
    subset_nos: tuple[int, ...]
    train_rows: int
    task_rows: int
    # Approximate number of distinct values or bins across all features, which bounds a node's histogram size.
    cell_count: int = 0
    bin_edges: np.ndarray | None = None
    levels: list[Level] = field(default_factory=list)
    last_class_counts: np.ndarray | None = None

    def add_level(
        self, depth: int, place: np.ndarray, class_counts: np.ndarray
    ) -> None:
        """Append a level of nodes; those that are pure, too deep or too small to split remain leaves."""
        settings = self.fit.settings
        rows = class_counts.sum(axis=1)
        max_gain = 1 if settings.criterion == "gini" else np.log2(CLASS_COUNT)
        is_open = (class_counts.max(axis=1) < rows) & (depth < settings.max_depth)
        is_open &= rows >= settings.min_samples_split
        is_open &= max_gain * rows >= settings.min_impurity_decrease * self.train_rows
        self.levels.append(Level(depth, place, rows, is_open))
        self.last_class_counts = class_counts

    def is_growing(self) -> bool:
        """Return whether the last level has nodes, and so still needs to be closed."""
        return self.levels[-1].place.size > 0

    def has_open_nodes(self) -> bool:
        """Return whether any node may still split."""
        return any(level.is_open.any() for level in self.levels)

    def large_nodes(self) -> np.ndarray:
        """Return a mask of the last level's open nodes that exceed the per-task row limit."""
        return self.levels[-1].is_open & (self.levels[-1].rows > self.task_rows)

    def leading_to(
        self, targets_by_depth: Mapping[int, np.ndarray]
    ) -> list[np.ndarray]:
        """Return one mask per level that selects the target nodes and their ancestors."""
        masks = []
        for level in reversed(self.levels):
            is_ancestor = np.zeros(len(level.place), bool)
            if masks:
                is_ancestor[level.feature_no >= 0] = (
                    masks[-1].reshape(-1, 2).any(axis=1)
                )
            masks.append(is_ancestor | targets_by_depth.get(level.depth, False))
        return masks[::-1]

    def close_level(self, searched_mask: np.ndarray, splits: Splits) -> pa.Table:
        """Close the searched nodes, apply the ``splits`` that meet the gain thresholds, and add the next level.

        Returns the level's finalized nodes in ``GROWN_SCHEMA``.
        """
        level = self.levels[-1]
        class_counts = self.last_class_counts
        settings = self.fit.settings
        node_indices = np.searchsorted(level.place, splits.place)
        decrease = round_gain(splits.gain) * (
            level.rows[node_indices] / self.train_rows
        )
        is_accepted = (round_gain(splits.gain) >= settings.min_info_gain) & (
            decrease >= settings.min_impurity_decrease
        )
        node_indices = node_indices[is_accepted]
        splits = splits.only(is_accepted)

        level.is_open = level.is_open & ~searched_mask
        level.feature_no[node_indices] = splits.feature_no
        level.threshold[node_indices] = splits.threshold
        level.left_mask[node_indices] = splits.left_mask
        gain = np.full(len(level.place), -1.0)
        gain[node_indices] = splits.gain

        child_counts = np.stack(
            [splits.left_counts, class_counts[node_indices] - splits.left_counts],
            axis=1,
        )
        self.add_level(
            level.depth + 1,
            (2 * splits.place[:, None] + [0, 1]).ravel(),
            child_counts.reshape(-1, CLASS_COUNT),
        )
        nodes = {
            "tree_no": np.full(len(gain), self.tree_no, np.int32),
            "depth": np.full(len(gain), level.depth, np.int32),
            "place": level.place,
            "feature_no": level.feature_no,
            "threshold": level.threshold,
            "left_mask": level.left_mask,
            "gain": gain,
            **dict(zip(CLASS_COLUMNS, class_counts.T)),
        }
        return pa.table(
            {name: column[~level.is_open] for name, column in nodes.items()}
        )
