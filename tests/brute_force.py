"""Brute-force reference implementations of the library's computations, in plain Python."""

import math
import re
from collections import Counter
from itertools import pairwise

from coppice.learning.settings import TreeSettings
from coppice.schema import CLASSES


def class_counts(labels) -> tuple[int, ...]:
    counts = Counter(labels)
    return tuple(counts[label] for label in CLASSES)


def impurity(labels, criterion: str) -> float:
    proportions = [count / len(labels) for count in Counter(labels).values()]
    return (
        1 - sum(p * p for p in proportions)
        if criterion == "gini"
        else -sum(p * math.log2(p) for p in proportions)
    )


def gain(rows, goes_left, criterion: str = "gini") -> float:
    """Compute the information gain from splitting (values, label) rows by the ``goes_left`` predicate."""
    sides = [
        [label for values, label in rows if goes_left(values) == side]
        for side in (True, False)
    ]
    child_impurity = sum(
        len(side) * impurity(side, criterion) for side in sides if side
    ) / len(rows)
    return impurity(sides[0] + sides[1], criterion) - child_impurity


def bin_edges(values, num_bins: int) -> list[int]:
    """Return the upper edge of each equal-frequency bin, or all distinct values if there are at most ``num_bins``."""
    sorted_values = sorted(values)
    if len(set(sorted_values)) <= num_bins:
        return sorted(set(sorted_values))
    return sorted(
        {
            sorted_values[math.ceil(len(sorted_values) * i / num_bins) - 1]
            for i in range(1, num_bins + 1)
        }
    )


def grow_tree(all_rows, settings: TreeSettings) -> list[tuple]:
    """Grow a tree greedily and return its nodes as (path, feature number, threshold, class counts)."""
    columns = list(zip(*[values for values, _ in all_rows]))
    edges = (
        [bin_edges(column, settings.max_bins) for column in columns]
        if settings.max_bins
        else None
    )

    def get_candidate_thresholds(rows, feature_no: int) -> list[float]:
        distinct_values = sorted({values[feature_no] for values, _ in rows})
        if edges:
            return [
                edge + 0.5
                for edge in edges[feature_no]
                if distinct_values[0] <= edge < distinct_values[-1]
            ]
        return [(low + high) / 2 for low, high in pairwise(distinct_values)]

    def build_subtree(rows, path: str) -> list[tuple]:
        counts = class_counts(label for _, label in rows)
        candidate_splits = [
            (
                -round(
                    gain(
                        rows,
                        lambda values, i=i, cutoff=cutoff: values[i] <= cutoff,
                        settings.criterion,
                    ),
                    9,
                ),
                i,
                cutoff,
            )
            for i in range(
                len(columns)
                if len(path) < settings.max_depth and max(counts) < len(rows)
                else 0
            )
            for cutoff in get_candidate_thresholds(rows, i)
        ]
        if candidate_splits and len(rows) >= settings.min_samples_split:
            neg_gain, feature_no, threshold = min(candidate_splits)
            impurity_decrease = -neg_gain * (len(rows) / len(all_rows))
            if (
                -neg_gain >= settings.min_info_gain
                and impurity_decrease >= settings.min_impurity_decrease
            ):
                left = build_subtree(
                    [row for row in rows if row[0][feature_no] <= threshold], path + "L"
                )
                right = build_subtree(
                    [row for row in rows if row[0][feature_no] > threshold], path + "R"
                )
                return [(path, feature_no, threshold, counts), *left, *right]
        return [(path, None, None, counts)]

    return build_subtree(all_rows, "")


def get_decision_path(nodes: list[dict], values) -> list[int]:
    """Return the numbers of the nodes visited in one stored tree for the given feature values."""
    nodes_by_no = {node["node_no"]: node for node in nodes}
    path = [0]
    while (node := nodes_by_no[path[-1]])["left_child"] >= 0:
        rule = node["split_rule"]
        value = values[rule["feature_no"]]
        goes_left = (
            value in rule["left_values"]
            if rule["num_categories"] >= 0
            else value <= rule["left_values"][0]
        )
        path.append(node["left_child" if goes_left else "right_child"])
    return path


def confusion(pairs) -> list[int]:
    """Build the flattened 7x7 confusion matrix from (true class, predicted class) pairs."""
    counts = Counter(pairs)
    return [counts[label, prediction] for label in CLASSES for prediction in CLASSES]


def _f1_and_support(matrix) -> list[tuple[float, int]]:
    size = len(CLASSES)
    totals = [
        (
            matrix[k * size + k],
            sum(matrix[k * size : (k + 1) * size]),
            sum(matrix[k::size]),
        )
        for k in range(size)
    ]
    return [
        (2 * tp / (support + predicted) if tp else 0.0, support)
        for tp, support, predicted in totals
    ]


def weighted_f1(matrix) -> float:
    return sum(f1 * support for f1, support in _f1_and_support(matrix)) / max(
        sum(matrix), 1
    )


def macro_f1(matrix) -> float:
    return sum(f1 for f1, _ in _f1_and_support(matrix)) / len(CLASSES)


def decode(values) -> list[int | None]:
    """Return the ten numeric features, followed by the index of the first 1 in each one-hot flag group."""
    return [
        *values[:10],
        *[
            group.index(1) if 1 in group else None
            for group in (values[10:14], values[14:])
        ],
    ]


def parse_valid_examples(lines: list[dict]) -> list[tuple[list[int], int]]:
    """Parse (values, label) from each line of 55 plain integers that ends in a valid class label."""
    split_lines = [line["line_text"].split(",") for line in lines]
    rows = [
        [*map(int, fields)]
        for fields in split_lines
        if all(re.fullmatch("-?[0-9]{1,9}", field) for field in fields)
    ]
    return [
        (fields[:-1], fields[-1])
        for fields in rows
        if len(fields) == 55 and fields[-1] in CLASSES
    ]
