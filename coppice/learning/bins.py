"""Equal-frequency binning based on exact value counts rather than a sample."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coppice.learning.blocks import split_block_columns, read_blocks
from coppice.learning.histograms import ValueCounter, encode_cell
from coppice.learning.levels import GrowingTree
from coppice.operators.skew import with_cumulative_sums
from coppice.schema import typed
from coppice.session import cached

_COUNT_COLUMNS = ("subset_no", "feature_no", "value", "rows")


class _Binning(NamedTuple):
    """The parameters that determine a tree's bin edges, used as their cache key."""

    subset_nos: tuple[int, ...]
    bins: int
    categorical: tuple[int, ...]

    @classmethod
    def of(cls, tree: GrowingTree) -> "_Binning":
        return cls(
            tree.subset_nos, tree.fit.settings.max_bins, tuple(tree.fit.categories)
        )


def learn_bins(
    blocks: DataFrame,
    trees: Sequence[GrowingTree],
    edge_cache: dict[_Binning, np.ndarray],
) -> None:
    """Set each tree's ``bin_edges`` from its training rows, and its ``cell_count`` to the number of edges.

    The trees must have ``max_bins`` set. An edge is the maximum value in its bin. Categorical features and features
    with at most ``max_bins`` distinct values get one bin per value. Newly computed edges are added to
    ``edge_cache``, which is specific to these blocks.
    """
    if missing := [
        binning
        for binning in dict.fromkeys(map(_Binning.of, trees))
        if binning not in edge_cache
    ]:
        counts = blocks.mapInArrow(_count_values, typed(_COUNT_COLUMNS, "bigint"))
        with cached(
            counts.groupBy(*_COUNT_COLUMNS[:-1]).agg(F.sum("rows").alias("rows"))
        ) as counts:
            edge_cache |= _compute_bin_edges(counts, counts.count(), missing)
    for tree in trees:
        tree.bin_edges = edge_cache[_Binning.of(tree)]
        tree.cell_count = len(tree.bin_edges)


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each block's rows by feature value, treating each subset as a node and all rows as one class."""
    for _, matrix in read_blocks(batches):
        values, class_index, subset_no = split_block_columns(matrix)
        counter = ValueCounter.of(values, np.zeros_like(class_index))
        counts = counter.histogram(
            np.arange(len(matrix)),
            subset_no.astype(int),
            np.arange(subset_no.max() + 1),
        )
        yield pa.record_batch(
            [counts.place, counts.feature_no, counts.value, counts.rows], _COUNT_COLUMNS
        )


def _compute_bin_edges(
    counts: DataFrame, cell_count: int, binnings: Sequence[_Binning]
) -> dict[_Binning, np.ndarray]:
    binning_structs_sql = ", ".join(
        f"""struct({i} AS binning_no, {binning.bins} AS bins, {_in_predicate_sql("subset_no", binning.subset_nos)} AS is_used,
                   {_in_predicate_sql("feature_no", binning.categorical)} AS is_categorical)"""
        for i, binning in enumerate(binnings)
    )
    counts_by_binning = (
        counts.selectExpr("*", f"inline(array({binning_structs_sql}))")
        .where("is_used")
        .groupBy("binning_no", "bins", "is_categorical", "feature_no", "value")
        .agg(F.sum("rows").alias("rows"), lit(1).alias("cells"))
    )
    is_bin_edge_sql = (
        "rows_so_far * bins DIV rows_total > (rows_so_far - rows) * bins DIV rows_total"
    )
    binning_no, feature_no, value = (
        with_cumulative_sums(
            counts_by_binning,
            ["binning_no", "feature_no"],
            ["rows", "cells"],
            most_values=cell_count,
        )
        .where(f"is_categorical OR cells_total <= bins OR {is_bin_edge_sql}")
        .select("binning_no", "feature_no", "value")
        .toArrow()
        .columns
    )
    cells = encode_cell(feature_no.to_numpy(), value.to_numpy())
    return {
        binning: np.sort(cells[binning_no.to_numpy() == i])
        for i, binning in enumerate(binnings)
    }


def _in_predicate_sql(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"
