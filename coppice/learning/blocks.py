"""Compressed row blocks, the format in which examples are cached and shuffled during training.

A block is an integer matrix whose columns are the features, the class index and the subset number. It takes about
a tenth of the space of the original rows and is passed to a task as one binary value rather than field by field.
Rows whose values all fit in int16 are stored in separate blocks, which use half the memory once unpacked.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    explode,
    lit,
    posexplode,
    zeroifnull,
)

from coppice.learning.histograms import MAX_FEATURES, encode_cell
from coppice.learning.levels import GrowingTree, Level
from coppice.schema import CLASS_COUNT, CLASSES, LABEL
from coppice.trees.routing import feature_matrix

# Sentinel ``tree_no`` for a block shared by all trees.
SHARED = -1

# Maximum number of rows a task processes at a time.
BLOCK_ROWS = 125_000
_NEARLY_FULL = 0.9

_HEADER = "<qqq"

# Each block samples the values whose hash is a multiple of this prime, to estimate the distinct count across blocks.
_VALUES_PER_NOTED = 61


def pack(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix in column-major order, prefixed with a header holding its shape and item size."""
    columns = np.ascontiguousarray(matrix.T)
    return struct.pack(_HEADER, *columns.shape, columns.itemsize) + pa.compress(
        columns, "lz4", asbytes=True
    )


def unpack(data: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a read-only matrix."""
    num_cols, num_rows, itemsize = struct.unpack_from(_HEADER, data)
    compressed = memoryview(data)[struct.calcsize(_HEADER) :]
    # Decompress to bytes so NumPy can reuse the memory once it is freed. Arrow's allocator would retain it.
    columns = pa.decompress(
        compressed, num_cols * num_rows * itemsize, "lz4", asbytes=True
    )
    return np.frombuffer(columns, f"i{itemsize}").reshape(num_cols, num_rows).T


def unpack_all(packed_blocks: Sequence[bytes]) -> np.ndarray:
    """Unpack and vertically stack matrices with the same columns. Only one is duplicated in memory at a time."""
    col_counts, row_counts, itemsizes = zip(
        *[struct.unpack_from(_HEADER, data) for data in packed_blocks]
    )
    matrix = np.empty((sum(row_counts), col_counts[0]), f"i{max(itemsizes)}", order="F")
    ends = np.cumsum(row_counts)
    for data, target in zip(packed_blocks, np.split(matrix, ends[:-1])):
        target[:] = unpack(data)
    return matrix


def split_block_columns(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block into its feature values, class indexes and subset numbers."""
    return matrix[:, :-2], matrix[:, -2], matrix[:, -1]


def take_rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Copy the given rows of a block, one column at a time to match its column-major layout."""
    return matrix.T.take(rows, axis=1).T


def _coalesce_blocks(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge consecutive blocks of the same tree up to ``BLOCK_ROWS`` rows, flushing early when nearly full."""
    buffer = []
    buffered_tree_no = None
    buffered_rows = 0
    for tree_no, matrix in blocks:
        if buffer and (
            tree_no != buffered_tree_no or buffered_rows + len(matrix) > BLOCK_ROWS
        ):
            yield from _flush_buffer(buffered_tree_no, buffer)
        buffered_tree_no = tree_no
        buffered_rows = len(matrix) + (buffered_rows if buffer else 0)
        buffer.append(matrix)
        if buffered_rows >= _NEARLY_FULL * BLOCK_ROWS:
            yield from _flush_buffer(buffered_tree_no, buffer)
    if buffer:
        yield from _flush_buffer(buffered_tree_no, buffer)


def _flush_buffer(
    tree_no: int, buffer: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield one matrix per dtype. Drain the whole buffer, since small leftovers prevent reuse of freed memory."""
    while buffer:
        same_dtype = [matrix for matrix in buffer if matrix.dtype == buffer[0].dtype]
        buffer[:] = [matrix for matrix in buffer if matrix.dtype != same_dtype[0].dtype]
        if len(same_dtype) > 1:
            same_dtype = [np.concatenate(same_dtype)]
        yield tree_no, same_dtype.pop()


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Unpack a partition's blocks into ``(tree_no, matrix)`` pairs, coalescing small adjacent blocks."""
    return _coalesce_blocks(
        (tree_no.as_py(), unpack(data.as_py()))
        for batch in batches
        for tree_no, data in zip(batch["tree_no"], batch["data"])
    )


def blocks_with_trees(
    batches: Iterable[pa.RecordBatch], trees: Sequence[GrowingTree]
) -> Iterator[tuple[np.ndarray, list[GrowingTree]]]:
    """Yield each block in a partition with the trees that train on it, skipping unused blocks."""
    for tree_no, matrix in read_blocks(batches):
        if matching_trees := [
            tree for tree in trees if tree_no in (tree.tree_no, SHARED)
        ]:
            yield matrix, matching_trees


def iter_rows_by_node(
    tree: GrowingTree, matrix: np.ndarray, target_masks: Mapping[int, np.ndarray]
) -> Iterator[tuple[Level, np.ndarray, list[np.ndarray]]]:
    """Route a block's training rows, yielding each level with the target nodes reached and their row indexes.

    ``target_masks`` maps a depth to a mask of that level's nodes, and nodes are identified by their index in the
    level. Rows are only routed down branches that lead to a target node.
    """
    leads_to_target = tree.leading_to(target_masks)
    rows = np.flatnonzero(
        np.isin(split_block_columns(matrix)[2], tree.subset_nos, kind="sort")
    )
    rows_by_node = {0: rows} if rows.size and leads_to_target[0].any() else {}
    for depth, level in enumerate(tree.levels):
        if target_nodes := [
            node
            for node in rows_by_node
            if depth in target_masks and target_masks[depth][node]
        ]:
            yield level, np.array(target_nodes), [
                rows_by_node[node] for node in target_nodes
            ]
        if depth + 1 < len(tree.levels):
            rows_by_node = level.divide(
                matrix, rows_by_node, leads_to_target[depth + 1]
            )


def _to_validated_matrix(examples: pa.RecordBatch) -> np.ndarray:
    features = examples["features"]
    labels = examples[LABEL].to_numpy(zero_copy_only=False)
    if (
        features.null_count
        or features.flatten().null_count
        or not np.isin(labels, CLASSES).all()
    ):
        raise ValueError(
            f"Every example needs all its features and a label from 1 to {CLASS_COUNT}."
        )
    values = feature_matrix(features)
    if values.dtype != np.int32 or values.shape[1] > MAX_FEATURES:
        raise ValueError(
            f"features must be an array<int> of at most {MAX_FEATURES} values."
        )
    matrix = np.empty((len(values), values.shape[1] + 2), np.int32, order="F")
    matrix[:, :-2], matrix[:, -2], matrix[:, -1] = (
        values,
        labels - 1,
        examples["subset_no"].to_numpy(),
    )
    return matrix


def _downcast_rows(matrix: np.ndarray) -> list[np.ndarray]:
    """Downcast the rows that fit losslessly in int16, returning any others unchanged in a separate matrix."""
    downcast = matrix.astype(np.int16)
    fits_int16 = (downcast == matrix).all(axis=1)
    if fits_int16.all():
        return [downcast]
    parts = take_rows(downcast, np.flatnonzero(fits_int16)), take_rows(
        matrix, np.flatnonzero(~fits_int16)
    )
    return [part for part in parts if len(part)]


def _pack_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )
    for _, matrix in _coalesce_blocks(
        (SHARED, part)
        for chunk in chunks
        for part in _downcast_rows(_to_validated_matrix(chunk))
    ):
        values, class_index, subset_no = split_block_columns(matrix)
        class_counts = np.bincount(
            subset_no.astype(np.int32) * CLASS_COUNT + class_index
        )
        block_stats = {
            "tally": [class_counts],
            "noted": [_sketch_distinct_values(values)],
        }
        yield pa.record_batch(
            {"tree_no": np.int32([SHARED]), "data": [pack(matrix)], **block_stats}
        )


def _sketch_distinct_values(values: np.ndarray) -> np.ndarray:
    sampled_cells = []
    for feature_no, column in enumerate(values.T):
        hashes = column.astype(np.uint32) * np.uint32(0x9E3779B1) + 1
        is_sampled = hashes // _VALUES_PER_NOTED * _VALUES_PER_NOTED == hashes
        sampled_cells.append(
            encode_cell(feature_no, np.unique(column.compress(is_sampled)))
        )
    return np.concatenate(sampled_cells)


def to_blocks(examples: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Pack examples into blocks without a shuffle. The listed subsets are numbered from 1; all other rows get 0."""
    subset_no = (
        zeroifnull(array_position(lit(list(subsets)), col("subset")))
        if subsets
        else lit(0)
    )
    rows = examples.select("features", LABEL, subset_no.cast("int").alias("subset_no"))
    return rows.mapInArrow(
        _pack_examples,
        "tree_no int, data binary, tally array<bigint>, noted array<bigint>",
    )


def count_classes(blocks: DataFrame, subsets: Sequence[str]) -> np.ndarray:
    """Count the packed rows by subset number and class."""
    counts = np.zeros((len(subsets) + 1) * CLASS_COUNT, np.int64)
    for flat_index, row_count in (
        blocks.select(posexplode("tally")).groupBy("pos").sum("col").collect()
    ):
        counts[flat_index] = row_count
    return counts.reshape(-1, CLASS_COUNT)


def estimate_distinct_values(blocks: DataFrame) -> int:
    """Estimate the number of distinct (feature, value) pairs without unpacking any blocks."""
    return (
        blocks.select(explode("noted")).agg(count_distinct("col")).first()[0]
        * _VALUES_PER_NOTED
    )
