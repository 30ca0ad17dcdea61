"""Tests for the size and packing of the row blocks a task holds in memory."""

import numpy as np
import pyarrow as pa

from coppice.learning import blocks


def test_merged_blocks_respect_row_limit(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    matrix = np.arange(900, dtype=np.int32).reshape(-1, 3)
    packed_blocks = [
        blocks.pack(chunk) for chunk in np.split(matrix, [80, 160, 170, 270])
    ]
    merged_blocks = [
        block
        for _, block in blocks.read_blocks(
            [pa.record_batch({"tree_no": [0] * 5, "data": packed_blocks})]
        )
    ]
    assert [*map(len, merged_blocks)] == [80, 90, 100, 30]
    assert np.array_equal(np.concatenate(merged_blocks), matrix)


def test_rows_are_packed_as_int16_unless_values_overflow():
    int16_rows = [[-(2**15), 2**15 - 1], [0, 1], [3000, -9999]]
    int32_rows = [[2**15, 0], [1, -(2**15) - 1], [2**31 - 1, -(2**31)]]
    features = pa.array(
        [row for pair in zip(int16_rows, int32_rows) for row in pair],
        pa.list_(pa.int32()),
    )
    batch = pa.record_batch(
        {"features": features, "cover_type": [7] * 6, "subset_no": [1] * 6}
    )
    packed_batches = list(blocks._pack_examples([batch[:4], batch[4:]]))

    actual = [
        (block.itemsize, block[:, :2].tolist())
        for _, block in blocks.read_blocks(packed_batches)
    ]
    assert actual == [(2, int16_rows), (4, int32_rows)]
    unpacked = blocks.unpack_all(
        [packed_batch["data"][0].as_py() for packed_batch in packed_batches]
    )
    assert unpacked.tolist() == [[*row, 6, 1] for row in int16_rows + int32_rows]
