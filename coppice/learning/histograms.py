"""Map-side pre-aggregation for each pass: count a task's rows by node, feature, value and class.

A *cell* is a (feature, value) pair. A *scan* is all the cells of one (node, feature) pair. A node is identified
by its *place*: the children of place ``p`` are ``2p`` and ``2p + 1``.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np

from coppice.schema import CLASS_COUNT

# Key layout, from most to least significant bits: node place, feature, value, class.
_FEATURE_BITS, _VALUE_BITS, _CLASS_BITS = 8, 32, 3
_CELL_BITS = _FEATURE_BITS + _VALUE_BITS
_PLACE_SHIFT = _CELL_BITS + _CLASS_BITS
_VALUE_OFFSET = 2 ** (_VALUE_BITS - 1)
_ROW_BITS = 21

MAX_FEATURES = 2**_FEATURE_BITS
MAX_COUNTED_ROWS = 2**_ROW_BITS

_ADDED_AT_ONCE = 16
_COUNTS_ADDED_AT_ONCE = 250_000

# A feature is sparse if at most this fraction of its values are nonzero.
_SPARSE_FRACTION = 0.6

# Use a lookup table instead of sorting when it needs at most this many slots per input value.
_SLOTS_PER_NUMBER = 4


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & (2**num_bits - 1)


def is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return is_start


def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    """Return the length of each run, given the start offsets and the end of the last run."""
    return np.append(starts, end)[1:] - starts


def by_class(
    class_index: np.ndarray,
    group_ids: np.ndarray,
    num_groups: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return a (class, group) matrix of counts, or of summed ``weights`` if given."""
    return np.bincount(
        class_index * np.int64(num_groups) + group_ids,
        weights,
        CLASS_COUNT * num_groups,
    ).reshape(CLASS_COUNT, num_groups)


def encode_cell(feature_no: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    """Encode (feature, value) pairs as integers that preserve their sort order."""
    return (feature_no << _VALUE_BITS) | (np.asarray(value, np.int64) + _VALUE_OFFSET)


def _encode_key(
    place: np.ndarray, cell: np.ndarray, class_index: np.ndarray
) -> np.ndarray:
    return (((place << _CELL_BITS) | cell) << _CLASS_BITS) | class_index


@dataclass(frozen=True)
class Histogram:
    """A sparse histogram: sorted ``keys``, with the row count of each in ``rows``."""

    keys: np.ndarray
    rows: np.ndarray

    def __getitem__(self, selection: np.ndarray | slice) -> "Histogram":
        return Histogram(self.keys[selection], self.rows[selection])

    @property
    def place(self) -> np.ndarray:
        return self.keys >> _PLACE_SHIFT

    @property
    def feature_no(self) -> np.ndarray:
        return _low_bits(self.keys >> (_VALUE_BITS + _CLASS_BITS), _FEATURE_BITS)

    @property
    def value(self) -> np.ndarray:
        return _low_bits(self.keys >> _CLASS_BITS, _VALUE_BITS) - _VALUE_OFFSET

    @property
    def class_index(self) -> np.ndarray:
        return _low_bits(self.keys, _CLASS_BITS)

    @property
    def opens_scan(self) -> np.ndarray:
        return is_run_start(self.keys >> (_VALUE_BITS + _CLASS_BITS))

    @property
    def opens_cell(self) -> np.ndarray:
        return is_run_start(self.keys >> _CLASS_BITS)

    def by_nodes(self, chunk_size: int = 1) -> list["Histogram"]:
        """Split at node boundaries into chunks of about ``chunk_size`` entries; by default, one chunk per node."""
        starts = np.flatnonzero(is_run_start(self.place))
        starts = starts[is_run_start(starts // chunk_size)]
        return [self[start:end] for start, end in pairwise([*starts, len(self.keys)])]

    def of_nodes(self, places: np.ndarray) -> "Histogram":
        """Return the counts for the nodes at the sorted ``places``."""
        return self._moved(places, places)

    def remainders(
        self, sibling_counts: "Histogram", places: np.ndarray
    ) -> "Histogram":
        """Derive counts for the sorted ``places`` by subtracting ``sibling_counts`` from this parent histogram."""
        parents = self._moved(places >> 1, places)
        siblings = sibling_counts._moved(places ^ 1, places)
        parents.rows[np.searchsorted(parents.keys, siblings.keys)] -= siblings.rows
        return parents[np.flatnonzero(parents.rows != 0)]

    def other_child(self, child: "Histogram") -> "Histogram":
        """Subtract ``child`` from this single-node histogram to get its sibling. Both may have duplicate keys."""
        place = child[:1].place ^ 1
        parent_counts = self._moved(place >> 1, place)
        child_counts = child._moved(place ^ 1, place)
        difference = sum_histograms(
            [parent_counts, Histogram(child_counts.keys, -child_counts.rows)]
        )
        return difference[np.flatnonzero(difference.rows != 0)]

    def merged(self, other: "Histogram") -> "Histogram":
        """Merge two histograms in key order without aggregating duplicate keys."""
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        return Histogram(keys[order], np.concatenate([self.rows, other.rows])[order])

    def _moved(self, places: np.ndarray, new_places: np.ndarray) -> "Histogram":
        """Return a copy of the counts at the sorted ``places``, re-keyed to ``new_places``."""
        starts = np.searchsorted(self.keys, places << _PLACE_SHIFT)
        ends = np.searchsorted(
            self.keys, places << _PLACE_SHIFT | 2**_PLACE_SHIFT - 1, side="right"
        )
        sizes = ends - starts
        indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        keys = self.keys[indices] + np.repeat(
            (new_places - places) << _PLACE_SHIFT, sizes
        )
        return Histogram(keys, self.rows[indices])

    def as_matrix(self) -> np.ndarray:
        """Return the keys and counts as a two-column matrix."""
        return np.stack([self.keys, self.rows]).T


def sum_histograms(histograms: Iterable[Histogram]) -> Histogram:
    """Sum a stream of histograms, buffering only a few in memory at a time."""
    buffer = []
    for histogram in histograms:
        buffer.append(histogram)
        if (
            len(buffer) == _ADDED_AT_ONCE
            or sum(len(hist.keys) for hist in buffer[1:]) > _COUNTS_ADDED_AT_ONCE
        ):
            buffer = [_merge_histograms(buffer)]
    return _merge_histograms(buffer)


def _merge_histograms(histograms: list[Histogram]) -> Histogram:
    if len(histograms) == 1:
        return histograms[0]
    combined = Histogram(
        np.concatenate([hist.keys for hist in histograms]),
        np.concatenate([hist.rows for hist in histograms]),
    )
    combined = combined[np.argsort(combined.keys, kind="stable")]
    starts = np.flatnonzero(is_run_start(combined.keys))
    return Histogram(combined.keys[starts], np.add.reduceat(combined.rows, starts))


def _dense_rank(values: np.ndarray, first_rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's dense rank, starting at ``first_rank``."""
    min_value = int(values.min(initial=0))
    span = int(values.max(initial=0)) - min_value + 1
    if span > _SLOTS_PER_NUMBER**2 * len(values):
        distinct, ranks = np.unique(values, return_inverse=True)
        return distinct, (ranks + first_rank).astype(np.uint32)
    slots = np.subtract(values, min_value, dtype=np.int64)
    is_present = np.zeros(span, bool)
    ranks = np.empty(span, np.uint32)
    is_present[slots] = True
    distinct = np.flatnonzero(is_present)
    ranks[distinct] = np.arange(first_rank, first_rank + len(distinct))
    return distinct + min_value, ranks[slots]


def _count_unique_values(
    chunks: Iterable[np.ndarray], size: int, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their counts. ``chunks`` total ``size`` values, all below ``upper_bound``."""
    if upper_bound <= _SLOTS_PER_NUMBER * size:
        counts = np.zeros(upper_bound, np.int32)
        for chunk in chunks:
            np.add.at(counts, chunk, np.int32(1))
        distinct = np.flatnonzero(counts != 0)
        return distinct, counts[distinct].astype(np.int64)
    values = np.empty(size, np.uint32 if upper_bound <= 2**32 else np.int64)
    offset = 0
    for chunk in chunks:
        values[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    values.sort()
    starts = np.flatnonzero(is_run_start(values))
    return values[starts].astype(np.int64), run_lengths(starts, size)


@dataclass(frozen=True)
class ValueCounter:
    """Builds histograms over a fixed set of rows for any assignment of rows to nodes.

    Values are dictionary-encoded as indices into the sorted ``cells``. ``dense`` holds one encoded column per dense
    feature. Sparse features, such as one-hot flags, use a CSR layout: ``listed`` holds the encoded nonzero values
    and ``row_bounds`` the row offsets. Their zero counts are derived by subtraction from the node totals.
    """

    cells: np.ndarray
    dense: list[np.ndarray]
    listed: np.ndarray
    row_bounds: np.ndarray
    sparse_features: np.ndarray
    zero_cells: np.ndarray
    class_index: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, class_index: np.ndarray) -> "ValueCounter":
        """Dictionary-encode at most ``MAX_COUNTED_ROWS`` rows, one feature at a time."""
        cells = [np.empty(0, np.int64)]
        row_indices = [np.empty(0, np.int64)]
        sparse_codes = [np.empty(0, np.uint32)]
        dense, sparse_features, cell_count = [], [], 0
        for feature_no, column in enumerate(values.T):
            is_nonzero = column != 0
            if np.count_nonzero(is_nonzero) > _SPARSE_FRACTION * len(column):
                distinct, codes = _dense_rank(column, cell_count)
                dense.append(codes)
            else:
                row_indices.append(np.flatnonzero(is_nonzero))
                distinct, codes = _dense_rank(column[row_indices[-1]], cell_count)
                sparse_codes.append(codes)
                sparse_features.append(feature_no)
            cells.append(encode_cell(feature_no, distinct))
            cell_count += len(distinct)
        row_indices = np.concatenate(row_indices)
        sparse_features = np.array(sparse_features, np.int64)
        codes_by_row = np.sort(
            row_indices << _VALUE_BITS | np.concatenate(sparse_codes)
        )
        return cls(
            cells=np.concatenate(cells),
            dense=dense,
            listed=codes_by_row.astype(np.uint32),
            row_bounds=np.append(
                0, np.cumsum(np.bincount(row_indices, minlength=len(values)))
            ),
            sparse_features=sparse_features,
            zero_cells=encode_cell(sparse_features, 0),
            class_index=class_index,
        )

    def binned(self, edges: np.ndarray | None) -> "ValueCounter":
        """Map each value to its upper bin edge. ``edges`` holds sorted encoded cells, or is None to skip binning."""
        if edges is None:
            return self
        bin_no = np.searchsorted(edges[:-1], self.cells).astype(
            np.min_scalar_type(len(edges))
        )
        dense = [bin_no[codes] for codes in self.dense]
        zero_cells = edges[np.searchsorted(edges[:-1], self.zero_cells)]
        return replace(
            self,
            cells=edges,
            dense=dense,
            listed=bin_no[self.listed],
            zero_cells=zero_cells,
        )

    def histogram(
        self, row_indices: np.ndarray, node_indices: np.ndarray, places: np.ndarray
    ) -> Histogram:
        """Build a histogram of the given rows. ``node_indices`` locates each row's node in the sorted ``places``."""
        totals = by_class(self.class_index[row_indices], node_indices, len(places))
        return self.with_zeros(
            self.count(row_indices, node_indices, places), totals, places
        )

    def count(
        self, row_indices: np.ndarray, node_indices: np.ndarray, places: np.ndarray
    ) -> Histogram:
        """Build a ``histogram`` without the sparse features' zeros, counting on compact node and cell indices."""
        has_rows = np.zeros(len(places), bool)
        has_rows[node_indices] = True
        places = places[has_rows]
        node_offsets = (np.cumsum(has_rows) - 1) * len(self.cells) << _CLASS_BITS
        upper_bound = len(places) * len(self.cells) << _CLASS_BITS
        dtype = np.uint32 if upper_bound <= 2**32 else np.int64
        base_keys = node_offsets.astype(dtype)[node_indices] + self.class_index[
            row_indices
        ].astype(dtype)

        ends = self.row_bounds[1:][row_indices]
        lengths = ends - self.row_bounds[row_indices]
        entry_rows = np.repeat(np.arange(len(row_indices)), lengths)
        sparse_codes = self.listed[
            (ends - np.cumsum(lengths))[entry_rows] + np.arange(len(entry_rows))
        ]
        columns = chain(
            ((codes[row_indices], base_keys) for codes in self.dense),
            [(sparse_codes, base_keys[entry_rows])],
        )
        compact_keys = (
            (codes.astype(dtype, copy=False) << _CLASS_BITS) + base
            for codes, base in columns
        )
        distinct, counts = _count_unique_values(
            compact_keys,
            len(self.dense) * len(row_indices) + len(sparse_codes),
            upper_bound,
        )

        codes = distinct >> _CLASS_BITS
        node = codes // max(len(self.cells), 1)
        codes -= node * len(self.cells)
        keys = (places << _PLACE_SHIFT)[node]
        keys |= (self.cells << _CLASS_BITS)[codes]
        keys |= _low_bits(distinct, _CLASS_BITS)
        return Histogram(keys, counts)

    def with_zeros(
        self,
        histogram: Histogram,
        totals: np.ndarray,
        places: np.ndarray,
        whole_nodes: bool = False,
    ) -> Histogram:
        """Add the sparse features' zero counts to a ``count`` result, using the ``totals`` by class and node.

        If ``whole_nodes`` is set, omit features that are all zero within a node, since they cannot split it.
        """
        is_sparse = np.zeros(MAX_FEATURES, bool)
        num_sparse = len(self.sparse_features)
        is_sparse[self.sparse_features] = True
        sparse = histogram[np.flatnonzero(is_sparse[histogram.feature_no])]
        starts = np.flatnonzero(sparse.opens_scan)
        nonzero_scans = np.searchsorted(places, sparse[starts].place) * num_sparse
        nonzero_scans += np.searchsorted(
            self.sparse_features, sparse[starts].feature_no
        )
        scans = (
            nonzero_scans
            if whole_nodes
            else np.flatnonzero(np.repeat(totals.any(axis=0), num_sparse))
        )
        scan_no = np.repeat(
            np.searchsorted(scans, nonzero_scans), run_lengths(starts, len(sparse.keys))
        )

        node, feature = np.divmod(scans, num_sparse)
        zero_counts = totals[:, node] - by_class(
            sparse.class_index, scan_no, len(scans), sparse.rows
        )
        scan, class_index = np.nonzero(zero_counts.T > 0)
        keys = _encode_key(
            places[node[scan]], self.zero_cells[feature[scan]], class_index
        )
        return histogram.merged(
            Histogram(keys, zero_counts[class_index, scan].astype(np.int64))
        )
