"""Holdout, k-fold and stratified splits. Each split adds a ``subset`` column without shuffling the rows."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, get, lit, shiftright, when

from coppice.functions.draws import DEFAULT_SEED, random_bits, uniform
from coppice.schema import LABEL
from coppice.session import WIDE_PASS_SETTINGS, cached, with_settings

HOLDOUT_SHARE = 0.1

# Exact fraction of each class assigned to each subset.
TRAIN_AND_OTHER = {"train": Fraction(80, 100), "other": Fraction(20, 100)}
TRAIN_DEV_TEST = {
    "train": Fraction(80, 100),
    "dev": Fraction(16, 100),
    "test": Fraction(4, 100),
}

# Each pass of the stratified split builds a histogram of 2**_BITS_PER_PASS buckets per boundary.
_BITS_PER_PASS = 10


def _is_held_out(subset: str, id_column: str, share: float, seed: int) -> Column:
    return uniform(subset, seed, id_column) < share


def assign_holdout(
    rows: DataFrame,
    id_column: str,
    subset: str = "test",
    share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row to ``subset`` with probability ``share``, and to ``train`` otherwise.

    Rows are sampled independently, so every class is split with the same probability without a per-class pass.
    """
    is_holdout = _is_held_out(subset, id_column, share, seed)
    return rows.withColumn("subset", when(is_holdout, subset).otherwise("train"))


def hold_out_twice(
    rows: DataFrame,
    id_column: str,
    share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out ``test`` rows, then ``validation`` rows from the rest, and assign the remainder to ``fit``."""
    return rows.withColumn(
        "subset",
        when(_is_held_out("test", id_column, share, seed), "test")
        .when(_is_held_out("validation", id_column, share, seed), "validation")
        .otherwise("fit"),
    )


def fold_names(num_folds: int) -> list[str]:
    """Return the subset names that ``assign_folds`` produces."""
    return [f"fold_{fold}" for fold in range(1, num_folds + 1)]


def assign_folds(
    rows: DataFrame, id_column: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row to a fold uniformly at random."""
    fold_index = floor(uniform("fold", seed, id_column) * num_folds).cast("int")
    return rows.withColumn("subset", get(lit(fold_names(num_folds)), fold_index))


def filter_subsets(rows: DataFrame, *subsets: str) -> DataFrame:
    """Return the rows in the given subsets."""
    return rows.where(col("subset").isin(*subsets))


def subset_sizes(rows: DataFrame) -> Counter:
    """Count the rows in each subset."""
    with with_settings(rows.sparkSession, WIDE_PASS_SETTINGS):
        return Counter(dict(rows.groupBy("subset").count().collect()))


def stratify(
    rows: DataFrame,
    id_column: str,
    shares: Mapping[str, Fraction],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign an exact stratified split, rounding the cumulative subset sizes down within each class.

    Rows must be labelled and have unique ids. Each row gets a random sort key (``ticket``), and a subset is a
    range of a class's keys. Ranking the keys would sort a whole class in one task. Instead, each boundary key
    is found by radix selection over successively finer histograms: two passes over the keys for a million rows
    per class, and one more for every further factor of a thousand.
    """
    if sum(shares.values()) != 1 or min(shares.values()) <= 0:
        raise ValueError(
            f"Shares must be positive and add up to 1, got {dict(shares)}."
        )
    *leading_subsets, last_subset = shares
    sort_key = random_bits("stratify", seed, id_column)
    sort_keys = rows.select(LABEL, sort_key.alias("ticket"))
    with with_settings(rows.sparkSession, WIDE_PASS_SETTINGS), cached(sort_keys):
        boundaries = _find_boundaries(
            sort_keys, {name: shares[name] for name in leading_subsets}
        )
    when_clauses = [
        f"WHEN {LABEL} = {boundary.label} AND ticket < {boundary.prefix} THEN '{boundary.subset}'"
        for boundary in boundaries
    ]
    subset = expr(f"CASE {' '.join(when_clauses)} WHEN true THEN '{last_subset}' END")
    return (
        rows.withColumn("ticket", sort_key).withColumn("subset", subset).drop("ticket")
    )


@dataclass
class _SplitBoundary:
    """Radix selection state for the sort key that is a subset's exclusive upper bound within a class.

    The key has the zero-based ``rank`` among the ``rows`` candidates whose keys equal ``prefix`` when shifted
    right by ``open_bits``. Once ``open_bits`` reaches zero, ``prefix`` is the key itself.
    """

    label: int
    subset: str
    rank: int
    rows: int = 0
    prefix: int = 0
    open_bits: int = 64

    @property
    def next_open_bits(self) -> int:
        return (
            0
            if self.rows <= 2**_BITS_PER_PASS
            else max(self.open_bits - _BITS_PER_PASS, 0)
        )

    def narrow(self, histogram: Sequence[tuple[int, int]], remaining_bits: int) -> None:
        """Narrow the search to the ``(prefix, row_count)`` bucket that contains the target rank."""
        for prefix, row_count in sorted(histogram):
            if self.rank < row_count:
                self.prefix, self.rows, self.open_bits = (
                    prefix,
                    row_count,
                    remaining_bits,
                )
                return
            self.rank -= row_count
        raise RuntimeError("The rows changed while they were being split.")


def _count_ranges(prefixes: DataFrame) -> dict[int, list[tuple[int, int]]]:
    histograms: dict[int, list[tuple[int, int]]] = {}
    for group, prefix, row_count in zip(
        *prefixes.groupBy(*prefixes.columns).count().toArrow().to_pydict().values()
    ):
        histograms.setdefault(group, []).append((prefix, row_count))
    return histograms


def _find_boundaries(
    sort_keys: DataFrame, shares: Mapping[str, Fraction]
) -> list[_SplitBoundary]:
    remaining_bits = 64 - _BITS_PER_PASS
    boundaries = []
    for label, histogram in _count_ranges(
        sort_keys.select(LABEL, shiftright("ticket", remaining_bits))
    ).items():
        class_size = sum(row_count for _, row_count in histogram)
        cumulative_share = 0
        for subset, share in shares.items():
            cumulative_share += share
            boundaries.append(
                _SplitBoundary(label, subset, rank=int(class_size * cumulative_share))
            )
            boundaries[-1].narrow(histogram, remaining_bits)

    while unresolved := [boundary for boundary in boundaries if boundary.open_bits]:
        next_prefixes_sql = ", ".join(
            f"IF({LABEL} = {boundary.label} AND shiftright(ticket, {boundary.open_bits}) = {boundary.prefix},"
            f" shiftright(ticket, {boundary.next_open_bits}), NULL)"
            for boundary in unresolved
        )
        candidates = sort_keys.where(f"coalesce({next_prefixes_sql}) IS NOT NULL")
        histograms = _count_ranges(
            candidates.selectExpr(f"posexplode(array({next_prefixes_sql}))").dropna()
        )
        for index, boundary in enumerate(unresolved):
            boundary.narrow(histograms[index], boundary.next_open_bits)
    return boundaries
