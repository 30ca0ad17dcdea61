"""Joins and running aggregates that stay parallel on skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from coppice.sources.tables import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_WINDOW_ROWS = 500_000
ROWS_PER_SALT = 500_000

# Skew from duplicates is detected using hash buckets much smaller than a shuffle partition.
_BUCKETS_PER_PARTITION = 8

# Buckets up to this size cannot overload a task, however far above the mean they are.
_HARMLESS_ROWS = 1000

_FIELD_BYTES = 8
_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_OVERALL = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size. Nested values are measured by their string representation."""
    size_exprs = [
        f"zeroifnull(octet_length(string(`{name}`)))"
        for name, data_type in rows.dtypes
        if data_type.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes_sql = " + ".join(
        [f"{_FIELD_BYTES * (1 + len(rows.columns))}L", *size_exprs]
    )
    return rows.selectExpr(f"zeroifnull(sum({row_bytes_sql}))").first()[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits within ``MAX_BROADCAST_BYTES``."""
    return broadcast(rows) if estimate_size_bytes(rows) <= MAX_BROADCAST_BYTES else rows


def salt_both(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str | Column,
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column that splits hot keys into bounded groups, and replicate lookup rows for each salt.

    Only keys with more than ``rows_per_salt`` rows are split, using a hash of ``spread_by``. The hot key list
    is broadcast if it is small; otherwise no single key dominates and a regular join is balanced.
    """
    required_salts = ceil(count("*") / (rows_per_salt or ROWS_PER_SALT))
    salts_by_key = rows.groupBy(col(key).alias("hot_key")).agg(
        required_salts.alias("salts")
    )
    hot_keys = broadcast_if_small(
        materialize(salts_by_key.where("salts > 1"), "hot_keys")
    )
    num_salts = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col("hot_key")), "left")
        return joined.withColumn("salt", salt).drop("hot_key", "salts")

    return (
        add_salt(rows, pmod(xxhash64(spread_by), num_salts)),
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str | Column,
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join if it is small or a salted join if not.

    The lookup's size is estimated unless ``lookup_bytes`` is provided.
    """
    if (
        estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    rows, lookup = salt_both(rows, lookup, key, spread_by)
    return rows.join(lookup, [key, "salt"], how).drop("salt")


def deduplicate_hot_buckets(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop exact duplicates from hash buckets that are large enough to cause task skew.

    Rows are bucketed by id, and only buckets larger than both twice the mean and ``_HARMLESS_ROWS`` are
    deduplicated. Other buckets keep their duplicates and are not shuffled.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(id_column), lit(num_buckets))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _HARMLESS_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return rows
    return rows.where(~bucket.isin(hot_buckets)).union(
        rows.where(bucket.isin(hot_buckets)).distinct()
    )


def deduplicate_in_window(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep one row for each combination of the window's partition and ordering values.

    Unlike ``distinct``, which shuffles by all columns, this shares its shuffle and sort with a join or window
    on the same key.
    """
    is_first = rank().over(window) == row_number().over(window)
    return rows.withColumn("is_first", is_first).where("is_first").drop("is_first")


def with_cumulative_sums(
    rows: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    order: str = "value",
    most_values: int = 2**32,
) -> DataFrame:
    """Add cumulative sums per key. The 32-bit ``value`` column must be unique within each key.

    Adds ``<column>_so_far`` and ``<column>_total`` for each of ``sum_columns``, plus ``next_value`` and the key's
    ``least_value`` and ``greatest_value``. Uses one window partition per key if ``most_values``, an upper bound
    on the values per key, is at most ``MAX_WINDOW_ROWS``. Otherwise sums are computed within ranges of values
    that share their upper 16 bits and then across ranges, so no window partition exceeds 65,536 rows; ``order``
    then applies only within a range.
    """
    if most_values > MAX_WINDOW_ROWS:
        return _cumulative_sums_by_range(rows, keys, sum_columns, order)
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    return rows.selectExpr(
        "*",
        *[
            f"sum({name}) OVER ({key_window} {_SO_FAR}) AS {name}_so_far"
            for name in sum_columns
        ],
        *[
            f"sum({name}) OVER ({key_window} {_OVERALL}) AS {name}_total"
            for name in sum_columns
        ],
        f"lead(value) OVER ({key_window}) AS next_value",
        f"min(value) OVER ({key_window} {_OVERALL}) AS least_value",
        f"max(value) OVER ({key_window} {_OVERALL}) AS greatest_value",
    )


def _cumulative_sums_by_range(
    rows: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], order: str
) -> DataFrame:
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY stretch"
    rows = rows.withColumn("stretch", shiftright("value", 16))
    range_stats = (
        rows.groupBy(*keys, "stretch")
        .agg(
            expr("min(value) low"),
            expr("max(value) high"),
            *[expr(f"sum({name}) AS {name}") for name in sum_columns],
        )
        .selectExpr(
            *keys,
            "stretch",
            *[
                f"sum({name}) OVER ({key_window} {_SO_FAR}) - {name} AS {name}_before"
                for name in sum_columns
            ],
            *[
                f"sum({name}) OVER ({key_window} {_OVERALL}) AS {name}_total"
                for name in sum_columns
            ],
            f"lead(low) OVER ({key_window}) AS value_after",
            f"min(low) OVER ({key_window} {_OVERALL}) AS least_value",
            f"max(high) OVER ({key_window} {_OVERALL}) AS greatest_value",
        )
    )
    range_window = f"PARTITION BY {', '.join(keys)}, stretch ORDER BY {order}"
    return rows.join(range_stats.hint("merge"), [*keys, "stretch"]).selectExpr(
        "*",
        *[
            f"{name}_before + sum({name}) OVER ({range_window} {_SO_FAR}) AS {name}_so_far"
            for name in sum_columns
        ],
        f"coalesce(lead(value) OVER ({range_window}), value_after) AS next_value",
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key, for running aggregates that do not need a whole key in one task.

    The data is range-partitioned into slices of roughly equal size. A running aggregate combines a window
    within each slice with a carry-over from the key's other slices. Only keys that cross a slice boundary have
    a carry-over, so there are fewer carry-over rows than slices and they can be broadcast.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: Sequence[str]) -> "OrderedRows":
        """Range-partition rows by ``key`` and ``order``, which together must be unique except for exact duplicates."""
        partitioned = rows.repartitionByRange(key, *order).withColumn(
            "slice_no", spark_partition_id()
        )
        return cls(materialize(partitioned, "ordered_rows"), key, order)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows by ``condition``; subsequent aggregates use only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def without_copies(self) -> "OrderedRows":
        """Deduplicate rows. After a running aggregate, this needs no additional shuffle."""
        return replace(
            self,
            rows=deduplicate_in_window(
                self.rows, Window.partitionBy(self.key, "slice_no").orderBy(*self.order)
            ),
        )

    def with_row_number(self, name: str) -> "OrderedRows":
        """Add a 1-based row number within each key."""

        def to_row_number(local_count: Column, offset: Column) -> Column:
            return zeroifnull(local_count) + zeroifnull(offset) + 1

        return self._with_running(name, lit(1), F.sum, to_row_number)

    def with_least_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the minimum value over the key's preceding rows, or null if there are none."""
        return self._with_running(name, value, F.min, least)

    def with_greatest_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the maximum value over the key's preceding rows, or null if there are none."""
        return self._with_running(name, value, F.max, greatest)

    def with_least_after(self, name: str, value: Column) -> "OrderedRows":
        """Add the minimum value over the key's following rows, or null if there are none."""
        return self._with_running(name, value, F.min, least, desc)

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable,
        combine: Callable,
        direction: Callable = asc,
    ) -> "OrderedRows":
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_slices = preceding_frame.partitionBy(self.key).orderBy(
            direction("slice_no")
        )
        preceding_rows = preceding_frame.partitionBy(self.key, "slice_no").orderBy(
            *map(direction, self.order)
        )
        carry_over = (
            self.rows.groupBy(self.key, "slice_no")
            .agg(aggregate(value).alias("of_slice"))
            .select(
                self.key,
                "slice_no",
                aggregate("of_slice").over(preceding_slices).alias("carried"),
            )
            .where("carried IS NOT NULL")
        )
        rows = (
            self.rows.join(broadcast(carry_over), [self.key, "slice_no"], "left")
            .withColumn(
                name, combine(aggregate(value).over(preceding_rows), col("carried"))
            )
            .drop("carried")
        )
        return replace(self, rows=rows)
