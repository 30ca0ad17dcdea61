"""Shard assignment by Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts differ by at most one between shards, and adding or removing a shard moves few rows
among the others. The table depends only on the parameters; each row is assigned with one hash and one broadcast
lookup, in the JVM and without a shuffle.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def fill_lookup_table(shards: Iterable[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot. With 100 slots per shard, slot counts are balanced to within 1%."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % d == 0 for d in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime of at most {MAX_TABLE_SIZE}, not {table_size}."
        )
    if not 1 <= len(shards) <= table_size:
        raise ValueError(
            f"A table of {table_size} slots cannot hold {len(shards)} shards."
        )
    shard_by_slot: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int] = range(256),
    key: str | Column = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to, and the ``shard`` assigned to that slot.

    Rows with equal keys share a shard, as do all rows with a null key. All rows are preserved in their input order.
    Existing columns with the same names are overwritten.
    """
    shard_by_slot = split(
        lit(",".join(map(str, fill_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    hashed_df = docs.drop("shard").withColumn(
        "slot", pmod(xxhash64(key), lit(table_size)).cast("int")
    )
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    sharded_df: DataFrame,
    path: str,
    rows_per_file: int = 1_000_000,
    order: str | None = None,
) -> DataFrame:
    """Write ``assign_shards`` output to a new directory partitioned by shard; return row and file counts per shard.

    Spark splits a large shard across tasks, so a low shard count or a hot key does not bottleneck the write. If an
    ``order`` column is given, each shard's rows are sorted by it when the files are read in filename order.
    """
    if order:
        output_df = sharded_df.drop("slot").orderBy("shard", order)
    else:
        output_df = sharded_df.drop("slot").hint("rebalance", "shard")
    output_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    by_shard = (
        sharded_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .groupBy("shard")
    )
    return by_shard.agg(
        count("*").alias("rows"), count_distinct("_metadata.file_path").alias("files")
    )


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Any stride visits every slot, as the table size is prime."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big"), table_size
    )
    stride = 1 + stride % (table_size - 1)
    return ((offset + i * stride) % table_size for i in range(table_size))
