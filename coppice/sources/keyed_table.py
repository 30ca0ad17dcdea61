"""Atomic upserts on plain Parquet that are safe to interrupt and retry."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from coppice.operators.skew import estimate_size_bytes
from coppice.session import cached
from coppice.sources.folders import (
    list_names,
    move,
    read_text,
    size_in_bytes,
    write_text,
)
from coppice.sources.tables import create_literal_table

# A merge increases the bucket count if the average bucket size would otherwise exceed this.
BUCKET_BYTES = 256 * 2**20
_BUCKET_GROWTH = 4

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def id_range(column: str) -> str:
    """Return a ``locality`` that co-locates about a million consecutive ids, since recent ids change together."""
    return f"shiftright({column}, 20)"


class _BucketManifest(NamedTuple):
    """Each bucket's directory (None if empty) and approximate size in bytes."""

    folders: Sequence[str | None] = (None,)
    sizes: Sequence[int] = (0,)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, bucketed so that a merge rewrites only the affected buckets.

    A merge writes its buckets to a new directory under ``data``, then commits by moving a manifest of all current
    buckets into ``merges``. Nothing is modified in place: merges are atomic for readers, and an interrupted merge
    leaves only an orphaned directory that is ignored. Concurrent writers are not supported.

    ``locality`` is the SQL expression to bucket by; rows with the same value share a bucket.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    locality: str

    def read(self) -> DataFrame:
        """Read the current snapshot; later merges don't affect the returned DataFrame."""
        return self._read(self._contents(self._merges()).folders)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the given rows hash to."""
        bucket_dirs = self._contents(self._merges()).folders
        return self._read(
            bucket_dirs[bucket] for bucket in self._buckets_of(rows, len(bucket_dirs))
        )

    def unused_folders(self) -> list[str]:
        """List directories from superseded or interrupted merges, safe to delete while no job uses the table."""
        referenced = {
            bucket_dir.split("/")[0]
            for bucket_dir in self._contents(self._merges()).folders
            if bucket_dir
        }
        return [
            f"{self.path}/data/{name}"
            for name in list_names(self.spark, f"{self.path}/data")
            if name not in referenced
        ]

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows, replacing existing rows with the same key."""

        def replace_by_key(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return existing.join(changes, list(self.key), "left_anti").unionByName(
                changes
            )

        self.merge(rows, replace_by_key, label)

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, label: str = ""
    ) -> None:
        """Rewrite the buckets affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        A non-empty ``label`` is an idempotency key: the merge is applied only once, even if retried.
        """
        commits = self._merges()
        if label and any(name.partition("-")[2] == label for name in commits):
            # Streaming state is saved only when the batch is consumed, so consume replayed batches too.
            changes.write.format("noop").mode("append").save()
            return
        bucket_dirs, sizes = self._contents(commits)
        attempt_id, num_buckets = uuid.uuid4().hex, len(bucket_dirs)
        with cached(changes):
            expected_bytes = sum(sizes) + estimate_size_bytes(changes)
            while num_buckets * BUCKET_BYTES < expected_bytes:
                num_buckets *= _BUCKET_GROWTH
            affected = (
                self._buckets_of(changes, num_buckets)
                if num_buckets == len(bucket_dirs)
                else range(len(bucket_dirs))
            )
            self._write(
                merge_fn(
                    self._read(bucket_dirs[bucket] for bucket in affected), changes
                ),
                num_buckets,
                attempt_id,
            )

        written_dirs = self._bucket_folders(attempt_id)
        mean_size = size_in_bytes(self.spark, f"{self.path}/data/{attempt_id}") // max(
            len(written_dirs), 1
        )
        entry_by_bucket = {
            bucket: entry
            for bucket, entry in enumerate(zip(bucket_dirs, sizes))
            if bucket not in affected
        }
        entry_by_bucket |= {
            bucket: (bucket_dir, mean_size)
            for bucket, bucket_dir in written_dirs.items()
        }
        entries = [
            entry_by_bucket.get(bucket, (None, 0)) for bucket in range(num_buckets)
        ]
        self._commit(_BucketManifest(*zip(*entries)), attempt_id, commits, label)

    def _merges(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/merges")

    def _contents(self, commits: Sequence[str]) -> _BucketManifest:
        if not commits:
            return _BucketManifest()
        return _BucketManifest(
            **json.loads(read_text(self.spark, f"{self.path}/merges/{commits[-1]}"))
        )

    def _commit(
        self,
        contents: _BucketManifest,
        attempt_id: str,
        commits: Sequence[str],
        label: str,
    ) -> None:
        staged_path = f"{self.path}/data/{attempt_id}/_contents.json"
        write_text(self.spark, staged_path, json.dumps(contents._asdict()))
        if self._merges() != commits:
            raise RuntimeError(
                f"Another job changed {self.path} during this merge, which was not applied."
            )
        move(self.spark, staged_path, f"{self.path}/merges/{len(commits):010d}-{label}")

    def _bucket(self, num_buckets: int) -> Column:
        return expr(f"pmod(xxhash64({self.locality}), {num_buckets})")

    def _buckets_of(self, rows: DataFrame, num_buckets: int) -> set[int]:
        return (
            {0}
            if num_buckets == 1
            else {
                bucket
                for (bucket,) in rows.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            }
        )

    def _bucket_folders(self, attempt_id: str) -> dict[int, str]:
        names = list_names(self.spark, f"{self.path}/data/{attempt_id}")
        return {
            int(name.removeprefix("bucket=")): f"{attempt_id}/{name}"
            for name in names
            if name.startswith("bucket=")
        }

    def _read(self, bucket_dirs: Iterable[str | None]) -> DataFrame:
        paths = [
            f"{self.path}/data/{bucket_dir}" for bucket_dir in bucket_dirs if bucket_dir
        ]
        if not paths:
            return create_literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, num_buckets: int, attempt_id: str) -> None:
        bucketed = rows.to(StructType.fromDDL(self.schema)).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        if num_buckets > 1:
            bucketed = bucketed.hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(f"{self.path}/data/{attempt_id}")
