"""Earliest-deadline-first scheduling of blocks from weighted sources, computed in parallel segments.

A segment of slots can be scheduled once each source's block count at its start is known. Blocks due by the end of a
segment take priority, and each source has at most one more block that can take a slot they leave free. A first pass
therefore counts each segment's free slots per source; these are used to propagate block counts from segment to
segment; and a second pass schedules all segments in parallel. The result matches sequential scheduling.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SEGMENT_SLOTS = 2**14
# Segments are lengthened if the propagated state (one count per source per segment) would exceed this size.
_MAX_CARRIED = 2**20
_SLOTS_PER_BATCH = 2**16


class FairOrder:
    """Pfair scheduler where source ``i`` has weight ``shares[i] / sum(shares)``. Deadline ties go to the lower index."""

    def __init__(self, shares: Sequence[int]):
        self.shares = tuple(shares)
        self.period = sum(shares)

    def table(
        self, spark: SparkSession, num_slots: int, stretch_slots: int = SEGMENT_SLOTS
    ) -> DataFrame:
        """Return ``source``, ``block`` and ``slot`` for the first ``num_slots``. ``stretch_slots`` doesn't affect results."""
        segment_size = max(
            stretch_slots, num_slots * len(self.shares) // _MAX_CARRIED + 1
        )
        num_partitions = min(
            num_slots // segment_size + 1, 4 * spark.sparkContext.defaultParallelism
        )

        def count_free_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in _iter_starts(batches):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "free": [self.free_slots(start, start + segment_size)],
                    }
                )

        free_slots_df = spark.range(
            0, num_slots - segment_size, segment_size, num_partitions
        ).mapInArrow(count_free_slots, "start long, free array<long>")
        start_counts = {0: [0] * len(self.shares)}
        for start, free_counts in sorted(free_slots_df.collect()):
            start_counts[start + segment_size] = self.carry(
                start_counts[start], start, start + segment_size, free_counts
            )
        broadcast_counts = spark.sparkContext.broadcast(start_counts)

        def schedule_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in _iter_starts(batches):
                assignments = self.turns(
                    broadcast_counts.value[start],
                    start,
                    min(start + segment_size, num_slots),
                )
                while chunk := list(islice(assignments, _SLOTS_PER_BATCH)):
                    yield pa.record_batch(
                        list(np.array(chunk, np.int64).T), ["source", "block", "slot"]
                    )

        return spark.range(0, num_slots, segment_size, num_partitions).mapInArrow(
            schedule_segments, "source long, block long, slot long"
        )

    def turns(
        self, start_counts: Sequence[int], start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (source, block, slot) for each slot in a segment, given each source's block count at its start."""
        waiting = sorted(
            (self._release(*block), *block) for block in enumerate(start_counts)
        )
        ready = []
        for slot in range(start, end):
            source, block = self._most_urgent(waiting, ready, slot)
            heapq.heappush(
                waiting, (self._release(source, block + 1), source, block + 1)
            )
            yield source, block, slot

    def free_slots(self, start: int, end: int) -> list[int]:
        """Count slots the segment's own blocks leave free before each source releases its first block due after ``end``."""
        due_counts = self._due(end)

        def iter_releases(
            source: int, first_block: int
        ) -> Iterator[tuple[int, int, int]]:
            return (
                (self._release(source, block), source, block)
                for block in range(first_block, due_counts[source] + 1)
            )

        free_counts = [0] * len(due_counts)
        num_free = 0
        num_released = 0
        for slot, source, block in heapq.merge(
            *(
                iter_releases(*source_block)
                for source_block in enumerate(self._released(start))
            )
        ):
            num_free = max(num_free, slot - start - num_released)
            if block < due_counts[source]:
                num_released += 1
            else:
                free_counts[source] = num_free
        return free_counts

    def carry(
        self,
        start_counts: Sequence[int],
        start: int,
        end: int,
        free_counts: Sequence[int],
    ) -> list[int]:
        """Compute each source's scheduled block count at the end of a segment from the segment's ``free_slots``."""
        due_counts = self._due(end)
        backlog = sum(
            max(min(limits) - scheduled, 0)
            for scheduled, *limits in zip(
                start_counts, due_counts, self._released(start)
            )
        )
        end_counts = list(map(max, start_counts, due_counts))
        waiting = sorted(
            (free_counts[source] - backlog, source, block)
            for source, block in enumerate(due_counts)
            if block == end_counts[source]
        )
        ready = []
        for free_slot in range(end - sum(end_counts)):
            end_counts[self._most_urgent(waiting, ready, free_slot)[0]] += 1
        return end_counts

    def _most_urgent(
        self, waiting: list, ready: list, current_slot: int
    ) -> tuple[int, int]:
        """Move released blocks from ``waiting`` to ``ready``, then pop the (source, block) with the earliest deadline."""
        while waiting and waiting[0][0] <= current_slot:
            _, *block = heapq.heappop(waiting)
            heapq.heappush(ready, (self._deadline(*block), *block))
        return heapq.heappop(ready)[1:]

    def _release(self, source: int, block: int) -> int:
        return block * self.period // self.shares[source]

    def _deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.shares[source])

    def _released(self, before_slot: int) -> list[int]:
        return [-(-share * before_slot // self.period) for share in self.shares]

    def _due(self, before_slot: int) -> list[int]:
        return [share * before_slot // self.period for share in self.shares]


def _iter_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (start for batch in batches for start in batch["id"].to_pylist())
