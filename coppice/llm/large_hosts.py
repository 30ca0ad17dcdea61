"""Distributed template detection for hosts too large for one task, with the same result as a single task.

The pages of such a host are materialized once, one row per group. Each pass over those rows produces partial counts,
which Spark aggregates by host and joins back to the groups:

1. Each distinct content is assigned to one group, so that duplicate pages count once.
2. Suffix arrays generate candidate substrings. A group reports only the page count in excess of its *allowance*, so
   the reported counts plus all the host's allowances are an upper bound on a substring's page count, and no frequent
   substring is missed. The number of candidates is at most the token count of 500 average pages.
3. The candidates and all whole blocks are counted exactly.
4. Slots are classified using the blocks found to be repeated.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.frames import flatten_lists, stored
from coppice.llm.host_template import (
    COMMON_PAGE_FRACTION,
    NEARLY_ALL_PAGES_FRACTION,
    MIN_PAGES_TO_OVERRIDE_MARKUP,
    Coverage,
    PageCounts,
    PageGroup,
    SlotSums,
)
from coppice.operators.skew import broadcast_if_small, join_lookup

_PACKED_SCHEMA = "host string, number long, part long, contents array<struct<content: long, variant: long>>, packed binary"

# A group's allowance is one page per this many. That rate is below the common threshold, so common substrings are reported.
_PAGES_PER_ALLOWED = round(1.25 / COMMON_PAGE_FRACTION)


class LargeHosts:
    """Materializes pages grouped by host and group number. ``rebatch`` splits one group into bounded batches."""

    def __init__(
        self, pages: GroupedData, rebatch: Callable, min_tokens: int, folder: str
    ):
        def serialize_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack_group(*key, part, batch)
                for part, batch in enumerate(rebatch(batches))
            )

        groups = pages.applyInArrow(serialize_group, _PACKED_SCHEMA).selectExpr(
            "xxhash64(host) AS host",
            "xxhash64(host, number, part) AS group",
            "contents",
            "packed",
        )
        self._min_tokens = min_tokens
        self._folder = folder
        self._groups = stored(groups, "groups", folder)
        self._owners = stored(self._owners_of_contents(), "owners", folder)

    def apply(
        self, func: Callable[[PageGroup, np.ndarray], Mapping], schema: str
    ) -> DataFrame:
        """Apply ``func(group, is_boilerplate)`` to each group and return the resulting columns."""
        classified_blocks = stored(
            self._judged_blocks(self._counts(self._nominees())), "judged", self._folder
        )
        classifications = classified_blocks.select("group", *Coverage._fields).join(
            self._templates(classified_blocks), "group", "left"
        )

        def apply_to_group(group: PageGroup, row: pa.RecordBatch) -> Mapping:
            coverage = Coverage(
                *(flatten_lists(row[name]) for name in Coverage._fields)
            )
            return func(
                group,
                group.boilerplate(
                    coverage,
                    _read_page_counts(row),
                    bool(row["are_versions"][0].as_py()),
                ),
            )

        return self._map(
            self._beside(stored(classifications, "verdicts", self._folder)),
            apply_to_group,
            schema,
        )

    def _owners_of_contents(self) -> DataFrame:
        """Return each group's assigned contents (``owns``), with its host's distinct ``host_pages`` and ``allowances``."""
        assignments = (
            self._groups.select("host", "group", inline("contents"))
            .groupBy("host", "content")
            .agg(F.min(struct("variant", "group"))["group"].alias("group"))
            .groupBy("host", "group")
            .agg(collect_list("content").alias("owns"))
        )
        assignments = stored(assignments, "owned", self._folder)
        allowances = expr(f"sum(size(owns) DIV {_PAGES_PER_ALLOWED}) AS allowances")
        host_sizes = assignments.groupBy("host").agg(
            F.sum(size("owns")).alias("host_pages"), allowances
        )
        groups = join_lookup(
            self._groups.select("host", "group"), host_sizes, "host", "group"
        )
        return groups.join(assignments, ["host", "group"], "left").drop("host")

    def _nominees(self) -> DataFrame:
        def find_candidates(group: PageGroup, _: pa.RecordBatch) -> Mapping:
            return count_excess_pages(group)._asdict()

        pages_upper_bound = col("pages") + col("allowances")
        candidates = (
            self._map(
                self._beside(),
                find_candidates,
                "keys long, pages long",
                "host",
                "host_pages",
                "allowances",
            )
            .groupBy("host", "host_pages", "allowances", "keys")
            .agg(F.sum("pages").alias("pages"))
            .where(
                pages_upper_bound
                >= greatest(lit(2), COMMON_PAGE_FRACTION * col("host_pages"))
            )
            .groupBy("host")
            .agg(collect_list("keys").alias("nominees"))
        )
        return stored(candidates, "nominees", self._folder)

    def _counts(self, candidates: DataFrame) -> DataFrame:
        """Return host-level ``counts`` for each group's candidates and blocks that appear on at least two pages."""

        def count_pages(group: PageGroup, row: pa.RecordBatch) -> Mapping:
            return (
                group.count_substrings(flatten_lists(row["nominees"]))
                .followed_by(group.count_blocks())
                ._asdict()
            )

        groups = join_lookup(self._beside(), candidates, "host", "group")
        partial_counts = stored(
            self._map(groups, count_pages, "keys long, pages long", "host", "group"),
            "found",
            self._folder,
        )
        partial_counts = partial_counts.withColumn("on_host", xxhash64("host", "keys"))
        totals = (
            partial_counts.groupBy("on_host")
            .agg(F.sum("pages").alias("total"))
            .where("total >= 2")
        )
        repeated_keys = join_lookup(
            partial_counts,
            stored(totals, "totals", self._folder),
            "on_host",
            "group",
            "inner",
        )
        by_group = repeated_keys.groupBy("group").agg(
            collect_list(struct("keys", "total")).alias("counts")
        )
        return stored(by_group, "counts", self._folder)

    def _judged_blocks(self, counts: DataFrame) -> DataFrame:
        """Return one row per group, with an array column for each ``Coverage`` and ``SlotSums`` field."""

        def classify_blocks(group: PageGroup, row: pa.RecordBatch) -> Mapping:
            coverage = group.coverage(
                _read_page_counts(row), row["host_pages"][0].as_py()
            )
            arrays = coverage._asdict() | group.slot_sums(coverage)._asdict()
            return {name: [values] for name, values in arrays.items()}

        fields = [f"{name} array<boolean>" for name in Coverage._fields]
        fields += [f"{name} array<long>" for name in SlotSums._fields]
        return self._map(
            self._beside(counts), classify_blocks, ", ".join(fields), "host", "group"
        )

    def _templates(self, classified_blocks: DataFrame) -> DataFrame:
        """Return host-level ``witnesses`` counts for each group's template slots, and the host's ``are_versions`` flag."""
        slots = classified_blocks.select(
            "host", "group", inline(arrays_zip(*SlotSums._fields))
        )
        slots = slots.withColumn("slot", xxhash64("host", "path"))
        totals = slots.groupBy("host", "slot").agg(
            *(F.sum(name).alias(name) for name in SlotSums._fields[1:])
        )
        template_support = when(
            col("repeated_words") >= NEARLY_ALL_PAGES_FRACTION * col("words"),
            col("witnesses"),
        ).otherwise(0)
        totals = stored(
            totals.withColumn("witnesses", template_support), "slots", self._folder
        )
        removed_body = expr(
            f"IF(witnesses >= {MIN_PAGES_TO_OVERRIDE_MARKUP}, repeated_body, everywhere_body)"
        )
        hosts = totals.groupBy("host").agg(
            (F.sum(removed_body) >= NEARLY_ALL_PAGES_FRACTION * F.sum("body")).alias(
                "are_versions"
            )
        )
        slots = join_lookup(
            slots.drop("witnesses"), totals.select("slot", "witnesses"), "slot", "group"
        )
        by_group = slots.groupBy("host", "group").agg(
            collect_list(struct("path", "witnesses")).alias("counts")
        )
        return join_lookup(by_group, hosts, "host", "group").drop("host")

    def _beside(self, *tables: DataFrame) -> DataFrame:
        """Left-join the groups to the content assignments and the given materialized tables on ``group``."""
        groups = self._groups.drop("contents")
        for table in (self._owners, *tables):
            groups = groups.join(broadcast_if_small(table), "group", "left")
        return groups

    def _map(
        self, groups: DataFrame, func: Callable, schema: str, *passthrough_cols: str
    ) -> DataFrame:
        """Apply ``func(group, row)`` to each group, copying ``passthrough_cols`` to every output row."""
        output_schema = StructType(
            [
                *(groups.schema[name] for name in passthrough_cols),
                *StructType.fromDDL(schema),
            ]
        )
        arrow_schema = to_arrow_schema(output_schema)
        min_tokens = self._min_tokens

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                pages = pa.ipc.open_stream(row["packed"][0].as_py()).read_next_batch()
                result = pa.record_batch(
                    func(PageGroup(pages, min_tokens, flatten_lists(row["owns"])), row)
                )
                passthrough_arrays = [
                    pa.repeat(row[name][0], len(result)) for name in passthrough_cols
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *result.columns], schema=arrow_schema
                )

        return groups.mapInArrow(process_partition, output_schema)


def count_excess_pages(group: PageGroup) -> PageCounts:
    """Return the substrings whose page count exceeds the group's allowance, with the excess for each."""
    allowance = group.is_counted.sum() // _PAGES_PER_ALLOWED
    keys, page_counts = group.common_substrings(allowance + 1)
    return PageCounts(keys, page_counts - allowance)


def _pack_group(
    host: pa.Scalar, group_number: pa.Scalar, part: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    contents = pa.ListArray.from_arrays(
        [0, len(batch)], batch.select(["content", "variant"]).to_struct_array()
    )
    packed = [sink.getvalue().to_pybytes()]
    return pa.record_batch(
        {
            "host": [host],
            "number": [group_number],
            "part": [part],
            "contents": contents,
            "packed": packed,
        }
    )


def _read_page_counts(row: pa.RecordBatch) -> PageCounts:
    return PageCounts(
        *(field.to_numpy() for field in row["counts"].flatten().flatten())
    )
