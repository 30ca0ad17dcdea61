"""Helpers for running vectorized UDFs on text columns and materializing intermediate tables."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coppice.llm.words import Texts, is_run_start, counts_to_offsets
from coppice.session import with_settings
from coppice.sources.folders import new_scratch_path

# Approximate bytes of text per vectorized call, regardless of Spark's batch size. A single text is never split.
SLICE_BYTES = 2**19

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, so that even malformed text can be passed to a task."""
    return col(column).cast("string").cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a batch at row boundaries into slices of about ``slice_bytes``, yielding each row range and its texts."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(lengths + 1)[:-1] // slice_bytes)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end), Texts.of(texts[start:end].to_pylist())


def make_text_udf(
    function: Callable[..., Mapping], schema: str
) -> Callable[..., Column]:
    """Wrap ``function(texts, *extra_arrays)``, which returns one array per field, as a struct-valued Arrow UDF.

    The UDF's first argument is a binary column. Columns that are not passed to it stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice, slice_texts in iter_text_slices(texts):
            result = function(
                slice_texts, *(array[row_slice] for array in extra_arrays)
            )
            field_arrays = [
                pa.array(result[field.name], field.type) for field in arrow_type
            ]
            chunks.append(
                pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
            )
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF again for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def private_name(purpose: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    name = private_name("fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a ``list_array`` of structs with the given fields."""
    return list_array(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate the elements of all lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_or_build_per_worker(broadcast: Broadcast, factory: Callable):
    """Return ``factory(**broadcast.value)``, built once per Python worker and cached for the broadcast's lifetime."""
    if not hasattr(broadcast, "built"):
        broadcast.built = factory(**broadcast.value)
    return broadcast.built


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in ``folder`` or the shared scratch folder, and clean up its shuffle files.

    The result has no lineage, so it survives executor loss.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_scratch_path(spark, name)
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
