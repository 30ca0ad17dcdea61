"""Stream deduplication with no limit on the time between duplicates."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all rows of a heavily duplicated ID would go to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row received for each ID. IDs must be non-null."""
    return deduplicate_within_batches(df, id_column).dropDuplicates([id_column])
