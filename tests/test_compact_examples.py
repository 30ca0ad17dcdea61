"""Tests that compact example storage is lossless and lets the refit scan its input only once."""

import pyarrow as pa

from coppice.jobs.tuning import refit_best_trial
from coppice.operators.compact import held_compactly
from coppice.operators.examples import assemble_feature_array
from coppice.schema import FEATURES, FLAGS, LABEL, MEASURES, typed
from coppice.sources.tables import read_table, create_literal_table


def test_compact_storage_is_lossless(spark):
    boundary_values = [
        0,
        1,
        2,
        -1,
        2**19 - 1,
        2**19,
        -(2**19),
        -(2**19) - 1,
        2**31 - 1,
        -(2**31),
        None,
    ]
    min_row = [-(2**19)] * len(MEASURES) + [0] * len(FLAGS)
    max_row = [2**19 - 1] * len(MEASURES) + [1] * len(FLAGS)
    features = [
        [*base_row[:i], value, *base_row[i + 1 :]]
        for base_row in (min_row, max_row)
        for i in range(len(FEATURES))
        for value in boundary_values
    ]
    schema = f"parcel_id bigint, {typed([*FEATURES, LABEL], 'int')}"
    examples = assemble_feature_array(
        create_literal_table(
            spark, [(i, *row, 3) for i, row in enumerate(features)], schema
        ),
        "parcel_id",
    )
    with held_compactly(examples) as compact_df:
        assert compact_df.dtypes == examples.dtypes
        assert sorted(map(tuple, compact_df.collect())) == [
            (i, row, 3) for i, row in enumerate(features)
        ]


def test_refit_reads_each_parcel_once(spark, small_dir, output):
    parcels = read_table(spark, small_dir, "parcels")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows_read.add(len(batch))
        return batch

    instrumented_df = parcels.mapInArrow(
        lambda batches: map(count_rows, batches), parcels.schema
    )
    [report] = refit_best_trial(instrumented_df, small_dir, output).collect()
    assert report.train_rows > report.test_rows > 0
    assert rows_read.value == parcels.count()
