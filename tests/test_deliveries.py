"""Tests for CSV ingestion and export using files on disk."""

import gzip
from collections import Counter
from pathlib import Path

from coppice.jobs import ingest
from coppice.operators.examples import filter_labelled
from coppice.schema import LINE_FIELDS
from coppice.sources.lines import read_lines
from coppice.sources.tables import read_table, table_path
from tests.support import collect_sorted_rows


def line(elevation, label="3") -> str:
    return ",".join([str(elevation), *["0"] * 53, label])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line(line_no)}\n" for line_no in range(1, 401))
    )
    (tmp_path / "late").mkdir()
    (tmp_path / "late" / "short.csv.gz").write_bytes(
        gzip.compress(f"{line(1)}\r\n{line(2)}".encode())
    )
    single_split_rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        multi_split_rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert multi_split_rows == single_split_rows
    assert all(text == line(line_no) for _, _, line_no, text in multi_split_rows)
    assert Counter(Path(name).name for _, name, _, _ in multi_split_rows) == {
        "long.csv": 400,
        "short.csv.gz": 2,
    }


def test_ingestion_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path, output):
    # Synthetic data: deliberately malformed lines mixed with valid ones.
    lines = [
        ",".join(LINE_FIELDS),
        line(-7),
        "",
        line("", "9"),
        line(" 7"),
        line(7) + ",",
        line(-7),
        line(10**9),
    ]
    (tmp_path / "delivery.csv").write_text("\n".join(lines))
    first_run_rows = collect_sorted_rows(
        ingest.load_deliveries(spark, str(tmp_path / "delivery.csv"), output)
    )
    loaded_df = ingest.load_deliveries(spark, str(tmp_path / "delivery.csv"), output)

    assert collect_sorted_rows(loaded_df) == first_run_rows
    assert collect_sorted_rows(loaded_df, "elevation", "cover_type") == [
        (None, 9.0),
        (-7.0, 3.0),
        (-7.0, 3.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(table_path(output, "quarantined_lines")),
        "line_no",
        "reason",
        "field_no",
    ) == [
        (1, "not_integer", 1),
        (3, "blank", None),
        (5, "not_integer", 1),
        (6, "field_count", None),
        (8, "not_integer", 1),
    ]


def test_lines_are_read_once(spark, odd_dir, output, monkeypatch):
    lines_df = read_table(spark, odd_dir, "parcel_lines")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = lines_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        lines_df.schema,
    )
    monkeypatch.setattr(ingest, "read_lines", lambda *_: instrumented_df)
    ingest.load_deliveries(spark, "any path", output).count()
    assert rows_read.value == lines_df.count()


def test_export_and_load_round_trip(spark, small_dir, output):
    parcels_df = read_table(spark, small_dir, "parcels")
    ingest.export_by_class(parcels_df, output)
    loaded_df = ingest.load_deliveries(spark, f"{output}/classes", output)
    assert collect_sorted_rows(loaded_df, *LINE_FIELDS) == collect_sorted_rows(
        filter_labelled(parcels_df), *LINE_FIELDS
    )


def test_export_overwrites_all_class_partitions(spark, odd_dir, output):
    parcels_df = read_table(spark, odd_dir, "parcels")
    ingest.export_by_class(parcels_df, output)
    exported_df = ingest.export_by_class(parcels_df.where("cover_type < 3"), output)
    files = Path(output, "classes").glob("*/part-*")
    written_lines = sorted(
        (file.parent.name, text)
        for file in files
        for text in file.read_text().splitlines()
    )
    assert written_lines == [
        (f"cover_type={label}", text)
        for label, text in collect_sorted_rows(exported_df, "cover_type", "line_text")
    ]
