"""The delivery format: headerless CSV lines of 55 plain integers, without quoting or padding.

The CSV parser alone is too permissive, as it pads short lines and trims fields. Each line is therefore validated
against a regex first, and only valid lines are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    from_csv,
    monotonically_increasing_id,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from coppice.operators.skew import broadcast_if_small
from coppice.schema import (
    CLASS_COUNT,
    FEATURES,
    LABEL,
    LINE_FIELDS,
    LINE_SCHEMA,
    MEASURES,
)
from coppice.session import over_all_cores
from coppice.sources.tables import materialize, read_as

# A plain integer is an optional minus sign followed by one to nine ASCII digits.
_INTEGER_PATTERN = "-?+[0-9]{1,9}+"
_CLASS_PATTERN = f"0{{0,8}}+[1-{CLASS_COUNT}]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    A path ending in ``.parquet`` is read as a table with these columns, and any other as CSV files or directories.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    return over_all_cores(
        read_as(spark, path, "parcel_lines")
        if is_parquet
        else _read_numbered_text(spark, path)
    )


def _read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and number their lines without moving a whole file into one task.

    Each task numbers the lines in its blocks, and each block is offset by the line counts of the preceding
    blocks. The lines are materialized in between because a second scan might split the files differently.
    ``line_id`` is a hash of the file name and line number, so it is stable across reruns.
    """
    raw_lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    raw_lines = materialize(raw_lines, "delivered_text")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        raw_lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    return (
        raw_lines.join(
            broadcast_if_small(materialize(block_offsets, "line_shifts")),
            ["file_name", "block"],
        )
        .withColumn("line_no", col("position") + col("shift"))
        .select(
            xxhash64("file_name", "line_no").alias("line_id"),
            "file_name",
            "line_no",
            "line_text",
        )
    )


def is_well_formed() -> Column:
    """Return a predicate for lines with 55 fields, each empty or a plain integer."""
    return col("line_text").rlike(
        rf"\A(?:(?:{_INTEGER_PATTERN})?+,){{{len(FEATURES)}}}(?:{_INTEGER_PATTERN})?+\z"
    )


def is_trainable() -> Column:
    """Return a predicate for lines with 55 plain integers, the last being a valid class label."""
    return col("line_text").rlike(
        rf"\A(?:{_INTEGER_PATTERN},){{{len(FEATURES)}}}{_CLASS_PATTERN}\z"
    )


def classify_lines(
    lines: DataFrame, is_valid: Column, as_doubles: Sequence[str] = (*MEASURES, LABEL)
) -> DataFrame:
    """Validate each line once and parse valid lines into 55 numeric columns. Only invalid lines keep their text.

    Stores ``is_valid`` as ``is_loaded``. Empty fields become null. Fields are integers unless in ``as_doubles``.
    """
    fields = when(
        col("is_loaded"),
        from_csv("line_text", LINE_SCHEMA, {"header": "false", "mode": "FAILFAST"}),
    )
    cast_exprs = [
        f"{'double' if name in as_doubles else 'int'}(fields.{name}) AS {name}"
        for name in LINE_FIELDS
    ]
    text_expr = "IF(is_loaded, NULL, line_text) AS line_text"
    parsed = lines.withColumn("is_loaded", is_valid).withColumn("fields", fields)
    return parsed.selectExpr(
        "line_id", *cast_exprs, "file_name", "line_no", text_expr, "is_loaded"
    )


def with_rejection_reason(invalid_lines: DataFrame) -> DataFrame:
    """Add the first applicable rejection ``reason`` and the 1-based ``field_no`` of the first field causing it."""
    fields = col("fields")
    non_integer_flags = transform(
        fields, lambda field: ~field.rlike(rf"\A(?:{_INTEGER_PATTERN})?\z")
    )
    reason = (
        when(trim("line_text") == "", "blank")
        .when(size(fields) != len(LINE_FIELDS), "field_count")
        .when(col("first_garbled") > 0, "not_integer")
        .when(col("first_empty") > 0, "missing_value")
        .otherwise("bad_label")
    )
    field_no = """int(CASE reason WHEN 'not_integer' THEN first_garbled
                                  WHEN 'missing_value' THEN first_empty
                                  WHEN 'bad_label' THEN field_count END) AS field_no"""
    return (
        invalid_lines.withColumn("fields", split("line_text", ","))
        .withColumn("first_garbled", array_position(non_integer_flags, True))
        .withColumn("first_empty", array_position(fields, ""))
        .withColumns({"reason": reason, "field_count": size(fields)})
        .selectExpr(
            "line_id",
            "file_name",
            "line_no",
            "reason",
            "field_count",
            field_no,
            "line_text",
        )
    )


def format_line() -> Column:
    """Serialize a parcel's 55 fields as a delivery-format line. Most values are 0 and skip the string cast."""
    fields = [
        f"IF({name} = 0, '0', coalesce(string({name}), ''))" for name in LINE_FIELDS
    ]
    return expr(f"concat_ws(',', {', '.join(fields)})")
