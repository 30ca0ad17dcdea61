"""Test helpers for building small tables and comparing results."""

import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.schema import (
    CLASS_COUNT,
    CLASSES,
    FEATURES,
    FLAGS,
    LABEL,
    MEASURES,
    TABLE_SCHEMAS,
)

START_TIME = datetime(2025, 1, 6, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START_TIME`` (a Monday at 00:00 UTC)."""
    return START_TIME + timedelta(hours=hours)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``arrow_table`` as a DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_to_inbox(inbox: Path, name: str, rows: list[dict]) -> None:
    """Write rows of the named table to a new Parquet file in the inbox directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        inbox / f"delivery-{len(list(inbox.iterdir()))}.parquet",
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_valid_examples(data_dir: str) -> dict[int, tuple[list[int], int]]:
    """Return ``(features, label)`` by parcel ID for parcels with a valid label and no null features."""
    examples = {
        row["parcel_id"]: ([*map(row.get, FEATURES)], row[LABEL])
        for row in read_table_rows(data_dir, "parcels")
    }
    return {
        parcel_id: (values, label)
        for parcel_id, (values, label) in examples.items()
        if label in CLASSES and None not in values
    }


def make_feature_row(wilderness: int = 1, soil: int = 1, **columns) -> dict:
    """Build a row with valid values for all 54 features, overridden or extended by ``columns``."""
    flags = {
        **dict.fromkeys(FLAGS, 0),
        f"wilderness_area_{wilderness}": 1,
        f"soil_type_{soil}": 1,
    }
    return {**dict.fromkeys(MEASURES, 100), **flags, **columns}


def make_noisy_rows(count: int = 240) -> list[tuple[list[int], int]]:
    """Generate noisy rows with extreme values, two identical flags, a category, a constant and duplicate rows."""
    rng = Random(3)
    rows = []
    for _ in range(count):
        height = rng.choice([*range(-20, 20), -(2**31), 2**31 - 1, 70_000, -70_000])
        flag = rng.randrange(2)
        category = rng.randrange(6)
        label = 1 + (height > 3) + 2 * (category in (1, 4)) + flag * (height < -8) * 3
        rows.append(
            (
                [height, flag, flag, category, 9],
                label if rng.random() < 0.8 else rng.randint(1, 7),
            )
        )
    return rows + rows[:20]


def make_examples_df(spark: SparkSession, rows, subsets=None) -> DataFrame:
    """Build a DataFrame of training examples from ``(features, label)`` pairs."""
    columns = {
        "example_no": range(len(rows)),
        "features": pa.array([values for values, _ in rows], pa.list_(pa.int32())),
        LABEL: pa.array([label for _, label in rows], pa.int32()),
        "subset": pa.array(subsets or ["train"] * len(rows), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_tree_node_rows(run_id: int, shape) -> list[dict]:
    """Build ``tree_nodes`` rows from a nested shape: a class label or ``(feature_no, rule, gain, left, right)``.

    A rule is a threshold or the list of categories routed to the left child. The n-th leaf has n + 1 rows of its
    own class and one row of the next class.
    """
    nodes = []

    def add_subtree(subtree) -> dict:
        node = {"run_id": run_id, "node_no": len(nodes), "impurity": 0.5}
        nodes.append(node)
        if isinstance(subtree, int):
            counts = [0] * CLASS_COUNT
            counts[subtree - 1], counts[subtree % CLASS_COUNT] = (
                2 + sum(other.get("gain") == -1 for other in nodes),
                1,
            )
            rule = (-1, [], -1)
            gain = -1.0
            children = (-1, -1)
        else:
            feature_no, values, gain, *child_shapes = subtree
            left, right = map(add_subtree, child_shapes)
            counts = [
                a + b for a, b in zip(left["class_counts"], right["class_counts"])
            ]
            num_categories = {54: 4, 55: 40}.get(feature_no, -1)
            rule = (
                feature_no,
                values if num_categories > 0 else [values],
                num_categories,
            )
            children = left["node_no"], right["node_no"]
        node.update(
            prediction=1.0 + counts.index(max(counts)),
            class_counts=counts,
            raw_count=sum(counts),
            gain=gain,
            left_child=children[0],
            right_child=children[1],
            split_rule=dict(zip(("feature_no", "left_values", "num_categories"), rule)),
        )
        return node

    add_subtree(shape)
    return nodes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Arrays and structs are also converted to tuples."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    values = [result[column].to_pylist() for column in columns or result.column_names]
    return sorted((_normalize_value(list(row)) for row in zip(*values)), key=_sort_key)


def _is_close(found, expected) -> bool:
    if isinstance(found, tuple) and isinstance(expected, tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    assert len(found) == len(expected)
    for found_row, expected_row in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(found_row, expected_row), f"{found_row} != {expected_row}"
