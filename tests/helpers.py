"""Helpers for comparing results and building small test inputs."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def connect(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def arrow_table(rows, schema):
    """Build an Arrow table with a DDL schema from tuples or dicts. Dicts may omit columns."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def frame(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def evaluate(spark, expression, values, dtype="string"):
    """Evaluate an expression over the column `value` and return the results in input order."""
    df = frame(spark, enumerate(values), f"id int, value {dtype}").repartition(2)
    return [
        result
        for _, result in sorted(
            df.select("id", expression).collect(), key=lambda row: row.id
        )
    ]


def assert_same_rows(actual, expected):
    """Assert that two collections of rows are equal, ignoring order. Floats are compared to 12 significant digits."""
    actual, expected = (
        Counter(tuple(map(_normalise_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (sorted(unexpected, key=repr)[:3], sorted(missing, key=repr)[:3]) == ([], [])


def assert_matches_sql(df, connection, sql):
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def read_output_lines(output_dir):
    """Read the lines of all part files in a directory and its subdirectories, in path order."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line.decode()
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def chat_line(assistant="Desil Nasional: 3", user="A family.", system="Assess it."):
    """Build a valid JSONL corpus line from synthetic chat messages."""
    contents = {"system": system, "user": user, "assistant": assistant}
    messages = [
        {"role": role, "content": content} for role, content in contents.items()
    ]
    return json.dumps({"messages": messages}, ensure_ascii=False)


def list_scratch_tables(spark):
    """Return the directories of all existing scratch tables."""
    return {
        marker.parent
        for marker in Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "rowprose-*/*/_SUCCESS"
        )
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the total shuffle records written for a collected DataFrame. Adaptive execution must be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalise_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
