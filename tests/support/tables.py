"""Build, read and compare small tables."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spanlake.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name, rows):
    """Build a source table from dicts. `ord` defaults to the row index, `project` to "p" and other columns to null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [{"ord": i, "project": "p", **row} for i, row in enumerate(rows)], schema
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder, **rows):
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return Tables(folder)


def write_archive(folder, files):
    """Write files by relative path. Content that is not text or bytes is written as JSON."""
    for path, content in files.items():
        payload = (
            content
            if isinstance(content, str | bytes)
            else json.dumps(content, indent=1)
        )
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(
            payload.encode() if isinstance(payload, str) else payload
        )
    return folder


def read_files(folder):
    """Read all files under a folder recursively and return their text, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in folder.rglob("*")
        if path.is_file()
    }


class Tables:
    """A folder of source tables. Attributes such as `tables.spans` are lists of rows, sorted by `ord` if present."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(
            self,
            name,
            [
                SimpleNamespace(**row)
                for row in sorted(rows, key=lambda row: row.get("ord", 0))
            ],
        )
        return getattr(self, name)

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return pa.table(connection.sql(statement))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, converting timestamps to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def evaluate_expression(spark, expression, texts):
    """Evaluate a column expression on each input string and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [
        value
        for (value,) in collect_rows(
            df.select(expression(F.col("text")).alias("value"))
        )
    ]


def get_physical_plan(rows):
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        return [
            (
                f"{value + 0.0:.4e}"
                if isinstance(value, float)
                else str(value) + type(value).__name__
            )
            for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-7)
        return left == right

    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
