"""Helpers for order-insensitive result comparison and building small inputs from Python rows."""

import contextlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.schemas import INPUT_TABLES
from newsloom.sources.tables import Tables
from newsloom.sources.versions import Manifest, Output


def assert_same_rows(actual_df: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = actual_df.toArrow()
    if isinstance(expected, list):
        assert all(set(actual.column_names) <= row.keys() for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    nested_cols = {
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in float_cols | nested_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for name in actual.column_names:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n{str(actual_row)[:1500]}\n{str(expected_row)[:1500]}"
            )


def arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(INPUT_TABLES.get(schema, schema), rows))


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(INPUT_TABLES[name], rows), path)


def make_tables(spark, data_dir: Path, **rows) -> Tables:
    """Create all input tables in `data_dir`. Tables not given in `rows` are empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return Tables(spark, str(data_dir))


def evaluate_column_function(
    spark, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    df = make_df(spark, f"no int, value {data_type}", enumerate(values)).coalesce(1)
    results = df.select("no", function(df["value"]).alias("result")).toArrow()
    return results.sort_by("no")["result"].to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all columns by default) as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or "*").collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().executedPlan().toString()


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written so far in this local session."""
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )
    return executor_source.metricRegistry().counter("shuffleBytesWritten").getCount()


def read_published_lines(manifest: Manifest, output: Output) -> list:
    """Parse the JSON Lines part files in the directories the manifest lists for `output`."""
    files = [
        file
        for folder in manifest.folders(output)
        for file in Path(folder).rglob("part-*")
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def replay(index: dict, files: list[Path]) -> dict:
    """Apply bulk-load files to a copy of `index`, reading each separately like a search server."""
    index = dict(index)
    for file in files:
        lines = map(json.loads, file.read_bytes().splitlines())
        for action in lines:
            if "delete" in action:
                index.pop(action["delete"]["_id"], None)
            else:
                index[action["index"]["_id"]] = next(lines)
    return index


@contextlib.contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
