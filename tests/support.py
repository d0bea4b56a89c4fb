"""Helpers for comparing results and for finding the shared test tables."""

import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from closebook.definitions import definition

Rows = list[dict]


def shared_tables_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor, such as 'sf0.01'."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def query(source: str, sql: str) -> Rows:
    """Run SQL in DuckDB against the tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_reference_query(name: str, source: str) -> Rows:
    """Run the named SQL definition against the tables in a source directory."""
    return query(source, definition(name))


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order. Floats use a tolerance; other values must be equal."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)}, expected {list(wanted)}"
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(None if isinstance(value, float) else value) for value in row.values()
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]
