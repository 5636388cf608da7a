"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only the given columns, as sorted tuples. Lists are converted to tuples."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows) -> list[tuple]:
    return sorted(map(_lists_to_tuples, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def run_sql(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def _lists_to_tuples(value):
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
