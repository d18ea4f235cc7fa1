"""Helpers for comparing Spark results with each other and with DuckDB, as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet extract in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        rows_match = got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
        assert rows_match, f"{got} != {wanted}"


def rows_of(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table, or a list of tuples or dicts to a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    tuples = (tuple(row.values() if isinstance(row, dict) else row) for row in rows)
    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def values_of(df: DataFrame, column_name: str) -> list:
    """Return the sorted values of one column."""
    return sorted((row[column_name] for row in df.collect()), key=sort_key)


def sort_key(value) -> tuple:
    """Return a sort key that matches Spark's ascending order: nulls first and NaNs last."""
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
