"""Helpers for comparing Spark results with DuckDB queries over the same data folder."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill import registry

REFERENCE_SQL = registry.load_reference_sql()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW \"{path.stem}\" AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows in a sort order that is robust to floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        float_values = [value + 0.0 for value in row if isinstance(value, float)]
        return exact_values, [f"{value:.6e}" for value in float_values], float_values

    columns = [
        c.cast(pa.int64()) if pa.types.is_temporal(c.type) else c
        for c in _cast_dates_to_int(table)
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _cast_dates_to_int(table: pa.Table) -> list[pa.ChunkedArray]:
    return [
        c.cast(pa.int32()) if pa.types.is_date(c.type) else c for c in table.columns
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).split("[")[0].removeprefix("large_")) for f in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(REFERENCE_SQL[query_name], data_dir))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in Spark's sort order, as tuples or, for one column, scalars."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]
