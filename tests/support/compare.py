"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.statements import plain_sql


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = sorted(to_rows(actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's plain SQL equivalent."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, plain_sql(query))
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if not actual_col.equals(expected_col):
            for i, pair in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert _values_match(
                    *pair
                ), f"{name} is not {pair[1]} in {to_rows(actual)[i]}"


def _sort_table(table: pa.Table) -> pa.Table:
    types = dict(zip(table.column_names, table.schema.types))
    sortable_cols = [name for name in types if not pa.types.is_list(types[name])]
    sort_cols = sorted(
        sortable_cols, key=lambda name: pa.types.is_floating(types[name])
    )
    return table.sort_by([(name, "ascending") for name in sort_cols])


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"[{t.value_type}]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors do not reorder rows."""
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
