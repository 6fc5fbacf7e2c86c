"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table


def run_sql(source_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in a source directory registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(source_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return pa.table(conn.sql(sql))


def to_arrow_table(rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with timezone-naive UTC timestamps."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to tuples, sorted by their non-float values and then by their float values."""
    tuples = zip(*(column.to_pylist() for column in to_arrow_table(rows).columns))
    return sorted(tuples, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_is_close, actual_rows, expected_rows)
    ):
        counts = Counter(map(_format_rounded_row, actual_rows)), Counter(
            map(_format_rounded_row, expected_rows)
        )
        extra = list(counts[0] - counts[1])
        missing = list(counts[1] - counts[0])
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected_rows)}\n"
            f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def _is_close(row: tuple, other: tuple) -> bool:
    return row == other or all(
        (
            math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
            if isinstance(left, float) and isinstance(right, float)
            else left == right
        )
        for left, right in zip(row, other)
    )


def _format_rounded_row(row: tuple) -> str:
    return repr(
        [f"{value:.7g}" if isinstance(value, float) else str(value) for value in row]
    )
