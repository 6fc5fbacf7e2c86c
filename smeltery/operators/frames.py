"""Helpers for transforming DataFrames with SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_optional_filters(df: DataFrame, /, **filters: str | None) -> DataFrame:
    """Apply equality filters, skipping any whose value is None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df
