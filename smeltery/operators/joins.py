"""Joins on potentially skewed keys. None forces a table broadcast: Spark decides by size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from smeltery.operators.sieve import split_by_bloom_filter
from smeltery.runtime.sizes import is_small


def lookup_join(
    left: DataFrame, right: DataFrame, on: str, key: str = "id", how: str = "inner"
) -> DataFrame:
    """Join on ``left[on] == right[key]``, adding the remaining columns of ``right``.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides are shuffled
    for this join alone. Reusing the partitioning of an adjacent aggregate or window silently
    disables that, so the join uses derived key expressions, which match no existing partitioning.
    """
    template = (
        "~{}"
        if isinstance(right.schema[key].dataType, IntegralType)
        else "concat({}, '')"
    )
    condition = expr(f"{template.format(on)} = {template.format('_key')}")
    return left.join(right.withColumnRenamed(key, "_key"), condition, how).drop("_key")


def semi_join(left: DataFrame, right: DataFrame, on: str, key: str = "id") -> DataFrame:
    """Return the rows of ``left`` whose ``on`` value appears in ``right[key]``."""
    return lookup_join(left, right.select(key).distinct(), on, key, "left_semi")


def approx_semi_join(
    left: DataFrame, right: DataFrame, on: str, key: str = "id"
) -> DataFrame:
    """Return a superset of the :func:`semi_join` result without shuffling ``left``.

    This pre-filters a later join. If ``right`` is small enough to broadcast, all rows are returned.
    """
    return (
        left if is_small(right) else split_by_bloom_filter(left, [on], right, [key])[0]
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on key columns with the same names, treating nulls as equal, as GROUP BY does."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, whose keys must be unique.

    Spark pushes a later :func:`semi_join` below an outer join and an explode, but not below an
    anti join or a filter. Using the former lets a selective caller discard rows before the shuffle.
    """
    joined_df = null_safe_join(
        left, right.selectExpr(*keys, "true AS _listed"), keys, "left"
    )
    unmatched_df = joined_df.selectExpr(
        "*", "explode(if(_listed, NULL, array(1))) AS _once"
    )
    return unmatched_df.drop("_listed", "_once")
