"""Row numbers and exact percentiles within groups of any size.

``order`` arguments follow the rules of :func:`smeltery.operators.running.add_running_totals`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import null_safe_join
from smeltery.operators.latest import first_rows
from smeltery.operators.running import MergeableAggregate, add_running_totals
from smeltery.runtime.scratch import materialise_for_reuse

# Spark applies larger per-group limits only after the shuffle.
_MAX_GROUP_LIMIT = 1000


def descending_sort_keys(numeric_expr: str) -> list[str]:
    """Return ascending sort keys equivalent to ``numeric_expr DESC NULLS LAST``."""
    return [f"({numeric_expr}) IS NULL", f"-({numeric_expr})"]


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``."""
    return with_columns(
        _add_position(materialise_for_reuse(df), keys, order), position="int(position)"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``."""
    if limit <= _MAX_GROUP_LIMIT:
        return first_rows(df, keys, order, limit, "position")
    top_df = _add_position(materialise_for_reuse(df), keys, order).filter(
        f"position <= {limit:d}"
    )
    return with_columns(top_df, position="int(position)")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one column per percentile for each group with non-null values. Requires ``id``.

    Percentile ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n / 100)`` (nearest
    rank). Spark's built-in exact percentiles would load a whole group into one task's memory.
    """
    values_df = df.select(*keys, value_col, "id").filter(f"{value_col} IS NOT NULL")
    counts_df = aggregate_by_key(values_df, keys, _size="count(*)")
    ranked_df = null_safe_join(
        _add_position(values_df, keys, [value_col, "id"]), counts_df, keys, "inner"
    )
    percentile_exprs = {
        name: f"max({value_col}) FILTER (WHERE position = ({percentile} * _size + 99) div 100)"
        for name, percentile in percentiles.items()
    }
    return aggregate_by_key(ranked_df, keys, **percentile_exprs)


def _add_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    running_df = add_running_totals(
        df, keys, order, {"position": MergeableAggregate("sum", "1")}
    )
    return with_columns(running_df, position="coalesce(position, 0) + 1")
