"""Point-in-time (as-of) joins between facts and the history of their keys.

Joining on ``history.time <= fact.time`` pairs every fact with all prior history for its key.
Instead, facts and history are sorted into one timeline per key and aggregated in one pass as
running totals. This spreads a skewed key, or even a single skewed timestamp, across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smeltery.operators.frames import union_all
from smeltery.operators.latest import EVENT_ORDER
from smeltery.operators.running import (
    MergeableAggregate,
    MergeableAggregates,
    merge_totals,
    add_running_totals,
)
from smeltery.runtime.sizes import is_small


def totals_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    aggregates: MergeableAggregates,
    time: str = "event_time",
) -> DataFrame:
    """Add to each fact the aggregates of its key's history at or before the fact's ``time``.

    Facts require ``id`` and history requires ``event_time``. Aggregates are null where no history
    matches; null keys and timestamps never match. Every fact is returned exactly once.
    """
    events_df = history_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "event_time"))
    )
    events_df = events_df.selectExpr(
        *keys,
        "event_time AS _at",
        *(f"{agg.value} AS {name}" for name, agg in aggregates.items()),
    )
    if not is_small(events_df):
        events_df = merge_totals(events_df, [*keys, "_at"], aggregates)
    timeline_df = union_all(
        [
            facts_df.selectExpr(
                "*", f"{time} AS _at", "true AS _is_fact", "xxhash64(id) AS _tie"
            ),
            events_df.selectExpr(
                "*", "false AS _is_fact", f"xxhash64({', '.join(keys)}, _at) _tie"
            ),
        ]
    )
    running_aggs = {
        name: MergeableAggregate(agg.merge, name) for name, agg in aggregates.items()
    }
    running_df = add_running_totals(
        timeline_df, keys, ["_at", "_is_fact", "_tie"], running_aggs
    )
    return running_df.filter("_is_fact").drop("_at", "_is_fact", "_tie")


def asof_join(
    facts_df: DataFrame,
    keys: Sequence[str],
    time: str = "event_time",
    **histories: DataFrame,
) -> DataFrame:
    """Add each history's latest row at or before the fact's ``time`` as a struct column.

    Each history needs the key columns, ``event_time`` and ``id`` as a tiebreaker; any other columns
    are included in the struct. Duplicate rows are allowed. All histories are joined in one pass.
    """
    struct_dfs = []
    for name, history_df in histories.items():
        value_cols = [
            column
            for column in history_df.columns
            if column not in (*keys, *EVENT_ORDER)
        ]
        struct_expr = f"struct({', '.join([*EVENT_ORDER, *value_cols])})"
        struct_dfs.append(
            history_df.selectExpr(*keys, "event_time", f"{struct_expr} AS {name}")
        )
    latest_aggs = {name: MergeableAggregate("max", name) for name in histories}
    return totals_as_of(facts_df, union_all(struct_dfs), keys, latest_aggs, time)
