"""Top-N selection and deduplication by key.

Spark plans a row number with an upper bound as a group limit that also runs before the shuffle.
Each task therefore shuffles at most that many rows per key, regardless of skew, and unused
columns are still pruned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from smeltery.operators.frames import aggregate_by_key
from smeltery.operators.sieve import split_by_bloom_filter
from smeltery.runtime.sizes import is_small

# Events are ordered by event time, with the id as a tiebreaker.
EVENT_ORDER = ("event_time", "id")


def first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.selectExpr("*", f"{rank_expr} AS {rank_col}").filter(
        f"{rank_col} <= {limit:d}"
    )


def first_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return first_rows(rows, keys, order, 1, "_rank").drop("_rank")


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest row per key, sorting by ``order`` descending with nulls last."""
    return first_by_key(rows, keys, [f"{name} DESC" for name in order])


def latest_of_rare_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_by_key`, but optimised for stored data with few duplicate keys.

    Scans the input three times. Shuffles likely duplicates in full and only key hashes otherwise.
    """
    if is_small(rows):
        return latest_by_key(rows, keys, order)
    key_hash = f"xxhash64({', '.join(keys)})"
    counts_df = aggregate_by_key(
        rows.selectExpr(f"{key_hash} AS _digest"), ["_digest"], _rows="count(*)"
    )
    candidates_df, unique_df = split_by_bloom_filter(
        rows, [key_hash], counts_df.filter("_rows > 1"), ["_digest"]
    )
    return unique_df.unionByName(latest_by_key(candidates_df, keys, order))


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows by ``id``, assuming duplicates are exact copies."""
    return first_by_key(rows, ["id"], ["id"])
