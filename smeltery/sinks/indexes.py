"""Secondary indexes for selective lookups on large keyed tables without a full scan.

An *index* is a copy of a table, bucketed by the lookup column and committed together with the
table. It is built when a transaction first queries a table larger than one bucket by that column,
and is maintained by :func:`upsert`. Bulk transactions build no indexes, since they would scan them
in full anyway.
"""

import threading

from pyspark.sql import DataFrame

from smeltery.operators.changelog import compute_delta, drop_deletes
from smeltery.operators.joins import null_safe_join, lookup_join, approx_semi_join
from smeltery.runtime.scratch import materialise, materialise_for_reuse
from smeltery.runtime.session import run_concurrently
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import (
    INDEX_PREFIX,
    Transaction,
    Snapshot,
    compute_bucket_count,
)
from smeltery.sources.tables import Tables

_index_build_lock = threading.Lock()


def get_layer_tables(snapshot: Snapshot, layer: str) -> Tables:
    """Return a layer's keyed tables, addressed by name without the layer prefix."""
    return Tables(
        lambda name: snapshot.read(f"{layer}/{name}"),
        matching=lambda name, *args: lookup_rows_by_column(
            snapshot, f"{layer}/{name}", *args
        ),
    )


def lookup_rows_by_column(
    snapshot: Snapshot, name: str, column: str, keys_df: DataFrame
) -> DataFrame:
    """Return the rows of a keyed table whose ``column`` is in the single-column ``keys_df``."""
    lookup_table = _resolve_lookup_table(snapshot, name, column)
    keys_df = materialise_for_reuse(keys_df.toDF("id").distinct())
    df = snapshot.in_buckets(
        lookup_table, snapshot.buckets_of(lookup_table, keys_df)
    ).read(lookup_table)
    return lookup_join(
        approx_semi_join(df, keys_df, column), keys_df, column, how="left_semi"
    )


def upsert(txn: Transaction, layout: Layout, delta_df: DataFrame) -> DataFrame:
    """Run :meth:`Transaction.upsert` on a last-write-wins table and update any indexes on it."""
    snapshot = txn.frozen()
    upserted_df = txn.upsert(layout, delta_df)
    indexes = [
        txn.tables[name].layout for name in txn.names(f"{INDEX_PREFIX}/{layout.name}/")
    ]
    if indexes:
        candidates_df = lookup_rows_by_column(
            snapshot, layout.name, layout.key[0], upserted_df.select(layout.key[0])
        )
        old_df = materialise(
            null_safe_join(candidates_df, upserted_df, layout.key, "left_semi")
        )

        def update_index(index: Layout) -> None:
            txn.upsert(
                index, compute_delta(old_df, drop_deletes(upserted_df), index.key)
            )

        run_concurrently(txn.spark, update_index, indexes)
    return upserted_df


def _resolve_lookup_table(snapshot: Snapshot, name: str, column: str) -> str:
    """Return the table or index name to query by ``column``, building the index if needed."""
    layout = snapshot.tables[name].layout
    index_name = f"{INDEX_PREFIX}/{name}/{column}"
    if layout.bucketed_by == column:
        return name
    with _index_build_lock:
        can_build = (
            index_name not in snapshot
            and isinstance(snapshot, Transaction)
            and not snapshot.is_bulk
        )
        if can_build and compute_bucket_count(snapshot.spark, snapshot.size(name)) > 1:
            key = tuple(dict.fromkeys([column, *layout.key]))
            index_layout = Layout(
                index_name, sort=(column,), key=key, bucketed_by=column
            )
            snapshot.replace(index_layout, snapshot.read(name))
        return index_name if index_name in snapshot else name
