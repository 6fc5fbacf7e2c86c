"""Tests for table lookups with a key set that is too large to broadcast."""

from smeltery.sinks.indexes import lookup_rows_by_column
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Warehouse
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


def test_lookup_does_not_shuffle_unmatched_rows(cluster):
    with Warehouse(cluster).transaction() as txn:
        txn.replace(
            Layout("keyed", key=("id",)),
            make_wide_df(cluster, 10_000, "id div 4 AS owner"),
        )
        lookup_keys_df = cluster.range(60).selectExpr("nullif(id % 30, 0)")
        matched_df = lookup_rows_by_column(txn, "keyed", "owner", lookup_keys_df)
        assert measure_shuffle_bytes(matched_df) < 0.2 * 10_000 * ROW_BYTES
        assert sorted(int(row.id) for row in matched_df.collect()) == list(
            range(4, 120)
        )
