"""Tests for the storage size of a transaction's intermediate tables."""

from smeltery.runtime.sizes import estimate_input_bytes
from smeltery.sinks.warehouse import Warehouse
from tests.volume.measuring import make_wide_df


def test_intermediate_tables_use_stronger_compression_in_transaction(cluster):
    with Warehouse(cluster).transaction():
        bytes_in_txn = estimate_input_bytes(make_wide_df(cluster, 5000))
    assert bytes_in_txn < 0.7 * estimate_input_bytes(make_wide_df(cluster, 5000))
