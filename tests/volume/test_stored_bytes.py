"""Tests that large tables of random IDs compress to near their entropy limit."""

import pytest

from smeltery.plans.bronze.replica import build_keyed_layout
from smeltery.runtime.sizes import estimate_input_bytes
from smeltery.sinks.warehouse import Warehouse
from tests.volume.measuring import ROW_BYTES, make_wide_df


@pytest.mark.parametrize("layout", [build_keyed_layout("state", "rows")])
def test_state_and_upsert_logs_use_strong_compression(cluster, layout):
    stored_df = Warehouse(cluster).store(layout, make_wide_df(cluster, 5000))
    assert stored_df.count() == 5000
    assert estimate_input_bytes(stored_df) < 0.7 * 5000 * ROW_BYTES
