"""Tests for bootstrapping a streaming job's state from the landed rows."""

from smeltery.plans.bronze.replica import JobState
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source
from tests.made_up import write_source
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


def test_state_bootstrap_deduplicates_without_full_shuffle(
    cluster, tmp_path, monkeypatch
):
    landed_rows = [
        {"id": row.id, "src": row.payload}
        for row in make_wide_df(cluster, 3000).collect()
    ]
    source = Source(
        cluster, write_source(tmp_path, {"detections": landed_rows + landed_rows[:40]})
    )
    shuffle_bytes, original_write = [], Layout.write

    def measure_and_write(layout, df, location):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_write(layout, df, location)

    monkeypatch.setattr(Layout, "write", measure_and_write)
    with Warehouse(cluster).transaction() as txn:
        JobState(source, "state", ["detections"]).open(txn)
    state_rows = txn.read("state/detections").select("id", "src").collect()
    assert sorted(state_rows) == sorted((row["id"], row["src"]) for row in landed_rows)
    assert 0 < sum(shuffle_bytes) < 0.2 * 3000 * ROW_BYTES
