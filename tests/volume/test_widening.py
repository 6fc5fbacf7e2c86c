"""Tests for the shuffle volume of adding a column to a Bronze table."""

from smeltery.plans.bronze.evolution import bronze_schema_evolution
from smeltery.plans.bronze.replica import Replica
from tests.made_up import change, write_source
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


def test_schema_evolution_does_not_shuffle_unchanged_rows(
    cluster, tmp_path, monkeypatch
):
    landed_rows = [
        {"id": row.id, "src": row.payload}
        for row in make_wide_df(cluster, 3000).collect()
    ]
    records = [change("sensors", 1, "u", 1, id="7", band="x")]
    source_dir = write_source(tmp_path, {"sensors": landed_rows}, records)
    shuffle_bytes, original_widen = [], Replica.widen

    def measure_and_widen(replica, txn, table_name, df, added_columns):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_widen(replica, txn, table_name, df, added_columns)

    monkeypatch.setattr(Replica, "widen", measure_and_widen)
    rows = (
        bronze_schema_evolution(cluster, source_dir)
        .select("id", "field_value")
        .collect()
    )
    assert sorted(rows) == sorted(
        (str(n), "x" if n == 7 else None) for n in range(3000)
    )
    assert 0 < sum(shuffle_bytes) < 0.2 * 3000 * ROW_BYTES
