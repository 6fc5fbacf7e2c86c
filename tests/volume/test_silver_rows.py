"""Tests for the shuffle volume of building Silver rows."""

from smeltery.model.tables import TABLES
from smeltery.plans.silver.validation import build_silver_rows
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


def test_full_rows_are_shuffled_only_for_duplicates_and_rejects(cluster):
    table = TABLES["sensors"]
    non_key_columns = {
        name: data_type for name, data_type in table.columns.items() if name != "id"
    }
    null_exprs = [
        f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in non_key_columns.items()
    ]
    df = make_wide_df(cluster, 10_000, *null_exprs).union(
        make_wide_df(cluster, 99, *null_exprs)
    )
    df = df.withColumn("sensor_type", df.payload)
    silver_df = build_silver_rows(table, df, make_wide_df(cluster, 50))
    assert measure_shuffle_bytes(silver_df) < 0.2 * 10_000 * ROW_BYTES
    assert sorted(int(row.id) for row in silver_df.collect()) == list(range(50, 10_000))
