"""Tests that incremental updates produce the same tables as a full rebuild."""

from itertools import count

import pytest
from smeltery.plans.gold.tables import GOLD_VIEWS
from smeltery.specification import load_sql
from smeltery.streaming.monitors import stream_unit_positions
from tests import made_up
from tests.made_up import at

CURRENT_GOLD_SQL = {name: load_sql(f"gold_{name}", "current") for name in GOLD_VIEWS}

# Keep batches small so a missed update is not masked by another change recomputing the same row.
BATCHES = (
    (8, ["weather_events", "users"]),
    (6, ["cyber_ew_events", "regions", "detections"]),
    (5, ["sensors", "units", "weapons", "commands"]),
    (
        9,
        [
            "unit_status_updates",
            "supply_status",
            "engagement_events",
            "targets",
            "alerts",
        ],
    ),
)


def test_positions_handle_late_and_repeated_changes_without_rereading_landed_files(
    spark, tmp_path
):
    landed_rows = [
        {"id": f"r{hour}", "unit_id": "u", "event_time": at(hour)} for hour in (1, 2)
    ]
    source_dir = made_up.write_source(tmp_path, {"unit_status_updates": landed_rows})
    offsets = count()

    def apply_change_and_get_status_id(op, ts_ms, status_id, hour):
        row = {"id": status_id, "unit_id": "u", "event_time": at(hour)}
        record = made_up.change("unit_status_updates", next(offsets), op, ts_ms, **row)
        made_up.append_change_records(source_dir, [record])
        return (
            stream_unit_positions(spark, source_dir, str(tmp_path / "out"))
            .first()
            .status_id
        )

    assert apply_change_and_get_status_id("u", 1, "r2", 0) == "r1"
    assert apply_change_and_get_status_id("c", 2, "r5", 5) == "r5"
    assert apply_change_and_get_status_id("c", 3, "r4", 4) == "r5"

    for file in (tmp_path / "unit_status_updates.parquet").iterdir():
        file.write_bytes(b"made unreadable for this test")
    assert apply_change_and_get_status_id("d", 9, "r7", 7) == "r5"
    assert apply_change_and_get_status_id("c", 8, "r7", 7) == "r5"
    assert apply_change_and_get_status_id("c", 9, "r6", 6) == "r6"


def test_late_bronze_file_is_applied_but_cdc_takes_precedence(spark, tmp_path):
    table = "unit_status_updates"
    output_dir = str(tmp_path / "out")
    delete_record = made_up.change(table, 1, "d", 1, id="r4")
    source_dir = made_up.write_source(
        tmp_path, {table: [{"id": "r1", "unit_id": "u1"}]}, [delete_record]
    )

    def run_and_get_unit_ids():
        return sorted(
            row.unit_id
            for row in stream_unit_positions(spark, source_dir, output_dir).collect()
        )

    assert run_and_get_unit_ids() == ["u1"]
    made_up.append_bronze_rows(
        source_dir, table, [{"id": f"r{n}", "unit_id": f"u{n}"} for n in (1, 2, 2, 4)]
    )
    made_up.append_change_records(
        source_dir, [made_up.change(table, 2, "c", 1, id="r3", unit_id="u3")]
    )
    assert run_and_get_unit_ids() == ["u1", "u2", "u3"]
