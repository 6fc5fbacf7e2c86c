"""Tests for the shuffle and storage volume of streaming job state. All rows are synthetic."""

import hashlib

from smeltery.plans.bronze.replica import JobState
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source
from smeltery.streaming.monitors import stream_unit_positions
from tests.comparing import to_sorted_tuples
from tests.made_up import at, change, write_source
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes


def generate_random_hex(seed: object, length: int = ROW_BYTES) -> str:
    return hashlib.shake_128(str(seed).encode()).hexdigest(length // 2)


def test_only_changes_with_conflicting_keys_are_shuffled(
    cluster, tmp_path, monkeypatch
):
    def make_sensor_change(offset, op, ts_ms, sensor_id, src):
        return change("sensors", offset, op, ts_ms, id=sensor_id, src=src)

    initial_records = [
        make_sensor_change(0, "u", 5, "kept", "first"),
        make_sensor_change(1, "d", 5, "gone", None),
    ]
    replayed_record = make_sensor_change(2, "u", 5, "again", "once")
    conflicting_records = [
        make_sensor_change(3, "u", 4, "kept", "late"),
        make_sensor_change(4, "c", 4, "gone", "late"),
        make_sensor_change(5, "d", 1, "landed", "dropped"),
        make_sensor_change(6, "u", 7, "twice", "loses"),
        make_sensor_change(7, "u", 7, "twice", "wins"),
        make_sensor_change(7, "u", 7, "twice", "wins"),
    ]
    new_records = [
        make_sensor_change(10 + n, "c", 6, f"new {n}", generate_random_hex(n))
        for n in range(3000)
    ]
    records = [*initial_records, replayed_record, *conflicting_records, *new_records]
    source = Source(
        cluster, write_source(tmp_path, {"sensors": [{"id": "landed"}]}, records)
    )
    state = JobState(source, "state", ["sensors"])
    warehouse = Warehouse(cluster)
    shuffle_bytes, original_write = [], Layout.write

    def measure_and_write(layout, df, location):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_write(layout, df, location)

    def apply_batch_and_get_delta(predicate: str) -> list[tuple]:
        with warehouse.transaction() as txn:
            with envelopes.opened(source.records.filter(predicate)) as batch:
                delta_df = state.apply(txn, batch, state.open(txn))["sensors"]
        return sorted(map(tuple, delta_df.select("id", "src", "_change").collect()))

    apply_batch_and_get_delta("record_offset <= 2")
    monkeypatch.setattr(Layout, "write", measure_and_write)
    expected = [(f"new {n}", generate_random_hex(n), "update") for n in range(3000)]
    expected += [("landed", "dropped", "delete"), ("twice", "wins", "update")]
    assert apply_batch_and_get_delta("record_offset >= 2") == sorted(expected)
    assert 0 < sum(shuffle_bytes) < 0.2 * 3000 * ROW_BYTES


def test_state_preserves_row_locality_for_compression(cluster, tmp_path):
    landed_rows = [
        {"id": generate_random_hex(-n, 16), "target_id": generate_random_hex(n // 4)}
        for n in range(60_000)
    ]
    source = Source(cluster, write_source(tmp_path, {"detections": landed_rows}))
    with Warehouse(cluster).transaction() as txn:
        JobState(source, "state", ["detections"]).open(txn)
    assert txn.read("state/detections").count() == 60_000
    assert txn.size("state/detections") < 15_000 * ROW_BYTES


def test_large_batch_falls_back_to_older_event_when_latest_is_retracted(
    cluster, tmp_path
):
    table = "unit_status_updates"

    def make_status_row(
        status_id: str, unit_id: str | None, hour: int, status: str = "old"
    ) -> dict:
        return {
            "id": status_id,
            "unit_id": unit_id,
            "event_time": at(hour),
            "status": status,
        }

    landed_rows = [
        make_status_row(f"{unit_id}{hour}", unit_id, hour)
        for unit_id in "abcdef"
        for hour in (1, 2)
    ]
    changes = [
        ("d", make_status_row("a2", "a", 2)),
        ("u", make_status_row("b2", "b", 0)),
        ("u", make_status_row("c2", None, 2)),
        ("u", make_status_row("d2", "d", 2, "corrected")),
        ("u", make_status_row("e1", "e", 3, "corrected")),
        ("d", make_status_row("f1", "f", 1)),
        ("c", make_status_row("g1", "g", 1, "new")),
    ]
    records = [change(table, n, op, 1, **row) for n, (op, row) in enumerate(changes)]
    positions_df = stream_unit_positions(
        cluster, write_source(tmp_path, {table: landed_rows}, records)
    )
    assert to_sorted_tuples(positions_df.select("status_id", "status")) == [
        ("a1", "old"),
        ("b1", "old"),
        ("c1", "old"),
        ("d2", "corrected"),
        ("e1", "corrected"),
        ("f2", "old"),
        ("g1", "new"),
    ]
