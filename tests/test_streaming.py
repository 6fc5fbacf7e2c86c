"""Tests that streaming results are unaffected by batch boundaries, restarts and replays."""

import shutil
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.model.tables import TABLES
from smeltery.plans.bronze.evolution import bronze_schema_evolution
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.streams import StreamOptions
from smeltery.specification import load_sql, resolve_placeholders
from smeltery.streaming import batches, bronze, monitors, realtime
from smeltery.streaming.mart_import import import_marts
from tests import made_up
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql
from tests.made_up import at, change

ONE_FILE_PER_TRIGGER = StreamOptions(max_files=1)


@contextmanager
def crash(after_commit: bool):
    """Make a stream fail just before or just after its next micro-batch is committed."""
    original_commit = Warehouse._commit

    def failing_commit(warehouse, txn):
        if after_commit:
            original_commit(warehouse, txn)
        raise OSError("made-up crash")

    with mock.patch.object(Warehouse, "_commit", failing_commit):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


def test_cdc_landing_is_exactly_once_across_crashes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "APPENDS_BETWEEN_COMPACTIONS", 2)
    generator = made_up.RandomDataGenerator(seed=2)
    tables = ["units", "commands"]
    output_dir = str(tmp_path / "out")
    source_dir = made_up.write_source(tmp_path, records=generator.records(30, tables))
    bronze.bronze_cdc_landing(spark, source_dir, output_dir)
    for after_commit in (False, True):
        made_up.append_change_records(source_dir, generator.records(30, tables))
        with crash(after_commit):
            bronze.bronze_cdc_landing(spark, source_dir, output_dir)

    landed_df = bronze.bronze_cdc_landing(spark, source_dir, output_dir)
    assert_same_rows(landed_df, run_sql(source_dir, load_sql("landed_changes")))
    warehouse = Warehouse(spark, output_dir)
    dead_letters_df = warehouse.read("dead_letters/bronze_cdc_landing")
    assert_same_rows(dead_letters_df, run_sql(source_dir, load_sql("dead_letters")))
    assert_same_rows(
        warehouse.read("log/units"), run_sql(source_dir, load_sql("units", "changes"))
    )
    assert list(
        Path(output_dir).glob(
            "log/units/*/ingest_date=2025-02-14/domain_folder=*/*.parquet"
        )
    )


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("smeltery.sinks.warehouse.MAX_PATCHES", 2)
    landed_tables = {"units": [{"id": unit_id, "name": "landed"} for unit_id in "abc"]}
    source_dir = made_up.write_source(tmp_path, landed_tables)
    output_dir = str(tmp_path / "out")
    change_batches = [
        [
            change("units", 1, "u", 20, id="a", name="new"),
            change("units", 2, "d", 20, id="b"),
        ],
        [change("units", 3, "c", 5, id="d", name="first")],
        [
            change("units", 4, "u", 10, id="a", name="old"),
            change("units", 5, "c", 10, id="b"),
        ],
        [change("units", 6, "u", 5, id="d", name="same time")],
    ]
    for records in change_batches:
        made_up.append_change_records(source_dir, records)
    bronze.bronze_cdc_upsert(spark, source_dir, output_dir, ONE_FILE_PER_TRIGGER)
    units_df = Warehouse(spark, output_dir).read("bronze/units")
    assert set(TABLES["units"].columns) <= set(units_df.columns)
    names_by_id = dict(units_df.select("id", "name").collect())
    assert names_by_id == {"a": "new", "c": "landed", "d": "same time"}


def test_expired_serving_rows_are_purged_as_latest_change_time_advances(
    spark, tmp_path
):
    def make_supply_change(offset, day, **row):
        return change(
            "supply_status", offset, "c", int(at(days=day).timestamp() * 1000), **row
        )

    initial_records = [
        make_supply_change(1, 0, id="old", event_time=at(days=-2)),
        make_supply_change(2, 0, id="just too old", event_time=at(microseconds=-1)),
        make_supply_change(3, 0, id="on the limit", event_time=at()),
        make_supply_change(4, 0, id="timeless"),
    ]
    source_dir = made_up.write_source(tmp_path, records=initial_records)
    output_dir = tmp_path / "out"
    made_up.append_change_records(
        source_dir, [make_supply_change(5, 30, id="late", event_time=at(-1))]
    )
    served_df = realtime.realtime_bronze_ingest(
        spark, source_dir, str(output_dir), ONE_FILE_PER_TRIGGER
    )
    assert_same_rows(served_df, run_sql(source_dir, load_sql("served_changes")))
    files = output_dir.glob("realtime/**/*.parquet")
    stored_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert sorted(stored_ids) == ["on the limit", "timeless"]


def test_running_stream_does_not_serve_expired_rows(spark, tmp_path):
    def make_supply_change(offset, hours, row_id):
        event_time = at(hours)
        ts_ms = int(event_time.timestamp() * 1000)
        return change(
            "supply_status", offset, "c", ts_ms, id=row_id, event_time=event_time
        )

    source_dir = made_up.write_source(tmp_path, {}, [make_supply_change(1, 0, "old")])
    output_dir = tmp_path / "out"
    realtime.realtime_bronze_ingest(spark, source_dir, str(output_dir))
    made_up.append_change_records(
        source_dir, [make_supply_change(2, 30 * 24 + 10, "new")]
    )
    with crash(after_commit=True):
        realtime.realtime_bronze_ingest(spark, source_dir, str(output_dir))
    served_df = Warehouse(spark, str(output_dir)).read("realtime/supply_status")
    assert to_sorted_tuples(served_df.select("id")) == [("new",)]


def test_schema_evolution_adds_columns_that_later_changes_populate(spark, tmp_path):
    records = [
        change("units", 1, "u", 1, id="a", name="old", rank="outdated"),
        change("units", 2, "u", 2, id="a", name="new", **{"Name": 7, "a.b": [True]}),
        change("units", 3, "d", 2, id="b", load=None),
    ]
    source_dir = made_up.write_source(
        tmp_path, {"units": [{"id": "b"}, {"id": "c"}]}, records
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))

    def evolve_and_get_values():
        rows = bronze_schema_evolution(spark, source_dir, str(warehouse.root)).collect()
        assert len(rows) == 4 * 2
        return {
            (row.id, row.column_name): row.field_value
            for row in rows
            if row.field_value
        }

    assert evolve_and_get_values() == {("a", "Name"): "7", ("a", "a.b"): "[true]"}
    later_records = [
        change("units", 4, "u", 3, id="c", rank="high"),
        change("units", 5, "c", 1, id="b"),
    ]
    made_up.append_change_records(source_dir, later_records)
    bronze.bronze_cdc_upsert(spark, source_dir, str(warehouse.root))
    version = warehouse.snapshot().version
    assert evolve_and_get_values() == {
        ("a", "Name"): "7",
        ("a", "a.b"): "[true]",
        ("c", "rank"): "high",
    }
    assert warehouse.snapshot().version == version
    units_df = warehouse.read("bronze/units").select("id", "name", "rank")
    assert to_sorted_tuples(units_df) == [("a", "new", None), ("c", None, "high")]


def test_alert_counts_stay_correct_when_state_is_rebucketed(bucketed, tmp_path):
    def make_alert_changes(op, ts_ms, numbers, status):
        return [
            change("alerts", ts_ms * 1000 + n, op, ts_ms, id=str(n**9), status=status)
            for n in numbers
        ]

    source_dir = made_up.write_source(
        tmp_path, records=make_alert_changes("c", 1, [0], "active")
    )
    made_up.append_change_records(
        source_dir, make_alert_changes("c", 2, range(1, 900), "active")
    )
    made_up.append_change_records(
        source_dir,
        make_alert_changes("u", 3, [5], "resolved")
        + make_alert_changes("d", 3, [0], None),
    )
    counts_df = monitors.stream_alert_counts(
        bucketed, source_dir, str(tmp_path / "out"), ONE_FILE_PER_TRIGGER
    )
    assert to_sorted_tuples(counts_df.select("status", "alerts")) == [
        ("active", 898),
        ("resolved", 1),
    ]
    assert len(list(tmp_path.glob("out/state/*/alerts/load=*/bucket=*"))) > 2


def test_ingested_upserts_retain_every_version_for_thirty_days(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    output_dir = str(tmp_path / "out")
    topic_dir.mkdir()

    def ingest(*payloads):
        pq.write_table(
            pa.table({"record_value": payloads}), topic_dir / f"{uuid.uuid4()}.parquet"
        )
        served_df = realtime.ingest_upserts(
            spark, str(topic_dir), "alerts_with_commands", output_dir
        )
        return sorted(row.action for row in served_df.collect())

    def make_payload(action, day):
        return f'{{"alert_id":"a","action":"{action}","event_time":"2025-{day} 00:00:00.000Z"}}'

    assert ingest(
        make_payload("first", "01-01"), None, make_payload("second", "01-02")
    ) == ["first", "second"]
    assert ingest(make_payload("third", "02-01")) == ["second", "third"]


def test_alert_counts_reflect_updates_and_drop_empty_groups(spark, tmp_path):
    initial_records = [
        change("alerts", n, "c", 1, id=f"a{n}", status="active") for n in range(2)
    ]
    source_dir = made_up.write_source(tmp_path, records=initial_records)
    output_dir = str(tmp_path / "out")

    def run_and_get_counts():
        counts_df = monitors.stream_alert_counts(spark, source_dir, output_dir)
        return to_sorted_tuples(counts_df.select("status", "alerts"))

    assert run_and_get_counts() == [("active", 2)]
    later_records = [
        change("alerts", 5, "u", 2, id="a0"),
        change("alerts", 6, "d", 2, id="a1"),
    ]
    made_up.append_change_records(
        source_dir, [*later_records, initial_records[1] | {"record_offset": 7}]
    )
    assert run_and_get_counts() == [(None, 1)]


def test_activity_and_alerting_deduplicate_late_detections(spark, tmp_path):
    generator = made_up.RandomDataGenerator(seed=3)
    output_dir = str(tmp_path / "out")
    detections = generator.landed["detections"]
    source_dir = made_up.write_source(
        tmp_path, {"detections": detections[:150]}, generator.records(80)
    )
    jobs = (monitors.stream_region_activity, monitors.stream_threat_alerting)
    initial_alerts = [
        to_sorted_tuples(job(spark, source_dir, output_dir)) for job in jobs
    ][1]
    made_up.append_bronze_rows(source_dir, "detections", detections[100:])
    for job in jobs:
        with crash(after_commit=True):
            job(spark, source_dir, output_dir)

    activity_df, alerts_df = (job(spark, source_dir, output_dir) for job in jobs)
    assert_same_rows(activity_df, run_sql(source_dir, load_sql("hourly_activity")))
    expected_alerts_sql = resolve_placeholders("""
        SELECT id AS detection_id, threat_level, 'active' AS status, '' AS msg
        FROM {{landed.detections}} d ANTI JOIN {{current.alerts}} a ON a.detection_id = d.id
        WHERE threat_level IN ('high', 'critical')
    """)
    assert_same_rows(
        alerts_df.drop("id", "created_at"), run_sql(source_dir, expected_alerts_sql)
    )
    assert set(initial_alerts) < set(to_sorted_tuples(alerts_df))
    alert_ids = to_arrow_table(alerts_df.filter("created_at IS NOT NULL"))[
        "id"
    ].to_pylist()
    assert len(set(map(uuid.UUID, alert_ids))) == alerts_df.count()


def test_continuous_job_processes_new_files_until_stopped(spark, tmp_path):
    reports = [
        {"id": f"r{hour}", "unit_id": "u", "event_time": at(hour)} for hour in (1, 2)
    ]
    source_dir = made_up.write_source(tmp_path, {"unit_status_updates": reports})
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    options = StreamOptions(continuous=True, interval="1 second")

    def wait_for_status_ids(expected_ids):
        deadline = time.monotonic() + 120
        table_name = monitors.POSITIONS.layout.name
        while not job_future.done() and time.monotonic() < deadline:
            snapshot = warehouse.snapshot()
            if (
                table_name in snapshot
                and to_arrow_table(snapshot.read(table_name))["status_id"].to_pylist()
                == expected_ids
            ):
                return
            time.sleep(0.5)
        pytest.fail(f"positions never became {expected_ids}")

    with ThreadPoolExecutor(1) as pool:
        job = monitors.stream_unit_positions
        job_future = pool.submit(job, spark, source_dir, str(warehouse.root), options)
        try:
            wait_for_status_ids(["r2"])
            made_up.append_change_records(
                source_dir, [change("unit_status_updates", 1, "d", 1, id="r2")]
            )
            wait_for_status_ids(["r1"])
            made_up.append_change_records(
                source_dir, [change("unit_status_updates", 2, "d", 1, id="r1")]
            )
            wait_for_status_ids([])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_mart_import_loads_each_exported_file_once(spark, tmp_path):
    export_dir = tmp_path / "marts"
    output_dir = str(tmp_path / "out")

    def write_export(path, **columns):
        (export_dir / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), export_dir / path)

    def import_and_get_totals():
        totals_df = import_marts(spark, str(export_dir), output_dir)
        return to_sorted_tuples(totals_df.select("table_name", "yyyymm", "row_count"))

    write_export("supply/a/one.parquet", id=["1", "2"], event_time=[at(), None])
    write_export("supply/b/deep/two.parquet", id=["3"], event_time=[at(days=20)])
    write_export("plain/three.parquet", name=["x"])
    write_export("notes/readme.txt", id=["skipped"])
    for ignored_path in ("stray.parquet", "supply/a/one.parquet.bak"):
        shutil.copy(export_dir / "supply/a/one.parquet", export_dir / ignored_path)
    expected = [
        ("plain", None, 1),
        *(("supply", month, 1) for month in (202502, 202503, None)),
    ]
    assert import_and_get_totals() == expected

    write_export("supply/c/four.parquet", id=["4"], event_time=[at()])
    expected[1] = ("supply", 202502, 2)
    assert import_and_get_totals() == expected

    for path in ("_two", "_b/three", ".four", "[five]*"):
        write_export(f"plain/{path}.parquet", name=[path])
    write_export("_u/a/six.parquet", name=["six"])
    for _ in range(2):
        assert import_and_get_totals() == [
            ("_u", None, 1),
            ("plain", None, 5),
            *expected[1:],
        ]
