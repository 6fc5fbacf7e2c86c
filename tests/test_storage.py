"""Tests for committing, reloading, expiring and compacting stored tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.model.tables import TABLES
from smeltery.plans import maintenance
from smeltery.plans.bronze.housekeeping import compact_detections, retention_purge
from smeltery.plans.bronze.loading import (
    build_ingest_date_layout,
    insert_if_absent_targets,
)
from smeltery.plans.silver.tables import silver_units
from smeltery.runtime.scratch import materialise, scratch_space
from smeltery.sinks import indexes
from smeltery.sinks import warehouse as storage
from smeltery.sinks.layout import Layout, Partition
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source
from smeltery.specification import load_sql
from smeltery.streaming import batches
from tests import made_up
from tests.comparing import to_sorted_tuples, assert_same_rows, run_sql
from tests.made_up import at

UNPARTITIONED_LAYOUT = Layout("plain")
DAILY_LAYOUT = Layout("daily", (Partition("day", "day", "event_time"),))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def get_input_files(df) -> list[Path]:
    return [Path.from_uri(uri) for uri in df.inputFiles()]


def test_transactions_are_atomic_and_isolated(spark, warehouse):
    before_df = warehouse.store(UNPARTITIONED_LAYOUT, spark.range(3))
    with pytest.raises(OSError), warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_LAYOUT, spark.range(5))
        raise OSError("made-up crash")
    with warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_LAYOUT, spark.range(7))
        assert warehouse.read("plain").count() == 3
    assert (before_df.count(), warehouse.read("plain").count()) == (3, 7)


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(
        RuntimeError, match="another job"
    ), warehouse.transaction() as txn:
        txn.replace(UNPARTITIONED_LAYOUT, spark.range(1))
        Warehouse(spark, str(warehouse.root)).store(
            UNPARTITIONED_LAYOUT, spark.range(2)
        )
    assert warehouse.read("plain").count() == 2


def test_run_deletes_only_its_own_superseded_files(spark, warehouse):
    df = spark.range(3, numPartitions=1)
    [previous_run_file] = get_input_files(
        Warehouse(spark, str(warehouse.root)).store(UNPARTITIONED_LAYOUT, df)
    )
    [current_run_file] = get_input_files(warehouse.store(UNPARTITIONED_LAYOUT, df))
    warehouse.store(UNPARTITIONED_LAYOUT, df)
    warehouse.release_superseded()
    assert previous_run_file.exists() and not current_run_file.exists()
    unused_df = maintenance.unused_folders(spark, str(warehouse.root))
    assert to_sorted_tuples(unused_df) == [(str(previous_run_file.parent),)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_space(spark) as persist_result:
        intermediate_df = materialise(spark.range(4))
        result_df = persist_result(intermediate_df.filter("id > 1"))
    assert not any(file.exists() for file in get_input_files(intermediate_df))
    assert result_df.count() == 2
    assert get_input_files(result_df)[0].is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("rewrite_share", [0, 100])
def test_patch_compaction_preserves_upserts(
    spark, warehouse, monkeypatch, rewrite_share
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 3)
    monkeypatch.setattr(storage, "REWRITE_SHARE", rewrite_share)
    layout = Layout("keyed", key=("id",))
    warehouse.store(
        layout, spark.sql("VALUES (1, 'a'), (2, 'a'), (NULL, 'a') AS t(id, value)")
    )
    deltas = (
        (1, "b", "update"),
        (2, "a", "delete"),
        (1, "c", "update"),
        (None, "d", "update"),
    )
    for delta in deltas:
        delta_df = spark.createDataFrame(
            [delta], "id int, value string, _change string"
        )
        with warehouse.transaction() as txn:
            txn.upsert(layout, delta_df)
    assert dict(warehouse.read("keyed").collect()) == {1: "c", None: "d"}
    assert len(txn.tables["keyed"].patches) < 3


@pytest.mark.parametrize("rewrite_share", [0, 100])
def test_patch_compaction_rewrites_only_affected_bucket(
    bucketed, monkeypatch, rewrite_share
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    monkeypatch.setattr(storage, "REWRITE_SHARE", rewrite_share)
    warehouse = Warehouse(bucketed)
    layout = Layout("keyed", key=("id",), bucketed_by="id")
    files_before = get_input_files(
        warehouse.store(layout, bucketed.range(9000).selectExpr("id", "0 AS value"))
    )
    for value in (1, 2):
        with warehouse.transaction() as txn:
            txn.upsert(
                layout, bucketed.sql(f"SELECT 7L id, {value} value, 'update' _change")
            )
    after_df = warehouse.read("keyed")
    assert after_df.selectExpr("count(*)", "sum(id * value)").first() == (9000, 14)
    assert len({file.parent.name for file in files_before}) == 9
    assert (
        len(
            {
                file.parent.name
                for file in set(files_before) ^ set(get_input_files(after_df))
            }
        )
        == 1
    )


def test_patch_compaction_skips_unaffected_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PATCHES", 1)
    monkeypatch.setattr(storage, "REWRITE_SHARE", 0)
    layout = Layout("keyed", DAILY_LAYOUT.partitions, key=("id",))
    schema = "id int, event_time timestamp"
    rows = [(1, at(days=1)), (2, at(days=2)), (3, at(days=2)), (4, None), (5, None)]
    files_before = get_input_files(
        warehouse.store(layout, spark.createDataFrame(rows, schema))
    )

    def upsert_and_list_unchanged_partitions(*changes):
        with warehouse.transaction() as txn:
            txn.upsert(
                layout, spark.createDataFrame(changes, f"{schema}, _change string")
            )
        assert not txn.tables["keyed"].patches
        return [
            file.parent.name
            for file in files_before
            if file in get_input_files(txn.read("keyed"))
        ]

    assert len(upsert_and_list_unchanged_partitions((6, at(days=1), "insert"))) == 3
    moved = (2, at(days=9), "update")
    deleted = (4, None, "delete")
    assert upsert_and_list_unchanged_partitions(moved, deleted) == [
        f"day={at(days=1).date()}"
    ]
    expected = [rows[0], (2, at(days=9)), rows[2], rows[4], (6, at(days=1))]
    assert_same_rows(warehouse.read("keyed"), spark.createDataFrame(expected, schema))


def test_index_reflects_updates_and_deletes(bucketed):
    warehouse = Warehouse(bucketed)
    layout = Layout("keyed", key=("id",))
    warehouse.store(layout, bucketed.range(9000).selectExpr("id", "id div 3 AS owner"))

    def lookup_ids_by_owner(txn):
        matched_df = indexes.lookup_rows_by_column(
            txn, "keyed", "owner", bucketed.range(1, 2)
        )
        assert len({file.parent.name for file in get_input_files(matched_df)}) == 1
        return sorted(row.id for row in matched_df.collect())

    with warehouse.transaction() as txn:
        assert lookup_ids_by_owner(txn) == [3, 4, 5]
    changes_sql = "VALUES (3L, 1L, 'delete'), (4L, NULL, 'update'), (9L, 1L, 'update')"
    with warehouse.transaction() as txn:
        indexes.upsert(
            txn, layout, bucketed.sql(f"{changes_sql} AS t(id, owner, _change)")
        )
        assert lookup_ids_by_owner(txn) == [5, 9]
    warehouse.store(layout, bucketed.range(1))
    assert list(warehouse.snapshot().tables) == ["keyed"]


def test_superseded_files_are_retained_until_grace_period_ends(
    spark, warehouse, monkeypatch
):
    first_version_df, *_ = (
        warehouse.store(UNPARTITIONED_LAYOUT, spark.range(3, numPartitions=1))
        for _ in range(6)
    )
    assert first_version_df.count() == 3
    monkeypatch.setattr(storage, "GRACE_SECONDS", 0)
    warehouse.store(UNPARTITIONED_LAYOUT, spark.range(1))
    assert not get_input_files(first_version_df)[0].exists()


def test_log_compaction_does_not_read_already_compacted_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "APPENDS_BETWEEN_COMPACTIONS", 2)

    def append_twice_and_list_files():
        for _ in range(2):
            with warehouse.transaction() as txn:
                batches.append_to_log(
                    txn, UNPARTITIONED_LAYOUT, spark.range(3, numPartitions=1)
                )
        return get_input_files(warehouse.read("plain"))

    [compacted_file] = append_twice_and_list_files()
    compacted_file.write_bytes(b"made unreadable for this test")
    assert len(append_twice_and_list_files()) == 2


def test_detections_log_is_compacted_to_one_file_per_day_and_domain(
    spark, warehouse, tmp_path
):
    common_fields = {
        "target_domain": "air",
        "confidence": 0.25,
        "ingest_timestamp": at(),
    }
    rows = [common_fields | {"id": "a"}, common_fields | {"id": "b"}, {"id": "c"}]
    source = Source(spark, made_up.write_source(tmp_path, {"detections": rows}))
    for _ in range(3):
        with warehouse.transaction() as txn:
            txn.append(
                build_ingest_date_layout("log", TABLES["detections"]),
                source.landed["detections"],
            )
    totals_df = compact_detections(spark, str(warehouse.root))
    assert to_sorted_tuples(totals_df) == [
        (None, None, 3, 1, None, 1),
        (at().date(), "air", 6, 2, 1.5, 1),
    ]


def test_compaction_preserves_rows_and_approximates_target_file_size(spark, warehouse):
    df = spark.range(9000).selectExpr(
        "sha2(string(id % 8000), 256) AS text",
        "timestamp_seconds(nullif(id % 2, 0)) AS event_time",
    )
    warehouse.store(DAILY_LAYOUT, df.limit(0))
    with warehouse.transaction() as txn:
        txn.append(DAILY_LAYOUT.with_row_limit(300), df)
    compacted_df = maintenance.compact_table(
        spark, str(warehouse.root), "daily", 150_000
    )
    assert_same_rows(compacted_df, df)
    file_sizes = [file.stat().st_size for file in get_input_files(compacted_df)]
    assert len(file_sizes) <= 6 and 110_000 < max(file_sizes) < 190_000


def test_compaction_accounts_for_footer_overhead_of_small_files(spark, warehouse):
    df = spark.range(1500).selectExpr("md5(string(id)) AS text")
    warehouse.store(UNPARTITIONED_LAYOUT, df.limit(0))
    with warehouse.transaction() as txn:
        txn.append(UNPARTITIONED_LAYOUT.with_row_limit(10), df)
    compacted_df = maintenance.compact_table(
        spark, str(warehouse.root), "plain", 20_000
    )
    assert_same_rows(compacted_df, df)
    assert (
        15_000
        < max(file.stat().st_size for file in get_input_files(compacted_df))
        < 25_000
    )


def test_expiry_applies_exact_cutoff_and_retains_null_timestamps(spark, warehouse):
    retained_times = [at(), at(days=900), None]
    rows = [
        (time,)
        for time in (at(days=-30_000), at(-7), at(microseconds=-1), *retained_times)
    ]
    warehouse.store(DAILY_LAYOUT, spark.createDataFrame(rows, "event_time timestamp"))
    retained_df = maintenance.expire_table(
        spark, str(warehouse.root), "daily", at(days=2), days=2
    )
    assert_same_rows(
        retained_df, spark.createDataFrame(rows[3:], "event_time timestamp")
    )


def test_purge_is_idempotent_until_cutoff_advances(spark, tmp_path):
    reports = [{"id": str(day), "event_time": at(days=day)} for day in (-1, 0, 1)]
    source_dir = made_up.write_source(tmp_path, {"supply_status": reports})
    output_dir = str(tmp_path / "out")

    def purge(**retention_options):
        report_df = retention_purge(spark, source_dir, output_dir, **retention_options)
        return tuple(
            report_df.selectExpr("sum(kept_rows)", "sum(expired_rows)").first()
        )

    assert purge() == (2, 1)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("*.parquet")
        )
        == 2
    )
    assert purge() == (2, 0)
    assert purge(as_of=datetime(2025, 2, 16), days=1) == (1, 1)


def test_insert_if_absent_targets_is_idempotent(spark, messy_dir, warehouse):
    def load_and_count_inserts() -> int:
        outcomes_df = insert_if_absent_targets(spark, messy_dir, str(warehouse.root))
        return outcomes_df.filter("outcome = 'inserted'").count()

    first_count = load_and_count_inserts()
    second_count = load_and_count_inserts()
    landed_count = run_sql(messy_dir, load_sql("targets", "landed")).num_rows
    assert first_count > second_count == 0
    assert warehouse.read("register/targets").count() == landed_count + first_count


def test_silver_rerun_overwrites_table_and_quarantine(spark, tmp_path, warehouse):
    units = [
        {"id": "good", "domain": " AIR "},
        {"id": "bad", "domain": " Moon ", "status": ""},
    ]
    source_dir = made_up.write_source(tmp_path, {"units": units * 2})
    for _ in range(2):
        silver_df = silver_units(spark, source_dir, str(warehouse.root))
    assert to_sorted_tuples(silver_df.select("id", "domain")) == [("good", "air")]
    assert [file.parent.name for file in get_input_files(silver_df)] == [
        "domain_folder=air"
    ]
    rejected_df = warehouse.read("quarantine/units").select(
        "id", "domain", "failures.column_name"
    )
    assert to_sorted_tuples(rejected_df) == [("bad", " Moon ", ["domain", "status"])]
