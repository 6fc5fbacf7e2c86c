"""Retention and file compaction for stored Bronze tables."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.decimals import exact_sum
from smeltery.functions.times import epoch_micros, utc_date
from smeltery.model.tables import TABLES
from smeltery.operators.frames import aggregate_by_key, union_all
from smeltery.operators.joins import null_safe_join
from smeltery.runtime.scratch import materialise
from smeltery.runtime.session import run_concurrently
from smeltery.sinks import upkeep
from smeltery.sinks.layout import Layout, partition_by_time
from smeltery.sinks.warehouse import Snapshot, Warehouse
from smeltery.sources.folder import Source

# A fixed default, so that a run without a date always removes the same rows.
DEFAULT_AS_OF = datetime(2025, 3, 16, 6, tzinfo=UTC)


def _build_retention_layout(name: str) -> Layout:
    return Layout(f"retained/{name}", (partition_by_time(TABLES[name]),))


def retention_purge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Purge rows older than ``as_of`` minus ``days`` from stored copies of all tables.

    The first run creates the copies. Returns retained and expired row counts per table and day.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    layouts = {name: _build_retention_layout(name) for name in TABLES}
    with warehouse.transaction() as load_txn:
        missing_tables = [
            name for name, layout in layouts.items() if layout.name not in load_txn
        ]
        run_concurrently(
            spark,
            lambda name: load_txn.replace(layouts[name], source.baseline[name]),
            missing_tables,
        )
    counts_before_df = materialise(
        aggregate_by_key(
            _get_row_dates(load_txn), ["table_name", "day"], held_rows="count(*)"
        )
    )

    cutoff = epoch_micros(as_of - timedelta(days=days))
    with warehouse.transaction() as purge_txn:
        table_names = [layout.name for layout in layouts.values()]
        run_concurrently(
            spark, lambda name: upkeep.expire(purge_txn, name, cutoff), table_names
        )
    warehouse.release_superseded()

    counts_after_df = aggregate_by_key(
        _get_row_dates(purge_txn), ["table_name", "day"], left_rows="count(*)"
    )
    return null_safe_join(
        counts_before_df, counts_after_df, ["table_name", "day"], "left"
    ).selectExpr(
        "table_name",
        "day",
        "coalesce(left_rows, 0) AS kept_rows",
        "held_rows - coalesce(left_rows, 0) AS expired_rows",
    )


def _get_row_dates(snapshot: Snapshot) -> DataFrame:
    """Return the table name and UTC date of every stored row."""

    def read_table_dates(name: str) -> DataFrame:
        day_expr = f"{utc_date(TABLES[name].time_column)} AS day"
        return snapshot.read(_build_retention_layout(name).name).selectExpr(
            f"'{name}' AS table_name", day_expr
        )

    return union_all(run_concurrently(snapshot.spark, read_table_dates, TABLES))


def compact_detections(
    spark: SparkSession,
    warehouse_dir: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in the detections log and return totals per ingest date and domain."""
    name = "log/detections"
    with Warehouse(spark, warehouse_dir).transaction() as txn:
        upkeep.compact(txn, name, target_bytes)
    return aggregate_by_key(
        txn.scan(name, txn.tables[name].folders).selectExpr("*", "_metadata.file_path"),
        ["ingest_date", "target_domain"],
        row_count="count(*)",
        distinct_ids="count(DISTINCT id)",
        confidence_sum=exact_sum("confidence"),
        file_count="count(DISTINCT file_path)",
    )
