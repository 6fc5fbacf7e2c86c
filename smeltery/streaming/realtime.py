"""Append-only serving tables with epoch-millisecond timestamps and 30-day retention.

Readers never see an expired row. While a job runs, only fully expired daily partitions are
dropped; the partially expired partition is rewritten when the job ends.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import SECONDS_PER_DAY
from smeltery.model.tables import TABLES, TIME, Table
from smeltery.operators.changelog import parse_record_values
from smeltery.operators.frames import union_all
from smeltery.plans.gold.tables import GOLD_VIEWS
from smeltery.runtime.session import run_concurrently, create_empty_dataframe
from smeltery.sinks import kafka, upkeep
from smeltery.sinks.layout import Layout, Partition
from smeltery.sinks.warehouse import Transaction, Snapshot, Warehouse
from smeltery.sources.envelopes import IS_DELETE, ChangeBatch, change_schema
from smeltery.sources.folder import Source
from smeltery.sources.streams import AVAILABLE_NOW, StreamOptions, read_kafka_stream
from smeltery.streaming.batches import append_to_log, run_batches, run_cdc_batches

MAX_ROWS_PER_FILE = 500_000


def build_serving_layout(name: str, time_column: str) -> Layout:
    return Layout(
        name,
        partitions=(Partition("day", "day_of_millis", time_column),),
        sort=(time_column,),
        max_rows_per_file=MAX_ROWS_PER_FILE,
    )


def with_event_timestamp(gold_df: DataFrame) -> DataFrame:
    return gold_df.selectExpr(
        "* EXCEPT (event_time)", "unix_millis(event_time) AS event_timestamp"
    )


class RetentionPolicy(NamedTuple):
    """Expires a job's rows relative to a high-water mark timestamp committed with the data."""

    job: str
    days: int

    def advance(self, txn: Transaction, latest_ms: int | None) -> None:
        if latest_ms is not None:
            txn.marks[self._clock] = max(
                latest_ms, txn.marks.get(self._clock, latest_ms)
            )

    def admit(self, txn: Transaction, layout: Layout, df: DataFrame | None) -> None:
        """Hide the table's expired rows and append the unexpired rows of ``df``, if given."""
        if (cutoff_ms := self._cutoff_ms(txn)) is not None:
            upkeep.hide_expired(txn, layout.name, cutoff_ms * 1000)
            is_expired = f"{layout.partitions[0].source} < {cutoff_ms}"
            df = None if df is None else df.filter(f"({is_expired}) IS NOT TRUE")
        if df is not None:
            append_to_log(txn, layout, df)

    def trim(self, warehouse: Warehouse, layouts: Iterable[Layout]) -> Snapshot:
        """Rewrite partially expired daily partitions. This is too costly to run in every batch."""
        with warehouse.transaction() as txn:
            if (cutoff_ms := self._cutoff_ms(txn)) is not None:
                expire = partial(upkeep.expire, txn, cutoff_micros=cutoff_ms * 1000)
                run_concurrently(txn.spark, expire, [layout.name for layout in layouts])
        warehouse.release_superseded()
        return txn

    @property
    def _clock(self) -> str:
        return f"clock/{self.job}"

    def _cutoff_ms(self, txn: Transaction) -> int | None:
        high_water_mark_ms = txn.marks.get(self._clock)
        return (
            None
            if high_water_mark_ms is None
            else high_water_mark_ms - self.days * SECONDS_PER_DAY * 1000
        )


def _flatten_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return inserted and updated rows, with timestamps converted to epoch milliseconds."""
    columns = (
        f"unix_millis({name}) AS {name}" if data_type == TIME else name
        for name, data_type in table.columns.items()
    )
    return changes.filter(f"NOT {IS_DELETE}").selectExpr("record_offset", *columns)


def realtime_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Append every inserted or updated row to its serving table, and expire old rows.

    Rows more than ``days`` older than the latest change in any topic expire. Returns retained rows.
    """
    retention = RetentionPolicy("realtime_bronze_ingest", days)
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    layouts = {
        table: build_serving_layout(f"realtime/{name}", table.time_column)
        for name, table in TABLES.items()
    }

    def declare_table(txn: Transaction, table: Table) -> None:
        empty_df = _flatten_changes(
            create_empty_dataframe(spark, change_schema(table)), table
        )
        txn.declare(layouts[table], empty_df.schema)

    def ingest_batch(txn: Transaction, batch: ChangeBatch) -> None:
        for topic in batch.topics.values():
            retention.advance(txn, topic.newest_ms)

        def update_serving_table(table: Table) -> None:
            has_changes = table.name in batch.changed
            df = (
                _flatten_changes(batch.changes(table.name), table)
                if has_changes
                else None
            )
            retention.admit(txn, layouts[table], df)

        run_concurrently(spark, update_serving_table, layouts)

    with warehouse.transaction() as init_txn:
        run_concurrently(spark, lambda table: declare_table(init_txn, table), layouts)
    run_cdc_batches(source, warehouse, retention.job, ingest_batch, options)
    snapshot = retention.trim(warehouse, layouts.values())

    def select_common_columns(table: Table) -> DataFrame:
        return snapshot.read(layouts[table].name).selectExpr(
            f"'{table.name}' AS table_name",
            "record_offset",
            "id",
            f"{table.time_column} AS time_ms",
            "ingest_timestamp AS ingest_ms",
            "src",
        )

    return union_all(run_concurrently(spark, select_common_columns, layouts))


def ingest_upserts(
    spark: SparkSession,
    records_dir: str,
    table: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Append the values in a Gold table's upsert stream to a serving table, and return that table.

    Records are read from a folder of Parquet files or the table's Kafka topic. Every version of a
    key is retained until it is ``days`` older than the latest row. Tombstones (null values) are
    ignored. ``event_time`` is stored as ``event_timestamp``.
    """
    retention = RetentionPolicy(f"realtime_{table}", days)
    layout = build_serving_layout(f"realtime/{table}", "event_timestamp")
    if options.kafka_servers:
        records = read_kafka_stream(spark, options, [kafka.upsert_topic(table)])
    else:
        records = options.file_reader(spark, "record_value string").parquet(
            str(records_dir)
        )
    upserts = with_event_timestamp(
        parse_record_values(records, GOLD_VIEWS[table].schema)
    )

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        retention.advance(txn, batch_df.selectExpr("max(event_timestamp)").first()[0])
        retention.admit(txn, layout, batch_df)

    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as init_txn:
        init_txn.declare(layout, upserts.schema)
    run_batches(upserts, warehouse, retention.job, ingest_batch, options)
    return retention.trim(warehouse, [layout]).read(layout.name)
