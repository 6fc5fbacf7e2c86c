"""Streaming CDC ingestion into Bronze, as append-only logs or as keyed tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.model.tables import TABLES
from smeltery.operators.frames import union_all
from smeltery.plans.bronze.loading import build_ingest_date_layout
from smeltery.plans.bronze.replica import BRONZE, Replica
from smeltery.runtime.session import run_concurrently
from smeltery.sinks.warehouse import Transaction, Warehouse
from smeltery.sources.envelopes import ChangeBatch, change_schema
from smeltery.sources.folder import Source
from smeltery.sources.streams import AVAILABLE_NOW, StreamOptions
from smeltery.streaming.batches import append_to_log, run_cdc_batches


def bronze_cdc_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Write every CDC record to a typed, append-only log per source table, without cleaning.

    Returns the columns common to all 15 logs.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    layouts = {
        name: build_ingest_date_layout("log", table) for name, table in TABLES.items()
    }
    with warehouse.transaction() as init_txn:
        for name, table in TABLES.items():
            init_txn.declare(layouts[name], change_schema(table))

    def append_changes(txn: Transaction, batch: ChangeBatch) -> None:
        run_concurrently(
            spark,
            lambda name: append_to_log(txn, layouts[name], batch.changes(name)),
            batch.changed,
        )

    run_cdc_batches(source, warehouse, "bronze_cdc_landing", append_changes, options)
    snapshot = warehouse.snapshot()

    def select_common_columns(name: str) -> DataFrame:
        return snapshot.read(layouts[name].name, folder_columns=True).selectExpr(
            f"'{name}' AS table_name",
            "record_offset",
            "op",
            "ts_ms",
            "id",
            "ingest_timestamp",
            "ingest_date",
            f"string({TABLES[name].domain_column or 'NULL'}) AS domain",
            "src",
        )

    return union_all(run_concurrently(spark, select_common_columns, layouts))


def bronze_cdc_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate 15 keyed source tables: load the landed rows, then upsert each id's latest change.

    Returns every current id with the metadata of its latest change.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    replica = Replica(source, BRONZE)
    with warehouse.transaction() as init_txn:
        replica.apply(init_txn, None, replica.open(init_txn))
    run_cdc_batches(source, warehouse, "bronze_cdc_upsert", replica.apply, options)
    snapshot = warehouse.snapshot()

    def select_common_columns(name: str) -> DataFrame:
        return snapshot.read(replica.layout(name).name).selectExpr(
            f"'{name}' AS table_name",
            "id",
            "op AS last_op",
            "ts_ms AS last_ts_ms",
            "record_offset AS last_offset",
            "ingest_timestamp",
            "src",
        )

    return union_all(run_concurrently(spark, select_common_columns, TABLES))
