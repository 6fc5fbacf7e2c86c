"""Warehouse inspection and maintenance jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import epoch_micros
from smeltery.sinks import upkeep
from smeltery.sinks.warehouse import Warehouse


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List a warehouse's tables with their keys, partition columns and patch counts."""
    tables = [
        (name, list(table.layout.key), table.layout.folder_columns, len(table.patches))
        for name, table in sorted(
            Warehouse(spark, warehouse_dir).snapshot().tables.items()
        )
    ]
    return spark.createDataFrame(
        tables,
        "name string, key array<string>, partitioned_by array<string>, patches int",
    )


def read_table(
    spark: SparkSession, warehouse_dir: str, table: str, limit: int | None = None
) -> DataFrame:
    """A stored table such as ``gold/threat_assessment``, or any ``limit`` of its rows."""
    df = Warehouse(spark, warehouse_dir).read(table)
    return df if limit is None else df.limit(limit)


def compact_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files of a log or mart, and return the table."""
    with Warehouse(spark, warehouse_dir).transaction() as txn:
        upkeep.compact(txn, table, target_bytes)
    return txn.read(table)


def expire_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    as_of: datetime,
    days: int = upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Delete rows more than ``days`` days older than ``as_of`` from an append table."""
    with Warehouse(spark, warehouse_dir).transaction() as txn:
        upkeep.expire(txn, table, epoch_micros(as_of - timedelta(days=days)))
    return txn.read(table)


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List folders from earlier runs that no table references, for storage-level cleanup."""
    folders = upkeep.list_unused_folders(Warehouse(spark, warehouse_dir).snapshot())
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
