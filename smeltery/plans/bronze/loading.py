"""Batch jobs that apply pending changes to a Bronze table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.model.tables import TABLES, Table
from smeltery.operators.conflicts import INSERTED, resolve_insert_conflicts
from smeltery.runtime.scratch import materialise
from smeltery.sinks.layout import Layout, Partition
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source


def build_ingest_date_layout(layer: str, table: Table) -> Layout:
    """Build the Bronze layout, partitioned by ingest date and, if the table has one, by domain."""
    partitions = [Partition("ingest_date", "day", "ingest_timestamp")]
    if table.domain_column:
        partitions.append(Partition("domain_folder", "domain", table.domain_column))
    return Layout(f"{layer}/{table.name}", tuple(partitions))


def merge_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge the latest change per id into a table with one row per id.

    ``merge_action`` indicates whether a row was kept, updated or inserted.
    """
    struct_expr = f"struct({', '.join(existing_df.columns)})"
    latest_df = envelopes.get_latest_changes(changes_df).selectExpr(
        "id", "op", f"{struct_expr} AS new"
    )
    action_expr = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        existing_df.selectExpr("id", f"{struct_expr} AS old")
        .join(latest_df, "id", "full")
        .filter(f"NOT {envelopes.IS_DELETE}")
        .selectExpr("coalesce(new, old) AS merged", f"{action_expr} AS merge_action")
        .select("merged.*", "merge_action")
    )


def bronze_detections_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending inserts, updates and deletes into the detections table and store the result."""
    source = Source(spark, source_dir)
    merged_df = merge_changes(source.landed["detections"], source.changes["detections"])
    layout = build_ingest_date_layout("merged", TABLES["detections"])
    return Warehouse(spark, output_dir).store(layout, merged_df)


def insert_if_absent_targets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new targets into a stored copy, unless their id or designator already exists.

    Returns the outcome of each attempted insert. On a rerun, all rows conflict and none are added.
    """
    source = Source(spark, source_dir)
    table = TABLES["targets"]
    targets_layout = Layout("register/targets")
    report_layout = Layout("register/last_offers")
    with Warehouse(spark, output_dir).transaction() as txn:
        if targets_layout.name not in txn:
            txn.replace(targets_layout, source.landed[table.name])
        existing_df = txn.read(targets_layout.name)
        incoming_df = materialise(
            source.changes[table.name].filter(f"op = '{envelopes.INSERT}'")
        )
        txn.replace(
            report_layout,
            resolve_insert_conflicts(
                existing_df,
                incoming_df,
                table.unique_column,
                "record_offset",
                "designator_exists",
            ),
        )
        inserts_df = (
            txn.read(report_layout.name)
            .filter(f"outcome = '{INSERTED}'")
            .select(*table.columns)
        )
        if not inserts_df.isEmpty():
            txn.append(targets_layout, inserts_df)
    return txn.read(report_layout.name).select(
        "record_offset", "id", "target_id", "outcome"
    )
