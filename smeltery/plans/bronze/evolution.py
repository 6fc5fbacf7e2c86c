"""Schema evolution: add new source fields as columns of the keyed Bronze tables."""

import re
import zlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from smeltery.functions.json_values import field_texts
from smeltery.model.tables import TABLES, Table
from smeltery.operators.frames import union_all
from smeltery.plans.bronze.replica import BRONZE, Replica
from smeltery.runtime.session import run_concurrently, create_empty_dataframe
from smeltery.sinks.layout import BUCKET
from smeltery.sinks.warehouse import LOAD, PATCH, Transaction, Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source

# Exceeding this total across all tables indicates that values are being sent as field names.
MAX_ADDED_COLUMNS = 5000

_RESERVED = ("op", *envelopes.CHANGE_ORDER, BUCKET, LOAD, PATCH)


def bronze_schema_evolution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a string column to each keyed Bronze table for every undeclared field in its change log.

    Each row is backfilled from its latest change. Tables that do not exist yet are first loaded
    from the source. All tables are published in one commit, and the job is idempotent. Returns
    the value of every added column for every row, read back from storage.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    replica = Replica(source, BRONZE)
    with warehouse.transaction() as txn:
        if not txn.names(f"{BRONZE}/"):
            with envelopes.opened(source.records) as batch:
                replica.apply(txn, batch, replica.open(txn))
        fields_by_table = _find_undeclared_fields(source)
        run_concurrently(
            spark,
            lambda name: _evolve_table_schema(
                txn, replica, name, fields_by_table[name]
            ),
            fields_by_table,
        )
    warehouse.release_superseded()

    report_dfs = [
        create_empty_dataframe(
            spark, "table_name string, column_name string, id string, value string"
        )
    ]
    for name in TABLES:
        if added_cols := replica.added_columns(txn, name):
            value_map = map_from_arrays(
                lit(list(added_cols.values())), array(*added_cols)
            )
            entries = explode(value_map).alias("column_name", "value")
            table_df = txn.read(replica.layout(name).name)
            report_dfs.append(
                table_df.select(lit(name).alias("table_name"), "id", entries)
            )
    return union_all(report_dfs).withColumnRenamed("value", "field_value")


def _find_undeclared_fields(source: Source) -> dict[str, list[str]]:
    observed, declared = (
        f"map_keys({expr})" for expr in (field_texts("image"), envelopes.DECLARED_TYPES)
    )
    undeclared = (
        envelopes.filter_valid_changes(source.parsed)
        .selectExpr("table_name", f"explode(array_except({observed}, {declared}))")
        .distinct()
        .take(MAX_ADDED_COLUMNS + 1)
    )
    if len(undeclared) > MAX_ADDED_COLUMNS:
        raise ValueError(
            f"over {MAX_ADDED_COLUMNS} undeclared fields; see cdc_schema_drift"
        )
    fields_by_table = defaultdict(list)
    for name, field in sorted(undeclared):
        fields_by_table[name].append(field)
    return fields_by_table


def _evolve_table_schema(
    txn: Transaction, replica: Replica, name: str, fields: list[str]
) -> None:
    table = TABLES[name]
    existing_cols = replica.added_columns(txn, name)
    new_cols = {
        _safe_column_name(table, field): field
        for field in fields
        if field not in existing_cols.values()
    }
    if new_cols:
        join_keys = ["id", "record_offset"]
        values_df = envelopes.decode_changes(
            replica.source.parsed, table, new_cols
        ).select(*join_keys, *new_cols)
        table_df = txn.read_with_deletes(replica.layout(name).name)
        # Only change records can populate the new columns, so exclude landed rows from the join.
        backfilled_df = table_df.filter("record_offset IS NOT NULL").join(
            values_df, join_keys, "left"
        )
        evolved_df = union_all(
            [table_df.filter("record_offset IS NULL"), backfilled_df]
        )
        replica.widen(txn, name, evolved_df, existing_cols | new_cols)


def _safe_column_name(table: Table, field: str) -> str:
    """Sanitise a field name if needed: Spark is case-insensitive and some names are reserved."""
    if re.fullmatch("[a-z][a-z0-9_]*", field) and field not in (
        *table.columns,
        *_RESERVED,
    ):
        return field
    return f"field_{re.sub('[^a-z0-9]+', '_', field.lower())}_{zlib.crc32(field.encode()):08x}"
