"""Build Silver and quarantine tables in dependency order, so rejections cascade to child tables."""

import operator
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from smeltery.model.tables import TABLES, Table, group_by_dependency_level
from smeltery.plans.silver import validation
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.runtime.session import run_concurrently
from smeltery.sinks.layout import Layout, Partition, partition_by_time
from smeltery.sinks.warehouse import Transaction
from smeltery.sources.folder import Source
from smeltery.sources.tables import Tables


def build_silver_layout(table: Table) -> Layout:
    """Build the Silver layout, partitioned by time for event tables and by domain if present."""
    partitions = [partition_by_time(table)] if table.time_column in table.fields else []
    sort_columns = (table.time_column,) if partitions else ("id",)
    if table.domain_column:
        partitions.append(Partition("domain_folder", "domain", table.domain_column))
    return Layout(
        f"silver/{table.name}", tuple(partitions), sort_columns, key=("id",), dense=True
    )


def build_quarantine_layout(table: Table) -> Layout:
    """Build the layout for rejected rows, stored with their original values and failed checks."""
    return Layout(f"quarantine/{table.name}", key=("id",), dense=True)


def load_bronze_tables(source: Source) -> Tables:
    """Load the Bronze inputs for Silver. Large topics are materialised to decode them only once."""

    def load_table(name: str) -> DataFrame:
        df = source.baseline.with_copies(name)
        return df if TABLES[name].has_file else materialise_for_reuse(df)

    return Tables.from_copies(load_table)


def validate_tables(
    txn: Transaction,
    bronze: Tables,
    table_names: Collection[str],
    write_valid: Callable[[Layout, DataFrame], None] | None = None,
) -> None:
    """Overwrite each named table's quarantine table and pass its Silver rows to ``write_valid``.

    Upstream tables not in ``table_names`` are validated but not written. Child tables wait only
    for their parents' quarantine writes, not their Silver writes.
    """
    status_by_table = {}

    def validate_table(table: Table) -> None:
        bronze_df = bronze.with_copies(table.name)
        validated_df = validation.validate_rows(table, bronze_df, status_by_table)
        if table.name in table_names:
            layout = build_quarantine_layout(table)
            txn.replace(layout, validation.rejected(table, validated_df))
            status_by_table[table.name] = validation.get_status_from_quarantine(
                bronze_df, txn.read(layout.name)
            )
        else:
            status_by_table[table.name] = materialise_for_reuse(
                validation.get_validation_status(validated_df)
            )

    def write_silver_table(table: Table) -> None:
        bronze_df = bronze.with_copies(table.name)
        rejected_df = txn.read(build_quarantine_layout(table).name)
        write_valid(
            build_silver_layout(table),
            validation.build_silver_rows(table, bronze_df, rejected_df),
        )

    def process_levels(
        current_level: list[Table], *remaining_levels: list[Table]
    ) -> None:
        run_concurrently(txn.spark, validate_table, current_level)
        tasks = [partial(process_levels, *remaining_levels)] if remaining_levels else []
        if write_valid:
            tasks += [
                partial(write_silver_table, table)
                for table in current_level
                if table.name in table_names
            ]
        run_concurrently(txn.spark, operator.call, tasks)

    process_levels(*group_by_dependency_level(table_names))


def write_silver(
    txn: Transaction, source: Source, table_names: Collection[str]
) -> None:
    """Overwrite the named Silver tables and their quarantine tables."""
    validate_tables(txn, load_bronze_tables(source), table_names, txn.replace)
