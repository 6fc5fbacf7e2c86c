"""Load exported Parquet files into month-partitioned tables named after their top-level folder."""

from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from smeltery.functions.times import utc_month
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.runtime.paths import Path
from smeltery.runtime.scratch import create_shared_folder
from smeltery.runtime.session import create_empty_dataframe
from smeltery.sinks.layout import Layout, Partition
from smeltery.sinks.ledger import FileLedger
from smeltery.sinks.warehouse import Transaction, Snapshot, Warehouse
from smeltery.streaming.batches import append_to_log

FILES_PER_COMMIT = 10_000

_LEDGER = FileLedger("ledgers/imported_files")

# A table is partitioned by the first of these columns that it has.
_TIME_COLUMNS = ("timestamp", "event_time", "created_at")


def import_marts(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every ``<table>/.../*.parquet`` file under a folder into the table ``marts/<table>``.

    Hidden and temporary paths are loaded too, so run this only after the export has finished.
    Top-level files have no table name and are skipped. File paths are committed with their rows,
    so a rerun loads only new files. Returns control totals per table and month.
    """
    export_root = Path(spark, export_dir)
    warehouse = Warehouse(spark, output_dir)
    exported = {
        path
        for path in export_root.files_below()
        if "/" in path and path.endswith(".parquet")
    }
    loaded = _LEDGER.paths(warehouse.snapshot())
    for table, paths in groupby(sorted(exported - loaded), _parse_table_name):
        for batch in batched(paths, FILES_PER_COMMIT):
            with warehouse.transaction() as txn:
                _load(txn, f"marts/{table}", [export_root / path for path in batch])
                _LEDGER.add(txn, batch)

    snapshot = warehouse.snapshot()
    tables = sorted(set(map(_parse_table_name, exported | loaded)))
    empty_df = create_empty_dataframe(
        spark, "table_name string, id string, row_time timestamp"
    )
    control_df = union_all(
        [empty_df, *(_select_control_columns(snapshot, table) for table in tables)]
    )
    return aggregate_by_key(
        with_columns(control_df, yyyymm=utc_month("row_time")),
        ["table_name", "yyyymm"],
        row_count="count(*)",
        distinct_ids="count(DISTINCT id)",
        first_time="min(row_time)",
        last_time="max(row_time)",
    )


def _parse_table_name(path: str) -> str:
    return path.partition("/")[0]


def _load(txn: Transaction, table_name: str, files: list[Path]) -> None:
    staging_dir = create_shared_folder(txn.spark, "import")
    try:
        # Spark ignores files whose names start with an underscore or a dot, even if listed explicitly.
        for index, file in enumerate(files):
            if file.name.startswith(("_", ".")):
                files[index] = staging_dir / f"{index}.parquet"
                file.copy_to(files[index])
        df = txn.spark.read.parquet(
            *map(Path.without_wildcards, files), mergeSchema=True
        )
        if table_name in txn:
            layout, existing_schema_df = txn.tables[
                table_name
            ].layout, txn.read_folders(table_name, [])
            df = union_all([existing_schema_df, df])
        else:
            time_column = _find_time_column(df)
            layout = Layout(
                table_name,
                (Partition("yyyymm", "month", time_column),) if time_column else (),
            )
        append_to_log(txn, layout, df)
    finally:
        staging_dir.remove()


def _find_time_column(df: DataFrame) -> str | None:
    return next((name for name in _TIME_COLUMNS if name in df.columns), None)


def _select_control_columns(snapshot: Snapshot, table: str) -> DataFrame:
    df = snapshot.read(f"marts/{table}")
    return df.select(
        lit(table).alias("table_name"),
        expr(f"cast({'id' if 'id' in df.columns else 'NULL'} AS string) AS id"),
        expr(f"cast({_find_time_column(df) or 'NULL'} AS timestamp) AS row_time"),
    )
