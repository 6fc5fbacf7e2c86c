"""Read a source directory: one Parquet table per landed Bronze table, plus the CDC records."""

import functools
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from smeltery.model.tables import TABLES
from smeltery.operators.frames import union_all
from smeltery.runtime.paths import Path
from smeltery.runtime.session import create_empty_dataframe
from smeltery.runtime.sizes import repartition_if_small
from smeltery.sources import envelopes
from smeltery.sources.tables import Tables

CDC_RECORDS_TABLE = "cdc_records"


class Source:
    """Batch views of a source directory, keyed by table name.

    Attributes:
        landed: Rows from the Bronze files, where rows sharing an id are exact duplicates.
        changes: All decoded changes, including redeliveries.
        current: The landed rows with all changes applied. ``op``, ``ts_ms`` and
            ``record_offset`` describe the latest change and are null for unchanged rows.
        baseline: The input to batch jobs: landed rows, or current rows for tables that
            exist only as CDC records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.landed = Tables.from_copies(self._file)
        self.changes = Tables(self._changes)
        self.current = Tables(self._current)
        self.baseline = Tables.choosing(
            lambda name: self.landed if TABLES[name].has_file else self.current
        )

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def landed_files(self, name: str) -> list[str]:
        """List the input files of ``landed[name]``, relative to the source directory."""
        table_segment = f"/{name}.parquet"
        paths = map(unquote, self.landed.with_copies(name).inputFiles())
        return sorted(
            table_segment[1:] + path.partition(table_segment)[2] for path in paths
        )

    def rows_in_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read a subset of a table's :meth:`landed_files` without deduplicating."""
        if sorted(files) == self.landed_files(name):
            return self.landed.with_copies(name)
        paths = [
            (Path(self.spark, self.folder) / file).without_wildcards() for file in files
        ]
        return self.spark.read.schema(TABLES[name].schema).parquet(*paths)

    @functools.cached_property
    def records(self) -> DataFrame:
        """The raw CDC records from all topics."""
        return self.spark.read.schema(envelopes.RECORD_SCHEMA).parquet(
            self.path(CDC_RECORDS_TABLE)
        )

    @functools.cached_property
    def parsed(self) -> DataFrame:
        """The parsed CDC records from all topics."""
        return envelopes.parse_records(repartition_if_small(self.records))

    def stacked_files(self, *columns: str) -> DataFrame:
        """Union all Bronze files, keeping duplicates, with ``table_name`` and the given columns."""
        return union_all(
            self.landed.with_copies(name).selectExpr(
                f"'{name}' AS table_name", *columns
            )
            for name, table in TABLES.items()
            if table.has_file
        )

    def _changes(self, name: str) -> DataFrame:
        return envelopes.decode_changes(
            envelopes.parse_records(self.records), TABLES[name]
        )

    def _file(self, name: str) -> DataFrame:
        table = TABLES[name]
        if not table.has_file:
            return create_empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def _current(self, name: str) -> DataFrame:
        version_dfs = [self.changes[name]]
        if TABLES[name].has_file:
            # Landed rows have no change timestamp, so any change takes precedence over them.
            version_dfs.append(self.landed.with_copies(name))
        return envelopes.get_latest_changes(union_all(version_dfs)).filter(
            f"NOT {envelopes.IS_DELETE}"
        )
