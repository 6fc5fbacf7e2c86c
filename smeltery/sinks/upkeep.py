"""Maintenance for append-only tables: partition overwrite, retention and compaction."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr

from smeltery.functions.times import day_span, epoch_micros, month_span
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import LOAD, TableManifest, Transaction, Snapshot

RETENTION_DAYS = 30
TARGET_FILE_BYTES = 16_000_000

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# For each time transform, the function that maps a partition value to its start and end times.
_TIME_RANGE_FUNCTIONS = {
    "day": day_span,
    "day_of_millis": day_span,
    "month": month_span,
}


def replace_partitions(
    draft: Transaction,
    layout: Layout,
    df: DataFrame,
    extra_partitions: Iterable[str] = (),
) -> None:
    """Overwrite the top-level partitions present in ``df`` or listed in ``extra_partitions``."""
    existing_paths = (
        _require_append_only_table(draft, layout.name).folders
        if layout.name in draft
        else []
    )
    replaced_values = {
        *map(_parse_partition_value, draft.append(layout, df)),
        *extra_partitions,
    }
    draft.withdraw(
        layout.name,
        [
            path
            for path in existing_paths
            if _parse_partition_value(path) in replaced_values
        ],
    )


def hide_expired(draft: Transaction, name: str, cutoff_micros: int) -> None:
    """Logically delete rows before an increasing cutoff, without reading or writing any data."""
    _drop_expired_partitions(draft, name, cutoff_micros)
    draft.hide(name, f"{_epoch_micros_expr(draft.tables[name])} < {cutoff_micros}")


def expire(draft: Transaction, name: str, cutoff_micros: int) -> None:
    """Delete rows older than the cutoff, retaining those with a null timestamp.

    Only the daily or monthly partition that contains the cutoff is rewritten.
    """
    _drop_expired_partitions(draft, name, cutoff_micros)
    table = draft.tables[name]
    micros_expr = _epoch_micros_expr(table)
    boundary_folders = [
        folder
        for folder, (start, _) in _get_folder_time_ranges(table).items()
        if start < cutoff_micros
    ]
    if not boundary_folders:
        return
    df = draft.read_folders(name, boundary_folders)
    if not df.filter(f"{micros_expr} < {cutoff_micros}").isEmpty():
        draft.append(table.layout, df.filter(f"{micros_expr} >= {cutoff_micros}"))
        draft.withdraw(name, boundary_folders)


def compact(
    draft: Transaction,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    settled_writes: int = 0,
) -> None:
    """Compact a table's small files into files of about ``target_bytes``.

    Skips directories whose files already average at least half that size, and partitions whose
    file count would not decrease. The table's first ``settled_writes`` writes are not scanned.
    """
    # Parquet footers inflate the row size estimate for tiny files, so the first pass can still
    # produce undersized files.
    if _merge_small_files(draft, name, target_bytes, settled_writes):
        _merge_small_files(draft, name, target_bytes, settled_writes)


def _merge_small_files(
    draft: Transaction, name: str, target_bytes: int, settled_writes: int
) -> bool:
    """Run one compaction pass. Return whether a partition exceeded the estimated rows per file."""
    table = _require_append_only_table(draft, name)
    table = replace(table, folders=table.folders_after(settled_writes))
    candidates = defaultdict(list)
    for folder in (
        _get_folder_statistics(draft, table).collect() if table.folders else []
    ):
        if folder.bytes < folder.files * target_bytes / 2:
            candidates[folder.partition].append(folder)
    partitions = [
        folders
        for folders in candidates.values()
        if _needs_compaction(folders, target_bytes)
    ]
    if not partitions:
        return False
    folders_to_compact = [folder for folders in partitions for folder in folders]
    bytes_per_row = sum(folder.bytes for folder in folders_to_compact) / sum(
        folder.rows for folder in folders_to_compact
    )
    rows_per_file = max(1, round(target_bytes / bytes_per_row))
    paths = [folder.path for folder in folders_to_compact]
    df = draft.read_folders(name, paths).hint("rebalance")
    draft.append(table.layout.with_row_limit(rows_per_file), df)
    draft.withdraw(name, paths)
    return any(
        sum(folder.rows for folder in folders) > rows_per_file for folders in partitions
    )


def list_unused_folders(snapshot: Snapshot) -> list[str]:
    """List directories from superseded or incomplete writes, for storage-level cleanup to delete.

    Call this only while no job is writing to the warehouse.
    """
    referenced, unused = snapshot.locations(), []
    for name in snapshot.tables:
        table_dir = snapshot.root / name
        for write_dir in table_dir.folder_names() if table_dir.exists() else []:
            if str(table_dir / write_dir) in referenced:
                continue
            partition_paths = [
                str(table_dir / write_dir / subdir)
                for subdir in (table_dir / write_dir).folder_names()
            ]
            orphaned = [path for path in partition_paths if path not in referenced]
            unused += (
                [str(table_dir / write_dir)]
                if orphaned == partition_paths
                else orphaned
            )
    return unused


def _require_append_only_table(draft: Transaction, name: str) -> TableManifest:
    table = draft.tables[name]
    if table.layout.key:
        raise ValueError(
            f"{name} takes upserts; it is compacted as its patches pile up"
        )
    return table


def _drop_expired_partitions(draft: Transaction, name: str, cutoff_micros: int) -> None:
    """Drop the time partitions that end at or before the cutoff, without reading them."""
    time_ranges = _get_folder_time_ranges(_require_append_only_table(draft, name))
    draft.withdraw(
        name,
        [folder for folder, (_, end) in time_ranges.items() if end <= cutoff_micros],
    )


def _epoch_micros_expr(table: TableManifest) -> str:
    _, transform, time_col = table.layout.partitions[0]
    return (
        f"`{time_col}` * 1000"
        if transform == "day_of_millis"
        else f"unix_micros(`{time_col}`)"
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_folder_time_ranges(table: TableManifest) -> dict[str, tuple[float, float]]:
    """Map each non-null partition directory to its start and end times in epoch microseconds."""
    specs = table.layout.partitions
    if not specs or specs[0].transform not in _TIME_RANGE_FUNCTIONS:
        raise ValueError(f"{table.layout.name} is not split by time")
    time_ranges = {}
    for folder in table.folders:
        if (value := _parse_partition_value(folder)) != _NULL_PARTITION_VALUE:
            try:
                time_ranges[folder] = tuple(
                    map(epoch_micros, _TIME_RANGE_FUNCTIONS[specs[0].transform](value))
                )
            except (ValueError, OverflowError):
                # Python only supports years 1 to 9999, so use an unbounded range to force a scan.
                time_ranges[folder] = (-math.inf, math.inf)
    return time_ranges


def _get_folder_statistics(draft: Transaction, table: TableManifest) -> DataFrame:
    """Return the file count, size, row count and leaf partitions per directory in the manifest."""
    partition_columns = table.layout.folder_columns
    segments = [
        f"'{column}=' || coalesce(cast({column} AS string), '{_NULL_PARTITION_VALUE}')"
        for column in partition_columns
    ]
    file_stats_df = (
        draft.scan(table.layout.name, table.folders)
        .selectExpr(
            LOAD,
            f"{segments[0] if segments else 'cast(NULL AS string)'} AS partition",
            f"concat_ws('/', {', '.join(segments) or 'NULL'}) AS leaf",
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .groupBy(LOAD, "partition", "leaf", "file_path", "file_size")
        .count()
    )
    return file_stats_df.groupBy(LOAD, "partition").agg(
        expr(f"concat_ws('/', '{LOAD}=' || {LOAD}, partition) AS path"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
        collect_set("leaf").alias("leaves"),
    )


def _needs_compaction(folders: list[Row], target_bytes: int) -> bool:
    """Return whether compaction would reduce the file count.

    The expected count is the number of full-size files plus one partial file per leaf partition.
    """
    leaf_partitions = {leaf for folder in folders for leaf in folder.leaves}
    num_full_files = sum(folder.bytes for folder in folders) // target_bytes
    return sum(folder.files for folder in folders) > num_full_files + len(
        leaf_partitions
    )
