"""Parquet tables under one root directory, with atomic multi-table commits.

Plain Parquet has no atomic overwrite and no MERGE, so every write goes to a new directory. A
small versioned commit file, written last, lists the directories that make up each table::

    _commits/0000000007.json
    silver/detections/load=00000001-<id>/event_date=2025-01-15/domain_folder=air/
    silver/detections/patch=00000002-<id>/
    bronze/detections/patch=00000005-<id>/bucket=17/

Readers see all of a commit or none of it, and a job that stops before committing publishes
nothing. A warehouse supports only one writer at a time.
"""

import dataclasses
import json
import time
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.operators.changelog import CHANGE, apply_delta, drop_deletes
from smeltery.operators.joins import null_safe_join
from smeltery.operators.latest import latest_by_key
from smeltery.runtime.paths import OwnPath, Path
from smeltery.runtime.scratch import create_shared_folder, scratch_space
from smeltery.runtime.session import create_empty_dataframe
from smeltery.runtime.sizes import UNKNOWN_BYTES, estimate_input_bytes
from smeltery.sinks.layout import BUCKET, Layout, hash_bucket

LOAD, PATCH = "load", "patch"

# Name prefix of the index tables managed by :mod:`smeltery.sinks.indexes`.
INDEX_PREFIX = "index"

# How long superseded files are retained so that in-flight reads can finish.
GRACE_SECONDS = 3600

BUCKET_BYTES_SETTING = "spark.smeltery.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**14

# A bucket is compacted once it has MAX_PATCHES patches. They are merged into a single patch, or
# into the base files if they total at least REWRITE_SHARE of the base size.
MAX_PATCHES = 16
REWRITE_SHARE = 0.2


@dataclass(frozen=True)
class TableManifest:
    """One table's metadata in a commit. Paths are relative to the table directory."""

    layout: Layout
    schema: dict
    writes: int = 0
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    hidden: str | None = None

    def bucket_of(self, folder: str) -> int:
        """Return the bucket ID of a directory, or 0 if the table is not bucketed."""
        return int(folder.rpartition("=")[2]) if self.layout.buckets > 1 else 0

    def folders_after(self, writes: int) -> list[str]:
        """Return the base directories added after the table's first ``writes`` writes."""
        return [
            name
            for name in self.folders
            if int(name.split("=")[1].split("-")[0]) > writes
        ]


class Snapshot:
    """A view of all tables as of one commit.

    Attributes:
        marks: Progress markers, such as applied offsets, committed atomically with the tables.
    """

    def __init__(
        self, root: Path, version: int, tables: dict[str, TableManifest], marks: dict
    ):
        self.root = root
        self.spark = root.spark
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)
        self._scans: dict[tuple, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self, prefix: str) -> list[str]:
        return [name for name in list(self.tables) if name.startswith(prefix)]

    def frozen(self) -> "Snapshot":
        """Return a copy that is isolated from later writes."""
        snapshot = Snapshot(self.root, self.version, self.tables, self.marks)
        snapshot._scans = self._scans
        return snapshot

    def buckets_of(self, name: str, values_df: DataFrame) -> set[int]:
        """Return the table's bucket IDs for the values in a single-column DataFrame."""
        num_buckets = self.tables[name].layout.buckets
        if num_buckets == 1:
            return {0}
        buckets_df = values_df.toDF("value").selectExpr(
            hash_bucket("value", num_buckets)
        )
        return {bucket for (bucket,) in buckets_df.distinct().collect()}

    def in_buckets(self, name: str, buckets: Collection[int]) -> "Snapshot":
        """Return a copy with one table pruned to the given buckets."""
        snapshot, table = self.frozen(), self.tables[name]
        folders, patches = (
            [folder for folder in paths if table.bucket_of(folder) in buckets]
            for paths in (table.folders, table.patches)
        )
        snapshot.tables[name] = dataclasses.replace(
            table, folders=folders, patches=patches
        )
        return snapshot

    def _under_patches(self, name: str) -> "Snapshot":
        """Return a snapshot with one table pruned to the time partitions holding patched keys."""
        table = self.tables[name]
        if table.layout.bucketed_by or not (table.layout.partitions and table.folders):
            return self
        key_columns = table.layout.key
        folder_pattern = f"'.*/({LOAD}=[^/]+/[^/]+)/'"
        base_df = self.scan(name, table.folders).selectExpr(
            *key_columns,
            f"regexp_extract(_metadata.file_path, {folder_pattern}) AS _folder",
        )
        patch_keys_df = self.scan(name, table.patches, PATCH).select(*key_columns)
        affected_df = (
            null_safe_join(base_df, patch_keys_df, key_columns, "left_semi")
            .select("_folder")
            .distinct()
        )
        snapshot = self.frozen()
        folders = sorted(unquote(path) for (path,) in affected_df.collect())
        snapshot.tables[name] = dataclasses.replace(table, folders=folders)
        return snapshot

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        table = self.tables[name]
        parts = ((table.folders, LOAD), (table.patches, PATCH))
        return sum(
            estimate_input_bytes(self.scan(name, *part)) for part in parts if part[0]
        )

    def read(self, name: str, folder_columns: bool = False) -> DataFrame:
        """Read a table. Set ``folder_columns`` to keep partition columns for pruning by time."""
        df = drop_deletes(self.read_with_deletes(name))
        if hidden_predicate := self.tables[name].hidden:
            df = df.filter(f"({hidden_predicate}) IS NOT TRUE")
        return (
            df if folder_columns else df.drop(*self.tables[name].layout.folder_columns)
        )

    def read_with_deletes(self, name: str) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        table = self.tables[name]
        if table.patches and not table.folders:
            return self._merged_patches(name)
        df = table.layout.prunable(self.scan(name, table.folders).drop(LOAD))
        if not table.patches:
            return df
        return apply_delta(
            df, self._merged_patches(name), table.layout.key, table.layout.version
        )

    def _rows_to_keep(self, name: str) -> DataFrame:
        keeps_deletes = self.tables[name].layout.keeps_deletes
        return self.read_with_deletes(name) if keeps_deletes else self.read(name)

    def _merged_patches(self, name: str) -> DataFrame:
        table = self.tables[name]
        patches_df = self.scan(name, table.patches, PATCH)
        if len({patch.partition("/")[0] for patch in table.patches}) > 1:
            patches_df = latest_by_key(
                patches_df, table.layout.key, [*table.layout.version, PATCH]
            )
        return patches_df.drop(PATCH)

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of an append-only table."""
        return self.scan(name, folders).drop(
            LOAD, CHANGE, *self.tables[name].layout.folder_columns
        )

    def scan(self, name: str, folders: Sequence[str], kind: str = LOAD) -> DataFrame:
        """Read directories without merging, with each row's write ID in the ``kind`` column."""
        cache_key = (name, kind, str(self.tables[name].schema), *folders)
        if cache_key not in self._scans:
            schema = StructType.fromJson(self.tables[name].schema)
            schema = schema.add(CHANGE, "string").add(kind, "string")
            base_path = self.root / name
            reader = self.spark.read.schema(schema).option("basePath", str(base_path))
            paths = [str(base_path / folder) for folder in folders]
            df = (
                reader.parquet(*paths)
                if paths
                else create_empty_dataframe(self.spark, schema)
            )
            self._scans[cache_key] = df
        return self._scans[cache_key]

    def locations(self) -> set[str]:
        """Return the path of every data directory referenced by this snapshot."""
        return {
            str(self.root / name / folder)
            for name, table in self.tables.items()
            for folder in (*table.folders, *table.patches)
        }


class Transaction(Snapshot):
    """A pending commit that reads its own writes. Threads may write to different tables.

    Attributes:
        before: The snapshot the transaction started from.
        is_bulk: Whether the change count exceeds the maximum bucket count, so that few buckets
            could be pruned. Bucketing and index builds are then deferred to a smaller transaction.
    """

    def __init__(self, before: Snapshot):
        super().__init__(before.root, before.version + 1, before.tables, before.marks)
        self.before = before
        self.is_bulk = False
        self.created: list[OwnPath] = []
        self._scans = before._scans

    def expect(self, changes: int) -> None:
        """Set ``is_bulk`` from the number of changes about to be applied."""
        self.is_bulk = changes > MAX_BUCKETS

    def replace(self, layout: Layout, df: DataFrame, split: bool = True) -> None:
        """Overwrite a table. With ``split=False``, the rows stay in a single bucket for now."""
        self._rewrite(layout, df, split and not self.is_bulk)
        self.drop(f"{INDEX_PREFIX}/{layout.name}/")

    def split(self, name: str) -> None:
        """Rebucket a bucketed table if it has outgrown its single bucket."""
        if self._has_outgrown_buckets(name, ()):
            self._rewrite(self.tables[name].layout, self._rows_to_keep(name))

    def append(self, layout: Layout, df: DataFrame) -> list[str]:
        """Append rows and return the directories written."""
        new_folders = self._load(layout, df)
        self._update(
            layout.name, folders=[*self.tables[layout.name].folders, *new_folders]
        )
        return new_folders

    def withdraw(self, name: str, folders: Collection[str]) -> None:
        """Remove directories from a table's manifest."""
        self._update(
            name, folders=sorted(set(self.tables[name].folders) - set(folders))
        )

    def declare(self, layout: Layout, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if layout.name not in self:
            self._register(
                layout,
                layout.with_folder_columns(create_empty_dataframe(self.spark, schema)),
            )

    def drop(self, prefix: str) -> None:
        """Drop the tables whose names start with ``prefix``, along with their indexes."""
        for name in self.names(prefix) + self.names(f"{INDEX_PREFIX}/{prefix}"):
            del self.tables[name]

    def hide(self, name: str, predicate: str) -> None:
        """Hide rows matching a predicate from readers, without rewriting any files."""
        self._update(name, hidden=predicate)

    def upsert(self, layout: Layout, delta_df: DataFrame) -> DataFrame:
        """Apply a delta (see :mod:`smeltery.operators.changelog`) and return it as stored.

        Only the delta is written, as a patch. Patches are merged on read until a bucket has
        accumulated enough of them to justify rewriting it.
        """
        name = layout.name
        layout = self.tables[name].layout if name in self else layout
        new_patches = self._patch(layout, layout.with_folder_columns(delta_df))
        self._update(name, patches=[*self.tables[name].patches, *new_patches])
        stored_df = self.scan(name, new_patches, PATCH).drop(
            PATCH, *layout.folder_columns
        )
        self._fold_patches(layout)
        return stored_df

    def _fold_patches(self, layout: Layout) -> None:
        name = layout.name
        table = self.tables[layout.name]
        patch_counts = Counter(map(table.bucket_of, table.patches))
        to_compact = {
            bucket for bucket, count in patch_counts.items() if count >= MAX_PATCHES
        }
        if layout.bucketed_by and self._has_outgrown_buckets(name, to_compact):
            self._rewrite(layout, self._rows_to_keep(name))
            return
        if not to_compact:
            return
        base_bytes, patch_bytes = (
            self._bucket_sizes(name, to_compact, paths)
            for paths in (table.folders, table.patches)
        )
        to_rewrite = {
            bucket
            for bucket in to_compact
            if patch_bytes[bucket] >= REWRITE_SHARE * base_bytes[bucket]
        }
        folders = list(table.folders)
        patches = [
            patch for patch in table.patches if table.bucket_of(patch) not in to_compact
        ]
        if to_rewrite:
            affected_snapshot = self.in_buckets(name, to_rewrite)._under_patches(name)
            folders = sorted(
                set(folders).difference(affected_snapshot.tables[name].folders)
            )
            folders += self._load(layout, affected_snapshot._rows_to_keep(name))
        if to_merge := to_compact - to_rewrite:
            patches += self._patch(
                layout, self.in_buckets(name, to_merge)._merged_patches(name)
            )
        self._update(name, folders=folders, patches=patches)

    def _has_outgrown_buckets(self, name: str, to_compact: Collection[int]) -> bool:
        """Return whether a table needs more buckets.

        Size is checked when compaction is due, or for a single-bucket table in a non-bulk
        transaction. The 4x threshold makes rebucketing less frequent as the table grows.
        """
        num_buckets = self.tables[name].layout.buckets
        if num_buckets == 1 and (to_compact or not self.is_bulk):
            return compute_bucket_count(self.spark, self.size(name)) > 1
        return (
            bool(to_compact)
            and compute_bucket_count(self.spark, self.size(name)) >= 4 * num_buckets
        )

    def _bucket_sizes(
        self, name: str, buckets: Collection[int], folders: Sequence[str]
    ) -> Counter:
        sizes = Counter()
        for folder in folders:
            if (bucket := self.tables[name].bucket_of(folder)) in buckets:
                sizes[bucket] += (self.root / name / folder).size()
        return sizes

    def _rewrite(self, layout: Layout, df: DataFrame, split: bool = True) -> None:
        if layout.bucketed_by:
            layout = layout.with_buckets(
                compute_bucket_count(self.spark, estimate_input_bytes(df))
                if split
                else 1
            )
            df = df.drop(BUCKET)
        self._update(
            layout.name, folders=self._load(layout, df), layout=layout, patches=()
        )

    def _register(self, layout: Layout, df: DataFrame) -> None:
        schema = StructType([field for field in df.schema if field.name != CHANGE])
        schema_json = schema.toNullable().jsonValue()
        self.tables.setdefault(layout.name, TableManifest(layout, schema_json))
        self._update(layout.name, schema=schema_json)

    def _load(self, layout: Layout, df: DataFrame) -> list[str]:
        df = layout.with_folder_columns(df)
        self._register(layout, df)
        return self._write(layout, df, LOAD)

    def _patch(self, layout: Layout, df: DataFrame) -> list[str]:
        """Write a patch, partitioned only if the table is bucketed.

        A key always hashes to the same bucket, but may move between date or region partitions.
        """
        self._register(layout, df)
        patch_layout = (
            layout if layout.bucketed_by else Layout(layout.name, dense=layout.dense)
        )
        return self._write(patch_layout, df, PATCH)

    def _write(self, layout: Layout, df: DataFrame, kind: str) -> list[str]:
        folder = self._new_folder(layout.name, kind)
        layout.write(df, str(folder))
        self.created.append(folder)
        if not layout.partitions:
            return [folder.name]
        partitions = folder.own_folders()
        self.created.extend(partitions)
        return [f"{folder.name}/{partition.name}" for partition in partitions]

    def _new_folder(self, name: str, kind: str) -> OwnPath:
        self._update(name, writes=self.tables[name].writes + 1)
        return (self.root / name).new_child(f"{kind}={self.tables[name].writes:08d}-")

    def _update(self, name: str, **changes) -> None:
        self.tables[name] = dataclasses.replace(self.tables[name], **changes)


class Warehouse:
    """A transactional table store under ``root``, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Path(spark, root or str(create_shared_folder(spark, "output")))
        self._commits = self.root / "_commits"
        # Paths written by this instance, and when each became unreferenced (None while in use).
        self._unused_since: dict[OwnPath, float | None] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        commit_path = self._commits.last_match("[0-9]*.json")
        if commit_path is None:
            return Snapshot(self.root, 0, {}, {})
        commit = json.loads(commit_path.read_text())
        tables = {
            name: TableManifest(
                **{**table, "layout": Layout.from_json(table["layout"])}
            )
            for name, table in commit["tables"].items()
        }
        return Snapshot(self.root, commit["version"], tables, commit["marks"])

    def read(self, name: str, folder_columns: bool = False) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name, folder_columns)

    def store(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return it as stored."""
        with self.transaction() as txn:
            txn.replace(layout, df)
        return txn.read(layout.name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them if the block exits without an error.

        The block is also a scratch space: data materialised inside it is released on exit.
        """
        txn = Transaction(self.snapshot())
        with scratch_space(self.spark, dense=True):
            yield txn
        if (txn.tables, txn.marks) != (txn.before.tables, txn.before.marks):
            self._commit(txn)
            self._remove_unused(txn, GRACE_SECONDS)

    def release_superseded(self) -> None:
        """Delete files written by this instance that the latest commit no longer references.

        This skips the usual grace period. Files written by earlier runs are never deleted.
        """
        self._remove_unused(self.snapshot(), 0)

    def _commit(self, txn: Transaction) -> None:
        if self.snapshot().version != txn.before.version:
            raise RuntimeError(f"another job committed to {self.root} in the meantime")
        tables = {name: dataclasses.asdict(table) for name, table in txn.tables.items()}
        commit_json = json.dumps(
            {"version": txn.version, "marks": txn.marks, "tables": tables}
        )
        commit_path = self._commits.publish(
            _commit_file_name(txn.version), commit_json.encode()
        )
        self._unused_since.update(dict.fromkeys([*txn.created, commit_path]))

    def _remove_unused(self, newest: Snapshot, grace_seconds: float) -> None:
        folders = newest.locations()
        now = time.monotonic()
        in_use = folders | {folder.rpartition("/")[0] for folder in folders}
        in_use.add(str(self._commits / _commit_file_name(newest.version)))
        for path in [path for path in self._unused_since if str(path) not in in_use]:
            self._unused_since[path] = self._unused_since[path] or now
            if now - self._unused_since[path] >= grace_seconds:
                path.remove()
                del self._unused_since[path]


def compute_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the number of buckets for a table of ``size`` bytes."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return 1 if size >= UNKNOWN_BYTES else min(1 + size // bucket_bytes, MAX_BUCKETS)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
