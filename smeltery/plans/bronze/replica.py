"""Keyed replicas of source tables, maintained by applying CDC records.

Each row stores the version of the change that wrote it, and deletes are kept as tombstones, so
applying changes is idempotent and order-independent. A row from a landed file is treated as older
than every change, regardless of when the file arrives.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from smeltery.model.tables import TABLES
from smeltery.operators.changelog import CHANGE, DELETED, UPDATED
from smeltery.operators.frames import with_columns, union_all
from smeltery.operators.joins import approx_semi_join, semi_join
from smeltery.operators.latest import latest_by_key, latest_of_rare_repeats
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise, materialise_for_reuse
from smeltery.runtime.session import run_concurrently
from smeltery.runtime.sizes import is_small
from smeltery.sinks import indexes
from smeltery.sinks.layout import Layout
from smeltery.sinks.ledger import FileLedger
from smeltery.sinks.warehouse import Transaction, Snapshot
from smeltery.sources import envelopes
from smeltery.sources.envelopes import CHANGE_ORDER, ChangeBatch
from smeltery.sources.folder import Source

BRONZE = "bronze"

_CHANGE_TYPE_EXPR = f"if({envelopes.IS_DELETE}, '{DELETED}', '{UPDATED}') AS {CHANGE}"


def build_keyed_layout(layer: str, name: str) -> Layout:
    """Build a layout keyed by id that keeps the latest change regardless of write order."""
    return Layout(
        f"{layer}/{name}",
        sort=("id",),
        key=("id",),
        version=CHANGE_ORDER,
        keeps_deletes=True,
        bucketed_by="id",
        dense=True,
    )


def changes_to_delta(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per id, marked as an update or a delete."""
    return envelopes.get_latest_changes(changes_df).selectExpr("*", _CHANGE_TYPE_EXPR)


class Replica:
    """Replicas of selected source tables in one layer. Changes are applied without reading them."""

    def __init__(self, source: Source, layer: str, names: Iterable[str] = TABLES):
        self.source = source
        self.layer = layer
        self.names = sorted(names)
        self._ledger = FileLedger(f"ledgers/{layer}/landed_files")

    def layout(self, name: str) -> Layout:
        return build_keyed_layout(self.layer, name)

    def start_over(self, txn: Transaction) -> set[str]:
        """Drop all replicas and record the files landed so far as their new initial load."""
        for prefix in (f"{self.layer}/", self._ledger.table):
            txn.drop(prefix)
        files = [file for name in self.names for file in self.source.landed_files(name)]
        self._ledger.add(txn, files)
        txn.marks[self._ledger.table] = True
        return set(files)

    def open(self, txn: Transaction) -> dict[str, DataFrame]:
        """Create missing replicas and return newly landed rows, which the caller must apply."""
        is_initialised = self._ledger.table in txn.marks
        known_files = (
            self._ledger.paths(txn) if is_initialised else self.start_over(txn)
        )
        files = {name: set(self.source.landed_files(name)) for name in self.names}

        def read_landed_files(name: str, paths: set[str]) -> DataFrame:
            return _add_null_cdc_columns(self.source.rows_in_files(name, paths))

        def create_replica(name: str) -> None:
            if files[name] & known_files:
                df = latest_of_rare_repeats(
                    read_landed_files(name, files[name] & known_files), ["id"], ["id"]
                )
                txn.replace(self.layout(name), df, split=False)
            else:
                txn.declare(self.layout(name), envelopes.change_schema(TABLES[name]))

        missing_tables = [
            name for name in self.names if self.layout(name).name not in txn
        ]
        run_concurrently(txn.spark, create_replica, missing_tables)
        new_files = {
            name: files[name] - known_files
            for name in self.names
            if files[name] - known_files
        }
        self._ledger.add(txn, sorted(set().union(*new_files.values())))
        return {name: read_landed_files(name, new_files[name]) for name in new_files}

    def apply(
        self,
        txn: Transaction,
        batch: ChangeBatch | None,
        landed: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Upsert changes and newly landed rows. Returns the stored delta of each changed table."""
        landed_dfs = {name: [df] for name, df in (landed or {}).items()}
        changed_tables = set(batch.changed if batch else ()).intersection(self.names)
        if changed_tables:
            txn.expect(sum(batch.topics[name].changes for name in changed_tables))
            run_concurrently(
                txn.spark, lambda name: txn.split(self.layout(name).name), self.names
            )

        def upsert_table(name: str) -> tuple[str, DataFrame]:
            added_cols = self.added_columns(txn, name)
            dfs = landed_dfs.get(name, []) + (
                [batch.changes(name, added_cols)] if name in changed_tables else []
            )
            incoming_df = union_all(dfs)
            missing_cols = {
                column: "string(NULL)"
                for column in added_cols
                if column not in incoming_df.columns
            }
            return name, self._upsert(
                txn, name, with_columns(incoming_df, **missing_cols)
            )

        return dict(
            run_concurrently(
                txn.spark, upsert_table, sorted(changed_tables.union(landed_dfs))
            )
        )

    def added_columns(self, snapshot: Snapshot, name: str) -> dict[str, str]:
        """Return the columns added by schema evolution, mapped to their source field names."""
        return snapshot.marks.get(f"added_columns/{self.layer}/{name}", {})

    def widen(
        self, txn: Transaction, name: str, df: DataFrame, added_cols: Mapping[str, str]
    ) -> None:
        """Overwrite a replica with additional columns, which later changes will also populate."""
        txn.replace(self.layout(name), df)
        txn.marks[f"added_columns/{self.layer}/{name}"] = dict(added_cols)

    def _upsert(self, txn: Transaction, name: str, incoming_df: DataFrame) -> DataFrame:
        return txn.upsert(self.layout(name), changes_to_delta(incoming_df))


class JobState(Replica):
    """A job's private replicas, from which it derives other tables.

    A change is compared with the stored row for its id and written only if it is newer. Stale and
    duplicate changes therefore cause no downstream work, and the replicas can be indexed.
    """

    def layout(self, name: str) -> Layout:
        # Rows are looked up by bucket. Sorting them by id would only hurt compression.
        return replace(super().layout(name), version=(), sort=())

    def follow(
        self,
        txn: Transaction,
        batch: ChangeBatch | None,
        landed: Mapping[str, DataFrame] | None = None,
    ) -> ChangeImpact:
        """Like :meth:`apply`, but return the tables' before and after states with the deltas."""
        tables_before = indexes.get_layer_tables(txn.frozen(), self.layer)
        deltas = self.apply(txn, batch, landed)
        return ChangeImpact(
            tables_before, indexes.get_layer_tables(txn, self.layer), deltas
        )

    def _upsert(self, txn: Transaction, name: str, incoming_df: DataFrame) -> DataFrame:
        """Upsert rows, keeping the stored row on a tie. Large batches shuffle only id conflicts."""
        table_name = self.layout(name).name
        incoming_df = materialise_for_reuse(incoming_df)
        pruned_snapshot = txn.in_buckets(
            table_name, txn.buckets_of(table_name, incoming_df.select("id"))
        )
        versions_df = pruned_snapshot.read_with_deletes(table_name).selectExpr(
            "id", *CHANGE_ORDER, "true AS _held"
        )
        if is_small(incoming_df):
            existing_df = semi_join(versions_df, incoming_df, "id")
            deduplicate = latest_by_key
        else:
            existing_df = materialise(approx_semi_join(versions_df, incoming_df, "id"))
            deduplicate = latest_of_rare_repeats
        candidates_df = union_all([incoming_df, existing_df])
        newer_df = deduplicate(candidates_df, ["id"], [*CHANGE_ORDER, "_held"]).filter(
            "_held IS NULL"
        )
        delta_df = newer_df.drop("_held").selectExpr("*", _CHANGE_TYPE_EXPR)
        return indexes.upsert(txn, self.layout(name), delta_df)


def _add_null_cdc_columns(landed_df: DataFrame) -> DataFrame:
    return landed_df.selectExpr(
        "*",
        "string(NULL) AS op",
        "bigint(NULL) AS ts_ms",
        "bigint(NULL) AS record_offset",
    )
