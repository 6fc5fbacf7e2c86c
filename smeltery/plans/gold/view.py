"""Keyed materialised views and their incremental maintenance.

A view has one builder, which a full build runs on complete tables. An incremental update finds the
*anchor keys* (unit ids, target ids, ...) that changed rows can affect, runs the builder on only
their inputs, and writes the delta. Updates are incremental at any size and look rows up by bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.operators.changelog import compute_delta
from smeltery.operators.frames import union_all
from smeltery.operators.latest import EVENT_ORDER, latest_by_key
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise
from smeltery.runtime.session import run_concurrently
from smeltery.sinks import indexes
from smeltery.sinks.indexes import get_layer_tables
from smeltery.sinks.layout import Layout, Partition
from smeltery.sinks.warehouse import Transaction, Snapshot
from smeltery.sources.tables import Tables


def build_gold_layout(name: str, *key: str) -> Layout:
    """Return a Gold layout partitioned by month and region bucket, and sorted by region and time."""
    return Layout(
        f"gold/{name}",
        partitions=(
            Partition("yyyymm", "month", "event_time"),
            Partition("region_bucket", "region", "region_id"),
        ),
        sort=("region_id", "event_time"),
        key=key,
        dense=True,
    )


class SemiJoinFilter(NamedTuple):
    """Restricts input ``table`` to rows whose ``column`` matches ``source_column`` in ``source``."""

    table: str
    column: str
    source: str
    source_column: str


class LatestPerKey(NamedTuple):
    """Restricts an input to the latest event per ``keys`` and the ``columns`` the builder needs."""

    keys: Sequence[str]
    columns: Sequence[str]

    def of(self, events: DataFrame) -> DataFrame:
        selected_columns = dict.fromkeys([*self.keys, *EVENT_ORDER, *self.columns])
        return latest_by_key(
            events.select(*selected_columns).dropna(subset=self.keys[0]), self.keys
        )


@dataclass(frozen=True, eq=False)
class View:
    """A materialised view that supports full rebuilds and incremental updates.

    Attributes:
        schema: The output schema, for consumers of the view's upsert records.
        build: Computes the rows from source tables.
        anchor: The output key column that determines which rows an update recomputes.
        anchored: Maps each input that contains the anchor key to the column that holds it.
        linked: Semi-join filters for further inputs, in stages that depend on earlier stages.
        shared: Inputs that are read in full.
        latest: Inputs for which only the latest row per key is needed. Updates maintain those rows
            in a state table and read it instead of the full history.
        reach: Given the stored rows, returns the anchor keys that changes to linked and shared
            inputs can affect, as single-column DataFrames. Returning a superset is safe.
    """

    layout: Layout
    schema: str
    build: Callable[[Tables], DataFrame]
    anchor: str
    anchored: Mapping[str, str]
    linked: Sequence[Sequence[SemiJoinFilter]] = ()
    shared: Sequence[str] = ()
    latest: Mapping[str, LatestPerKey] = field(default_factory=dict)
    reach: Callable[[ChangeImpact, DataFrame], list[DataFrame]] | None = None

    @property
    def name(self) -> str:
        return self.layout.name.rpartition("/")[2]

    @property
    def inputs(self) -> list[str]:
        linked_tables = [
            join_filter.table for stage in self.linked for join_filter in stage
        ]
        return [*self.anchored, *linked_tables, *self.shared]

    def rebuild(self, txn: Transaction, inputs: Tables | str) -> None:
        """Rebuild the stored table from the given tables or from a layer of the same warehouse."""
        layer = inputs if isinstance(inputs, str) else None
        txn.replace(
            self.layout, self.build(get_layer_tables(txn, layer) if layer else inputs)
        )
        txn.drop(f"{self._latest_layer}/")
        txn.marks[f"inputs/{self.layout.name}"] = layer

    def start(self, txn: Transaction, layer: str) -> None:
        """Rebuild the table and initialise its incremental state, sharing one scan of each history."""
        inputs = get_layer_tables(txn, layer)
        run_concurrently(
            txn.spark, lambda name: self._store_latest(txn, name, inputs), self.latest
        )
        txn.replace(self.layout, self.build(self._with_latest(txn, inputs)))
        txn.marks[f"inputs/{self.layout.name}"] = layer

    def input_layer(self, snapshot: Snapshot) -> str | None:
        """Return the layer the table was built from, or None if its inputs are not stored with it."""
        return snapshot.marks.get(f"inputs/{self.layout.name}")

    def update(self, txn: Transaction, impact: ChangeImpact) -> DataFrame | None:
        """Update the stored table incrementally. Return the delta, or None if no input changed."""
        if impact.deltas.keys().isdisjoint(self.inputs):
            return None
        impact = self._on_latest_rows(txn, impact)
        affected_keys = materialise(
            self._affected_anchors(impact, txn.read(self.layout.name))
        )
        existing = indexes.lookup_rows_by_column(
            txn, self.layout.name, self.anchor, affected_keys
        )
        rebuilt = self.build(self._inputs_for(affected_keys, impact.after))
        return indexes.upsert(
            txn, self.layout, compute_delta(existing, rebuilt, self.layout.key)
        )

    @property
    def _latest_layer(self) -> str:
        return f"state/latest/{self.name}"

    def _latest_layout(self, name: str) -> Layout:
        return Layout(
            f"{self._latest_layer}/{name}", key=("id",), bucketed_by="id", dense=True
        )

    def _store_latest(self, txn: Transaction, name: str, inputs: Tables) -> None:
        latest_rows = self.latest[name].of(inputs.with_copies(name))
        txn.replace(self._latest_layout(name), latest_rows, split=False)

    def _with_latest(self, txn: Transaction, inputs: Tables) -> Tables:
        latest_tables = get_layer_tables(txn, self._latest_layer)
        return Tables.choosing(
            lambda name: latest_tables if name in self.latest else inputs
        )

    def _on_latest_rows(self, txn: Transaction, impact: ChangeImpact) -> ChangeImpact:
        """Update the latest-row state and return an impact that uses it instead of the full tables."""
        if not self.latest:
            return impact
        previous_state, deltas = {}, dict(impact.deltas)

        def update_state(name: str) -> None:
            keys = self.latest[name].keys
            layout = self._latest_layout(name)
            if layout.name not in txn:
                self._store_latest(txn, name, impact.before)
            txn.split(layout.name)
            previous_state[name] = get_layer_tables(txn.frozen(), self._latest_layer)
            if name in deltas:
                delta = impact.on_latest(
                    name, keys, get_layer_tables(txn, self._latest_layer)
                )
                deltas[name] = indexes.upsert(txn, layout, delta)

        run_concurrently(txn.spark, update_state, self.latest)
        return ChangeImpact(
            Tables.choosing(lambda name: previous_state.get(name, impact.before)),
            self._with_latest(txn, impact.after),
            deltas,
        )

    def _affected_anchors(self, impact: ChangeImpact, stored: DataFrame) -> DataFrame:
        def find_keys(name: str | None) -> list[DataFrame]:
            if name:
                return [impact.changed_values(name, self.anchored[name])]
            return self.reach(impact, stored) if self.reach else []

        keys_by_input = run_concurrently(
            stored.sparkSession, find_keys, [*self.anchored, None]
        )
        return union_all(keys.toDF("id") for keys in chain(*keys_by_input)).distinct()

    def _inputs_for(self, affected_keys: DataFrame, tables: Tables) -> Tables:
        filtered = {"scope": affected_keys}

        def apply_filter(join_filter: SemiJoinFilter) -> None:
            join_keys = filtered[join_filter.source].select(join_filter.source_column)
            filtered[join_filter.table] = materialise(
                tables.matching(join_filter.table, join_filter.column, join_keys)
            )

        anchor_filters = [
            SemiJoinFilter(name, column, "scope", "id")
            for name, column in self.anchored.items()
        ]
        for stage in (anchor_filters, *self.linked):
            run_concurrently(affected_keys.sparkSession, apply_filter, stage)
        return tables.replacing(filtered)
