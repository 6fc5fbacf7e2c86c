"""The impact of a change batch on a set of tables, used to update downstream tables."""

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from smeltery.operators.changelog import CHANGE, compute_delta, drop_deletes
from smeltery.operators.joins import null_safe_join, lookup_join
from smeltery.operators.latest import EVENT_ORDER, latest_by_key
from smeltery.operators.sieve import split_by_bloom_filter
from smeltery.runtime.scratch import materialise
from smeltery.runtime.session import create_empty_dataframe
from smeltery.runtime.sizes import is_small
from smeltery.sources.tables import Tables


class ChangeImpact:
    """Tables keyed by ``id``, before and after a batch of changes.

    Attributes:
        deltas: The stored delta of each table that changed.
    """

    def __init__(self, before: Tables, after: Tables, deltas: Mapping[str, DataFrame]):
        self.before = before
        self.after = after
        self.deltas = deltas
        self._touched: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in deltas}

    def touched(self, name: str) -> DataFrame:
        """Return the old and new versions of a table's changed rows, cached across threads."""
        if name not in self.deltas:
            return create_empty_dataframe(
                self.after[name].sparkSession, self.after[name].schema
            )
        with self._locks[name]:
            if name not in self._touched:
                old_rows = self.before.matching(
                    name, "id", self.deltas[name].select("id")
                )
                new_rows = drop_deletes(self.deltas[name])
                self._touched[name] = materialise(old_rows.unionByName(new_rows))
            return self._touched[name]

    def changed_ids(self, name: str) -> DataFrame:
        return (
            self.deltas[name] if name in self.deltas else self.touched(name)
        ).select("id")

    def changed_values(self, name: str, column: str) -> DataFrame:
        """Return the old and new values of ``column`` in a table's changed rows."""
        return (
            self.changed_ids(name)
            if column == "id"
            else self.touched(name).select(column)
        )

    def children(self, name: str, column: str, parent: str) -> DataFrame:
        """Return the rows whose foreign key ``column`` references a changed row of ``parent``."""
        return self.after.matching(name, column, self.changed_ids(parent))

    def on_latest(self, name: str, keys: Sequence[str], latest: Tables) -> DataFrame:
        """Compute the delta, by id, for ``latest[name]``, which stores the latest event per key.

        New events are compared only with the stored latest row. A key's history is read only if that
        row was deleted or its key or ordering columns changed, as an older row may then replace it.
        """
        delta = self.deltas[name]
        key_and_order_columns = [*keys, *EVENT_ORDER]
        changes = delta.select(*key_and_order_columns, CHANGE)
        if not is_small(delta):
            # Prefilter large deltas: only a change to a stored latest row can require a history lookup.
            changes = materialise(
                split_by_bloom_filter(changes, ["id"], latest[name], ["id"])[0]
            )
        changed_ids = changes.select("id")
        changed_latest = latest.matching(name, "id", changed_ids)
        invalidated_rows = null_safe_join(
            changed_latest, drop_deletes(changes), key_and_order_columns, "left_anti"
        )
        invalidated_keys = materialise(invalidated_rows.select(*keys))
        history = self.after.matching(name, keys[0], invalidated_keys.select(keys[0]))
        fallback_rows = null_safe_join(
            history, invalidated_keys, keys, "left_semi"
        ).select(*changed_latest.columns)
        upserts = (
            drop_deletes(delta).dropna(subset=keys[0]).select(*changed_latest.columns)
        )

        affected_keys = invalidated_keys.union(upserts.select(*keys)).distinct()
        prefix_matches = latest.matching(name, keys[0], affected_keys.select(keys[0]))
        current_latest = materialise(
            null_safe_join(prefix_matches, affected_keys, keys, "left_semi")
        )
        unchanged = lookup_join(current_latest, changed_ids, "id", how="left_anti")
        candidates = unchanged.unionByName(upserts).unionByName(fallback_rows)
        return compute_delta(current_latest, latest_by_key(candidates, keys), ["id"])
