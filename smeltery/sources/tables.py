"""A collection of tables keyed by name, used as the input to table builders."""

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from smeltery.operators.joins import semi_join
from smeltery.operators.latest import deduplicate_by_id

TableLoader = Callable[[str], DataFrame]
RowLookup = Callable[[str, str, DataFrame], DataFrame]


class Tables:
    """Named tables whose DataFrames are built lazily on first access.

    ``tables[name]`` returns deduplicated rows. ``tables.with_copies(name)`` may contain exact
    duplicates, and avoids a shuffle where they are harmless, such as when selecting the latest row.
    ``tables.matching(name, column, values_df)`` filters ``with_copies(name)`` to rows whose
    ``column`` value is in a single-column DataFrame; stored tables do this without a full scan.
    """

    def __init__(
        self,
        loader: TableLoader,
        raw_loader: TableLoader | None = None,
        matching: RowLookup | None = None,
    ):
        self._plan = functools.cache(loader)
        self.with_copies = raw_loader or self._plan
        self.matching = matching or self._scan_for

    @classmethod
    def from_copies(cls, loader: TableLoader) -> "Tables":
        """Create tables that deduplicate by id, for sources with at-least-once delivery."""
        raw_loader = functools.cache(loader)
        return cls(lambda name: deduplicate_by_id(raw_loader(name)), raw_loader)

    @classmethod
    def choosing(cls, selector: Callable[[str], "Tables"]) -> "Tables":
        """Create tables that delegate each name to the collection returned by ``selector``."""
        return cls(
            lambda name: selector(name)[name],
            lambda name: selector(name).with_copies(name),
            lambda name, column, values_df: selector(name).matching(
                name, column, values_df
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._plan(name)

    def replacing(
        self, overrides: Mapping[str, DataFrame], have_copies: bool = False
    ) -> "Tables":
        """Return a new collection with the given tables overridden."""
        override_tables = (Tables.from_copies if have_copies else Tables)(
            overrides.__getitem__
        )
        return Tables.choosing(
            lambda name: override_tables if name in overrides else self
        )

    def filtering(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "Tables":
        """Return a new collection with one table filtered before deduplication."""
        return self.replacing(
            {name: filter_fn(self.with_copies(name))}, have_copies=True
        )

    def _scan_for(self, name: str, column: str, values_df: DataFrame) -> DataFrame:
        return semi_join(self.with_copies(name), values_df.toDF("id"), column)
