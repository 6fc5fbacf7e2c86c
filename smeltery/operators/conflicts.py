"""Batch insert-if-absent for tables with two unique columns."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.operators.components import connected_components, with_root
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import first_rows
from smeltery.runtime.scratch import materialise

INSERTED = "inserted"

# Candidates still unresolved after this many passes are grouped into conflict chains. Chains are
# resolved in parallel, each in insertion order and ``_CHAIN_STEP`` candidates at a time.
_PASSES_BEFORE_CHAINS = 2
_CHAIN_STEP = 500_000


def resolve_insert_conflicts(
    existing: DataFrame,
    incoming: DataFrame,
    unique_column: str,
    order: str,
    conflict_outcome: str,
) -> DataFrame:
    """Add the ``outcome`` each incoming row would have if inserted sequentially by ``order``.

    The outcome is ``id_exists`` if the row's id is already present at that point, otherwise
    ``conflict_outcome`` if its non-null ``unique_column`` value is already present, otherwise
    ``inserted``. Skipped rows do not conflict with later rows.
    """
    columns = ["id", unique_column]
    existing_keys = existing.select(*columns)
    candidates = aggregate_by_key(incoming, columns, _turn=f"min({order})")
    accepted = _select_winners(_drop_conflicting(candidates, existing_keys), columns)
    # Existing keys get a null ``_turn``, which means they precede every incoming row.
    holders = union_all([with_columns(existing_keys, _turn="NULL"), *accepted])

    flagged = incoming
    for column in columns:
        first_inserted = aggregate_by_key(
            holders, [column], _since="struct(min(_turn) AS turn)"
        )
        has_conflict = f"_since IS NOT NULL AND coalesce(_since.turn < {order}, true)"
        flagged = lookup_join(flagged, first_inserted, column, column, "left")
        flagged = with_columns(flagged, **{f"_{column}_taken": has_conflict}).drop(
            "_since"
        )
    outcome_expr = f"""
        CASE
            WHEN _id_taken THEN 'id_exists'
            WHEN _{unique_column}_taken THEN '{conflict_outcome}'
            ELSE '{INSERTED}'
        END
    """
    return flagged.selectExpr(*incoming.columns, f"{outcome_expr} AS outcome")


def _drop_conflicting(candidates: DataFrame, holders: DataFrame) -> DataFrame:
    for column in holders.columns:
        existing_keys = holders.select(column).distinct()
        candidates = lookup_join(candidates, existing_keys, column, column, "left_anti")
    return candidates


def _select_winners(candidates: DataFrame, columns: list[str]) -> list[DataFrame]:
    """Return the candidates to insert. Each pass accepts some and drops those they conflict with."""
    accepted, undecided = [], materialise(candidates)
    while not undecided.isEmpty():
        if len(accepted) == _PASSES_BEFORE_CHAINS:
            undecided = materialise(_with_conflict_chain(undecided, columns))
        is_chain_pass = (
            len(accepted) >= _PASSES_BEFORE_CHAINS and len(accepted) % 2 == 0
        )
        resolve = (
            _resolve_earliest_candidates
            if is_chain_pass
            else _select_first_on_both_keys
        )
        accepted.append(
            materialise(resolve(undecided, columns).select(*columns, "_turn"))
        )
        undecided = materialise(
            _drop_conflicting(undecided, accepted[-1].select(*columns))
        )
    return accepted


def _with_conflict_chain(undecided: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_chain``, the connected component of candidates linked by shared key values.

    Candidates in different chains never conflict.
    """
    edges = (
        lookup_join(
            undecided,
            aggregate_by_key(undecided, [column], _first="min(_turn)"),
            column,
            column,
        )
        for column in columns
    )
    chains = connected_components(union_all(edges).select("_turn", "_first"))
    return with_root(undecided, chains, "_turn", "_chain")


def _select_first_on_both_keys(undecided: DataFrame, columns: list[str]) -> DataFrame:
    """Return the candidates that are earliest on every key, and so are always inserted."""
    earliest = undecided
    for column in columns:
        first_per_key = aggregate_by_key(undecided, [column], _first="min(_turn)")
        earliest = lookup_join(earliest, first_per_key, column, column, "left")
        earliest = earliest.filter("_first IS NULL OR _first = _turn").drop("_first")
    return earliest


def _resolve_earliest_candidates(undecided: DataFrame, columns: list[str]) -> DataFrame:
    """Return the rows to insert among each chain's earliest candidates.

    Later candidates cannot affect their outcome.
    """

    def simulate_inserts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chain, inserted_keys = None, set()
        for batch in batches:
            is_accepted = []
            for row in batch.to_pylist():
                if row["_chain"] != current_chain:
                    current_chain = row["_chain"]
                    inserted_keys = set()
                row_keys = {
                    (name, row[name]) for name in columns if row[name] is not None
                }
                is_accepted.append(inserted_keys.isdisjoint(row_keys))
                if is_accepted[-1]:
                    inserted_keys |= row_keys
            yield batch.filter(pa.array(is_accepted, pa.bool_()))

    earliest = first_rows(undecided, ["_chain"], ["_turn"], _CHAIN_STEP, "_place").drop(
        "_place"
    )
    return earliest.sortWithinPartitions("_chain", "_turn").mapInArrow(
        simulate_inserts, earliest.schema
    )
