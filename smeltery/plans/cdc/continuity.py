"""Detect missing change records from gaps in each row's history.

An update or a delete carries the row's before image. If it does not match the after image of the
previous change, an intermediate change never arrived, and the row's history cannot be trusted.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.json_values import canonical_text, field_texts
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.running import MergeableAggregate, add_running_totals
from smeltery.runtime.scratch import materialise, materialise_for_reuse, scratch_space
from smeltery.sources import envelopes
from smeltery.sources.envelopes import CHANGE_ORDER, DELETE, UPDATE
from smeltery.sources.folder import Source

_ROW_KEY_COLUMNS = ["id", "table_name"]

_GAP = f"""
    CASE
        WHEN previous IS NULL THEN 'never_created'
        WHEN previous.op = '{DELETE}' THEN 'already_deleted'
        WHEN expects <> previous.leaves THEN 'before_differs'
    END
"""


def cdc_continuity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the updates and deletes that are inconsistent with the row's previous change.

    Changes are deduplicated and ordered by change time. A landed row proves that its id existed,
    but its values are not compared, since they may already reflect later changes. The order within
    a millisecond is unknown, so a change may follow any other change to the row in the same
    millisecond, or any change at the row's previous timestamp.
    """
    source = Source(spark, source_dir)
    changes = with_columns(
        envelopes.filter_valid_changes(source.parsed), digest=_digest("image")
    ).selectExpr(
        "table_name",
        "id",
        "op",
        *CHANGE_ORDER,
        f"CASE op WHEN '{UPDATE}' THEN {_digest('before')} WHEN '{DELETE}' THEN digest END expects",
        f"if(op = '{DELETE}', NULL, digest) AS leaves",
    )
    deduplicated = aggregate_by_key(
        union_all([changes, source.stacked_files("id")]),
        ["id", "table_name", "ts_ms", "op", "expects", "leaves"],
        record_offset="min(record_offset)",
    )
    previous_agg = {
        "previous": MergeableAggregate(
            "max", "struct(ts_ms, record_offset, op, leaves)"
        )
    }
    with scratch_space(spark) as persist_result:
        history = materialise(
            add_running_totals(
                materialise_for_reuse(deduplicated),
                _ROW_KEY_COLUMNS,
                CHANGE_ORDER,
                previous_agg,
            )
        )
        classified = with_columns(
            history.filter(f"op IN ('{UPDATE}', '{DELETE}')"), gap=_GAP
        )
        gaps = _filter_order_independent_gaps(
            classified.filter("gap IS NOT NULL"), history
        )
        return persist_result(
            gaps.select("table_name", "id", "record_offset", "ts_ms", "op", "gap")
        )


def _filter_order_independent_gaps(gaps: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the gaps that cannot be resolved by reordering changes within a millisecond."""
    timestamp_keys = [*_ROW_KEY_COLUMNS, "ts_ms"]
    predecessors = aggregate_by_key(
        history, timestamp_keys, earlier="min_by(previous, record_offset)"
    )
    follows_landed_row = "earlier IS NOT NULL AND earlier.ts_ms IS NULL"
    gaps = gaps.join(predecessors, timestamp_keys).filter(f"NOT ({follows_landed_row})")
    states = aggregate_by_key(
        with_columns(history, expects="leaves", left_at="ts_ms"),
        state_keys := [*_ROW_KEY_COLUMNS, "expects", "left_at"],
        only_by="if(count(*) = 1, min(record_offset), NULL)",
    )
    for timestamp_column in ("ts_ms", "earlier.ts_ms"):
        joined = with_columns(gaps, left_at=timestamp_column).join(
            with_columns(states, found="true"), state_keys, "left"
        )
        gaps = joined.filter("found IS NULL OR only_by = record_offset").drop(
            "found", "only_by"
        )
    return gaps


def _digest(json_column: str) -> str:
    """Return SQL that hashes a JSON row's canonical typed values, or is null for a missing row."""
    value_expr = canonical_text("texts[declared.key]", "declared.value")
    values_expr = (
        f"transform(map_entries({envelopes.DECLARED_TYPES}), declared -> {value_expr})"
    )
    digest_expr = f"if(texts IS NULL, NULL, unhex(sha2(to_json({values_expr}), 256)))"
    return f"transform(array({field_texts(json_column)}), texts -> {digest_expr})[0]"
