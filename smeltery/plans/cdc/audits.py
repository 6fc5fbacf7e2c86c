"""Audits of the change log. Each handles all topics in one pass."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.json_values import canonical_text, field_texts, is_castable
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.running import MergeableAggregate, add_running_totals
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources import envelopes
from smeltery.sources.envelopes import CHANGE_ORDER, DECLARED_TYPES
from smeltery.sources.folder import Source


def cdc_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count change records with undeclared, missing or uncastable fields, per table and field."""
    changes = envelopes.filter_valid_changes(Source(spark, source_dir).parsed)
    fields = (
        with_columns(changes, declared=DECLARED_TYPES, texts=field_texts("image"))
        .selectExpr(
            "*", "explode(array_union(map_keys(declared), map_keys(texts))) AS field"
        )
        .selectExpr("*", "declared[field] AS type", "texts[field] AS text")
    )
    drift_kind_expr = f"""
        CASE
            WHEN type IS NULL THEN 'undeclared'
            WHEN text IS NULL THEN if(map_contains_key(texts, field), NULL, 'absent')
            WHEN NOT {is_castable("text", "type")} THEN 'unreadable'
        END
    """
    return aggregate_by_key(
        with_columns(fields, kind=drift_kind_expr).filter("kind IS NOT NULL"),
        ["table_name", "field", "kind"],
        records="count(*)",
        first_offset="min(record_offset)",
        last_offset="max(record_offset)",
    )


def cdc_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per column changed by each update, with its old and new values.

    Values are compared as their declared type, so formatting differences in numbers and
    timestamps are ignored.
    """
    updates = envelopes.filter_valid_changes(Source(spark, source_dir).parsed).filter(
        f"op = '{envelopes.UPDATE}'"
    )
    text_diffs = (
        with_columns(updates, old=field_texts("before"), new=field_texts("image"))
        .selectExpr(
            "*", f"explode(if(old IS NULL, NULL, {DECLARED_TYPES})) (column_name, type)"
        )
        .selectExpr("*", "old[column_name] AS old_text", "new[column_name] AS new_text")
        .filter("NOT old_text <=> new_text")
    )
    return text_diffs.selectExpr(
        "table_name",
        "record_offset",
        "column_name",
        "id",
        "ts_ms",
        f"{canonical_text('old_text', 'type')} AS old_value",
        f"{canonical_text('new_text', 'type')} AS new_value",
    ).filter("NOT old_value <=> new_value")


def cdc_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure duplicate and out-of-order deliveries per topic.

    ``overtaken`` counts changes that arrived after a newer change to the same row.
    ``max_delay_ms`` is the maximum lag of a change behind the newest one already in its topic.
    """
    changes = envelopes.filter_valid_changes(Source(spark, source_dir).parsed)
    # Values can be many kilobytes, so compare their SHA-256 digests instead.
    digest_expr = "unhex(sha2(record_value, 256)) AS digest"
    deliveries = materialise_for_reuse(
        changes.selectExpr("table_name", "id", "op", *CHANGE_ORDER, digest_expr)
    )
    for name, keys in {
        "topic_ms": ["table_name"],
        "row_ms": ["id", "table_name"],
    }.items():
        deliveries = add_running_totals(
            deliveries,
            keys,
            ["record_offset"],
            {name: MergeableAggregate("max", "ts_ms")},
        )
    return aggregate_by_key(
        deliveries,
        ["table_name"],
        changes="count(*)",
        inserts=f"count_if(op = '{envelopes.INSERT}')",
        snapshots=f"count_if(op = '{envelopes.SNAPSHOT_READ}')",
        updates=f"count_if(op = '{envelopes.UPDATE}')",
        deletes=f"count_if(op = '{envelopes.DELETE}')",
        redelivered="count(*) - count(DISTINCT digest)",
        overtaken="count_if(ts_ms < row_ms)",
        max_delay_ms="max(if(ts_ms < topic_ms, try_subtract(topic_ms, ts_ms), 0))",
    )
