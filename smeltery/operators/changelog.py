"""Compute and apply deltas between snapshots of a keyed table, and encode them as key/value records.

A *delta* has the table's columns plus ``_change``. It contains one row per key: the new row, or
the old row if the key was deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, to_json

from smeltery.operators.frames import aggregate_by_key
from smeltery.operators.joins import null_safe_join, anti_join
from smeltery.operators.latest import latest_by_key
from smeltery.operators.sieve import split_by_bloom_filter
from smeltery.runtime.sizes import is_small

CHANGE = "_change"
INSERTED = "insert"
UPDATED = "update"
DELETED = "delete"
RESTAMPED = "restamp"

# JSON serialisation options for upsert records.
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS'Z'",
}


def compute_delta(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    audit_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the delta from ``old`` to ``new``, using null-safe equality for keys and values.

    A row that differs only in ``audit_columns`` is classified as a restamp, not an update.
    """
    row_expr = f"struct({', '.join(new.columns)})"
    joined = null_safe_join(
        old.selectExpr(*keys, f"{row_expr} AS _old"),
        new.selectExpr(*keys, f"{row_expr} AS _new"),
        keys,
        "full",
    )
    value_columns = [name for name in new.columns if name not in audit_columns]
    same_values = " AND ".join(f"_old.{name} <=> _new.{name}" for name in value_columns)
    change_expr = f"""
        CASE
            WHEN _old IS NULL THEN '{INSERTED}'
            WHEN _new IS NULL THEN '{DELETED}'
            WHEN {same_values} THEN '{RESTAMPED}'
            ELSE '{UPDATED}'
        END
    """
    return (
        joined.filter("NOT _old <=> _new")
        .selectExpr("coalesce(_new, _old) AS _row", f"{change_expr} AS {CHANGE}")
        .select("_row.*", CHANGE)
    )


def apply_delta(
    base: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert a delta into a table with the same columns, retaining deletes as tombstones.

    The delta row takes precedence unless the base row is newer according to ``version_columns``.
    A delta that is too large to broadcast is joined only to the rows that it may supersede.
    """
    if is_small(delta):
        return _upsert(base, delta, keys, version_columns)
    candidates, unaffected = split_by_bloom_filter(base, keys, delta, keys)
    return unaffected.unionByName(_upsert(candidates, delta, keys, version_columns))


def _upsert(
    base: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    latest = delta
    if version_columns:
        versioned = base.filter(f"{version_columns[0]} IS NOT NULL")
        matched = null_safe_join(versioned, delta.select(*keys), keys, "left_semi")
        latest = latest_by_key(delta.unionByName(matched), keys, version_columns)
    return anti_join(base, delta, keys).unionByName(latest)


def drop_deletes(delta: DataFrame) -> DataFrame:
    """Filter out deleted rows and drop the ``_change`` column."""
    return delta.filter(f"NOT {CHANGE} <=> '{DELETED}'").drop(CHANGE)


def to_upsert_records(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a delta to JSON key/value records, with a tombstone (null value) per deleted key."""
    value_columns = ", ".join(name for name in delta.columns if name != CHANGE)
    key = expr(f"struct({', '.join(keys)})")
    row = expr(f"if({CHANGE} = '{DELETED}', NULL, struct({value_columns}))")
    return delta.select(
        *keys,
        expr(f"{CHANGE} AS change"),
        to_json(key, RECORD_JSON_OPTIONS).alias("record_key"),
        to_json(row, RECORD_JSON_OPTIONS).alias("record_value"),
    )


def parse_record_values(
    records: DataFrame, schema: str, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` followed by the parsed record fields, skipping tombstones."""
    row = from_json("record_value", schema, RECORD_JSON_OPTIONS)
    return records.filter("record_value IS NOT NULL").select(
        *passthrough_columns, inline(array(row))
    )


def compact_log(
    records: DataFrame,
    keys: Sequence[str] = ("topic", "record_key"),
    offset_column: str = "record_offset",
) -> DataFrame:
    """Return the latest record for each non-deleted key and the number of records it superseded.

    Records with a null key are dropped. A null value is a tombstone that deletes its key.
    """
    latest = aggregate_by_key(
        records.dropna(subset=list(keys)),
        keys,
        **{offset_column: f"max({offset_column})"},
        record_value=f"max_by(record_value, {offset_column})",
        superseded="count(*) - 1",
    )
    return latest.filter("record_value IS NOT NULL")
