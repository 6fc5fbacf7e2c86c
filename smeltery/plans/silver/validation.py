"""Validate and clean table rows using the Silver rules. Input may contain duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from smeltery.functions.times import from_epoch_millis
from smeltery.model.tables import Table
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import (
    first_by_key,
    latest_of_rare_repeats,
    deduplicate_by_id,
)
from smeltery.plans.silver.rules import RULES
from smeltery.runtime.scratch import materialise_for_reuse

FAILURES = "failures"
IS_VALID = f"size({FAILURES}) = 0"


def validate_rows(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``failures`` array with the ``column_name`` and ``reason`` of each failed check.

    ``parents`` maps each referenced table to its :func:`get_validation_status` result. If the
    table has a unique column, ``df`` must include all rows for each of its values in that column.
    """
    failures = [
        _failure_array_expr(f"NOT ({rule.passes(name)})", name, rule.reason)
        for name, rule in RULES[table.name].items()
        if rule.passes
    ]
    joined_df, flags = df, []
    for name, parent in table.parents.items():
        flags.append(flag := f"_{name}_rejected")
        invalid_refs_df = materialise_for_reuse(
            _find_invalid_references(df, name, parents[parent])
        )
        joined_df = lookup_join(
            joined_df,
            invalid_refs_df.withColumnRenamed("rejected", flag),
            name,
            how="left",
        )
        failures += [
            _failure_array_expr(flag, name, "parent_rejected"),
            _failure_array_expr(f"NOT {flag}", name, "parent_absent"),
        ]
    validated_df = with_columns(
        joined_df, failures=f"concat({', '.join(failures)})"
    ).drop(*flags)
    return (
        _reject_duplicates(validated_df, table.unique_column)
        if table.unique_column
        else validated_df
    )


def rejected(table: Table, validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, deduplicated by id, with their original values and failures."""
    return deduplicate_by_id(
        validated_df.filter(f"NOT {IS_VALID}").select(*table.columns, FAILURES)
    )


def build_silver_rows(table: Table, df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop rejected rows, then return the rest deduplicated and cleaned."""
    # A rejection marker ranks above all rows with its id, so a single shuffle removes both
    # duplicates and rejected rows.
    markers_df = rejected_df.selectExpr("id", "true AS _rejected")
    deduplicated_df = latest_of_rare_repeats(
        union_all([df, markers_df]), ["id"], ["_rejected"]
    )
    return clean_rows(table, deduplicated_df.filter("_rejected IS NULL"))


def clean_rows(table: Table, df: DataFrame) -> DataFrame:
    """Apply the Silver cleaning rules, adding ``update_timestamp`` for tables updated in place."""
    cleaners = {
        name: rule.clean for name, rule in RULES[table.name].items() if rule.clean
    }
    columns = [
        f"{cleaners[name](name)} AS {name}" if name in cleaners else name
        for name in table.fields
    ]
    if not table.has_file:
        columns.append(f"{from_epoch_millis('ts_ms')} AS update_timestamp")
    elif table.time_column == "ingest_timestamp":
        columns.append("ingest_timestamp AS update_timestamp")
    return df.selectExpr("id", *columns)


def get_validation_status(validated_df: DataFrame) -> DataFrame:
    """Return each ``id`` in a table with its ``rejected`` flag."""
    return validated_df.selectExpr("id", f"NOT {IS_VALID} AS rejected").distinct()


def get_status_from_quarantine(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Derive the validation status from a table's quarantine without revalidating its rows."""
    status_dfs = [
        df.selectExpr("id", "false AS rejected"),
        rejected_df.selectExpr("id", "true AS rejected"),
    ]
    return aggregate_by_key(union_all(status_dfs), ["id"], rejected="max(rejected)")


def _find_invalid_references(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the foreign keys whose parent row is rejected (``rejected`` true) or missing (false).

    The result is far smaller than the parent table, so it can often be broadcast to avoid
    shuffling the child table, even when the parent itself is too large to broadcast.
    """
    keys_df = df.select(column).dropna().distinct()
    invalid_df = lookup_join(keys_df, parent_df, column, how="left").filter(
        "rejected IS NOT FALSE"
    )
    return invalid_df.selectExpr(f"{column} AS id", "rejected IS NOT NULL AS rejected")


def _failure_array_expr(condition: str, column: str, reason: str) -> str:
    """Build a SQL array that holds one failure if the condition is true and is otherwise empty."""
    failure = f"named_struct('column_name', '{column}', 'reason', '{reason}')"
    return f"if({condition}, array({failure}), array())"


def _reject_duplicates(validated_df: DataFrame, column: str) -> DataFrame:
    """Among otherwise valid rows that share a value, reject all but the earliest ingested."""
    earliest_df = first_by_key(
        validated_df.filter(IS_VALID), [column], ["ingest_timestamp NULLS LAST", "id"]
    )
    joined_df = lookup_join(
        validated_df,
        earliest_df.selectExpr(column, "id AS _owner"),
        column,
        column,
        "left",
    )
    duplicate_expr = _failure_array_expr(
        f"{IS_VALID} AND _owner <> id", column, "duplicate"
    )
    return with_columns(
        joined_df, failures=f"concat({FAILURES}, {duplicate_expr})"
    ).drop("_owner")
