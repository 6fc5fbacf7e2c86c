"""Key integrity, row count and freshness checks on all source tables, including pending changes.

The tables are unioned and processed together to avoid parsing the change log once per table.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.json_values import field_text, cast_field_text
from smeltery.functions.labels import is_one_of, literals
from smeltery.functions.times import SECONDS_PER_HOUR, epoch_micros, seconds_between
from smeltery.model.tables import TABLES, TIME, Table
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import latest_by_key
from smeltery.runtime.scratch import materialise, scratch_space
from smeltery.sources import envelopes
from smeltery.sources.envelopes import CHANGE_ORDER, IS_DELETE
from smeltery.sources.folder import Source


def _foreign_key_array_expr(table: Table, build_expr: Callable[[str, str], str]) -> str:
    """Build a SQL string array with one ``build_expr(column, parent)`` element per foreign key."""
    elements = ", ".join(
        build_expr(column, parent) for column, parent in table.parents.items()
    )
    return f"cast(array({elements}) AS array<string>)"


def _foreign_key_array_by_table_expr(build_expr: Callable[[str, str], str]) -> str:
    """Build a CASE expression selecting the foreign key array for each row's ``table_name``."""
    cases = (
        f"WHEN '{t.name}' THEN {_foreign_key_array_expr(t, build_expr)}"
        for t in TABLES.values()
    )
    return f"CASE table_name {' '.join(cases)} END"


def _get_last_known_keys(source: Source) -> DataFrame:
    """Return every id seen per table, with its latest ``parent_ids`` and delete flag ``gone``."""
    change_fk_expr = _foreign_key_array_by_table_expr(
        lambda column, _: field_text("image", column)
    )
    changes_df = envelopes.filter_valid_changes(source.parsed)
    version_dfs = [
        changes_df.selectExpr(
            "table_name", "id", f"{change_fk_expr} AS parent_ids", "op", *CHANGE_ORDER
        )
    ]
    for name, table in TABLES.items():
        landed_fk_expr = _foreign_key_array_expr(table, lambda column, _: column)
        landed_df = source.landed.with_copies(name)
        version_dfs.append(
            landed_df.selectExpr(
                f"'{name}' AS table_name", "id", f"{landed_fk_expr} parent_ids"
            )
        )
    latest_df = latest_by_key(
        union_all(version_dfs), ["id", "table_name"], CHANGE_ORDER
    )
    return latest_df.selectExpr(
        "table_name", "id", "parent_ids", f"{IS_DELETE} AS gone"
    )


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign keys in current rows, flagging those whose parent was deleted."""
    with scratch_space(spark) as persist_result:
        return persist_result(
            _find_orphaned_foreign_keys(
                materialise(_get_last_known_keys(Source(spark, source_dir)))
            )
        )


def _find_orphaned_foreign_keys(df: DataFrame) -> DataFrame:
    foreign_keys_df = df.filter("NOT gone").selectExpr(
        "table_name", "id", "posexplode(parent_ids) AS (place, missing_id)"
    )
    references_df = with_columns(
        foreign_keys_df.filter("missing_id IS NOT NULL"),
        column_name=_foreign_key_array_by_table_expr(lambda column, _: f"'{column}'")
        + "[place]",
        parent_table=_foreign_key_array_by_table_expr(lambda _, parent: f"'{parent}'")
        + "[place]",
    )
    parent_tables = {
        parent for table in TABLES.values() for parent in table.parents.values()
    }
    parents_df = df.filter(is_one_of("table_name", sorted(parent_tables))).selectExpr(
        "id || '/' || table_name AS address", "gone"
    )
    return (
        lookup_join(
            references_df,
            parents_df,
            "missing_id || '/' || parent_table",
            "address",
            "left",
        )
        .filter("gone IS NOT FALSE")
        .selectExpr(
            "table_name",
            "id",
            "column_name",
            "parent_table",
            "missing_id",
            "gone IS TRUE AS parent_deleted",
        )
    )


def unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return designators and usernames that are duplicated among current rows."""
    source = Source(spark, source_dir)
    values_df = union_all(
        source.current[name].selectExpr(
            f"'{name}' AS table_name",
            f"'{table.unique_column}' AS column_name",
            f"{table.unique_column} AS shared_value",
            "id",
        )
        for name, table in TABLES.items()
        if table.unique_column
    )
    return aggregate_by_key(
        values_df.filter("shared_value IS NOT NULL"),
        ["table_name", "column_name", "shared_value"],
        holders="count(*)",
        first_id="min(id)",
        last_id="max(id)",
    ).filter("holders > 1")


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each table's row counts between its Bronze file, its topic and its current rows."""
    source = Source(spark, source_dir)
    records_df = envelopes.filter_by_topics(source.parsed, TABLES).selectExpr(
        "table_name",
        "id",
        "false AS in_file",
        "if(reason IS NULL, struct(ts_ms, record_offset, op), NULL) AS change",
    )
    landed_df = source.stacked_files("id", "true AS in_file")
    table_names_df = spark.sql(
        f"SELECT explode(array({literals(TABLES)})) AS table_name"
    )
    counts_by_id_df = aggregate_by_key(
        union_all([records_df, landed_df, table_names_df]),
        ["id", "table_name"],
        deliveries="count_if(in_file)",
        record_count="count_if(NOT in_file)",
        change_count="count(change)",
        op="max(change).op",
    )
    return aggregate_by_key(
        with_columns(
            counts_by_id_df,
            is_landed="deliveries > 0",
            is_current=f"deliveries + change_count > 0 AND NOT {IS_DELETE}",
        ),
        ["table_name"],
        file_rows="sum(deliveries)",
        landed_rows="count_if(is_landed)",
        records="sum(record_count)",
        changes="sum(change_count)",
        added_rows="count_if(is_current AND NOT is_landed)",
        removed_rows="count_if(is_landed AND NOT is_current)",
        current_rows="count_if(is_current)",
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    stale_hours: int = 24,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the first and last ingest time per table and feed, and whether the feed is stale.

    Staleness is measured at ``as_of``, which defaults to the latest ingest time in any table. Pass
    the current time to detect an outage of the whole source.
    """
    source = Source(spark, source_dir)
    changes_df = envelopes.filter_valid_changes(source.parsed).selectExpr(
        "table_name",
        f"{field_text('image', 'src')} AS src",
        f"{cast_field_text(field_text('image', 'ingest_timestamp'), TIME)} AS ingest_timestamp",
    )
    feeds_df = aggregate_by_key(
        union_all([changes_df, source.stacked_files("src", "ingest_timestamp")]),
        ["table_name", "src"],
        first_stored="min(ingest_timestamp)",
        last_stored="max(ingest_timestamp)",
    ).filter("last_stored IS NOT NULL")
    feeds_df = materialise(feeds_df)
    (latest_micros,) = feeds_df.selectExpr(
        "coalesce(unix_micros(max(last_stored)), 0)"
    ).first()
    as_of_micros = epoch_micros(as_of) if as_of else latest_micros
    lag_seconds = seconds_between("last_stored", f"timestamp_micros({as_of_micros})")
    is_stale = f"{lag_seconds} > {stale_hours * SECONDS_PER_HOUR}"
    return with_columns(feeds_df, silent_sec=lag_seconds, is_stale=is_stale)
