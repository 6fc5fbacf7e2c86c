"""Reference DuckDB SQL that defines each job's expected output for comparison in tests.

Each query is a file in the ``sql`` directory next to the code it describes. It references other
relations through placeholders, which :func:`load_sql` expands into CTEs:

``{{parsed_records}}``
    Another SQL file, or ``declared_columns``: the name and type of every source column.
``{{landed.units}}``, ``{{changes.units}}``, ``{{current.units}}``, ``{{baseline.units}}``
    A source table in one of the states of :class:`smeltery.sources.folder.Source`. The state
    ``files`` keeps duplicates, and the name ``all_rows`` unions all tables.
``{{input.units}}``
    A table or SQL file in the same state as the referencing file, ``baseline`` by default.
``{{current.silver_units}}``, ``{{current_silver.gold_threat_assessment}}``
    Another SQL file, evaluated against a state or against that state's Silver tables.
"""

import functools
import re
from pathlib import Path

from smeltery.model.tables import TABLES, TIME, Table

_PLACEHOLDER = re.compile(r"\{\{(?:(\w+)\.)?(\w+)\}\}")


@functools.cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_sql(name: str, state: str = "baseline") -> str:
    """Load a SQL file as a self-contained query over views named after the source tables."""
    return resolve_placeholders(f"SELECT * FROM {_relation_placeholder(state, name)}")


def resolve_placeholders(query: str) -> str:
    """Recursively expand a query's placeholders into CTEs."""
    ctes: dict[str, str] = {}

    def expand(sql: str, input_state: str) -> str:
        def register_cte(placeholder: re.Match) -> str:
            state, name = placeholder.groups("baseline")
            state = input_state if state == "input" else state
            alias = f"{state}__{name}"
            if alias not in ctes:
                ctes[alias] = expand(_get_definition_sql(state, name), state)
            return alias

        return _PLACEHOLDER.sub(register_cte, sql)

    body = expand(query, "baseline")
    clauses = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{body}\n)"


def _relation_placeholder(state: str, name: str) -> str:
    return "{{" + f"{state}.{name}" + "}}"


def _get_definition_sql(state: str, name: str) -> str:
    if name in TABLES:
        return _build_source_table_sql(state, TABLES[name])
    if name == "declared_columns":
        rows = [
            (table, *column)
            for table in TABLES
            for column in TABLES[table].columns.items()
        ]
        return f"FROM (VALUES {', '.join(map(str, rows))}) t(table_name, column_name, type)"
    if name == "all_rows":
        return "\nUNION ALL BY NAME ".join(
            f"SELECT '{table.name}' AS table_name, {table.time_column} AS row_time, *"
            f" FROM {_relation_placeholder(state, table.name)}"
            for table in TABLES.values()
        )
    return _files()[name].read_text().strip()


def _build_source_table_sql(state: str, table: Table) -> str:
    files, landed, changes, current = (
        _relation_placeholder(source_state, table.name)
        for source_state in ("files", "landed", "changes", "current")
    )
    match state:
        case "files":
            return _build_bronze_file_sql(table)
        case "changes":
            return _build_typed_changes_sql(table)
        case "landed":
            return f"SELECT DISTINCT * FROM {files}"
        case "baseline":
            return f"FROM {landed if table.has_file else current}"
        case "current":
            return f"""
                SELECT * FROM {changes}
                WINDOW newest_first AS (PARTITION BY id ORDER BY ts_ms DESC, record_offset DESC)
                QUALIFY row_number() OVER newest_first = 1 AND op <> 'd'
                UNION ALL BY NAME
                SELECT * FROM {landed} ANTI JOIN {changes} USING (id)
            """
        case "baseline_silver" | "current_silver":
            return f"FROM {_relation_placeholder(state.removesuffix('_silver'), 'silver_' + table.name)}"
    raise ValueError(f"unknown state {state}")


def _build_bronze_file_sql(table: Table) -> str:
    if not table.has_file:
        columns = (
            f"NULL::{data_type} AS {name}" for name, data_type in table.columns.items()
        )
        return f"SELECT {', '.join(columns)} WHERE false"
    timestamp_columns = [
        name for name, data_type in table.columns.items() if data_type == TIME
    ]
    utc_exprs = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"SELECT * REPLACE ({utc_exprs}) FROM {table.name}"


def _build_typed_changes_sql(table: Table) -> str:
    columns = ", ".join(
        f"max(typed) FILTER (column_name = '{name}')::{data_type} AS {name}"
        for name, data_type in table.columns.items()
    )
    return f"""
        SELECT {columns}, op, ts_ms, record_offset FROM {_relation_placeholder("baseline", "typed_fields")}
        WHERE table_name = '{table.name}' AND side = 'image' GROUP BY op, ts_ms, record_offset
    """
