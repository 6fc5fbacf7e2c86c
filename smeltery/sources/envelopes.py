"""Parse and decode CDC records.

A record's value is a JSON envelope with ``before``, ``after``, ``op`` and ``ts_ms``, optionally
wrapped in ``payload``. Its row *image* is ``before`` for a delete and ``after`` otherwise. A record
is a valid *change* if it is in a known topic and has a valid op, timestamp and image id.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from smeltery.functions.json_values import (
    extract_document_value,
    field_text,
    field_texts,
    cast_field_text,
    with_parsed_document,
)
from smeltery.functions.labels import is_one_of, literals
from smeltery.model.tables import TABLES, Table
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.latest import latest_by_key

# A table's topic name is this prefix followed by the table name.
TOPIC_PREFIX_SETTING = "spark.smeltery.topicPrefix"
DEFAULT_TOPIC_PREFIX = "ops.raw."

RECORD_SCHEMA = (
    "record_offset bigint, topic string, record_key string, record_value string"
)

INSERT = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"

# Null-safe, so it is false for landed rows, which have no op.
IS_DELETE = f"(op <=> '{DELETE}')"

# Ordering columns for changes to the same row; the highest value is the latest change.
CHANGE_ORDER = ("ts_ms", "record_offset")

# SQL expression for the declared schema of a parsed record's table, as a name-to-type map.
DECLARED_TYPES = "CASE table_name {} END".format(
    " ".join(
        f"WHEN '{name}' THEN map({', '.join(map(literals, table.columns.items()))})"
        for name, table in TABLES.items()
    )
)

_ENVELOPE_SCHEMA = "struct<op:string, ts_ms:variant, before:variant, after:variant>"

_DEAD_LETTER_REASON_EXPR = f"""
    CASE
        WHEN table_name IS NULL THEN 'unknown_topic'
        WHEN record_value IS NULL THEN 'null_value'
        WHEN _envelope IS NULL THEN 'bad_json'
        WHEN {is_one_of("op", (INSERT, SNAPSHOT_READ, UPDATE, DELETE))} IS NOT TRUE THEN 'bad_op'
        WHEN ts_ms IS NULL THEN 'bad_ts'
        WHEN id IS NULL THEN 'missing_id'
    END
"""


def get_topic_prefix(spark: SparkSession) -> str:
    prefix = spark.conf.get(TOPIC_PREFIX_SETTING, DEFAULT_TOPIC_PREFIX)
    if not re.fullmatch(r"[\w.-]*", prefix):
        raise ValueError(f"{prefix!r} cannot start the name of a topic")
    return prefix


def parse_records(records: DataFrame) -> DataFrame:
    """Parse CDC records from any topic, decoding each envelope only once.

    Adds ``table_name``, ``op``, ``ts_ms``, ``id``, the variant columns ``before`` and ``image``,
    and ``reason``: the dead-letter reason, or null for a valid change.
    """
    envelope_expr = extract_document_value(
        "_document", _ENVELOPE_SCHEMA, "$.payload", "$"
    )
    prefix = get_topic_prefix(records.sparkSession)
    return (
        with_parsed_document(records, "record_value", "_document")
        # Explode a single-element array so that downstream filters do not each re-parse the JSON.
        .selectExpr("*", f"explode(array({envelope_expr})) AS _envelope")
        .selectExpr(
            "*",
            f"if({_topic_condition(prefix, TABLES)}, substr(topic, {len(prefix) + 1}), NULL) table_name",
            "_envelope.op",
            "if(schema_of_variant(_envelope.ts_ms) = 'BIGINT',"
            " try_cast(_envelope.ts_ms AS bigint), NULL) AS ts_ms",
            "_envelope.before",
            f"if(_envelope.op = '{DELETE}', _envelope.before, _envelope.after) AS image",
        )
        .selectExpr("*", f"{field_text('image', 'id')} AS id")
        .selectExpr(
            "* EXCEPT (_document, _envelope)", f"{_DEAD_LETTER_REASON_EXPR} AS reason"
        )
    )


def _topic_condition(prefix: str, table_names: Iterable[str]) -> str:
    return is_one_of("topic", (prefix + name for name in table_names))


def filter_by_topics(records: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Filter records to the topics of the given source tables."""
    return records.filter(
        _topic_condition(get_topic_prefix(records.sparkSession), table_names)
    )


def filter_valid_changes(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that are valid changes."""
    return parsed_df.filter("reason IS NULL")


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with the dead-letter reason."""
    return (
        parsed_df.filter("reason IS NOT NULL").select(
            "topic", "record_offset", "reason", "record_key", "record_value"
        )
        # Dead letters are rare, so rebalance to avoid writing one small file per input task.
        .hint("rebalance")
    )


def change_schema(table: Table) -> str:
    """Return the output schema of :func:`decode_changes` as a DDL string."""
    return f"{table.schema}, op string, ts_ms bigint, record_offset bigint"


def decode_changes(
    parsed_df: DataFrame, table: Table, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode a table's changes into its declared columns, ``op``, ``ts_ms`` and ``record_offset``.

    A missing or malformed field becomes null without affecting other fields. Fields that the
    caller does not use are never extracted. ``extra_fields`` maps output column names to
    undeclared fields, which are added as strings.
    """
    field_exprs = (
        f"{cast_field_text(field_text('image', name), data_type)} AS {name}"
        for name, data_type in table.columns.items()
        if name != "id"
    )
    changes_df = filter_valid_changes(filter_by_topics(parsed_df, [table.name]))
    extra_columns = {
        name: expr(field_texts("image"))[key]
        for name, key in (extra_fields or {}).items()
    }
    return changes_df.select(
        *map(expr, ("id", *field_exprs, "op", *CHANGE_ORDER)),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each id in one table, including deletes."""
    return latest_by_key(changes_df, ["id"], CHANGE_ORDER)


class ChangeBatch(NamedTuple):
    """A batch of parsed CDC records from multiple topics, ready to be applied.

    Attributes:
        topics: Statistics for each source table with records: the ``changes`` count, the
            ``last_offset``, and the change timestamp range, ``oldest_ms`` to ``newest_ms``.
    """

    parsed: DataFrame
    topics: Mapping[str, Row]

    @property
    def changed(self) -> list[str]:
        """The names of the tables with at least one valid change."""
        return [name for name, stats in self.topics.items() if stats.changes]

    @property
    def last_offsets(self) -> dict[str, int]:
        return {name: stats.last_offset for name, stats in self.topics.items()}

    def changes(
        self, name: str, extra_fields: Mapping[str, str] | None = None
    ) -> DataFrame:
        return decode_changes(self.parsed, TABLES[name], extra_fields)


@contextmanager
def opened(records: DataFrame) -> Iterator[ChangeBatch]:
    """Parse records once and yield a cached batch for applying changes and writing dead letters."""
    raw_exprs = {
        name: f"if(reason IS NULL, NULL, {name})"
        for name in ("record_key", "record_value")
    }
    parsed_df = with_columns(
        parse_records(records).drop("before"), **raw_exprs
    ).persist()
    try:
        stats_df = aggregate_by_key(
            parsed_df.filter("table_name IS NOT NULL"),
            ["table_name"],
            changes="count_if(reason IS NULL)",
            last_offset="max(record_offset)",
            oldest_ms="min(ts_ms) FILTER (WHERE reason IS NULL)",
            newest_ms="max(ts_ms) FILTER (WHERE reason IS NULL)",
        )
        yield ChangeBatch(
            parsed_df, {stats.table_name: stats for stats in stats_df.collect()}
        )
    finally:
        parsed_df.unpersist()
