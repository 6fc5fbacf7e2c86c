"""Strict JSON parsing and type casting of JSON field values."""

import threading

from pyspark.sql import DataFrame

from smeltery.functions.times import format_iso_timestamp
from smeltery.model.tables import COORDINATE, FLAG, MEASURE, TEXT, TIME
from smeltery.runtime.session import overridden

# Patterns that field text must match to be cast to each type. Spark's casts alone would
# also accept padding, "yes" and "no", and timestamps without a time zone.
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?0*\d{1,4})?"
_PATTERNS = {
    MEASURE: _NUMBER,
    COORDINATE: _NUMBER,
    FLAG: "true|false",
    TIME: r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z",
}

# Exponents longer than four digits would take minutes to cast, and can only give zero or overflow.
_UNDERFLOW_PATTERN = (
    r"-?(?:(?:0|[1-9]\d*)(?:\.\d+)?[eE]-|0(?:\.0+)?[eE]\+?)0*[1-9]\d{4,}"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_setting_lock = threading.Lock()


def parse_document(text: str) -> str:
    """Parse JSON text into a variant that :func:`extract_document_value` can read."""
    return f"try_parse_json({_wrap_in_array(text)})"


def with_parsed_document(df: DataFrame, text: str, output_column: str) -> DataFrame:
    """Add a column parsed like :func:`parse_document`, keeping the last value of duplicate keys.

    Duplicate keys can only be enabled through a session config. ``from_json`` reads it once, when
    the expression is built, so the original value is restored afterwards.
    """
    fallback = f"from_json({_wrap_in_array(text)}, 'variant', {_STRICT_JSON_OPTIONS})"
    with _setting_lock, overridden(df.sparkSession, _DUPLICATE_KEYS_SETTING, "true"):
        return df.selectExpr(
            "*", f"coalesce({parse_document(text)}, {fallback}) AS {output_column}"
        )


def _wrap_in_array(text: str) -> str:
    """Wrap JSON in an array so that Spark rejects trailing content instead of ignoring it."""
    return f"concat('[', {text}, ',true]')"


def extract_document_value(document: str, schema: str, *paths: str) -> str:
    """Extract the value at the first path (e.g. ``$`` or ``$.payload``) that matches ``schema``.

    The result is null if no path matches or the text was not exactly one JSON value.
    """
    is_single_value = (
        f"try_variant_get({document}, '$[1]', 'boolean')"
        f" AND try_variant_get({document}, '$[2]') IS NULL"
    )
    values = (
        f"try_variant_get({document}, '$[0]{path[1:]}', '{schema}')" for path in paths
    )
    return f"if({is_single_value}, coalesce({', '.join(values)}), NULL)"


def field_text(variant: str, field_name: str) -> str:
    """Extract a JSON object field as text: strings unchanged, other values serialised as JSON."""
    return f"try_variant_get({variant}, '$.{field_name}', 'string')"


def field_texts(variant: str) -> str:
    """Convert a JSON object to a map of field name to field text; null for other JSON values."""
    return f"try_cast({variant} AS map<string,string>)"


def cast_field_text(text: str, dtype: str) -> str:
    """Cast field text to a declared type; null if it is malformed or out of range."""
    if dtype == TEXT:
        return text
    value = rf"try_cast(regexp_extract({text}, r'\A(?:{_PATTERNS[dtype]})\z', 0) AS {dtype})"
    if _PATTERNS[dtype] != _NUMBER:
        return value
    return rf"coalesce({value}, if({text} RLIKE r'\A{_UNDERFLOW_PATTERN}\z', cast(0 AS {dtype}), NULL))"


def is_castable(text: str, type_expr: str) -> str:
    """Check whether field text can be cast to the type named by the expression ``type_expr``."""
    cases = (
        f"WHEN '{dtype}' THEN {cast_field_text(text, dtype)} IS NOT NULL"
        for dtype in _PATTERNS
    )
    return f"CASE {type_expr} {' '.join(cases)} ELSE true END"


def canonical_text(text: str, type_expr: str) -> str:
    """Format field text canonically for the type named by ``type_expr``; null if it is invalid."""
    return f"""
        CASE {type_expr}
            WHEN '{MEASURE}' THEN format_number({cast_field_text(text, MEASURE)}, '0.0000')
            WHEN '{COORDINATE}' THEN format_number({cast_field_text(text, COORDINATE)}, '0.00000000')
            WHEN '{FLAG}' THEN string({cast_field_text(text, FLAG)})
            WHEN '{TIME}' THEN {format_iso_timestamp(cast_field_text(text, TIME))}
            ELSE {text}
        END
    """
