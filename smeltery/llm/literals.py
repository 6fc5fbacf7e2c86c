"""Embed small Python values in a query plan as literals, without needing a Python worker."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def json_literal(value: object, data_type: str) -> Column:
    """Return a literal of any size as a single plan node; ``lit`` creates one node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        inline(json_literal(rows, f"array<struct<{schema}>>"))
    )
