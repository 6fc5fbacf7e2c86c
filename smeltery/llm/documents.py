"""The document table schema that all operators expect, and helpers for working with it.

The table has an integer ``doc_id`` and a string ``text``. Both are nullable and may contain
duplicates. Null text is treated as empty. Other columns may have any name, but an operator that
passes them through overwrites those that collide with its output columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows, keeping all if within the limit. Only for fitting models."""
    key_hash = pmod(xxhash64(key), 2**32)
    return (
        df.filter(key_hash < 2**32 * max_rows / max(df.count(), 1))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the raw bytes of the text, which may not be valid UTF-8."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a non-null key shared by rows with the same id and text."""
    return concat_ws(":", doc_id(), xxhash64(text_bytes())).alias("row_key")


def carried(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct to avoid clashes with intermediate columns."""
    escaped_names = [name.replace("`", "``") for name in docs.columns if name != "text"]
    return struct(*(f"`{name}`" for name in escaped_names)).alias("carried")


def build_passthrough_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Build an output schema from the :func:`carried` struct followed by the given fields."""
    return StructType([df.schema["carried"], *StructType.fromDDL(fields_ddl)])


def restore_columns(df: DataFrame, docs: DataFrame, *output_columns: str) -> DataFrame:
    """Unpack :func:`carried` into the columns of ``docs``, replacing or adding output columns."""
    columns = {
        name.lower(): col("carried")[name].alias(name)
        for name in docs.columns
        if name != "text" or name in output_columns
    }
    return df.select(*(columns | {name: col(name) for name in output_columns}).values())
