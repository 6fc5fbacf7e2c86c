"""Decoding, dead-letter handling and log compaction for change records."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import from_epoch_millis
from smeltery.model.tables import TABLES
from smeltery.operators.changelog import compact_log
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source


def decode_topic(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Decode a source table's change records into typed rows. Deletes carry the before image."""
    changes = Source(spark, source_dir).changes[table]
    return changes.selectExpr(
        "record_offset",
        "op",
        f"{from_epoch_millis('ts_ms')} AS changed_at",
        f"{envelopes.IS_DELETE} AS is_delete",
        *TABLES[table].columns,
    )


def cdc_decode_engagements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode engagement change records into typed rows."""
    return decode_topic(spark, source_dir, "engagement_events")


def cdc_dead_letters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid records to the dead-letter table, each with its first rejection reason."""
    dead_letters = envelopes.dead_letters(Source(spark, source_dir).parsed)
    return Warehouse(spark, output_dir).store(
        Layout("records/dead_letters"), dead_letters
    )


def changelog_compaction(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record for each non-deleted key in every topic, without parsing values."""
    compacted = compact_log(Source(spark, source_dir).records)
    layout = Layout("records/compacted", sort=("topic", "record_offset"))
    return Warehouse(spark, output_dir).store(layout, compacted)
