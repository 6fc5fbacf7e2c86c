"""Streaming readers. All start from the earliest record and limit the micro-batch size."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.model.tables import TABLES
from smeltery.sources import envelopes
from smeltery.sources.folder import CDC_RECORDS_TABLE, Source


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job configuration. Kafka requires Spark's ``spark-sql-kafka`` package.

    Attributes:
        continuous: Keep running instead of stopping once all available data is processed.
        interval: Trigger interval of a continuous job, and therefore how often it checkpoints.
        max_bytes: Maximum input file bytes per batch. A batch always reads at least one file.
        max_files: Maximum input files per batch; overrides ``max_bytes`` if set.
        kafka_servers: Read records from these brokers instead of from files.
        max_records: Maximum Kafka records per batch.
        publish_servers: Also publish live table upserts to these brokers.
    """

    continuous: bool = False
    interval: str = "30 seconds"
    max_bytes: int = 16 * 2**30
    max_files: int | None = None
    kafka_servers: str | None = None
    max_records: int = 10_000_000
    publish_servers: str | None = None

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.continuous
            else {"availableNow": True}
        )

    def file_reader(
        self, spark: SparkSession, schema: StructType | str
    ) -> DataStreamReader:
        # By default, Spark ignores new files whose modification time is over a week old.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.max_files:
            return reader.option("maxFilesPerTrigger", self.max_files)
        return reader.option("maxBytesPerTrigger", self.max_bytes)

    def kafka_options(
        self, topics: Iterable[str] | None, prefix: str = ""
    ) -> dict[str, str]:
        """Build Kafka source options for ``topics``, or if None, all topics with ``prefix``."""
        if topics is None:
            subscription = {"subscribePattern": re.escape(prefix) + ".*"}
        else:
            subscription = {"subscribe": ",".join(topics)}
        return {
            "kafka.bootstrap.servers": self.kafka_servers,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_records),
            **subscription,
        }


# Process all available data, then stop.
AVAILABLE_NOW = StreamOptions()


def read_table_stream(source: Source, name: str, options: StreamOptions) -> DataFrame:
    """Stream the rows of a Bronze table as its files arrive."""
    return _read_file_stream(source, name, TABLES[name].schema, options)


def read_cdc_stream(
    source: Source, options: StreamOptions, table_names: Iterable[str] | None = None
) -> DataFrame:
    """Stream CDC records for the given source tables, or for all topics by default."""
    if options.kafka_servers:
        prefix = envelopes.get_topic_prefix(source.spark)
        topics = (
            None if table_names is None else [prefix + name for name in table_names]
        )
        return read_kafka_stream(source.spark, options, topics)
    records_df = _read_file_stream(
        source, CDC_RECORDS_TABLE, envelopes.RECORD_SCHEMA, options
    )
    return (
        records_df
        if table_names is None
        else envelopes.filter_by_topics(records_df, table_names)
    )


def read_kafka_stream(
    spark: SparkSession, options: StreamOptions, topics: Iterable[str] | None
) -> DataFrame:
    """Stream records from the given Kafka topics, or from all CDC topics if None."""
    kafka_options = options.kafka_options(topics, envelopes.get_topic_prefix(spark))
    return from_kafka(spark.readStream.format("kafka").options(**kafka_options).load())


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to the raw record schema.

    The partition is packed into the high bits of the offset to make it unique within a topic.
    Topics are keyed by row id, so offsets still order a row's changes.
    """
    return messages_df.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS record_offset",
        "topic",
        "cast(key AS string) AS record_key",
        "cast(value AS string) AS record_value",
    )


def _read_file_stream(
    source: Source, name: str, schema: str, options: StreamOptions
) -> DataFrame:
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    folder, _, basename = source.path(name).rpartition("/")
    return options.file_reader(source.spark, schema).parquet(f"{folder}/{{{basename}}}")
