"""Write a stream to a warehouse with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from smeltery.runtime.session import run_concurrently, overridden
from smeltery.sinks import upkeep
from smeltery.sinks.layout import Layout
from smeltery.sinks.warehouse import Transaction, Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source
from smeltery.sources.streams import StreamOptions, read_cdc_stream

# Number of streaming appends after which a table's small files are compacted.
APPENDS_BETWEEN_COMPACTIONS = 120

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    options: StreamOptions,
    output_mode: str = "append",
    after_commit: Callable[[], None] | None = None,
) -> None:
    """Process each micro-batch in a transaction until the input is exhausted or the job is stopped.

    The batch ID is committed atomically with the batch's writes. If the job stops before Spark
    checkpoints its progress, the replayed batch is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_marker = {"stream": query_id, "batch": batch_id}
        with warehouse.transaction() as txn:
            if txn.marks.get(job_name) == batch_marker:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(txn, batch_df)
                txn.marks[job_name] = batch_marker
        if after_commit:
            after_commit()

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / "_checkpoints" / job_name))
        .trigger(**options.trigger)
    )
    state_store_provider = (
        warehouse.spark.conf.get(_STATE_STORE_SETTING, None) or _DISK_STATE_STORE
    )
    with overridden(warehouse.spark, _STATE_STORE_SETTING, state_store_provider):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    warehouse.release_superseded()


def run_cdc_batches(
    source: Source,
    warehouse: Warehouse,
    job_name: str,
    apply_changes: Callable[[Transaction, envelopes.ChangeBatch], None],
    options: StreamOptions,
    tables: Iterable[str] | None = None,
    after_commit: Callable[[], None] | None = None,
) -> None:
    """Run :func:`run_batches` on the CDC records of the given tables, or of all topics by default.

    Invalid records are written to the table ``dead_letters/<job_name>``.
    """

    def write_dead_letters(txn: Transaction, batch: envelopes.ChangeBatch) -> None:
        append_to_log(
            txn,
            Layout(f"dead_letters/{job_name}"),
            envelopes.dead_letters(batch.parsed),
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with envelopes.opened(batch_df) as batch:
            run_concurrently(
                source.spark,
                lambda step: step(txn, batch),
                (apply_changes, write_dead_letters),
            )

    records_df = read_cdc_stream(source, options, tables)
    run_batches(
        records_df,
        warehouse,
        job_name,
        process_batch,
        options,
        after_commit=after_commit,
    )


def append_to_log(txn: Transaction, layout: Layout, df: DataFrame) -> None:
    """Append rows and periodically compact the small files written since the last compaction."""
    txn.append(layout, df)
    marker_key = f"compacted/{layout.name}"
    compacted_writes = txn.marks.get(marker_key, 0)
    if txn.tables[layout.name].writes - compacted_writes >= APPENDS_BETWEEN_COMPACTIONS:
        upkeep.compact(txn, layout.name, settled_writes=compacted_writes)
        txn.marks[marker_key] = txn.tables[layout.name].writes
