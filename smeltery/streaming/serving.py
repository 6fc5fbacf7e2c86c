"""Serving tables and access-controlled briefings built on the five live Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.changelog import parse_record_values
from smeltery.operators.frames import aggregate_by_key, union_all
from smeltery.operators.joins import null_safe_join
from smeltery.plans.gold.tables import GOLD_VIEWS, KEY_COLUMNS
from smeltery.plans.gold.view import View
from smeltery.plans.security.briefing import secured_briefing
from smeltery.runtime.session import (
    run_concurrently,
    create_empty_dataframe,
    create_isolated_session,
)
from smeltery.sinks.layout import Layout
from smeltery.sinks.upkeep import RETENTION_DAYS
from smeltery.sinks.warehouse import Transaction, Snapshot, Warehouse
from smeltery.sources.envelopes import TOPIC_PREFIX_SETTING, ChangeBatch
from smeltery.sources.folder import Source
from smeltery.sources.streams import AVAILABLE_NOW, StreamOptions
from smeltery.streaming.batches import run_cdc_batches
from smeltery.streaming.live import LiveJob, keep_gold_live, upsert_log
from smeltery.streaming.realtime import (
    RetentionPolicy,
    build_serving_layout,
    with_event_timestamp,
)


def live_gold_serving(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    days: int = RETENTION_DAYS,
    topic_prefix: str | None = None,
) -> DataFrame:
    """Stream CDC records into the five Gold tables, and their upserts into serving tables.

    ``serving/<table>`` retains every version of every key until it is ``days`` older than the latest
    change in any topic. Returns each current key's latest served row and its number of ``versions``.
    """
    if topic_prefix is not None:
        spark = create_isolated_session(spark, {TOPIC_PREFIX_SETTING: topic_prefix})
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    job = LiveJob("live_gold_serving", list(GOLD_VIEWS.values()), source, options)
    retention = RetentionPolicy(job.name, days)

    def process_batch(txn: Transaction, batch: ChangeBatch) -> None:
        job.follow(txn, batch)
        for topic in batch.topics.values():
            retention.advance(txn, topic.newest_ms)
        for view in job.views:
            retention.admit(txn, _build_view_layout(view), None)

    def update_serving_tables() -> None:
        with warehouse.transaction() as txn:
            run_concurrently(
                spark, lambda view: _append_new_upserts(txn, view, retention), job.views
            )

    with warehouse.transaction() as init_txn:
        job.start(init_txn)
        for view in job.views:
            empty_df = create_empty_dataframe(spark, f"version bigint, {view.schema}")
            init_txn.declare(
                _build_view_layout(view), with_event_timestamp(empty_df).schema
            )
    update_serving_tables()
    run_cdc_batches(
        source,
        warehouse,
        job.name,
        process_batch,
        options,
        after_commit=update_serving_tables,
    )
    snapshot = retention.trim(warehouse, map(_build_view_layout, job.views))
    latest_df = union_all(_get_latest_served_rows(snapshot, view) for view in job.views)
    leading_cols = ("table_name", *KEY_COLUMNS)
    trailing_cols = ("event_timestamp", "versions")
    return latest_df.select(
        *leading_cols,
        *latest_df.drop(*leading_cols, *trailing_cols).columns,
        *trailing_cols,
    )


def live_secured_briefing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
    region_name: str | None = None,
) -> DataFrame:
    """Refresh live Gold, then build a briefing per role and clearance using current security labels."""
    gold_store = keep_gold_live(
        Source(spark, source_dir), Warehouse(spark, output_dir), options
    )
    return secured_briefing(
        spark, source_dir, region_name, gold_dir=str(gold_store.root)
    )


def _build_view_layout(view: View) -> Layout:
    return build_serving_layout(f"serving/{view.name}", "event_timestamp")


def _append_new_upserts(
    txn: Transaction, view: View, retention: RetentionPolicy
) -> None:
    """Append newly committed upserts to the serving table and advance its checkpoint atomically.

    Only new log folders are read. Compaction moves old records into new folders, so records are
    also filtered by version.
    """
    log_table = txn.tables[upsert_log(view).name]
    checkpoint_key = f"served/{view.name}"
    checkpoint = txn.marks.get(checkpoint_key, {"writes": 0, "version": 0})
    if folders := log_table.folders_after(checkpoint["writes"]):
        records = txn.read_folders(log_table.layout.name, folders)
        new_upserts = parse_record_values(
            records.filter(f"version > {checkpoint['version']}"), view.schema, "version"
        )
        retention.admit(
            txn, _build_view_layout(view), with_event_timestamp(new_upserts)
        )
        txn.marks[checkpoint_key] = {
            "writes": log_table.writes,
            "version": txn.before.version,
        }


def _get_latest_served_rows(snapshot: Snapshot, view: View) -> DataFrame:
    """Return each current key's latest row. If it has expired, do not fall back to an older version."""
    key = view.layout.key
    serving_df = snapshot.read(_build_view_layout(view).name)
    row_struct = f"struct({', '.join(serving_df.drop('version').columns)})"
    aggregated_df = aggregate_by_key(
        serving_df, key, last=f"max_by({row_struct}, version)", versions="count(*)"
    )
    latest_df = aggregated_df.selectExpr(
        f"'{view.name}' AS table_name", "last.*", "versions"
    )
    current_keys = with_event_timestamp(
        snapshot.read(view.layout.name).select(*key, "event_time")
    )
    return null_safe_join(latest_df, current_keys, current_keys.columns, "left_semi")
