"""Streaming jobs that monitor detections, alerts and unit positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.times import truncate_to_utc_hour
from smeltery.model.tables import COORDINATE, MEASURE
from smeltery.operators.changelog import CHANGE, UPDATED, compute_delta
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.latest import latest_by_key
from smeltery.plans.bronze.replica import changes_to_delta, build_keyed_layout
from smeltery.plans.gold.alerts import IS_HIGH_SEVERITY
from smeltery.plans.gold.view import LatestPerKey, View
from smeltery.runtime.scratch import materialise, create_shared_folder, scratch_space
from smeltery.sinks.indexes import lookup_rows_by_column
from smeltery.sinks.layout import Layout, Partition, hash_bucket
from smeltery.sinks.warehouse import Transaction, Warehouse
from smeltery.sources.envelopes import CHANGE_ORDER, ChangeBatch
from smeltery.sources.folder import Source
from smeltery.sources.streams import AVAILABLE_NOW, StreamOptions, read_table_stream
from smeltery.sources.tables import Tables
from smeltery.streaming.batches import append_to_log, run_batches, run_cdc_batches
from smeltery.streaming.live import live_table

_COUNTS_SCHEMA = """
    status string, threat_level string, alerts bigint, oldest timestamp, newest timestamp
"""


def stream_threat_alerting(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Raise one alert per high or critical detection without an alert; return all raised alerts.

    Alerted detection ids are retained indefinitely, so duplicates are dropped however late they
    arrive. Each micro-batch reads only the buckets that contain its ids.
    """
    job_name = "stream_threat_alerting"
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    layout = Layout(
        "monitors/raised_alerts", (Partition("created_date", "day", "created_at"),)
    )
    known_ids_layout, raised_ids_layout = (
        Layout(f"state/{job_name}/{name}", key=("id",), bucketed_by="id")
        for name in ("known", "raised")
    )
    high_severity_df = read_table_stream(source, "detections", options).filter(
        IS_HIGH_SEVERITY
    )
    with warehouse.transaction() as init_txn:
        init_txn.declare(layout, _create_alerts(high_severity_df).schema)
        init_txn.declare(raised_ids_layout, "id string")
    scratch_dir = create_shared_folder(spark, "known-alerts")
    scratch_txn = Transaction(
        Warehouse(spark, str(scratch_dir)).snapshot()
    )  # Never committed.

    def raise_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        detections = materialise(batch_df.distinct())
        alerted_ids = union_all(
            lookup_rows_by_column(
                snapshot, ids_layout.name, "id", detections.select("id")
            )
            for snapshot, ids_layout in (
                (scratch_txn, known_ids_layout),
                (txn, raised_ids_layout),
            )
        )
        unalerted_df = materialise(detections.join(alerted_ids, "id", "left_anti"))
        append_to_log(txn, layout, _create_alerts(unalerted_df))
        txn.upsert(
            raised_ids_layout, unalerted_df.selectExpr("id", f"'{UPDATED}' AS {CHANGE}")
        )

    try:
        with scratch_space(spark):
            known_ids = (
                source.current["alerts"].selectExpr("detection_id AS id").distinct()
            )
            scratch_txn.replace(known_ids_layout, materialise(known_ids))
        run_batches(
            high_severity_df.select("id", "threat_level"),
            warehouse,
            job_name,
            raise_alerts,
            options,
        )
    finally:
        scratch_dir.remove()
    return warehouse.read(layout.name)


def _create_alerts(detections: DataFrame) -> DataFrame:
    return detections.selectExpr(
        "id AS detection_id",
        "uuid() AS id",
        "threat_level",
        "'active' AS status",
        "'' AS msg",
        "current_timestamp() AS created_at",
    )


def stream_region_activity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly detection totals per region.

    Deduplication uses no watermark, so each id is counted exactly once however late its records
    arrive. As a result, Spark's state store retains every id indefinitely.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    detections = read_table_stream(source, "detections", options).filter(
        "event_time IS NOT NULL"
    )
    totals = aggregate_by_key(
        detections.selectExpr(
            "id",
            "region_id",
            f"{truncate_to_utc_hour('event_time')} AS hour_start",
            f"{IS_HIGH_SEVERITY} AS is_serious",
            "iff_status = 'foe' AS is_foe",
            "confidence",
        ).dropDuplicates(["id"]),
        ["region_id", "hour_start"],
        detections="count(*)",
        high_or_critical="count_if(is_serious)",
        foes="count_if(is_foe)",
        max_confidence="max(confidence)",
    )
    layout = Layout("monitors/region_activity", key=("region_id", "hour_start"))
    with warehouse.transaction() as init_txn:
        init_txn.declare(layout, totals.schema)

    def upsert_totals(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(layout, batch_df.selectExpr("*", f"'{UPDATED}' AS {CHANGE}"))

    run_batches(
        totals, warehouse, "stream_region_activity", upsert_totals, options, "update"
    )
    return warehouse.read(layout.name)


_POSITION_COLUMNS = ("region_id", "lat", "lon", "health_percent", "status")


def _get_latest_positions(tables: Tables) -> DataFrame:
    status_updates = tables.with_copies("unit_status_updates").filter(
        "unit_id IS NOT NULL"
    )
    return latest_by_key(status_updates, ["unit_id"]).selectExpr(
        "unit_id", "id AS status_id", *_POSITION_COLUMNS, "event_time"
    )


POSITIONS = View(
    Layout("monitors/unit_positions", sort=("unit_id",), key=("unit_id",)),
    f"""
        unit_id string, status_id string, region_id string, lat {COORDINATE}, lon {COORDINATE},
        health_percent {MEASURE}, status string, event_time timestamp
    """,
    _get_latest_positions,
    anchor="unit_id",
    anchored={"unit_status_updates": "unit_id"},
    latest={"unit_status_updates": LatestPerKey(("unit_id",), _POSITION_COLUMNS)},
)


def stream_unit_positions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each unit's latest position, recomputing it if that record is updated or deleted."""
    return live_table(POSITIONS, spark, source_dir, output_dir, options)


def stream_alert_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of current alerts by status and threat level.

    Counts are recomputed from the stored alerts, not adjusted by each record's before image, so
    missing or duplicate records cannot cause drift. Partial counts are stored per alert bucket,
    and each micro-batch recomputes only the buckets that it modifies.
    """
    job_name = "stream_alert_counts"
    group_keys = ("status", "threat_level")
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    layout = Layout("monitors/alert_counts", key=group_keys)
    alerts_layout = build_keyed_layout(f"state/{job_name}", "alerts")
    bucket_counts_layout = Layout(f"state/{job_name}/bucket_counts")
    with warehouse.transaction() as init_txn:
        init_txn.declare(layout, _COUNTS_SCHEMA)

    def update_counts(txn: Transaction, batch: ChangeBatch) -> None:
        if not batch.changed:
            return
        changes = batch.changes("alerts").select(
            "id", *group_keys, "created_at", "op", *CHANGE_ORDER
        )
        changed_alerts = txn.upsert(alerts_layout, changes_to_delta(changes))
        num_buckets = txn.tables[alerts_layout.name].layout.buckets
        previous_tables = txn.before.tables
        if (
            alerts_layout.name in previous_tables
            and previous_tables[alerts_layout.name].layout.buckets == num_buckets
        ):
            stale_buckets = txn.buckets_of(
                alerts_layout.name, changed_alerts.select("id")
            )
            unchanged_counts = [
                txn.read(bucket_counts_layout.name).filter(
                    ~col("part").isin(stale_buckets)
                )
            ]
        else:
            stale_buckets = range(num_buckets)
            unchanged_counts = []
        alerts_df = txn.in_buckets(alerts_layout.name, stale_buckets).read(
            alerts_layout.name
        )
        recomputed_counts = aggregate_by_key(
            with_columns(alerts_df, part=hash_bucket("id", num_buckets)),
            ["part", *group_keys],
            alerts="count(*)",
            oldest="min(created_at)",
            newest="max(created_at)",
        )
        txn.replace(
            bucket_counts_layout,
            union_all([recomputed_counts, *unchanged_counts]).hint("rebalance"),
        )
        agg_exprs = {
            "alerts": "sum(alerts)",
            "oldest": "min(oldest)",
            "newest": "max(newest)",
        }
        counts = aggregate_by_key(
            txn.read(bucket_counts_layout.name), group_keys, **agg_exprs
        )
        txn.upsert(layout, compute_delta(txn.read(layout.name), counts, group_keys))

    run_cdc_batches(source, warehouse, job_name, update_counts, options, ["alerts"])
    return warehouse.read(layout.name)
