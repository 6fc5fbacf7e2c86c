"""Aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.decimals import exact_sum, mean
from smeltery.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from smeltery.model.tables import TABLES
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import null_safe_join, lookup_join
from smeltery.operators.latest import EVENT_ORDER
from smeltery.operators.ranking import exact_percentiles
from smeltery.plans.gold.alerts import join_detections
from smeltery.plans.gold.tables import GoldTables
from smeltery.plans.gold.threats import with_interference
from smeltery.runtime.scratch import materialise, scratch_space
from smeltery.runtime.session import run_concurrently
from smeltery.sources.folder import Source

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Aggregate expressions for the region summary, keyed by Gold table.
_SITUATION_METRICS = {
    "effective_unit_strength": {
        "armed_units": "count(DISTINCT unit_id)",
        "total_strength": exact_sum("attacking_strength"),
    },
    "threat_assessment": {
        "targets": "count(*)",
        "high_threats": "count_if(predicted_threat = 'high')",
    },
    "alerts_with_commands": {
        "alerts": "count(*)",
        "unanswered_alerts": "count_if(command_id IS NULL)",
    },
    "logistics_readiness": {
        "supplied_units": "count(*)",
        "blocked_units": "count_if(resupply_feasibility = 0)",
    },
    "engagement_analysis": {
        "engagements": "count(*)",
        "misses": "count_if(result = 'missed')",
    },
}


def region_situation_summary(
    spark: SparkSession, source_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Summarise all five Gold tables into one row per region."""
    gold = GoldTables(Source(spark, source_dir), gold_dir)
    with scratch_space(spark) as materialise_to_scratch:
        table_summaries = run_concurrently(
            spark,
            lambda name: materialise_to_scratch(
                aggregate_by_key(gold[name], ["region_id"], **_SITUATION_METRICS[name])
            ),
            _SITUATION_METRICS,
        )
    agg_exprs = {
        name: (
            f"coalesce(max({name}), 0)" if expr.startswith("count") else f"max({name})"
        )
        for table_metrics in _SITUATION_METRICS.values()
        for name, expr in table_metrics.items()
    }
    region_metrics = gold.regions("threat_assessment").join(
        union_all(table_summaries), "region_id", "left"
    )
    return aggregate_by_key(region_metrics, ["region_id", "region_name"], **agg_exprs)


def engagement_outcome_breakdown(
    spark: SparkSession, source_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Count engagements per region and result, with each result's share and mean scores."""
    return aggregate_by_key(
        GoldTables(Source(spark, source_dir), gold_dir)["engagement_analysis"],
        ["region_id", "result"],
        engagements="count(*)",
        share="count(*) / sum(count(*)) OVER (PARTITION BY region_id)",
        avg_hit_probability=mean("adjusted_hit_probability"),
        avg_impact_factor=mean("impact_factor"),
        last_engagement_id="max_by(engagement_id, struct(event_time, engagement_id))",
    )


def alert_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the seconds from an alert to its first command, per region and threat level.

    The median and the 95th percentile are exact. Commands dated before their alert are ignored.
    """
    tables = Source(spark, source_dir).baseline
    group_keys = ["region_id", "threat_level"]
    alerts = tables["alerts"].select("id", "detection_id", "threat_level", "created_at")
    alerts_with_region = join_detections(
        alerts.filter("created_at IS NOT NULL"), tables, "region_id"
    )
    commands = tables["commands"].select("alert_id", "event_time")
    response_time_expr = seconds_between("created_at", "event_time")
    responses = materialise(
        aggregate_by_key(
            lookup_join(alerts_with_region, commands, "id", "alert_id", "left"),
            ["id", *group_keys],
            seconds=f"min({response_time_expr}) FILTER (WHERE event_time >= created_at)",
        )
    )
    counts = aggregate_by_key(
        responses, group_keys, alerts="count(*)", answered="count(seconds)"
    )
    percentiles = {"median_sec": 50, "p95_sec": 95, "max_sec": 100}
    response_percentiles = exact_percentiles(
        responses, group_keys, "seconds", percentiles
    )
    return null_safe_join(counts, response_percentiles, group_keys, "left")


def sensor_interference_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count detections per sensor and the interference effect active at detection time.

    As in the threat assessment, the latest event on a sensor applies until the next one.
    ``effect`` is null where none is known.
    """
    landed = Source(spark, source_dir).landed
    detections = landed["detections"].select("sensor_id", *EVENT_ORDER, "confidence")
    enriched = with_interference(
        detections.dropna(subset=["sensor_id", "event_time"]), landed
    )
    return aggregate_by_key(
        with_columns(enriched, effect="interference.effect"),
        ["sensor_id", "effect"],
        detections="count(*)",
        share="count(*) / sum(count(*)) OVER (PARTITION BY sensor_id)",
        avg_confidence=mean("confidence"),
        last_detection="max(event_time)",
    )


def approx_distinct_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct targets per region, daily and over a rolling seven-day window.

    Weekly estimates merge the daily HyperLogLog sketches, so detections are scanned only once.
    """
    detections = Source(spark, source_dir).landed.with_copies("detections")
    non_null_detections = detections.select(
        "region_id", "target_id", "event_time"
    ).dropna()
    daily_sketches = aggregate_by_key(
        with_columns(non_null_detections, day=utc_date("event_time")),
        ["region_id", "day"],
        # Hash the IDs first because the sketch ignores empty strings.
        sketch=f"hll_sketch_agg(xxhash64(target_id), {_SKETCH_BITS})",
    )
    week_window = "PARTITION BY region_id ORDER BY unix_date(day) RANGE 6 PRECEDING"
    return daily_sketches.selectExpr(
        "region_id",
        "day",
        "hll_sketch_estimate(sketch) AS targets_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({week_window})) AS targets_week",
    )


def approx_ingest_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise ingestion lag per table and source feed, with approximate percentiles."""
    source = Source(spark, source_dir)
    lag_expr = f"{seconds_between('event_time', 'ingest_timestamp')} AS lag_sec"
    lags = union_all(
        source.landed[name].selectExpr(f"'{name}' AS table_name", "src", lag_expr)
        for name, table in TABLES.items()
        if table.has_file and "event_time" in table.fields
    )
    percentiles_expr = (
        f"percentile_approx(lag_sec, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return aggregate_by_key(
        lags.filter("lag_sec IS NOT NULL"),
        ["table_name", "src"],
        row_count="count(*)",
        late_rows=f"count_if(lag_sec > {SECONDS_PER_HOUR})",
        max_lag_sec="max(lag_sec)",
        p50_sec=f"{percentiles_expr}[0]",
        p95_sec=f"{percentiles_expr}[1]",
        p99_sec=f"{percentiles_expr}[2]",
    )
