"""Point-in-time and latest-state lookups on the landed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from smeltery.operators.frames import apply_optional_filters, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import EVENT_ORDER, deduplicate_by_id
from smeltery.operators.running import MergeableAggregate
from smeltery.operators.temporal import totals_as_of
from smeltery.plans.gold.conditions import with_weather
from smeltery.plans.gold.threats import UNKNOWN, with_distance_to_observer
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.folder import Source


def latest_unit_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every unit with its latest position, health and status, and its report count."""
    landed = Source(spark, source_dir).landed
    report_struct = "struct(id AS status_id, region_id, lat, lon, health_percent, status, event_time)"
    summaries = aggregate_by_key(
        landed["unit_status_updates"],
        ["unit_id"],
        latest=f"max_by({report_struct}, struct({', '.join(EVENT_ORDER)}))",
        reports="count(*)",
    )
    units = landed["units"].selectExpr("id AS unit_id", "name", "domain")
    return units.join(summaries, "unit_id", "left").selectExpr(
        *units.columns, "latest.*", "coalesce(reports, 0) AS reports"
    )


def detection_weather_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """As-of join each detection to its region's weather reports, with no lookback limit."""
    landed = Source(spark, source_dir).landed
    return with_weather(
        landed["detections"].select("region_id", *EVENT_ORDER), landed
    ).selectExpr(
        "id AS detection_id",
        "region_id",
        "event_time",
        "weather.id AS weather_id",
        "weather.type AS weather_type",
        "weather.intensity",
        "weather.event_time AS weather_time",
    )


def prior_weather_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cumulative weather metrics for each status report's region as of its event time."""
    landed = Source(spark, source_dir).landed
    reports = landed["unit_status_updates"].select("region_id", *EVENT_ORDER)
    aggregates = {
        "prior_reports": MergeableAggregate("sum", "1"),
        "fog_reports": MergeableAggregate("sum", "if(type = 'fog', 1, 0)"),
        "precipitation_sum": MergeableAggregate(
            "sum", "cast(precipitation_mm AS decimal(38,4))"
        ),
        "max_wind_kmh": MergeableAggregate("max", "wind_speed_kmh"),
    }
    return totals_as_of(
        reports, landed["weather_events"], ["region_id"], aggregates
    ).selectExpr(
        "id AS status_id",
        "coalesce(prior_reports, 0) AS prior_reports",
        "coalesce(fog_reports, 0) AS fog_reports",
        "precipitation_sum",
        "max_wind_kmh",
    )


def engagement_prior_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the attacker's report count and time range per region, as of each engagement."""
    landed = Source(spark, source_dir).landed
    keys = ["unit_id", "region_id"]
    reports = materialise_for_reuse(
        landed["unit_status_updates"].select(*keys, "event_time").dropna()
    )
    first_reports = aggregate_by_key(reports, keys, first_report="min(event_time)")
    engagements = landed["engagement_events"].selectExpr(
        "attacker_id AS unit_id", *EVENT_ORDER
    )
    prior_regions = lookup_join(
        engagements, first_reports, "unit_id", "unit_id"
    ).filter("first_report <= event_time")
    aggregates = {
        "reports": MergeableAggregate("sum", "1"),
        "last_report": MergeableAggregate("max", "event_time"),
    }
    return totals_as_of(prior_regions, reports, keys, aggregates).selectExpr(
        "id AS engagement_id", "region_id", "reports", "first_report", "last_report"
    )


def target_min_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum distance to any detecting unit, per target and region."""
    landed = Source(spark, source_dir).landed
    detections = deduplicate_by_id(
        landed.with_copies("detections").filter("region_id IS NOT NULL")
    )
    min_distances = aggregate_by_key(
        with_distance_to_observer(detections, landed),
        ["target_id", "region_id"],
        min_distance_km=f"coalesce(min(measured_km), {UNKNOWN})",
        detections="count(*)",
        measured="count(measured_km)",
    )
    return lookup_join(min_distances, landed["targets"].select("id"), "target_id")


def recent_critical_detections(
    spark: SparkSession,
    source_dir: str,
    threat_level: str = "critical",
    limit: int = 100,
) -> DataFrame:
    """Return the latest ``limit`` detections at the given threat level, ranked newest first."""
    raw_detections = Source(spark, source_dir).landed.with_copies("detections")
    filtered = apply_optional_filters(
        raw_detections.filter("event_time IS NOT NULL"), threat_level=threat_level
    )
    latest_detections = (
        deduplicate_by_id(filtered).orderBy(*map(desc, EVENT_ORDER)).limit(limit)
    )
    row_number_expr = "row_number() OVER (PARTITION BY threat_level ORDER BY event_time DESC, id DESC)"
    return latest_detections.selectExpr(
        f"{row_number_expr} AS position",
        "id",
        "target_id",
        "region_id",
        "sensor_id",
        "confidence",
        "event_time",
    )
