"""Predefined queries on the Gold tables, for all regions or filtered by region name.

If ``gold_dir`` is set, queries read the Gold tables stored there, along with names, statuses and
positions from the same commit. Otherwise the tables are computed from the source.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.decimals import exact_sum, mean
from smeltery.functions.labels import is_one_of, label_to_rank
from smeltery.model.vocabulary import COMMANDER, THREAT_LEVELS
from smeltery.operators.frames import (
    with_columns,
    apply_optional_filters,
    aggregate_by_key,
)
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import first_by_key, latest_by_key
from smeltery.operators.ranking import (
    descending_sort_keys,
    add_row_number,
    top_n_per_group,
)
from smeltery.plans.gold.alerts import join_detections
from smeltery.plans.gold.conditions import IS_FOG, IS_JAMMED, IS_MOUNTAIN
from smeltery.plans.gold.engagements import build_enriched_engagements
from smeltery.plans.gold.tables import GoldTables
from smeltery.sources.folder import Source

AVAILABLE_STATUSES = ("ready", "engaged")
OPEN_ALERT_STATUSES = ("active", "acknowledged")
IS_HOSTILE = "iff_status = 'foe' OR predicted_threat = 'high'"

_NEWEST_FIRST = descending_sort_keys("unix_micros(event_time)")


def _with_region_name(df: DataFrame, regions: DataFrame) -> DataFrame:
    return lookup_join(df, regions, "region_id", "region_id")


def hostile_targets_by_region(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    target_type: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return foe and high-threat targets per region, ranked by most recent detection."""
    gold = GoldTables(Source(spark, source_dir), gold_dir, region_name)
    table_name = "threat_assessment"
    targets = apply_optional_filters(
        gold.inputs(table_name)["targets"], target_type=target_type
    )
    target_lookup = targets.selectExpr("id", "target_id AS designator", "target_type")
    hostile_targets = lookup_join(
        gold[table_name].filter(IS_HOSTILE), target_lookup, "target_id"
    )
    enriched = _with_region_name(hostile_targets, gold.regions(table_name)).select(
        "region_id",
        "target_id",
        "region_name",
        "designator",
        "target_type",
        "iff_status",
        "predicted_threat",
        "adjusted_confidence",
        "event_time",
    )
    return add_row_number(enriched, ["region_id"], [*_NEWEST_FIRST, "target_id"])


def top_threats_per_region(
    spark: SparkSession, source_dir: str, limit: int = 10, gold_dir: str | None = None
) -> DataFrame:
    """Return the top ``limit`` targets per region by threat, then confidence, then recency."""
    threats = GoldTables(Source(spark, source_dir), gold_dir)["threat_assessment"]
    sort_keys = [
        *descending_sort_keys(label_to_rank("predicted_threat", THREAT_LEVELS)),
        *descending_sort_keys("adjusted_confidence"),
        *_NEWEST_FIRST,
        "target_id",
    ]
    return top_n_per_group(threats, ["region_id"], sort_keys, limit).select(
        "region_id",
        "position",
        "target_id",
        "predicted_threat",
        "adjusted_confidence",
        "response_time_sec",
        "event_time",
    )


def region_strength_by_domain(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    domain: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Aggregate unit strength by region and domain."""
    gold = GoldTables(Source(spark, source_dir), gold_dir, region_name)
    table_name = "effective_unit_strength"
    units = apply_optional_filters(
        gold.inputs(table_name)["units"].select("id", "domain"), domain=domain
    )
    return aggregate_by_key(
        _with_region_name(
            lookup_join(gold[table_name], units, "unit_id"), gold.regions(table_name)
        ),
        ["region_id", "domain", "region_name"],
        units="count(DISTINCT unit_id)",
        weapons="count(*)",
        total_strength=exact_sum("attacking_strength"),
        avg_strength=mean("attacking_strength"),
        max_range_km="max(effective_range_km)",
    )


def top_units_per_region(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    limit: int = 5,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` units currently available in each region, by strongest weapon."""
    gold = GoldTables(Source(spark, source_dir), gold_dir, region_name)
    table_name = "effective_unit_strength"
    strength = gold[table_name]
    tables = gold.inputs(table_name)
    available_units = (
        latest_by_key(tables.with_copies("unit_status_updates"), ["unit_id"])
        .filter(is_one_of("status", AVAILABLE_STATUSES))
        .selectExpr("unit_id AS id", "region_id AS current_region")
    )
    available_strength = lookup_join(strength, available_units, "unit_id").filter(
        "region_id = current_region AND attacking_strength IS NOT NULL"
    )
    best_weapons = first_by_key(
        available_strength, ["unit_id"], ["attacking_strength DESC", "weapon_id"]
    )
    ranked = top_n_per_group(
        best_weapons,
        ["region_id"],
        [*descending_sort_keys("attacking_strength"), "unit_id"],
        limit,
    )
    return lookup_join(
        ranked, tables["units"].select("id", "name"), "unit_id"
    ).selectExpr(
        "region_id",
        "position",
        "unit_id",
        "name AS unit_name",
        "weapon_id",
        "attacking_strength",
        "effective_range_km",
    )


def priority_alerts_by_region(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Rank open high-severity alerts per region by threat, then recency, with any ordered action."""
    gold = GoldTables(Source(spark, source_dir), gold_dir, region_name)
    table_name = "alerts_with_commands"
    alerts = _with_region_name(gold[table_name], gold.regions(table_name))
    open_alerts = gold.inputs(table_name)["alerts"].filter(
        is_one_of("status", OPEN_ALERT_STATUSES)
    )
    enriched = lookup_join(
        alerts, open_alerts.select("id", "status", "msg"), "alert_id"
    )
    sort_keys = [
        *descending_sort_keys(label_to_rank("threat_level", THREAT_LEVELS)),
        *_NEWEST_FIRST,
        "alert_id",
    ]
    return add_row_number(enriched, ["region_id"], sort_keys).selectExpr(
        "alert_id",
        "region_id",
        "region_name",
        "position",
        "threat_level",
        "status",
        "msg",
        "action",
        "command_id IS NOT NULL AS answered",
        "event_time",
    )


def resupply_outlook_by_region(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Report per region whether resupply is feasible for every unit last supplied there."""
    # Read all regions, because a unit's latest record can be in any of them.
    gold = GoldTables(Source(spark, source_dir), gold_dir)
    table_name = "logistics_readiness"
    outlook = aggregate_by_key(
        latest_by_key(gold[table_name], ["unit_id"], ["event_time", "region_id"]),
        ["region_id"],
        units="count(*)",
        feasible_units="count_if(resupply_feasibility = 1)",
        can_proceed="every(resupply_feasibility = 1)",
        min_projected_supply="min(projected_supply)",
        avg_projected_supply=mean("projected_supply"),
        as_of="max(event_time)",
    )
    return with_columns(
        apply_optional_filters(gold.regions(table_name), region_name=region_name).join(
            outlook, "region_id", "left"
        ),
        units="coalesce(units, 0)",
        feasible_units="coalesce(feasible_units, 0)",
    )


def engagement_miss_reasons(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    target_id: str | None = None,
) -> DataFrame:
    """Return missed engagements with any fog, jamming or terrain factors and related event IDs."""
    source = Source(spark, source_dir)
    misses = build_enriched_engagements(
        source.landed.filtering(
            "engagement_events",
            lambda df: apply_optional_filters(df, result="missed", target_id=target_id),
        )
    )
    if region_name is not None:
        regions = GoldTables(source, region_name=region_name).regions(
            "engagement_analysis"
        )
        misses = _with_region_name(misses, regions)
    conditions = {"fog": IS_FOG, "jamming": IS_JAMMED, "terrain": IS_MOUNTAIN}
    reason_exprs = ", ".join(
        f"if({condition}, '{reason}', NULL)" for reason, condition in conditions.items()
    )
    return misses.selectExpr(
        "engagement_id",
        "region_id",
        "target_id",
        "hit_probability AS base_hit_probability",
        "adjusted_hit_probability",
        "impact_factor",
        "weather.id AS weather_id",
        "interference.id AS cyber_event_id",
        f"coalesce(nullif(concat_ws(',', {reason_exprs}), ''), 'none') AS reasons",
    )


def region_authorizers(
    spark: SparkSession, source_dir: str, region_id: str | None = None
) -> DataFrame:
    """Return each region's authorisers, defined as the commanders who have issued commands there."""
    tables = Source(spark, source_dir).baseline
    alerts_with_region = join_detections(
        tables["alerts"].select("id", "detection_id"), tables, "region_id"
    )
    alerts = apply_optional_filters(
        alerts_with_region.filter("region_id IS NOT NULL"), region_id=region_id
    )
    commanders = apply_optional_filters(tables["users"], role=COMMANDER).selectExpr(
        "id", "username", "classification AS clearance"
    )
    return aggregate_by_key(
        lookup_join(
            lookup_join(tables["commands"], commanders, "user_id"), alerts, "alert_id"
        ),
        ["region_id", "user_id", "username", "clearance"],
        commands="count(*)",
        alerts="count(DISTINCT alert_id)",
        last_command="max(event_time)",
    )
