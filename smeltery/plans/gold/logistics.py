"""Logistics readiness: projected supply and resupply feasibility for each unit."""

from pyspark.sql import DataFrame

from smeltery.functions.decimals import Exact
from smeltery.functions.times import truncate_to_millis
from smeltery.model.tables import MEASURE
from smeltery.operators.frames import with_columns
from smeltery.operators.latest import latest_by_key
from smeltery.operators.temporal import asof_join
from smeltery.plans.gold.conditions import (
    INTENSITY,
    IS_MOUNTAIN,
    PRECIPITATION_MM,
    WIND_KMH,
    join_regions,
    units_under_changed_conditions,
    build_weather_filter,
    get_unit_region_history,
    with_weather,
)
from smeltery.plans.gold.view import View, build_gold_layout
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.tables import Tables

# The fraction of supply that is usable in wet weather, and the conditions that block resupply.
_WET_WEATHER_PENALTY = f"0.5 * {INTENSITY} * if({IS_MOUNTAIN}, 0.7, 1.0)"
_USABLE_SUPPLY_FACTOR = Exact.of(
    f"1 - if(weather.type IN ('storm', 'rain'), {_WET_WEATHER_PENALTY}, 0)", scale=6
)
_IS_RESUPPLY_BLOCKED = f"{WIND_KMH} > 50 OR {PRECIPITATION_MM} > 10"


def _resolve_supply_regions(tables: Tables) -> DataFrame:
    """Assign each supply report its unit's region as of the event time, ignoring the reported one."""
    reports = tables["supply_status"].select(
        "id", "unit_id", "supply_level", "event_time"
    )
    joined = asof_join(reports, ["unit_id"], position=get_unit_region_history(tables))
    return joined.select(*reports.columns, "position.region_id")


def _score_supply_reports(reports: DataFrame, tables: Tables) -> DataFrame:
    return with_columns(
        join_regions(with_weather(materialise_for_reuse(reports), tables), tables),
        projected_supply=(Exact.of("supply_level") * _USABLE_SUPPLY_FACTOR).rounded(),
        resupply_feasibility=f"if({_IS_RESUPPLY_BLOCKED}, 0, 1)",
        event_time=truncate_to_millis("event_time"),
    )


def logistics_readiness(tables: Tables) -> DataFrame:
    """Score the latest supply report for each unit and region."""
    reports = latest_by_key(_resolve_supply_regions(tables), ["unit_id", "region_id"])
    return _score_supply_reports(reports, tables).select(
        "unit_id",
        "region_id",
        "supply_level",
        "projected_supply",
        "resupply_feasibility",
        "event_time",
    )


def build_supply_history(tables: Tables) -> DataFrame:
    """Score every supply report and add the region's classification."""
    return _score_supply_reports(_resolve_supply_regions(tables), tables).selectExpr(
        "unit_id",
        "region_id",
        "projected_supply",
        f"cast(resupply_feasibility AS {MEASURE}) AS resupply_feasibility",
        "region_label AS classification",
        "event_time AS timestamp",
    )


LOGISTICS = View(
    build_gold_layout("logistics_readiness", "unit_id", "region_id"),
    f"""
        unit_id string, region_id string, supply_level {MEASURE}, projected_supply {MEASURE},
        resupply_feasibility int, event_time timestamp
    """,
    logistics_readiness,
    anchor="unit_id",
    anchored={"supply_status": "unit_id", "unit_status_updates": "unit_id"},
    linked=((build_weather_filter("unit_status_updates"),),),
    shared=("regions",),
    reach=units_under_changed_conditions,
)
