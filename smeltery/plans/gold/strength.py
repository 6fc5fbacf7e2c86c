"""Effective unit strength: weapon performance adjusted for the unit's last reported location."""

from pyspark.sql import DataFrame

from smeltery.functions.decimals import Exact
from smeltery.functions.times import truncate_to_millis
from smeltery.model.tables import MEASURE
from smeltery.operators.frames import with_columns
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import latest_by_key
from smeltery.plans.gold.conditions import (
    INTENSITY,
    IS_FOG,
    PRECIPITATION_MM,
    WIND_KMH,
    join_regions,
    units_under_changed_conditions,
    build_weather_filter,
    with_weather,
)
from smeltery.plans.gold.view import LatestPerKey, View, build_gold_layout
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.tables import Tables

# Terrain and weather multipliers for range and accuracy. They are not clamped,
# so heavy rain makes a hit probability negative.
_TERRAIN_FACTOR = Exact.of(
    "CASE terrain_type WHEN 'mountain' THEN 0.8 WHEN 'swamp' THEN 0.7 ELSE 1.0 END",
    scale=1,
)
_WIND_FACTOR = Exact.of(f"1 - 0.001 * {WIND_KMH}", scale=7)
_ACCURACY_FACTOR = Exact.of(
    f"1 - 0.15 * {PRECIPITATION_MM} - if({IS_FOG}, 0.2 * {INTENSITY}, 0)", scale=6
)

_REPORT_COLUMNS = (
    "id",
    "unit_id",
    "region_id",
    "health_percent",
    "status",
    "event_time",
)


def _score_status_reports(reports: DataFrame, tables: Tables) -> DataFrame:
    """Join status reports to their unit's weapons and score each pair."""
    units = tables["units"].select("id", "classification")
    weapons = tables["weapons"].selectExpr(
        "unit_id", "id AS weapon_id", "range_km", "hit_probability"
    )
    enriched = join_regions(with_weather(reports, tables), tables)
    hit_probability = Exact.of("hit_probability")
    health = Exact.of("coalesce(health_percent, 0)").percent()
    return with_columns(
        lookup_join(
            enriched, lookup_join(weapons, units, "unit_id"), "unit_id", "unit_id"
        ),
        terrain_factor=_TERRAIN_FACTOR.rounded(),
        effective_range_km=(
            Exact.of("range_km") * _TERRAIN_FACTOR * _WIND_FACTOR
        ).rounded(),
        adjusted_hit_probability=(hit_probability * _ACCURACY_FACTOR).rounded(),
        attacking_strength=(hit_probability * health * _ACCURACY_FACTOR).rounded(),
        event_time=truncate_to_millis("event_time"),
    )


def effective_unit_strength(tables: Tables) -> DataFrame:
    """Return one row per unit, region and weapon, using the unit's latest report in that region."""
    reports = tables.with_copies("unit_status_updates").select(*_REPORT_COLUMNS)
    return _score_status_reports(
        materialise_for_reuse(latest_by_key(reports, ["unit_id", "region_id"])), tables
    ).select(
        "unit_id",
        "region_id",
        "weapon_id",
        "terrain_factor",
        "effective_range_km",
        "adjusted_hit_probability",
        "attacking_strength",
        "event_time",
    )


def build_strength_history(tables: Tables) -> DataFrame:
    """Score every status report per weapon and add the unit's classification."""
    return _score_status_reports(
        tables["unit_status_updates"].select(*_REPORT_COLUMNS), tables
    ).selectExpr(
        "unit_id",
        "weapon_id",
        "region_id",
        "effective_range_km",
        "adjusted_hit_probability",
        "attacking_strength",
        "terrain_factor",
        "status",
        "classification",
        "event_time AS timestamp",
    )


STRENGTH = View(
    build_gold_layout("effective_unit_strength", "unit_id", "region_id", "weapon_id"),
    f"""
        unit_id string, region_id string, weapon_id string, terrain_factor {MEASURE},
        effective_range_km {MEASURE}, adjusted_hit_probability {MEASURE},
        attacking_strength {MEASURE}, event_time timestamp
    """,
    effective_unit_strength,
    anchor="unit_id",
    anchored={"units": "id", "unit_status_updates": "unit_id", "weapons": "unit_id"},
    linked=((build_weather_filter("unit_status_updates"),),),
    shared=("regions",),
    latest={
        "unit_status_updates": LatestPerKey(("unit_id", "region_id"), _REPORT_COLUMNS)
    },
    reach=units_under_changed_conditions,
)
