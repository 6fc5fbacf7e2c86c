"""Engagement analysis: after-action scores adjusted for weather, jamming and terrain."""

from functools import partial

from pyspark.sql import DataFrame

from smeltery.functions.decimals import Exact
from smeltery.functions.times import truncate_to_millis
from smeltery.model.tables import MEASURE
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import EVENT_ORDER
from smeltery.operators.temporal import asof_join
from smeltery.plans.gold.conditions import (
    INTENSITY,
    IS_FOG,
    IS_JAMMED,
    IS_MOUNTAIN,
    join_regions,
    find_keys_affected_by_weather,
    build_weather_filter,
    get_unit_region_history,
    with_weather,
)
from smeltery.plans.gold.view import SemiJoinFilter, View, build_gold_layout
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.tables import Tables

# Accuracy and impact multipliers after penalties for fog, jamming and terrain.
_JAMMING_PENALTY = f"if({IS_JAMMED}, 0.3, 0)"
_ACCURACY_FACTOR = Exact.of(
    f"1 - if({IS_FOG}, 0.2 * {INTENSITY}, 0) - {_JAMMING_PENALTY}", scale=5
)
_IMPACT_FACTOR = (
    f"(1 - if({IS_FOG}, 0.2, 0) - {_JAMMING_PENALTY}) * if({IS_MOUNTAIN}, 0.8, 1.0)"
)

_PARTICIPANT_COLUMNS = ("attacker_id", "target_id", "weapon_id")
_SCORE_COLUMNS = ("adjusted_hit_probability", "impact_factor")
_REVIEW_COLUMNS = (
    "engagement_id",
    *_PARTICIPANT_COLUMNS,
    "region_id",
    "result",
    *_SCORE_COLUMNS,
)


def _map_interference_to_units(
    interference: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Map each interference event to the unit that owns the targeted sensor."""
    unit_interference = lookup_join(
        interference, sensors.select("id", "unit_id"), "target_sensor_id"
    )
    return unit_interference.select("unit_id", *EVENT_ORDER, "effect")


def build_enriched_engagements(tables: Tables) -> DataFrame:
    """Enrich engagements with ``weather``, ``interference`` and terrain, and compute their scores.

    Engagements are kept only if the weapon is known and the attacker had last reported from a
    known region.
    """
    engagements = tables["engagement_events"].select(
        *EVENT_ORDER, *_PARTICIPANT_COLUMNS, "hit", "result"
    )
    with_attacker_state = asof_join(
        with_columns(engagements, unit_id="attacker_id"),
        ["unit_id"],
        position=get_unit_region_history(tables),
        interference=materialise_for_reuse(
            _map_interference_to_units(
                tables.with_copies("cyber_ew_events"), tables["sensors"]
            )
        ),
    ).select(*engagements.columns, "position.region_id", "interference")
    enriched = join_regions(
        with_weather(materialise_for_reuse(with_attacker_state), tables), tables
    )
    return with_columns(
        lookup_join(
            enriched, tables["weapons"].select("id", "hit_probability"), "weapon_id"
        ),
        engagement_id="id",
        adjusted_hit_probability=(
            Exact.of("hit_probability") * _ACCURACY_FACTOR
        ).rounded(),
        impact_factor=f"cast({_IMPACT_FACTOR} AS {MEASURE})",
        event_time=truncate_to_millis("event_time"),
    )


def engagement_analysis(tables: Tables) -> DataFrame:
    """Return one scored row per engagement with a known region and weapon."""
    return build_enriched_engagements(tables).select(*_REVIEW_COLUMNS, "event_time")


def build_engagement_history(tables: Tables) -> DataFrame:
    """Return scored engagements labelled with their region's classification."""
    return build_enriched_engagements(tables).selectExpr(
        *_REVIEW_COLUMNS, "region_label AS classification", "event_time AS timestamp"
    )


def _find_affected_keys(impact: ChangeImpact, stored: DataFrame) -> list[DataFrame]:
    interference = impact.touched("cyber_ew_events")
    targeted_sensors = impact.after.matching(
        "sensors", "id", interference.select("target_sensor_id")
    )
    unit_changes = [
        impact.touched("unit_status_updates"),
        impact.children("unit_status_updates", "region_id", "regions"),
        _map_interference_to_units(interference, targeted_sensors),
    ]
    # A change can only affect the unit's engagements at or after its event time.
    change_times = union_all(df.select("unit_id", "event_time") for df in unit_changes)
    earliest_changes = aggregate_by_key(
        change_times, ["unit_id"], since="min(event_time)"
    )
    find_by_attacker = partial(
        impact.after.matching, "engagement_events", "attacker_id"
    )
    engagements = lookup_join(
        find_by_attacker(change_times.select("unit_id")),
        earliest_changes,
        "attacker_id",
        "unit_id",
    )
    return [
        engagements.filter("event_time >= since").select("id"),
        find_by_attacker(impact.changed_values("sensors", "unit_id")).select("id"),
        impact.children("engagement_events", "weapon_id", "weapons").select("id"),
        find_keys_affected_by_weather(impact, stored, "engagement_id"),
    ]


ENGAGEMENTS = View(
    build_gold_layout("engagement_analysis", "engagement_id"),
    f"""
        engagement_id string, attacker_id string, target_id string, weapon_id string,
        region_id string, result string, adjusted_hit_probability {MEASURE},
        impact_factor {MEASURE}, event_time timestamp
    """,
    engagement_analysis,
    anchor="engagement_id",
    anchored={"engagement_events": "id"},
    linked=(
        (
            SemiJoinFilter("weapons", "id", "engagement_events", "weapon_id"),
            SemiJoinFilter(
                "unit_status_updates", "unit_id", "engagement_events", "attacker_id"
            ),
            SemiJoinFilter("sensors", "unit_id", "engagement_events", "attacker_id"),
        ),
        (
            SemiJoinFilter("cyber_ew_events", "target_sensor_id", "sensors", "id"),
            build_weather_filter("unit_status_updates"),
        ),
    ),
    shared=("regions",),
    reach=_find_affected_keys,
)
