"""Threat assessment: adjusted detection confidence and estimated time to the target's arrival."""

from decimal import Decimal

from pyspark.sql import DataFrame

from smeltery.functions.decimals import Exact
from smeltery.functions.geo import haversine_km
from smeltery.functions.times import SECONDS_PER_HOUR, truncate_to_millis
from smeltery.model.tables import MEASURE
from smeltery.operators.frames import with_columns
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import EVENT_ORDER, latest_by_key
from smeltery.operators.temporal import asof_join
from smeltery.plans.gold.conditions import (
    INTENSITY,
    IS_JAMMED,
    find_keys_affected_by_weather,
    build_weather_filter,
    with_weather,
)
from smeltery.plans.gold.view import (
    LatestPerKey,
    SemiJoinFilter,
    View,
    build_gold_layout,
)
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.tables import Tables

# Sentinel for a distance or time that cannot be computed. Large, so min() prefers real values.
UNKNOWN = "1e9"

# A high threat is a foe or exceeds the speed threshold, and also exceeds the confidence threshold.
HIGH_SPEED_THRESHOLD_KMH = 500
HIGH_CONFIDENCE_THRESHOLD = Decimal("0.8")

# Multiplier that reduces detection confidence under poor visibility and jamming.
_CONFIDENCE_FACTOR = Exact.of(
    f"1 - if(weather.type IN ('fog', 'storm'), 0.3 * {INTENSITY}, 0) - if({IS_JAMMED}, 0.5, 0)",
    scale=5,
)

_DETECTION_COLUMNS = (
    "sensor_id",
    "target_id",
    "region_id",
    "lat",
    "lon",
    "speed_kmh",
    "confidence",
)


def with_distance_to_observer(detections: DataFrame, tables: Tables) -> DataFrame:
    """Add ``measured_km``, each detection's distance from the latest position of its sensor's unit.

    Null if the sensor, the unit, its report or a coordinate is missing.
    """
    positions = (
        latest_by_key(tables.with_copies("unit_status_updates"), ["unit_id"])
        .selectExpr("unit_id AS id", "lat AS unit_lat", "lon AS unit_lon")
        .join(tables["units"], "id", "left_semi")
    )
    sensors = lookup_join(
        tables["sensors"].select("id", "unit_id"), positions, "unit_id"
    )
    return with_columns(
        lookup_join(detections, sensors, "sensor_id", how="left"),
        measured_km=haversine_km("lat", "lon", "unit_lat", "unit_lon"),
    )


def with_interference(detections: DataFrame, tables: Tables) -> DataFrame:
    """Add ``interference``, the sensor's latest cyber/EW event at or before each detection."""
    events = tables.with_copies("cyber_ew_events").selectExpr(
        "target_sensor_id AS sensor_id", *EVENT_ORDER, "effect"
    )
    return asof_join(detections, ["sensor_id"], interference=events)


def _score_detections(detections: DataFrame, tables: Tables) -> DataFrame:
    """Score detections, dropping those with no matching target."""
    enriched = with_weather(
        materialise_for_reuse(with_interference(detections, tables)), tables
    )
    targets = tables["targets"].select("id", "iff_status", "classification")

    confidence = Exact.of("confidence") * _CONFIDENCE_FACTOR
    # If the product overflows, it exceeds the threshold if and only if it is positive.
    is_positive = f"sign(confidence) = sign({_CONFIDENCE_FACTOR.units})"
    is_high_confidence = (
        f"coalesce({confidence.exceeds(HIGH_CONFIDENCE_THRESHOLD)}, {is_positive})"
    )
    is_fast_or_foe = f"(speed_kmh > {HIGH_SPEED_THRESHOLD_KMH} OR iff_status = 'foe')"
    travel_sec = (
        f"if(speed_kmh > 0, {SECONDS_PER_HOUR} * measured_km / speed_kmh, NULL)"
    )
    return with_columns(
        with_distance_to_observer(lookup_join(enriched, targets, "target_id"), tables),
        adjusted_confidence=confidence.rounded(),
        predicted_threat=f"if({is_fast_or_foe} AND {is_high_confidence}, 'high', 'medium')",
        distance_km=f"coalesce(measured_km, {UNKNOWN})",
        response_time_sec=f"coalesce({travel_sec}, {UNKNOWN})",
        event_time=truncate_to_millis("event_time"),
    )


def threat_assessment(tables: Tables) -> DataFrame:
    """Score the latest detection for each target and region."""
    detections = tables.with_copies("detections").select(
        *EVENT_ORDER, *_DETECTION_COLUMNS
    )
    latest = latest_by_key(
        detections.filter("region_id IS NOT NULL"), ["target_id", "region_id"]
    )
    return _score_detections(materialise_for_reuse(latest), tables).select(
        "target_id",
        "region_id",
        "iff_status",
        "adjusted_confidence",
        "predicted_threat",
        "distance_km",
        "response_time_sec",
        "event_time",
    )


def build_threat_history(tables: Tables) -> DataFrame:
    """Score every detection and add the target's classification."""
    return _score_detections(
        tables["detections"].select(*EVENT_ORDER, *_DETECTION_COLUMNS), tables
    ).selectExpr(
        "id AS detection_id",
        "target_id",
        "region_id",
        "adjusted_confidence",
        "predicted_threat",
        "response_time_sec",
        "iff_status",
        "classification",
        "event_time AS timestamp",
    )


def _find_affected_keys(impact: ChangeImpact, stored: DataFrame) -> list[DataFrame]:
    changed_unit_ids = impact.changed_ids("units").union(
        impact.changed_values("unit_status_updates", "unit_id")
    )
    affected_sensor_ids = (
        impact.changed_ids("sensors")
        .union(impact.changed_values("cyber_ew_events", "target_sensor_id"))
        .union(
            impact.after.matching("sensors", "unit_id", changed_unit_ids).select("id")
        )
    )
    detections = impact.after.matching("detections", "sensor_id", affected_sensor_ids)
    return [
        detections.select("target_id"),
        find_keys_affected_by_weather(impact, stored, "target_id"),
    ]


THREATS = View(
    build_gold_layout("threat_assessment", "target_id", "region_id"),
    f"""
        target_id string, region_id string, iff_status string, adjusted_confidence {MEASURE},
        predicted_threat string, distance_km double, response_time_sec double, event_time timestamp
    """,
    threat_assessment,
    anchor="target_id",
    anchored={"targets": "id", "detections": "target_id"},
    linked=(
        (
            SemiJoinFilter("sensors", "id", "detections", "sensor_id"),
            SemiJoinFilter(
                "cyber_ew_events", "target_sensor_id", "detections", "sensor_id"
            ),
            build_weather_filter("detections"),
        ),
        (
            SemiJoinFilter("units", "id", "sensors", "unit_id"),
            SemiJoinFilter("unit_status_updates", "unit_id", "sensors", "unit_id"),
        ),
    ),
    latest={
        "detections": LatestPerKey(("target_id", "region_id"), _DETECTION_COLUMNS),
        "unit_status_updates": LatestPerKey(("unit_id",), ("lat", "lon")),
    },
    reach=_find_affected_keys,
)
