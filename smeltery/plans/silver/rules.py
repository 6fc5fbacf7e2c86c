"""Column-level cleaning and validation rules for the Silver layer.

Nulls pass every check except :data:`REQUIRED`. Foreign key and unique constraints are checked as
declared in :mod:`smeltery.model.tables`.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from smeltery.functions.geo import wrap_heading
from smeltery.functions.json_values import extract_document_value, parse_document
from smeltery.functions.labels import is_one_of, squeeze_spaces, standardise
from smeltery.model import vocabulary

NOT_ALLOWED = "not_allowed"
OUT_OF_RANGE = "out_of_range"

ExprBuilder = Callable[[str], str]


class Rule(NamedTuple):
    """Cleaning and validation rule for one column.

    ``clean`` and ``passes`` both build a SQL expression from the raw column. A row is rejected
    with ``reason`` if ``passes`` evaluates to false.
    """

    clean: ExprBuilder | None = None
    passes: ExprBuilder | None = None
    reason: str | None = None


def one_of(allowed_values: Sequence[str]) -> Rule:
    return Rule(
        standardise,
        lambda raw: is_one_of(standardise(raw), allowed_values),
        NOT_ALLOWED,
    )


def in_range(low: int, high: int) -> Rule:
    return Rule(
        passes=lambda raw: f"{raw} >= {low} AND {raw} <= {high}", reason=OUT_OF_RANGE
    )


def not_empty(clean: ExprBuilder) -> Rule:
    return Rule(clean, lambda raw: f"{clean(raw)} <> ''", NOT_ALLOWED)


def _parse_rule_names_expr(raw: str) -> str:
    names_expr = extract_document_value(parse_document(raw), "array<string>", "$")
    return f"transform({names_expr}, name -> {standardise('name')})"


def _valid_rule_names_condition(raw: str) -> str:
    is_known = is_one_of("name", vocabulary.RULE_NAMES)
    return f"{raw} IS NULL OR forall({_parse_rule_names_expr(raw)}, name -> {is_known}) IS TRUE"


LABEL = Rule(clean=standardise)
POSITIVE = Rule(passes=lambda raw: f"{raw} > 0", reason=OUT_OF_RANGE)
NOT_NEGATIVE = Rule(passes=lambda raw: f"{raw} >= 0", reason=OUT_OF_RANGE)
REQUIRED = Rule(passes=lambda raw: f"{raw} IS NOT NULL", reason="missing")
FRACTION = in_range(0, 1)
PERCENT = in_range(0, 100)
LATITUDE = in_range(-90, 90)
LONGITUDE = in_range(-180, 180)
DOMAIN = one_of(vocabulary.DOMAINS)
THREAT_LEVEL = one_of(vocabulary.THREAT_LEVELS)
IFF_STATUS = one_of(vocabulary.IFF_STATUSES)
UNIT_STATUS = one_of(vocabulary.UNIT_STATUSES)

RULES: Mapping[str, Mapping[str, Rule]] = {
    "regions": {
        "terrain_type": LABEL,
        "infrastructure_level": FRACTION,
        "area_sqkm": POSITIVE,
        "lat_center": LATITUDE,
        "lon_center": LONGITUDE,
        "classification": LABEL,
    },
    "targets": {
        "target_type": one_of(vocabulary.TARGET_TYPES),
        "domain": DOMAIN,
        "estimated_intent": one_of(vocabulary.INTENTS),
        "threat_level": THREAT_LEVEL,
        "iff_status": IFF_STATUS,
        "classification": LABEL,
    },
    "users": {"role": one_of(vocabulary.ROLES), "classification": LABEL},
    "units": {
        "name": Rule(clean=squeeze_spaces),
        "domain": DOMAIN,
        "unit_type": not_empty(squeeze_spaces),
        "status": UNIT_STATUS,
        "classification": LABEL,
    },
    "weapons": {
        "effective_domain": DOMAIN,
        "range_km": NOT_NEGATIVE,
        "hit_probability": FRACTION,
        "speed_kmh": NOT_NEGATIVE,
    },
    "sensors": {
        "sensor_type": not_empty(lambda raw: f"trim({raw})"),
        "range_km": NOT_NEGATIVE,
        "status": one_of(vocabulary.SENSOR_STATUSES),
    },
    "detections": {
        "target_domain": DOMAIN,
        "lat": LATITUDE,
        "lon": LONGITUDE,
        "speed_kmh": NOT_NEGATIVE,
        "heading_deg": Rule(clean=wrap_heading),
        "confidence": FRACTION,
        "iff_status": IFF_STATUS,
        "threat_level": THREAT_LEVEL,
    },
    "weather_events": {
        "type": one_of(vocabulary.WEATHER_TYPES),
        "intensity": FRACTION,
        "wind_speed_kmh": NOT_NEGATIVE,
        "precipitation_mm": NOT_NEGATIVE,
    },
    "unit_status_updates": {
        "lat": LATITUDE,
        "lon": LONGITUDE,
        "health_percent": PERCENT,
        "max_range_km": POSITIVE,
        "status": UNIT_STATUS,
    },
    "supply_status": {"supply_level": PERCENT},
    "cyber_ew_events": {
        "effect": one_of(vocabulary.INTERFERENCE_EFFECTS),
        "impact_domain": DOMAIN,
        "level": THREAT_LEVEL,
    },
    "engagement_events": {"result": one_of(vocabulary.ENGAGEMENT_RESULTS)},
    "roe_updates": {
        "rules": Rule(_parse_rule_names_expr, _valid_rule_names_condition, NOT_ALLOWED)
    },
    "alerts": {
        "status": one_of(vocabulary.ALERT_STATUSES),
        "msg": Rule(clean=lambda raw: f"coalesce({raw}, '')"),
        "threat_level": THREAT_LEVEL,
    },
    "commands": {"alert_id": REQUIRED, "unit_id": REQUIRED},
}
