"""The 15 source tables. Schemas are declared here once and never inferred."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

TEXT = "string"
MEASURE = "decimal(19,4)"
COORDINATE = "decimal(19,8)"
TIME = "timestamp"
FLAG = "boolean"


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and metadata for a source table.

    Attributes:
        fields: Column types, excluding ``id`` and the two audit columns.
        time_column: The timestamp column that determines a row's age.
        domain_column: The column containing the operational domain, if any.
        parents: Foreign keys, mapping each column to the table whose ``id`` it references.
        unique_column: A column other than ``id`` with a unique constraint in the source.
        has_file: False for tables whose full history comes from change records.
        is_busy: True for high-volume tables, where a day of data is about as large as a month
            of most other tables.
    """

    name: str
    fields: Mapping[str, str]
    time_column: str = "event_time"
    domain_column: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    unique_column: str | None = None
    has_file: bool = True
    is_busy: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return {"id": TEXT, **self.fields, "ingest_timestamp": TIME, "src": TEXT}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_ENTITY_TABLES = (
    Table(
        "regions",
        {
            "region_name": TEXT,
            "terrain_type": TEXT,
            "infrastructure_level": MEASURE,
            "area_sqkm": MEASURE,
            "lat_center": COORDINATE,
            "lon_center": COORDINATE,
            "classification": TEXT,
        },
        time_column="ingest_timestamp",
    ),
    Table(
        "targets",
        {
            "target_id": TEXT,
            "target_type": TEXT,
            "domain": TEXT,
            "estimated_intent": TEXT,
            "threat_level": TEXT,
            "iff_status": TEXT,
            "classification": TEXT,
        },
        time_column="ingest_timestamp",
        domain_column="domain",
        unique_column="target_id",
    ),
    Table(
        "users",
        {"username": TEXT, "role": TEXT, "classification": TEXT},
        time_column="ingest_timestamp",
        unique_column="username",
        has_file=False,
    ),
    Table(
        "units",
        {
            "name": TEXT,
            "domain": TEXT,
            "unit_type": TEXT,
            "status": TEXT,
            "classification": TEXT,
        },
        time_column="ingest_timestamp",
        domain_column="domain",
    ),
    Table(
        "weapons",
        {
            "unit_id": TEXT,
            "name": TEXT,
            "type": TEXT,
            "effective_domain": TEXT,
            "range_km": MEASURE,
            "hit_probability": MEASURE,
            "speed_kmh": MEASURE,
        },
        time_column="ingest_timestamp",
        domain_column="effective_domain",
        parents={"unit_id": "units"},
    ),
    Table(
        "sensors",
        {"unit_id": TEXT, "sensor_type": TEXT, "range_km": MEASURE, "status": TEXT},
        time_column="ingest_timestamp",
        parents={"unit_id": "units"},
    ),
)

_EVENT_TABLES = (
    Table(
        "detections",
        {
            "sensor_id": TEXT,
            "target_id": TEXT,
            "target_domain": TEXT,
            "region_id": TEXT,
            "lat": COORDINATE,
            "lon": COORDINATE,
            "altitude_depth": MEASURE,
            "speed_kmh": MEASURE,
            "heading_deg": MEASURE,
            "confidence": MEASURE,
            "iff_status": TEXT,
            "threat_level": TEXT,
            "event_time": TIME,
        },
        domain_column="target_domain",
        parents={
            "sensor_id": "sensors",
            "target_id": "targets",
            "region_id": "regions",
        },
        is_busy=True,
    ),
    Table(
        "weather_events",
        {
            "region_id": TEXT,
            "type": TEXT,
            "intensity": MEASURE,
            "wind_speed_kmh": MEASURE,
            "precipitation_mm": MEASURE,
            "event_time": TIME,
        },
        parents={"region_id": "regions"},
    ),
    Table(
        "unit_status_updates",
        {
            "unit_id": TEXT,
            "region_id": TEXT,
            "lat": COORDINATE,
            "lon": COORDINATE,
            "health_percent": MEASURE,
            "max_range_km": MEASURE,
            "status": TEXT,
            "event_time": TIME,
        },
        parents={"unit_id": "units", "region_id": "regions"},
        is_busy=True,
    ),
    Table(
        "supply_status",
        {
            "unit_id": TEXT,
            "region_id": TEXT,
            "supply_level": MEASURE,
            "event_time": TIME,
        },
        parents={"unit_id": "units", "region_id": "regions"},
    ),
    Table(
        "cyber_ew_events",
        {
            "source_id": TEXT,
            "target_sensor_id": TEXT,
            "effect": TEXT,
            "impact_domain": TEXT,
            "level": TEXT,
            "event_time": TIME,
        },
        domain_column="impact_domain",
        parents={"source_id": "units", "target_sensor_id": "sensors"},
    ),
    Table(
        "engagement_events",
        {
            "attacker_id": TEXT,
            "target_id": TEXT,
            "weapon_id": TEXT,
            "hit": FLAG,
            "result": TEXT,
            "roe_compliant": FLAG,
            "event_time": TIME,
        },
        parents={
            "attacker_id": "units",
            "target_id": "targets",
            "weapon_id": "weapons",
        },
    ),
    Table("roe_updates", {"rules": TEXT, "event_time": TIME}, has_file=False),
    Table(
        "alerts",
        {
            "detection_id": TEXT,
            "status": TEXT,
            "msg": TEXT,
            "threat_level": TEXT,
            "created_at": TIME,
        },
        time_column="created_at",
        parents={"detection_id": "detections"},
        has_file=False,
    ),
    Table(
        "commands",
        {
            "alert_id": TEXT,
            "unit_id": TEXT,
            "user_id": TEXT,
            "action": TEXT,
            "event_time": TIME,
        },
        parents={"alert_id": "alerts", "unit_id": "units", "user_id": "users"},
        has_file=False,
    ),
)

TABLES: Mapping[str, Table] = {
    table.name: table for table in _ENTITY_TABLES + _EVENT_TABLES
}


def group_by_dependency_level(names: Iterable[str]) -> list[list[Table]]:
    """Group the named tables and their ancestors so that parents precede their children."""
    depths: dict[str, int] = {}

    def compute_depth(name: str) -> int:
        depths[name] = 1 + max(
            map(compute_depth, TABLES[name].parents.values()), default=-1
        )
        return depths[name]

    max_depth = max(map(compute_depth, names))
    return [
        [table for table in TABLES.values() if depths.get(table.name) == level]
        for level in range(max_depth + 1)
    ]
