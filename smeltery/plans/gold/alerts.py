"""Alerts with commands: high-severity alerts with their region and commander-issued commands."""

from pyspark.sql import DataFrame

from smeltery.functions.labels import is_at_least
from smeltery.functions.times import truncate_to_millis
from smeltery.model.vocabulary import COMMANDER, THREAT_LEVELS
from smeltery.operators.frames import with_columns
from smeltery.operators.joins import lookup_join, semi_join
from smeltery.operators.latest import latest_by_key, deduplicate_by_id
from smeltery.plans.gold.view import SemiJoinFilter, View, build_gold_layout
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise
from smeltery.runtime.sizes import is_small
from smeltery.sources.tables import Tables

IS_HIGH_SEVERITY = is_at_least("threat_level", "high", THREAT_LEVELS)


def join_detections(alerts: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Inner join alerts to their detections, adding the given detection columns."""
    detections = tables.with_copies("detections").select("id", *columns)
    if not is_small(detections):
        # Few detections raise an alert, so filter out the rest before deduplicating.
        alerts = materialise(alerts)
        detections = semi_join(detections, alerts, "id", "detection_id")
    return lookup_join(alerts, deduplicate_by_id(detections), "detection_id")


def _join_alerts_to_commands(
    commands: DataFrame, tables: Tables, *extra_columns: str
) -> DataFrame:
    """Left join high-severity alerts to commands, masking id and action for non-commanders."""
    high_severity_alerts = tables["alerts"].filter(IS_HIGH_SEVERITY)
    alerts = high_severity_alerts.select(
        "id", "detection_id", "threat_level", "created_at", *extra_columns
    )
    enriched_alerts = join_detections(alerts, tables, "target_id", "region_id")
    issuers = tables["users"].selectExpr(
        "id", "id AS user_id", "role", "classification"
    )
    issued_commands = commands.selectExpr(
        "id", "alert_id", "user_id AS issuer", "action", "event_time"
    )
    masked_commands = lookup_join(
        issued_commands, issuers, "issuer", how="left"
    ).selectExpr(
        "alert_id",
        f"if(role = '{COMMANDER}', id, NULL) AS command_id",
        f"if(role = '{COMMANDER}', action, NULL) AS action",
        "user_id",
        "classification",
        "event_time AS issued_at",
    )
    return with_columns(
        lookup_join(enriched_alerts, masked_commands, "id", "alert_id", "left"),
        alert_id="id",
        event_time=truncate_to_millis("greatest(created_at, issued_at)"),
    )


def alerts_with_commands(tables: Tables) -> DataFrame:
    """Return each high-severity alert that has a detection, with its latest command by any user."""
    return _join_alerts_to_commands(
        latest_by_key(tables.with_copies("commands"), ["alert_id"]), tables
    ).select(
        "alert_id",
        "detection_id",
        "region_id",
        "threat_level",
        "command_id",
        "action",
        "user_id",
        "event_time",
    )


def build_command_history(tables: Tables) -> DataFrame:
    """Return high-severity alerts with all their commands, labelled with the issuer's clearance."""
    return _join_alerts_to_commands(
        tables["commands"], tables, "msg", "status"
    ).selectExpr(
        "alert_id",
        "detection_id",
        "command_id",
        "target_id",
        "region_id",
        "user_id",
        "threat_level",
        "msg AS message",
        "action",
        "status",
        "classification",
        "event_time AS timestamp",
    )


def _find_affected_keys(impact: ChangeImpact, stored: DataFrame) -> list[DataFrame]:
    return [
        impact.children("alerts", "detection_id", "detections").select("id"),
        impact.children("commands", "user_id", "users").select("alert_id"),
    ]


ALERTS = View(
    build_gold_layout("alerts_with_commands", "alert_id"),
    """
        alert_id string, detection_id string, region_id string, threat_level string,
        command_id string, action string, user_id string, event_time timestamp
    """,
    alerts_with_commands,
    anchor="alert_id",
    anchored={"alerts": "id", "commands": "alert_id"},
    linked=(
        (
            SemiJoinFilter("detections", "id", "alerts", "detection_id"),
            SemiJoinFilter("users", "id", "commands", "user_id"),
        ),
    ),
    reach=_find_affected_keys,
)
