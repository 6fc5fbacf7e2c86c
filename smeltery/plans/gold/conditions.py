"""Shared inputs to the Gold scores: weather, terrain and unit location."""

from pyspark.sql import DataFrame

from smeltery.functions.times import truncate_to_millis
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join
from smeltery.operators.running import MergeableAggregate
from smeltery.operators.temporal import asof_join, totals_as_of
from smeltery.plans.gold.view import SemiJoinFilter
from smeltery.plans.impact import ChangeImpact
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.tables import Tables

# SQL expressions for the score inputs in the ``weather`` and ``interference`` structs. A missing
# report or a null value defaults to zero or false.
INTENSITY = "coalesce(weather.intensity, 0)"
WIND_KMH = "coalesce(weather.wind_speed_kmh, 0)"
PRECIPITATION_MM = "coalesce(weather.precipitation_mm, 0)"
IS_FOG = "weather.type <=> 'fog'"
IS_JAMMED = "interference.effect <=> 'jammed'"
IS_MOUNTAIN = "terrain_type <=> 'mountain'"

WEATHER_VALUES = ("type", "intensity", "wind_speed_kmh", "precipitation_mm")


def get_weather_history(tables: Tables) -> DataFrame:
    """Return weather reports for an as-of join on ``region_id``."""
    reports = tables.with_copies("weather_events")
    return reports.select("region_id", "event_time", "id", *WEATHER_VALUES)


def with_weather(events: DataFrame, tables: Tables) -> DataFrame:
    """Add ``weather``: the latest report of the event's region at or before the event."""
    return asof_join(events, ["region_id"], weather=get_weather_history(tables))


def build_weather_filter(table: str) -> SemiJoinFilter:
    """Build a semi-join filter that limits weather reports to the regions in ``table``."""
    return SemiJoinFilter("weather_events", "region_id", table, "region_id")


def join_regions(events: DataFrame, tables: Tables) -> DataFrame:
    """Inner join events to their regions, adding ``terrain_type`` and ``region_label``."""
    regions = tables["regions"].selectExpr(
        "id", "terrain_type", "classification AS region_label"
    )
    return lookup_join(events, regions, "region_id")


def get_unit_region_history(tables: Tables) -> DataFrame:
    """Return the regions that units reported from, for an as-of join on ``unit_id``."""
    reports = tables.with_copies("unit_status_updates")
    return reports.select("unit_id", "event_time", "id", "region_id")


def find_keys_affected_by_weather(
    impact: ChangeImpact, stored: DataFrame, key_column: str
) -> DataFrame:
    """Return the keys of Gold rows whose as-of weather match is, or was, a changed report.

    A changed report only affects rows up to the next unchanged report in its region.
    """
    if "weather_events" not in impact.deltas:
        return stored.select(key_column).limit(0)
    # Gold timestamps are truncated to milliseconds, so truncate the change times to match.
    changed_reports = with_columns(
        impact.touched("weather_events").select("region_id", "event_time", "id"),
        changed_at="event_time",
        event_time=truncate_to_millis("event_time"),
    )
    earliest_changes = aggregate_by_key(
        changed_reports, ["region_id"], since="min(event_time)"
    )
    (earliest_micros,) = changed_reports.selectExpr(
        "unix_micros(min(event_time))"
    ).first()
    if earliest_micros is None:
        return stored.select(key_column).limit(0)

    def filter_since_earliest_change(df: DataFrame) -> DataFrame:
        # A literal timestamp allows predicate pushdown, so scans can skip older files.
        recent_rows = df.filter(f"event_time >= timestamp_micros({earliest_micros})")
        return lookup_join(
            recent_rows, earliest_changes, "region_id", "region_id"
        ).filter("event_time >= since")

    reports = impact.after.matching(
        "weather_events", "region_id", changed_reports.select("region_id")
    )
    recent_reports = filter_since_earliest_change(
        reports.select("region_id", "event_time", "id")
    )
    unchanged_reports = lookup_join(
        recent_reports, changed_reports.select("id"), "id", how="left_anti"
    )
    candidates = filter_since_earliest_change(stored).selectExpr(
        f"{key_column} AS id", "region_id", "event_time"
    )
    with_report_times = totals_as_of(
        materialise_for_reuse(candidates),
        materialise_for_reuse(
            union_all(
                [
                    changed_reports,
                    with_columns(unchanged_reports, settled_at="event_time"),
                ]
            )
        ),
        ["region_id"],
        {
            name: MergeableAggregate("max", name)
            for name in ("changed_at", "settled_at")
        },
    )
    return with_report_times.filter(
        "changed_at >= coalesce(settled_at, changed_at)"
    ).select("id")


def units_under_changed_conditions(
    impact: ChangeImpact, stored: DataFrame
) -> list[DataFrame]:
    """Return units that reported from a changed region or have a Gold row with changed weather."""
    return [
        impact.children("unit_status_updates", "region_id", "regions").select(
            "unit_id"
        ),
        find_keys_affected_by_weather(impact, stored, "unit_id"),
    ]
