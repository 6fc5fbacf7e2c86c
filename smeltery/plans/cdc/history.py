"""SCD Type 2 history and late-data restatements derived from the change log."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.times import from_epoch_millis
from smeltery.operators.latest import latest_by_key
from smeltery.operators.running import MergeableAggregate, add_running_totals
from smeltery.operators.temporal import asof_join
from smeltery.plans.gold.conditions import WEATHER_VALUES, get_weather_history
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources.envelopes import IS_DELETE
from smeltery.sources.folder import Source


def build_scd2_history(changes: DataFrame, column: str) -> DataFrame:
    """Build the SCD Type 2 validity intervals of a column, numbered per id as ``version``.

    Ties within a millisecond are resolved by the highest offset. A delete closes an interval, and
    an open interval has a null ``valid_to``.
    """
    states = latest_by_key(changes, ["id", "ts_ms"], ["record_offset"]).selectExpr(
        "id",
        "ts_ms",
        f"struct({IS_DELETE} AS deleted, if({IS_DELETE}, NULL, {column}) AS value) AS state",
    )
    state_struct = "struct(ts_ms, state)"
    with_previous = add_running_totals(
        materialise_for_reuse(states),
        ["id"],
        ["ts_ms"],
        {"previous": MergeableAggregate("max", state_struct)},
    )
    transitions = materialise_for_reuse(
        with_previous.filter("NOT state <=> previous.state").drop("previous")
    )

    version_count = MergeableAggregate("sum", "if(state.deleted, 0, 1)")
    numbered = add_running_totals(
        transitions, ["id"], ["ts_ms"], {"earlier_runs": version_count}
    )
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    intervals = add_running_totals(
        numbered, ["id"], ["~ts_ms"], {"next": MergeableAggregate("min", state_struct)}
    )
    return intervals.filter("NOT state.deleted").selectExpr(
        "id",
        "int(coalesce(earlier_runs, 0) + 1) AS version",
        f"state.value AS {column}",
        f"{from_epoch_millis('ts_ms')} AS valid_from",
        f"{from_epoch_millis('next.ts_ms')} AS valid_to",
        "next.state.deleted IS TRUE AS ended_by_delete",
    )


def alert_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 status history of each alert."""
    changes = Source(spark, source_dir).changes["alerts"]
    return build_scd2_history(changes, "status").withColumnRenamed("id", "alert_id")


def late_weather_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the status reports that need rescoring due to late, updated or deleted weather data."""
    source = Source(spark, source_dir)
    reports = asof_join(
        source.landed["unit_status_updates"].select(
            "id", "unit_id", "region_id", "event_time"
        ),
        ["region_id"],
        old=get_weather_history(source.landed),
        new=materialise_for_reuse(get_weather_history(source.current)),
    )
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in ("id", *WEATHER_VALUES)
    )
    return reports.filter(f"NOT ({is_unchanged})").selectExpr(
        "id AS status_id",
        "unit_id",
        "region_id",
        "event_time",
        "old.id AS old_weather_id",
        "new.id AS new_weather_id",
    )
