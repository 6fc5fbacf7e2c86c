"""Regional briefing metrics from all five Gold tables, per role and clearance."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.decimals import exact_sum
from smeltery.functions.labels import is_one_of
from smeltery.model.vocabulary import COMMANDER
from smeltery.operators.frames import with_columns, aggregate_by_key, union_all
from smeltery.operators.joins import lookup_join, semi_join
from smeltery.plans.gold.tables import GoldTables
from smeltery.plans.security.access import per_cleared_profile, with_required_rank
from smeltery.plans.serving.questions import IS_HOSTILE, OPEN_ALERT_STATUSES
from smeltery.sources.folder import Source

_COUNT_COLUMNS = (
    "hostile_targets",
    "open_alerts",
    "answered_alerts",
    "blocked_units",
    "misses",
)


def secured_briefing(
    spark: SparkSession,
    source_dir: str,
    region_name: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Summarise visible threats, strength, alerts, supply and misses by role, clearance and region.

    Rows are pre-aggregated by required clearance, so only the aggregates are replicated for each
    access profile. The answered alert count is masked for all roles except commander.
    """
    gold = GoldTables(Source(spark, source_dir), gold_dir, region_name)
    input_tables = gold.inputs("alerts_with_commands")

    def load_with_required_rank(name: str) -> DataFrame:
        return with_required_rank(gold[name], gold.inputs(name))

    def pre_aggregate(df: DataFrame, **measures: str) -> DataFrame:
        return aggregate_by_key(df, ["region_id", "required_rank"], **measures)

    regions = gold.regions("alerts_with_commands")
    open_alerts = input_tables["alerts"].filter(
        is_one_of("status", OPEN_ALERT_STATUSES)
    )
    partial_aggregates = [
        with_required_rank(regions.select("region_id"), input_tables),
        pre_aggregate(
            load_with_required_rank("threat_assessment").filter(IS_HOSTILE),
            hostile_targets="count(*)",
        ),
        pre_aggregate(
            load_with_required_rank("effective_unit_strength"),
            strength=exact_sum("attacking_strength"),
        ),
        pre_aggregate(
            semi_join(
                load_with_required_rank("alerts_with_commands"), open_alerts, "alert_id"
            ),
            open_alerts="count(*)",
            answered_alerts="count(command_id)",
        ),
        pre_aggregate(
            load_with_required_rank("logistics_readiness").filter(
                "resupply_feasibility = 0"
            ),
            blocked_units="count(*)",
        ),
        pre_aggregate(
            load_with_required_rank("engagement_analysis").filter("result = 'missed'"),
            misses="count(*)",
        ),
    ]
    briefing = aggregate_by_key(
        per_cleared_profile(union_all(partial_aggregates), input_tables["users"]),
        ["role", "clearance", "region_id"],
        total_strength=exact_sum("strength"),
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
    )
    masked = with_columns(
        briefing, answered_alerts=f"if(role = '{COMMANDER}', answered_alerts, NULL)"
    )
    return lookup_join(masked, regions, "region_id", "region_id").select(
        "role",
        "clearance",
        "region_id",
        "region_name",
        _COUNT_COLUMNS[0],
        "total_strength",
        *_COUNT_COLUMNS[1:],
    )
