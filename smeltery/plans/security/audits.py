"""Point-in-time audits of commands and engagements against rules, roles and detections."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.labels import standardise
from smeltery.model.tables import TABLES
from smeltery.model.vocabulary import COMMANDER
from smeltery.operators.frames import with_columns, aggregate_by_key
from smeltery.operators.joins import lookup_join
from smeltery.operators.latest import EVENT_ORDER
from smeltery.operators.running import MergeableAggregate
from smeltery.operators.temporal import asof_join, totals_as_of
from smeltery.plans.silver import validation
from smeltery.runtime.scratch import materialise_for_reuse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source

NO_RULE = "(none)"

# A CDC ts_ms can be any 64-bit integer; values beyond this bound overflow a timestamp.
_MAX_MILLIS = 2**63 // 1000

# Rule sets are global and have no join key, so they are replicated to every salt bucket.
_RULE_SALT_BUCKETS = 4

_UNAUTHORISED_REASON_EXPR = f"""
    CASE
        WHEN user_id IS NULL OR event_time IS NULL THEN 'unverifiable'
        WHEN issuer IS NULL THEN 'unknown_user'
        WHEN issuer.op = '{envelopes.DELETE}' THEN 'deleted_user'
        WHEN NOT issuer.role <=> '{COMMANDER}' THEN 'wrong_role'
    END
"""


def unauthorized_commands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return commands whose issuer cannot be verified as a commander at the time of issue."""
    source = Source(spark, source_dir)
    user_changes = materialise_for_reuse(
        source.changes["users"].select("id", "role", "op", *envelopes.CHANGE_ORDER)
    )
    commands = materialise_for_reuse(
        source.current["commands"].select("alert_id", "user_id", *EVENT_ORDER)
    )
    user_history = with_columns(
        user_changes,
        user_id="id",
        event_time=f"timestamp_millis(least(greatest(ts_ms, -{_MAX_MILLIS}), {_MAX_MILLIS}))",
    )
    latest_change = MergeableAggregate("max", "struct(ts_ms, record_offset, op, role)")
    with_issuer = totals_as_of(
        commands, user_history, ["user_id"], {"issuer": latest_change}
    )
    flagged = with_columns(with_issuer, reason=_UNAUTHORISED_REASON_EXPR).filter(
        "reason IS NOT NULL"
    )
    current_users = (
        envelopes.get_latest_changes(user_changes)
        .filter(f"NOT {envelopes.IS_DELETE}")
        .select("id", "role")
    )
    return lookup_join(flagged, current_users, "user_id", how="left").selectExpr(
        "id AS command_id",
        "alert_id",
        "user_id",
        "event_time",
        "reason",
        "if(reason = 'wrong_role', issuer.role, NULL) AS role_then",
        "role AS role_now",
    )


def roe_compliance_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate engagement compliance per rule, using the valid rule set as of each engagement."""
    source = Source(spark, source_dir)
    table = TABLES["roe_updates"]
    valid_updates = validation.validate_rows(
        table, source.current[table.name], {}
    ).filter(validation.IS_VALID)
    rule_sets = materialise_for_reuse(
        validation.clean_rows(table, valid_updates)
    ).selectExpr(
        *EVENT_ORDER,
        "rules",
        f"explode(sequence(0L, {_RULE_SALT_BUCKETS - 1})) AS salt",
    )
    engagements = source.landed["engagement_events"].selectExpr(
        *EVENT_ORDER,
        "roe_compliant",
        f"pmod(xxhash64(id), {_RULE_SALT_BUCKETS}) AS salt",
    )
    rules_expr = f"if(size(in_force.rules) > 0, array_distinct(in_force.rules), array('{NO_RULE}'))"
    with_rules = asof_join(engagements, ["salt"], in_force=rule_sets)
    return aggregate_by_key(
        with_rules.selectExpr(f"explode({rules_expr}) AS rule", "roe_compliant"),
        ["rule"],
        engagements="count(*)",
        compliant="count_if(roe_compliant)",
        violations="count_if(NOT roe_compliant)",
        unrated="count_if(roe_compliant IS NULL)",
        violation_rate="try_divide(count_if(NOT roe_compliant), count(roe_compliant))",
    )


def non_hostile_engagements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return engagements whose target had last been identified as friend or neutral at the time."""
    landed = Source(spark, source_dir).landed
    engagement_columns = (
        "attacker_id",
        "target_id",
        "event_time",
        "result",
        "roe_compliant",
    )
    detections = landed.with_copies("detections").select(
        "target_id", *EVENT_ORDER, "iff_status"
    )
    engagements = landed["engagement_events"].select("id", *engagement_columns)
    return (
        asof_join(engagements, ["target_id"], seen=detections)
        .selectExpr(
            "id AS engagement_id",
            *engagement_columns,
            "seen.id AS detection_id",
            f"{standardise('seen.iff_status')} AS identified_as",
            "seen.event_time AS seen_at",
        )
        .filter("identified_as IN ('friend', 'neutral')")
    )
