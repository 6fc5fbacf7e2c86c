"""Tests for the physical plan properties needed to handle large and skewed tables."""

import re

import pytest

from smeltery.model.tables import TABLES
from smeltery.operators.joins import lookup_join, semi_join, anti_join
from smeltery.operators.latest import latest_by_key, deduplicate_by_id
from smeltery.operators.running import SLICE_ROWS_SETTING
from smeltery.operators.temporal import asof_join
from smeltery.plans.cdc.records import cdc_decode_engagements
from smeltery.plans.gold.tables import GOLD_VIEWS
from smeltery.plans.serving.lookups import recent_critical_detections
from smeltery.plans.silver.validation import validate_rows
from smeltery.runtime.session import create_isolated_session
from smeltery.sources.folder import Source
from tests import made_up


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_asof_join_balances_hot_key_and_timestamp_across_partitions(cluster):
    settings = {
        SLICE_ROWS_SETTING: "200",
        "spark.sql.shuffle.partitions": "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_isolated_session(cluster, settings)
    columns = ("string(id) AS id", "if(id % 3 = 0, NULL, 'hot') AS key")
    facts_df = session.range(50_000).selectExpr(
        *columns, "timestamp_seconds(7) AS event_time"
    )
    history_df = session.range(100).selectExpr(
        *columns, "timestamp_seconds(id) AS event_time"
    )
    joined_df = asof_join(facts_df, ["key"], past=history_df)
    partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task", "past.id")
    partition_stats = (
        partition_ids_df.groupBy("task").agg({"*": "count", "id": "max"}).collect()
    )
    assert {row["max(id)"] for row in partition_stats} == {"7"}
    assert max(row["count(1)"] for row in partition_stats) < 2 * 50_000 / 10


def test_lookup_join_on_deduplicated_table_uses_aqe_skew_join(cluster, plan_of):
    settings = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = create_isolated_session(cluster, settings)
    skewed_key_expr = "string(if(id % 2 = 0, 0, id)) AS unit"
    events_df = session.range(60_000).selectExpr(skewed_key_expr, "md5(string(id))")
    joined_df = lookup_join(
        events_df,
        deduplicate_by_id(session.range(100).selectExpr("string(id) id")),
        "unit",
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_latest_by_key_applies_group_limit_before_shuffle(spark, messy_dir, plan_of):
    detections_df = Source(spark, messy_dir).landed.with_copies("detections")
    pre_shuffle_plan = plan_of(latest_by_key(detections_df, ["sensor_id"])).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_semi_join_is_pushed_below_anti_join(cluster, plan_of):
    base_df, delta_df, keys_df = (
        cluster.range(size).selectExpr("string(id) id") for size in (9, 5, 2)
    )
    plan = plan_of(semi_join(anti_join(base_df, delta_df, ["id"]), keys_df, "id"))
    assert plan.index("LeftOuter") < plan.index("LeftSemi")


def test_foreign_key_check_against_large_parent_does_not_shuffle_rows(
    spark, tmp_path, plan_of
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    )
    unit_by_weapon = {"fine": "1", "orphan": "none", "tainted": "7"}
    weapons = [
        {"id": weapon, "unit_id": unit} for weapon, unit in unit_by_weapon.items()
    ]
    source = Source(session, made_up.write_source(tmp_path, {"weapons": weapons}))
    units_df = session.range(50_000).selectExpr(
        "string(id) AS id", "id = 7 AS rejected"
    )
    validated_df = validate_rows(
        TABLES["weapons"], source.landed.with_copies("weapons"), {"units": units_df}
    )
    reasons = dict(validated_df.select("id", "failures.reason").collect())
    assert reasons == {
        "fine": [],
        "orphan": ["parent_absent"],
        "tainted": ["parent_rejected"],
    }
    assert "hashpartitioning" not in plan_of(validated_df)


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(spark, messy_dir, plan_of):
    plan = plan_of(cdc_decode_engagements(spark, messy_dir).where("hit"), "formatted")
    assert "EqualTo(topic,ops.raw.engagement_events)" in plan
    assert plan.count("parseJson") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, messy_dir, plan_of):
    plan = plan_of(recent_critical_detections(spark, messy_dir), "formatted")
    assert "EqualTo(threat_level,critical)" in plan and "TakeOrderedAndProject" in plan
    assert "altitude_depth" not in plan


@pytest.mark.parametrize("name", GOLD_VIEWS)
def test_gold_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(GOLD_VIEWS[name].build(Source(spark, messy_dir).baseline))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )
