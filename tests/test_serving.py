"""Tests for serving queries on stored Gold tables and their access control."""

import re

import pytest

from smeltery.plans.gold.tables import GOLD_VIEWS, GoldTables
from smeltery.plans.security.adhoc import adhoc_gold_sql
from smeltery.plans.serving import lookups, questions
from smeltery.runtime.session import run_concurrently
from smeltery.sinks.warehouse import Warehouse
from smeltery.sources.folder import Source
from smeltery.specification import load_sql
from tests.comparing import to_sorted_tuples, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def source_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def gold_dir(spark, source_dir):
    tables = Source(spark, source_dir).baseline
    with Warehouse(spark).transaction() as txn:
        run_concurrently(
            spark,
            lambda view: txn.replace(view.layout, view.build(tables)),
            GOLD_VIEWS.values(),
        )
    return str(txn.root)


@pytest.fixture(scope="module")
def expected(source_dir):
    return lambda name, where, columns="*": run_sql(
        source_dir, f"SELECT {columns} FROM ({load_sql(name)}) WHERE {where}"
    )


@pytest.fixture(scope="module")
def region(expected):
    """Return the region with the most open alerts."""
    columns = (
        "arg_max(region_id, position) AS id, arg_max(region_name, position) AS name"
    )
    return expected(
        "priority_alerts_by_region", "region_name IS NOT NULL", columns
    ).to_pylist()[0]


@pytest.mark.parametrize(
    ("question", "filters"),
    [
        (questions.hostile_targets_by_region, {}),
        (questions.region_strength_by_domain, {"domain": "air"}),
        (questions.top_units_per_region, {}),
        (questions.priority_alerts_by_region, {}),
        (questions.resupply_outlook_by_region, {}),
    ],
)
def test_filters_return_matching_subset_of_full_result(
    spark, source_dir, gold_dir, expected, region, question, filters
):
    result_df = question(
        spark, source_dir, region["name"], gold_dir=gold_dir, **filters
    )
    conditions = [f"{column} = '{value}'" for column, value in filters.items()]
    region_ids_sql = f"SELECT id FROM regions WHERE region_name = $${region['name']}$$"
    conditions.append(f"region_id IN ({region_ids_sql})")
    assert_same_rows(result_df, expected(question.__name__, " AND ".join(conditions)))


def test_hostile_targets_are_ranked_within_filtered_type(
    spark, source_dir, gold_dir, expected
):
    position_expr = (
        "(row_number() OVER (PARTITION BY region_id ORDER BY position))::INTEGER"
    )
    assert_same_rows(
        questions.hostile_targets_by_region(spark, source_dir, None, "drone", gold_dir),
        expected(
            "hostile_targets_by_region",
            "target_type = 'drone'",
            f"* REPLACE ({position_expr} AS position)",
        ),
    )


def test_lookups_apply_parameters(spark, source_dir, gold_dir, expected, region):
    assert_same_rows(
        questions.top_threats_per_region(spark, source_dir, 2, gold_dir),
        expected("top_threats_per_region", "position <= 2"),
    )
    assert_same_rows(
        questions.region_authorizers(spark, source_dir, region["id"]),
        expected("region_authorizers", f"region_id = '{region['id']}'"),
    )
    [(target_id,)] = to_sorted_tuples(
        expected("engagement_miss_reasons", "true", "mode(target_id)")
    )
    assert_same_rows(
        questions.engagement_miss_reasons(spark, source_dir, target_id=target_id),
        expected("engagement_miss_reasons", f"target_id = '{target_id}'"),
    )
    latest_low_clause = (
        "threat_level = 'low' ORDER BY event_time DESC NULLS LAST, id DESC LIMIT 3"
    )
    assert_same_rows(
        lookups.recent_critical_detections(spark, source_dir, "low", 3).select("id"),
        expected("detections", latest_low_clause, "id"),
    )


def test_region_filter_prunes_partitions(spark, source_dir, gold_dir, capsys):
    GoldTables(Source(spark, source_dir), gold_dir, "anywhere")[
        "threat_assessment"
    ].explain()
    assert "dynamicpruningexpression(region_bucket" in capsys.readouterr().out
    Warehouse(spark, gold_dir).read("gold/threat_assessment").filter(
        "region_id = 'x'"
    ).explain()
    assert re.search(
        r"PartitionFilters: \[.*\(region_bucket#\d+ = \d+\)", capsys.readouterr().out
    )


def test_ad_hoc_sql_runs_on_restricted_views(spark, source_dir, gold_dir, expected):
    def run_as_analyst(sql):
        return adhoc_gold_sql(
            spark, source_dir, sql, "analyst", "confidential", gold_dir
        )

    assert_same_rows(
        run_as_analyst(
            "WITH t AS (FROM Threat_Assessment) SELECT target_id, region_id FROM t"
        ),
        expected(
            "threats_per_clearance",
            "clearance = 'confidential'",
            "target_id, region_id",
        ),
    )
    assert run_as_analyst(
        "SELECT * FROM alerts_with_commands WHERE action IS NOT NULL"
    ).isEmpty()
    assert not adhoc_gold_sql(spark, source_dir, gold_dir=gold_dir).isEmpty()
    assert not spark.catalog.tableExists("threat_assessment")


def test_query_errors_do_not_leak_restricted_rows(
    spark, source_dir, gold_dir, expected
):
    is_restricted = (
        "classification = 'top_secret' AND id IN (SELECT target_id FROM detections)"
    )
    restricted_ids = tuple(expected("targets", is_restricted, "id")["id"].to_pylist())
    fails_if_restricted = f"if(target_id IN {restricted_ids}, int(target_id), 0) = 0"
    probe_sql = f"SELECT * FROM threat_assessment WHERE {fails_if_restricted}"
    assert (
        adhoc_gold_sql(
            spark, source_dir, probe_sql, "analyst", "secret", gold_dir
        ).count()
        > 0
    )


# Example statements that attempt to write or to bypass the restricted views.
@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW threat_assessment",
        "INSERT INTO threat_assessment SELECT * FROM threat_assessment",
        "SELECT 1; SELECT 2",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT * FROM parquet.`/somewhere`",
        "SELECT (SELECT max(id) FROM parquet.`/somewhere`)",
        "WITH t AS (SELECT * FROM parquet.`/somewhere`) SELECT * FROM t",
        "SELECT * FROM IDENTIFIER('default' || '.other')",
        "SELECT * FROM range(10)",
        "SELECT rank() OVER w FROM VALUES (1) WINDOW w AS (ORDER BY (FROM default.other))",
        "FROM VALUES (1) t(a) |> SET a = (FROM default.other)",
        "SELECT TRANSFORM(1) USING 'cat'",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.name')",
    ],
)
def test_ad_hoc_sql_is_limited_to_reading_gold_tables(spark, source_dir, gold_dir, sql):
    with pytest.raises(PermissionError):
        adhoc_gold_sql(spark, source_dir, sql, gold_dir=gold_dir)
