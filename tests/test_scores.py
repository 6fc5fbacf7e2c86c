"""Tests for the Gold scoring formulas against hand-computed expected values."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from smeltery.functions.decimals import Exact
from smeltery.plans.gold.tables import GOLD_VIEWS, GoldTables
from smeltery.runtime.session import create_empty_dataframe
from smeltery.sources.folder import Source
from smeltery.streaming.monitors import POSITIONS
from tests import made_up
from tests.made_up import at, change


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    landed = {
        "regions": rows("id terrain_type", ("peak", "mountain"), ("bog", "swamp")),
        "units": rows("id", ("u",)),
        "sensors": rows("id unit_id", ("radar", "u"), ("loose", None)),
        "weapons": rows("id unit_id range_km hit_probability", ("w", "u", 100, 0.9)),
        "targets": rows("id iff_status", ("fast", "neutral"), ("slow", "foe")),
        "weather_events": rows(
            "id region_id type intensity wind_speed_kmh precipitation_mm event_time",
            ("fog", "peak", "fog", 0.5, 50, 2, at(2)),
            ("storm", "peak", "storm", 0.5, 60, 0, at(4)),
        ),
        "unit_status_updates": rows(
            "id unit_id region_id lat lon health_percent event_time",
            ("first", "u", "bog", 5, 5, 80, at(0)),
            ("second", "u", "peak", 0, 0, 80, at(2)),
        ),
        "cyber_ew_events": rows(
            "id target_sensor_id effect event_time", ("j", "radar", "jammed", at(3))
        ),
        "supply_status": rows(
            "id unit_id supply_level event_time",
            ("a", "u", 80, at(1)),
            ("b", "u", 80, at(5)),
        ),
        "engagement_events": rows(
            "id attacker_id weapon_id event_time",
            ("e", "u", "w", at(3)),
            ("early", "u", "w", at(-1)),
        ),
        "detections": rows(
            "id sensor_id target_id region_id lat lon speed_kmh confidence event_time",
            ("d1", "radar", "fast", "bog", 0, 1, 600, 0.95, at(1)),
            ("d2", "radar", "fast", "peak", 0, 1, 0, 0.95, at(5)),
            ("d3", "loose", "slow", "bog", 0, 1, 10, 0.8, at(1)),
        ),
    }
    levels = ("low", "medium", "high", "critical")
    records = [
        *(
            change(
                "alerts",
                offset,
                "c",
                1,
                id=level,
                detection_id="d1",
                threat_level=level,
            )
            for offset, level in enumerate(levels)
        ),
        change("users", 1, "c", 1, id="chief", role="commander"),
        change("users", 2, "c", 1, id="clerk", role="analyst"),
        change(
            "commands",
            1,
            "c",
            1,
            id="c1",
            alert_id="high",
            user_id="chief",
            action="hold",
        ),
        change(
            "commands",
            2,
            "c",
            1,
            id="c2",
            alert_id="critical",
            user_id="chief",
            action="hold",
        ),
        change(
            "commands",
            3,
            "c",
            1,
            id="c3",
            alert_id="critical",
            user_id="clerk",
            action="go",
        ),
    ]
    return Source(
        spark, made_up.write_source(tmp_path_factory.mktemp("by_hand"), landed, records)
    )


def values(source, table, *columns):
    def round_numeric(value):
        return round(float(value), 4) if isinstance(value, Decimal | float) else value

    return {
        tuple(map(round_numeric, row))
        for row in GoldTables(source)[table].select(*columns).collect()
    }


def test_unit_strength_in_mountain_fog_and_swamp_without_weather(source):
    score_columns = (
        "effective_range_km",
        "adjusted_hit_probability",
        "attacking_strength",
    )
    assert values(source, "effective_unit_strength", "region_id", *score_columns) == {
        ("peak", 76, 0.54, 0.432),
        ("bog", 70, 0.9, 0.72),
    }


def test_threat_scores_when_clear_jammed_in_storm_and_at_threshold(source):
    score_columns = (
        "adjusted_confidence",
        "predicted_threat",
        "distance_km",
        "response_time_sec",
    )
    assert values(
        source, "threat_assessment", "target_id", "region_id", *score_columns
    ) == {
        ("fast", "bog", 0.95, "high", 111.1949, 667.1696),
        ("fast", "peak", 0.3325, "medium", 111.1949, 1e9),
        ("slow", "bog", 0.8, "medium", 1e9, 1e9),
    }


def test_critical_alerts_are_kept_and_latest_command_requires_commander_role(source):
    command_columns = ("command_id", "action", "user_id")
    assert values(source, "alerts_with_commands", "alert_id", *command_columns) == {
        ("high", "c1", "hold", "chief"),
        ("critical", None, None, "clerk"),
    }


def test_supply_scores_without_weather_and_in_mountain_storm(source):
    score_columns = ("projected_supply", "resupply_feasibility")
    assert values(source, "logistics_readiness", "region_id", *score_columns) == {
        ("bog", 80, 1),
        ("peak", 66, 0),
    }


def test_engagement_analysis_requires_prior_position_and_applies_sensor_jamming(source):
    score_columns = ("adjusted_hit_probability", "impact_factor")
    assert values(source, "engagement_analysis", "engagement_id", *score_columns) == {
        ("e", 0.54, 0.4)
    }


@pytest.mark.parametrize(
    "view", [*GOLD_VIEWS.values(), POSITIONS], ids=lambda view: view.name
)
def test_view_output_matches_declared_schema(source, view):
    assert (
        view.build(source.baseline).dtypes
        == create_empty_dataframe(source.spark, view.schema).dtypes
    )


def test_products_are_rounded_once_and_overflow_to_null(spark):
    rng = random.Random(2)

    def generate_decimal(scale: int) -> Decimal:
        limit = 10 ** rng.choice([1, 4, 6, 19]) - 1
        return Decimal(rng.randint(-limit, limit)).scaleb(-scale)

    double_rounding_case = (Decimal("0.0001"), Decimal(1), Decimal("0.499999"))
    factors = [
        double_rounding_case,
        *(
            (generate_decimal(4), generate_decimal(4), generate_decimal(6))
            for _ in range(2000)
        ),
    ]
    product = Exact.of("a") * Exact.of("b") * Exact.of("c", scale=6)
    df = spark.createDataFrame(
        factors, "a decimal(19,4), b decimal(19,4), c decimal(19,6)"
    )
    with localcontext(prec=80):
        for a, b, c, result in df.selectExpr("*", product.rounded()).collect():
            expected = (a * b * c).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            assert result == (expected if abs(expected) < 10**15 else None)
