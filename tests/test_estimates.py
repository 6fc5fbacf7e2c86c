"""Tests that evaluate models on held-out data and approximate aggregates against exact results."""

import math

import numpy as np
import pytest

from smeltery.plans.models.classifier import DEFAULT_SPLIT
from smeltery.plans.models.outcomes import (
    engagement_hit_model,
    false_alert_model,
    score_alerts,
)
from smeltery.plans.models.supply import supply_forecast
from smeltery.plans.serving.dashboards import approx_distinct_targets, approx_ingest_lag
from smeltery.specification import resolve_placeholders
from tests import made_up
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def collect_numeric_columns(df, *columns) -> np.ndarray:
    return np.array(to_sorted_tuples(df.select(*columns).dropna()), dtype=float).T


def test_false_alert_model_beats_baseline_and_saved_model_scores_match(
    spark, samples, tmp_path
):
    source = str(samples / "sf0.01")
    scored_df = false_alert_model(spark, source, str(tmp_path))
    labels, scores = collect_numeric_columns(scored_df, "label", "false_probability")
    assert compute_roc_auc(labels, scores) >= 0.70
    assert np.mean((labels - scores) ** 2) < labels.var()
    assert_same_rows(score_alerts(spark, source, str(tmp_path)), scored_df)


def test_hit_model_beats_constant_baseline(spark, samples):
    scored_df = engagement_hit_model(spark, str(samples / "sf0.01"))
    labels, scores = collect_numeric_columns(scored_df, "hit", "learned_probability")
    assert compute_roc_auc(labels, scores) >= 0.62
    assert np.mean((labels - scores) ** 2) < labels.var()


def test_supply_forecast_beats_last_value_baseline(spark, samples):
    forecasts_df = supply_forecast(spark, str(samples / "sf0.01"))
    columns = ("supply_level", "previous_level", "forecast_level")
    actual, previous, forecast = collect_numeric_columns(forecasts_df, *columns)
    assert np.linalg.norm(actual - forecast) <= 0.95 * np.linalg.norm(actual - previous)


def test_predictions_on_dirty_data_are_in_range_without_label_leakage(spark, tmp_path):
    landed = made_up.RandomDataGenerator(seed=6).landed
    latest_time = max(
        row["event_time"] for row in landed["supply_status"] if row["event_time"]
    )

    def override_values(table, since, **values):
        return [
            row | values if (row["event_time"] or since) >= since else row
            for row in landed[table]
        ]

    predictions = []
    for level, hit in ((10, True), (90, False)):
        outcomes = {
            "engagement_events": override_values(
                "engagement_events", DEFAULT_SPLIT, hit=hit
            ),
            "supply_status": override_values(
                "supply_status", latest_time, supply_level=level
            ),
        }
        source = made_up.write_source(tmp_path / str(level), landed | outcomes)
        hits_df, supply_df = engagement_hit_model(spark, source), supply_forecast(
            spark, source
        )
        assert all(0 <= row.learned_probability <= 1 for row in hits_df.collect())
        assert all(0 <= row.forecast_level <= 100 for row in supply_df.collect())
        predictions.append(
            [
                to_arrow_table(hits_df.drop("hit")),
                to_arrow_table(supply_df.drop("supply_level")),
            ]
        )
    for first_run, second_run in zip(*predictions):
        assert first_run.num_rows
        assert_same_rows(first_run, second_run)


def test_models_handle_empty_training_set(spark, tmp_path):
    alert = made_up.change(
        "alerts", 1, "c", 1, id="a", detection_id="d", created_at=DEFAULT_SPLIT
    )
    source = made_up.write_source(tmp_path, {"detections": [{"id": "d"}]}, [alert])
    assert to_sorted_tuples(false_alert_model(spark, source)) == [
        ("a", None, pytest.approx(0.5))
    ]
    assert supply_forecast(spark, source).isEmpty()


@pytest.fixture(params=["messy", "sample"])
def source_dir(request, messy_dir, samples):
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


def test_approx_distinct_targets_are_close_to_exact_counts(spark, source_dir):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT region_id, target_id, make_timestamp(epoch_us(event_time))::DATE AS day
            FROM detections WHERE region_id || target_id || event_time IS NOT NULL
        )
        SELECT DISTINCT region_id, day, count(*) OVER (PARTITION BY region_id, day),
            count(DISTINCT target_id)
                OVER (PARTITION BY region_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
        FROM seen
    """
    estimates = to_sorted_tuples(approx_distinct_targets(spark, source_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(run_sql(source_dir, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, source_dir):
    exact_sql = resolve_placeholders("""
        SELECT table_name, src,
            list_sort(list((epoch_us(ingest_timestamp) - epoch_us(event_time)) / 1e6))
        FROM {{landed.all_rows}} WHERE ingest_timestamp IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    """)
    lags_by_feed = {
        (table, src): lags
        for table, src, lags in to_sorted_tuples(run_sql(source_dir, exact_sql))
    }
    for row in approx_ingest_lag(spark, source_dir).collect():
        lags = lags_by_feed.pop((row.table_name, row.src))
        late_count = sum(lag > 3600 for lag in lags)
        assert (row.row_count, row.late_rows, row.max_lag_sec) == (
            len(lags),
            late_count,
            lags[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(lags)))
            max_rank = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert lags[min_rank - 1] <= row[f"p{percentile}_sec"] <= lags[max_rank - 1]
    assert not lags_by_feed
