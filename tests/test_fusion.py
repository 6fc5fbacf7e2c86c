"""Tests for track correlation, hotspots and position fusion against known ground truth."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from smeltery.plans.fusion import tracks as correlation
from smeltery.plans.fusion.areas import detection_hotspots
from smeltery.plans.fusion.estimates import fused_track_estimates
from smeltery.plans.fusion.tracks import track_correlation
from smeltery.specification import load_sql
from tests import made_up
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql
from tests.made_up import at

KM_PER_DEGREE = 6371 * math.pi / 180


def write_detection_source(source_dir, points, **common_fields) -> str:
    """Write a detection source from (target, second, lat, lon) tuples, repeating the first five."""
    detections = [
        {
            "id": str(i),
            "target_id": target,
            "event_time": at(seconds=second),
            **common_fields,
        }
        | {"lat": f"{lat:.8f}", "lon": f"{(lon + 180) % 360 - 180:.8f}"}
        for i, (target, second, lat, lon) in enumerate(points)
    ]
    return made_up.write_source(source_dir, {"detections": detections + detections[:5]})


@pytest.mark.parametrize(("count", "crowd"), [(350, 1000), (650, 1000), (650, 16)])
def test_track_correlation_matches_all_pairs_reference(
    spark, tmp_path, monkeypatch, count, crowd
):
    monkeypatch.setattr(correlation, "_CROWD", crowd)
    rng = random.Random(8)

    def sample_near_date_line() -> tuple[float, float]:
        return rng.gauss(0, 0.005), rng.gauss(180, 0.01)

    points = [
        (f"t{rng.randrange(400)}", rng.randrange(45) * 30, *sample_near_date_line())
        for _ in range(count)
    ]
    source = write_detection_source(tmp_path, points + points[:3])
    expected = run_sql(source, load_sql("correlated_tracks"))
    linked_count = sum(size > 1 for size in expected["track_size"].to_pylist())
    assert (
        20 < linked_count < expected.num_rows - 20
    ), "the scene should hold linked and lone targets"
    assert_same_rows(track_correlation(spark, source), expected)


def test_track_correlation_is_exact_for_clusters_too_large_to_self_join(
    spark, tmp_path
):
    size = 30_000
    dense_points = [(f"t{i}", 0, i * 1e-8, 0) for i in range(size)]
    isolated_points = [(f"t{i}", 1000 + i * 200, 5, 5) for i in range(size)]
    second_match = [("t1", 500, 9, 9), ("t2", 560, 9, 9)]
    convoy = [(f"c{i}", step * 100, step, 30) for i in range(size) for step in (1, 2)]
    tracks_df = track_correlation(
        spark,
        write_detection_source(
            tmp_path, dense_points + isolated_points + second_match + convoy
        ),
    )
    assert dict(tracks_df.groupBy("track_size").count().collect()) == {
        1: size - 2,
        2: 2,
        size: size,
    }
    assert to_sorted_tuples(tracks_df.filter("track_size = 2")) == [
        ("t1", "t1", 2),
        ("t2", "t1", 2),
    ]


def assign_tracks_brute_force(points) -> dict[str, str]:
    """Map each target to its track by comparing all pairs. Assumes points are near the equator."""
    targets = [row[0] for row in points]
    coords = np.array([row[1:] for row in points]).round(8)
    pair_counts, tracks = Counter(), {target: {target} for target in targets}
    for target, coord in zip(targets, coords):
        seconds, north, east = (coords - coord).T
        is_near = (abs(seconds) <= 60) & (np.hypot(north, east) * KM_PER_DEGREE <= 1)
        pair_counts.update((target, targets[i]) for i in np.flatnonzero(is_near))
    for (left, right), count in pair_counts.items():
        if count > 1 and tracks[left] is not tracks[right]:
            tracks |= dict.fromkeys(merged := tracks[left] | tracks[right], merged)
    return {target: min(track) for target, track in tracks.items()}


def test_candidate_count_scales_near_linearly_in_dense_area(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(10)
    original_pairs = correlation._pairs
    candidate_counts = []

    def spy_on_pairs(probe_df, build_df):
        groups_df = build_df.select("cell", "salt", "grp", "is_spare").distinct()
        candidate_counts[-1] += probe_df.join(groups_df, ["cell", "salt"]).count()
        return original_pairs(probe_df, build_df)

    monkeypatch.setattr(correlation, "_pairs", spy_on_pairs)
    for count in (2000, 8000):
        coords = (
            [rng.uniform(0, 8 / KM_PER_DEGREE) for _ in "xy"] for _ in range(count)
        )
        points = [
            (f"t{n // 3}", rng.uniform(0, 239), *coord)
            for n, coord in enumerate(coords)
        ]
        candidate_counts.append(0)
        tracks_df = track_correlation(
            spark, write_detection_source(tmp_path / str(count), points)
        )
        assert dict(
            tracks_df.select("target_id", "track_id").collect()
        ) == assign_tracks_brute_force(points)
    # Allow for 4x the points and three rounds instead of two. An all-pairs join would grow 16x.
    assert candidate_counts[1] < 4 * 3 / 2 * candidate_counts[0]


def test_hotspots_span_date_line_but_not_pole(spark, tmp_path):
    date_line_points = [
        ("t", 0, 0.01 + 0.05 * (step % 2), 179.01 + 0.05 * step) for step in range(40)
    ]
    polar_points = [("t", 0, 89.99, 0.01), ("t", 0, 89.99, -179.99)]
    hotspots_df = detection_hotspots(
        spark, write_detection_source(tmp_path, date_line_points + polar_points)
    )
    sizes_df = hotspots_df.select("hotspot_y", "hotspot_x", "hotspot_cells").distinct()
    assert set(to_sorted_tuples(sizes_df)) == {
        (0, -3600, 40),
        (1799, 0, 1),
        (1799, -3600, 1),
    }


def test_fusion_reduces_position_error(spark, tmp_path):
    rng = random.Random(9)
    noise_km = 0.1
    speed_kmh = 30

    def get_true_lon(second: float) -> float:
        return 179.9 + speed_kmh * second / 3600 / KM_PER_DEGREE

    def add_noise(degrees: float) -> float:
        return rng.gauss(degrees, noise_km / KM_PER_DEGREE)

    points = [
        (rng.choice("ab"), second, add_noise(0), add_noise(get_true_lon(second)))
        for second in range(0, 3600, 15)
    ]
    source = write_detection_source(
        tmp_path, points, speed_kmh=speed_kmh, heading_deg=90, confidence=1
    )
    estimates = to_arrow_table(fused_track_estimates(spark, source)).to_pylist()
    assert [row["track_id"] for row in estimates] == ["a"] * len(points)

    def compute_error_km(row: dict) -> float:
        second = (row["estimate_time"] - at().replace(tzinfo=None)).total_seconds()
        return KM_PER_DEGREE * math.hypot(
            row["lat"], row["lon"] % 360 - get_true_lon(second)
        )

    assert sum(map(compute_error_km, estimates)) / len(estimates) < noise_km / 2


def test_fused_positions_beat_raw_positions_on_held_out_detections(
    spark, samples, tmp_path
):
    detections_sql = f"""
        SELECT *, lag(lat) OVER in_time AS raw_lat, lag(lon) OVER in_time AS raw_lon,
            lag(event_time) OVER in_time AS raw_time,
            event_time - raw_time < INTERVAL 3 SECOND AS is_held_out
        FROM (SELECT DISTINCT * FROM '{samples}/sf0.1/detections.parquet')
        WHERE abs(lat) < 70 AND abs(lon) < 170
        WINDOW in_time AS (PARTITION BY target_id ORDER BY event_time, id)
    """
    source = made_up.write_source(tmp_path / "source")
    duckdb.sql(f"FROM ({detections_sql}) WHERE is_held_out IS NOT TRUE").write_parquet(
        f"{source}/detections.parquet/kept.parquet"
    )
    fused_track_estimates(spark, source).write.parquet(
        str(tmp_path / "estimates.parquet")
    )

    def build_error_sql(lat: str, lon: str, time: str) -> str:
        """Return SQL for the distance in km to the held-out detection extrapolated to `time`."""
        displacement = f"speed_kmh * (epoch({time}) - epoch(event_time)) / 3600"
        north = f"({lat} - d.lat) * {KM_PER_DEGREE}::DOUBLE"
        east = f"({lon} - d.lon) * cos(radians(d.lat)) * {KM_PER_DEGREE}"
        return f"""sqrt(
            pow({north} - {displacement} * cos(radians(heading_deg)), 2)
            + pow({east} - {displacement} * sin(radians(heading_deg)), 2)
        )"""

    error_stats_sql = f"""
        SELECT count(*), quantile_cont({build_error_sql("e.lat", "e.lon", "estimate_time")}, [0.5, 0.9]),
            quantile_cont({build_error_sql("raw_lat", "raw_lon", "raw_time")}, [0.5, 0.9])
        FROM ({detections_sql}) d JOIN estimates e ON e.track_id = d.target_id
        WHERE is_held_out AND abs(epoch(estimate_time) - epoch(event_time)) < 3
    """
    [(held_out_count, fused_errors, raw_errors)] = to_sorted_tuples(
        run_sql(tmp_path, error_stats_sql)
    )
    assert (
        held_out_count > 500
        and fused_errors[0] < 0.95 * raw_errors[0]
        and fused_errors[1] < raw_errors[1]
    )


def test_dirty_detections_produce_valid_coordinates(spark, messy_dir):
    estimates = fused_track_estimates(spark, messy_dir).collect()
    assert (
        len({(row.track_id, row.estimate_time) for row in estimates})
        == len(estimates)
        > 0
    )
    assert all(
        abs(row.lat) <= 90 and abs(row.lon) <= 180 and row.error_km > 0
        for row in estimates
    )
