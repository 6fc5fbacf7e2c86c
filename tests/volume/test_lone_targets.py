"""Tests for track correlation when most targets are isolated."""

from smeltery.plans.fusion import tracks


def test_pair_search_only_includes_points_near_another_target(cluster, monkeypatch):
    detections_df = cluster.range(900).selectExpr(
        "string(id div 3) AS target_id",
        "timestamp_seconds(greatest(id div 3, 1) * 3600 + id % 3) AS event_time",
        "10.0 AS lat",
        "20.0 AS lon",
        "string(id) AS id",
    )
    candidate_counts = []
    original_pairs = tracks._pairs

    def count_and_pair(probe_df, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_pairs(probe_df, candidates_df)

    monkeypatch.setattr(tracks, "_pairs", count_and_pair)
    assert tracks.correlate_targets(detections_df).collect() == [("1", "0")]
    assert 6 <= sum(candidate_counts) < 90
