"""Tests that a Bloom filter split loses no rows and has no false negatives, even when saturated."""

import pytest

from smeltery.operators import sieve
from smeltery.operators.latest import latest_by_key, latest_of_rare_repeats
from tests.comparing import assert_same_rows
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


@pytest.mark.parametrize(
    ("words", "kind"), [(1, "bigint"), (2**20, "bigint"), (2**20, "int")]
)
def test_bloom_filter_has_no_false_negatives(cluster, monkeypatch, words, kind):
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    df = cluster.range(900).selectExpr("nullif(id, 0) AS key")
    keys_df = cluster.range(0, 900, 9).selectExpr(f"{kind}(nullif(id, 0)) AS id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, ["key"], keys_df, ["id"]
    )
    assert unmatched_df.filter("coalesce(key, 0) % 9 = 0").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), df)


def test_full_rows_are_shuffled_only_for_duplicate_keys(cluster):
    df = make_wide_df(cluster, 10_000, "1 AS version").union(
        make_wide_df(cluster, 99, "2 AS version")
    )
    latest_df = latest_of_rare_repeats(df, ["id"], ["version"])
    assert 0 < measure_shuffle_bytes(latest_df) < 0.2 * 10_000 * ROW_BYTES
    assert_same_rows(latest_df, latest_by_key(df, ["id"], ["version"]))
