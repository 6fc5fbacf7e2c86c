"""Tests for merge-on-read with a patch that is too large to broadcast."""

import pytest

from smeltery.operators.changelog import apply_delta
from tests.volume.measuring import ROW_BYTES, measure_shuffle_bytes, make_wide_df


@pytest.mark.parametrize(("version", "superseded"), [((), 200), (("version",), 100)])
def test_rows_unaffected_by_delta_are_not_shuffled(cluster, version, superseded):
    base_df = make_wide_df(cluster, 10_000, "1L AS version")
    delta_df = make_wide_df(cluster, 200, "id % 2 * 2 AS version")
    merged_df = apply_delta(base_df, delta_df, ["id"], version)
    assert measure_shuffle_bytes(merged_df) < 0.2 * 10_000 * ROW_BYTES
    counts = merged_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "count_if(version <> 1)"
    ).first()
    assert counts == (10_000, 10_000, superseded)
