"""Tests that bucketing and indexing, which copy whole tables, are deferred until beneficial."""

from smeltery.plans.bronze.replica import JobState
from smeltery.sinks.warehouse import INDEX_PREFIX, MAX_BUCKETS, Warehouse
from smeltery.sources import envelopes
from smeltery.sources.folder import Source
from tests.made_up import change, write_source


def test_bucketing_and_indexing_are_deferred_until_first_small_batch(
    bucketed, tmp_path
):
    last_offset = MAX_BUCKETS + 1
    landed_rows = [{"id": f"old {n}", "unit_id": str(n)} for n in range(3000)]
    records = [
        change("sensors", n, "c", 1, id=f"new {n}", unit_id=str(n))
        for n in range(last_offset)
    ]
    records.append(change("sensors", last_offset, "u", 2, id="old 8", unit_id="7"))
    source = Source(
        bucketed,
        write_source(tmp_path, {"sensors": landed_rows + landed_rows[:9]}, records),
    )
    state = JobState(source, "state", ["sensors"])
    warehouse = Warehouse(bucketed)

    def process_batch(predicate: str) -> tuple[list[str], bool, list[str]]:
        with warehouse.transaction() as txn:
            with envelopes.opened(source.records.filter(predicate)) as batch:
                impact = state.follow(txn, batch, state.open(txn))
            matched_df = impact.after.matching(
                "sensors", "unit_id", bucketed.sql("SELECT '7'")
            )
            matched_ids = sorted(row.id for row in matched_df.collect())
        return (
            matched_ids,
            txn.tables["state/sensors"].layout.buckets > 1,
            txn.names(INDEX_PREFIX),
        )

    index_name = f"{INDEX_PREFIX}/state/sensors/unit_id"
    assert process_batch(f"record_offset < {last_offset}") == (
        ["new 7", "old 7"],
        False,
        [],
    )
    assert process_batch(f"record_offset = {last_offset}") == (
        ["new 7", "old 7", "old 8"],
        True,
        [index_name],
    )
