"""Tests for the generic operators against brute-force Python reference implementations."""

import itertools
import math
import random

import pytest

from smeltery.operators import components, conflicts
from smeltery.operators.changelog import (
    apply_delta,
    compute_delta,
    parse_record_values,
    to_upsert_records,
    drop_deletes,
)
from smeltery.operators.ranking import (
    descending_sort_keys,
    exact_percentiles,
    add_row_number,
    top_n_per_group,
)
from smeltery.operators.running import MergeableAggregate, add_running_totals
from smeltery.operators.temporal import asof_join
from smeltery.runtime.scratch import materialise
from smeltery.runtime.session import create_isolated_session
from tests.comparing import assert_same_rows
from tests.made_up import at


@pytest.fixture(params=["spark", "cluster"])
def table(request):
    """Return a factory for materialised DataFrames. Only one session treats them as small."""
    session = request.getfixturevalue(request.param)
    return lambda rows, schema: materialise(session.createDataFrame(rows, schema))


def generate_skewed_rows(count: int) -> list[tuple]:
    choice = random.Random(count).choice
    keys = ["hot"] * 6 + ["cold", "", None, None]
    values = [None, *range(-3, 4)]
    return [(row_id, choice(keys), choice(values)) for row_id in range(count)]


def group_rows_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    }


def test_running_totals_aggregate_only_preceding_rows(table):
    rows = generate_skewed_rows(300)
    aggregates = {
        "total": MergeableAggregate("sum", "value"),
        "lowest": MergeableAggregate("min", "value"),
    }
    result_df = add_running_totals(
        table(rows, "id int, key string, value int"), ["key"], ["id"], aggregates
    )

    expected = []
    for row_id, key, value in rows:
        preceding = [v for n, k, v in rows if k == key and n < row_id and v is not None]
        total = sum(preceding) if preceding else None
        expected.append((row_id, key, value, total, min(preceding, default=None)))
    assert sorted(map(tuple, result_df.collect())) == expected


def test_row_numbers_sort_nulls_last_and_break_ties(table):
    rows = generate_skewed_rows(2000)
    df = table(rows, "id int, key string, value int")
    sort_keys = [*descending_sort_keys("value"), "id"]
    expected = {
        row[0]: position
        for group in group_rows_by_key(rows).values()
        for position, row in enumerate(
            sorted(group, key=lambda r: (r[2] is None, -(r[2] or 0))), 1
        )
    }

    def collect_positions(ranked_df):
        return dict(ranked_df.select("id", "position").collect())

    assert collect_positions(add_row_number(df, ["key"], sort_keys)) == expected
    for limit in (3, 1001):
        top_n = {
            row_id: position
            for row_id, position in expected.items()
            if position <= limit
        }
        assert (
            collect_positions(top_n_per_group(df, ["key"], sort_keys, limit)) == top_n
        )


def test_exact_percentiles(table):
    rows = [
        (row_id, key, value and value * row_id)
        for row_id, key, value in generate_skewed_rows(250)
    ]
    df = table(rows, "id int, key string, value int")
    percentiles = {"a": 1, "b": 50, "c": 100}
    expected = {}
    for key, group in group_rows_by_key(rows).items():
        values = sorted(value for *_, value in group if value is not None)
        expected[key] = [
            values[math.ceil(p * len(values) / 100) - 1] for p in percentiles.values()
        ]
    result = exact_percentiles(df, ["key"], "value", percentiles).collect()
    assert {key: values for key, *values in result} == expected


def test_asof_join_matches_latest_row_at_or_before_event_time(table):
    choice = random.Random(7).choice
    keys = ["hot"] * 4 + ["cold", None]
    times = [None, at(-600_000), *map(at, range(6)), *[at(3)] * 5]
    facts = [(f"f{i}", choice([*keys, "unseen"]), choice(times)) for i in range(300)]
    history = [
        (f"h{i}", choice(keys), choice(times), choice([None, 1])) for i in range(40)
    ] * 2
    schema = "id string, key string, event_time timestamp"
    joined_df = asof_join(
        table(facts, schema), ["key"], past=table(history, f"{schema}, value int")
    )

    def find_latest_match(key, time):
        candidates = [
            (history_time, history_id, value)
            for history_id, history_key, history_time, value in history
            if key
            and time
            and history_time
            and history_key == key
            and history_time <= time
        ]
        return max(candidates)[1:] if candidates else (None, None)

    result = joined_df.selectExpr("id", "past.id", "past.value").collect()
    assert sorted(map(tuple, result)) == sorted(
        (fact_id, *find_latest_match(*rest)) for fact_id, *rest in facts
    )


@pytest.mark.parametrize("edges_in_memory", [2, 10_000])
def test_connected_components_of_chain_star_and_cycle(
    spark, monkeypatch, edges_in_memory
):
    monkeypatch.setattr(components, "_BATCHES_IN_MEMORY", 1)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_memory)}
    session = create_isolated_session(spark, settings)
    chain = random.Random(3).sample(range(100, 164), 64)
    star = [(250, leaf) for leaf in range(200, 240)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        *star,
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
        (8, None),
    ]
    roots_df = components.connected_components(
        session.createDataFrame(edges, "a int, b int")
    )
    assert dict(roots_df.collect()) == {
        **dict.fromkeys(range(101, 164), 100),
        **dict.fromkeys([*range(201, 240), 250], 200),
        **{2: 1, 3: 1},
    }


@pytest.mark.parametrize("shape", ["random", "chain", "many chains"])
def test_conflict_resolution_matches_sequential_inserts(spark, monkeypatch, shape):
    monkeypatch.setattr(conflicts, "_CHAIN_STEP", 120)
    choice = random.Random(5).choice
    if shape == "chain":
        inserts = [(seq, f"i{(seq + 1) // 2}", f"n{seq // 2}") for seq in range(200)]
    elif shape == "many chains":
        links = (divmod(seq, 50) for seq in range(1500))
        inserts = [
            (n * 50 + c, f"{c}i{(n + 1) // 2}", f"{c}n{n // 2}") for n, c in links
        ]
    else:
        names = [None, "held", *(f"n{i}" for i in range(25))]
        ids = ["old"] * 4 + [f"i{i}" for i in range(40)]
        inserts = [(seq, choice(ids), choice(names)) for seq in range(90)]
    existing = [("old", "held"), ("older", "held"), ("oldest", None)]

    ids, names, expected = {row[0] for row in existing}, {"held"}, {}
    for seq, row_id, name in inserts:
        expected[seq] = (
            "id_exists" if row_id in ids else "taken" if name in names else "inserted"
        )
        if expected[seq] == "inserted":
            ids.add(row_id)
            names |= {name} - {None}
    resolved_df = conflicts.resolve_insert_conflicts(
        spark.createDataFrame(existing, "id string, name string"),
        spark.createDataFrame(inserts[::-1], "turn long, id string, name string"),
        "name",
        "turn",
        "taken",
    )
    assert dict(resolved_df.select("turn", "outcome").collect()) == expected


def test_delta_reproduces_new_table_and_round_trips_through_json(spark):
    schema = "key string, value string, event_time timestamp"
    unchanged = [("same", None, at(1))]
    old_df = spark.createDataFrame(
        [*unchanged, ("gone", "a", None), (None, "a", None)], schema
    )
    changed = [(None, None, None), ('new "ü"', "", at(milliseconds=120))]
    new_df = spark.createDataFrame(unchanged + changed, schema)
    delta_df = compute_delta(old_df, new_df, ["key"])

    base_df = old_df.selectExpr("*", "string(NULL) AS _change")
    assert_same_rows(drop_deletes(apply_delta(base_df, delta_df, ["key"])), new_df)
    records_df = to_upsert_records(delta_df, ["key"])
    assert_same_rows(
        parse_record_values(records_df, schema), spark.createDataFrame(changed, schema)
    )
    assert {row.change: row.record_value for row in records_df.collect()} == {
        "delete": None,
        "update": '{"key":null,"value":null,"event_time":null}',
        "insert": '{"key":"new \\"ü\\"","value":"","event_time":"2025-02-14 06:00:00.120Z"}',
    }
