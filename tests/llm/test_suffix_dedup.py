"""Tests that suffix-sort deduplication removes the same bytes as a naive sliding-window lookup."""

import random
import re

import numpy as np
import pytest

from smeltery.llm import suffix_dedup
from smeltery.llm.radix import find_equal_prefixes
from smeltery.llm.suffix_dedup import remove_duplicate_passages
from smeltery.runtime.session import create_isolated_session
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def find_duplicate_spans_naive(documents, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if min_doc_id_by_window[data[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, retained_bytes, [start for start, _ in spans], [
            end for _, end in spans
        ]


def assert_matches_reference(spark, documents, window, waves):
    docs_df = table(spark, documents).selectExpr("*", "'old' AS spans")
    deduplicated_df = remove_duplicate_passages(docs_df, window, waves=waves)
    expected = sort_rows(find_duplicate_spans_naive(documents, window))
    assert (
        collect_sorted_rows(
            deduplicated_df, "doc_id", "kept", "spans.start", "spans.end"
        )
        == expected
    )
    assert sum(len(starts) for _, _, starts, _ in expected) > 100


@pytest.mark.parametrize("depth", [8, 13, 20])
def test_radix_sort_returns_only_duplicate_prefixes_in_sorted_order(depth):
    data = np.random.default_rng(depth).choice(np.array([0, 0, 0, 255], np.uint8), 3000)
    prefixes = [
        data[start : start + depth].tobytes() for start in range(len(data) - depth + 1)
    ]
    starts = np.arange(len(prefixes))
    members, group_starts = find_equal_prefixes(
        data, starts, np.zeros_like(starts), depth
    )
    duplicates = sorted(prefix for prefix in prefixes if prefixes.count(prefix) > 1)
    assert duplicates and [prefixes[member] for member in members] == duplicates
    assert [prefixes[member] for member in members[group_starts]] == sorted(
        set(duplicates)
    )


@pytest.mark.parametrize(("window", "waves"), [(50, 2), (16, 1)])
def test_handles_overlapping_periodic_and_boundary_length_duplicates(
    spark, window, waves
):
    rng = random.Random(window)
    source = generate_text(300, 5) + "ab" * 60 + "\0" * 70

    def sample_substring():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([5, window - 1, window, window + 1, 3 * window])
        ]

    documents = [
        (n, "".join(sample_substring() for _ in range(n % 6))) for n in range(10, 200)
    ]
    assert_matches_reference(
        spark, EDGE_CASE_DOCUMENTS + documents + [(9, "a" * 2000)], window, waves
    )


@pytest.mark.parametrize("sampled_runs", [32, 10**3])
def test_deduplicates_frequent_passage_with_or_without_skew_detection(
    spark, monkeypatch, sampled_runs
):
    monkeypatch.setattr(suffix_dedup, "_MIN_CROWDED_RUNS", sampled_runs)
    monkeypatch.setattr(suffix_dedup, "_MAX_CROWDED_RUNS", sampled_runs)
    monkeypatch.setattr(suffix_dedup, "_SAMPLED_RUNS_OF_CROWD", sampled_runs)
    monkeypatch.setattr(suffix_dedup, "_SORT_BYTES", 2**13)
    documents = [
        (n, f"{generate_text(n % 5, n % 90)} {generate_text(25, -1)} {n % 7}")
        for n in range(600)
    ]
    random.Random(6).shuffle(documents)
    small_batch_session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    )
    assert_matches_reference(small_batch_session, documents, 50, 1)


def test_spans_can_be_extended_to_character_boundaries(spark):
    shared = "x" * 16
    docs_df = table(spark, [(1, f"é{shared}ä"), (2, f"(©{shared}ö)")])
    deduplicated_df = remove_duplicate_passages(
        docs_df, 16, whole_characters=True, waves=1
    )
    assert collect_sorted_rows(deduplicated_df.filter("doc_id = 2"), "kept") == [
        (b"()",)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(table(spark, []), waves=1).isEmpty()
