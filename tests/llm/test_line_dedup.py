"""Tests that line deduplication with perfect-hash shards matches a naive reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from smeltery.llm import line_dedup
from smeltery.llm.line_dedup import remove_duplicate_lines
from smeltery.llm.perfect_hash import PerfectHash
from smeltery.llm.queries import line_dedup_report
from smeltery.specification import load_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def reference_line_dedup(documents, min_length, min_documents):
    doc_lines = [
        (doc_id, (text or "").encode().split(b"\n")) for doc_id, text in documents
    ]
    doc_ids_by_line = defaultdict(list)
    for doc_id, lines in doc_lines:
        for key in {line.strip().lower() for line in lines}:
            doc_ids_by_line[key].append(doc_id)

    def should_keep_line(doc_id, key):
        max_doc_id = max(
            (other_id for other_id in doc_ids_by_line[key] if other_id is not None),
            default=None,
        )
        is_frequent = (
            len(key.decode()) >= min_length
            and len(doc_ids_by_line[key]) >= min_documents
        )
        return doc_id == max_doc_id or not is_frequent

    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if should_keep_line(doc_id, line.strip().lower())
        ]
        yield doc_id, b"\n".join(kept_lines).decode(), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("count", [0, 1, 64, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < max(count, 1)
    assert 64 * len(perfect_hash.words) < 4 * count + 1000


@pytest.mark.parametrize("resident_lines", [10_000, 8, 0])
def test_matches_reference_regardless_of_shard_placement(
    spark, monkeypatch, resident_lines
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_SHARD", 5)
    monkeypatch.setattr(line_dedup, "_PROBES_PER_SHARD", 100)
    rng = random.Random(1)
    line_pool = [generate_text(seed % 5, seed) for seed in range(200)] + [
        "é" * 9,
        "É" * 10,
        "é" * 10,
    ]
    formatters = (str, str.upper, " \t{}\r".format, " {}".format)
    weights = [20 if i % 25 < 3 else 1 for i in range(len(line_pool))]

    def generate_document_text():
        lines = rng.choices(line_pool, weights, k=rng.randrange(12))
        return "\n".join(rng.choice(formatters)(line) for line in lines)

    ids = [*range(10, 200), 199, None, None]
    documents = EDGE_CASE_DOCUMENTS + [
        (doc_id, generate_document_text()) for doc_id in ids
    ]
    docs = table(spark, documents).selectExpr("*", "'old' AS n_lines")
    deduplicated_df = remove_duplicate_lines(docs, 10, 3, resident_lines)
    expected = sort_rows(reference_line_dedup(documents, 10, 3))
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert sum(row[3] for row in expected) > 100
    assert deduplicated_df.columns == [*docs.columns, "n_dropped"]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(table(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, samples):
    source_dir = str(samples / "sf0.01")
    assert_same_rows(
        line_dedup_report(spark, source_dir),
        run_sql(source_dir, load_sql("kept_lines")),
    )
