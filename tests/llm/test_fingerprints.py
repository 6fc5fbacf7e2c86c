"""Tests that fingerprint collision rates match the weighted Jaccard similarity of the texts."""

import re
from collections import Counter
from itertools import combinations

import pytest

from smeltery.llm import fingerprints, ordering
from smeltery.llm.fingerprints import compare_revisions, fingerprint_documents
from smeltery.llm.ordering import slice_by_id, lead_in_slice
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def signature_similarity(left: str, right: str) -> float:
    samples = [re.findall("....", fingerprint) for fingerprint in (left, right)]
    return sum(a == b for a, b in zip(*samples, strict=True)) / len(samples[0])


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    texts = ["a b c", "A  a b b\nc c", "a " * 40 + "b", "a " * 9 + "b " * 30, "x"]
    texts += [generate_text(100, 1), generate_text(150, 1) + " a" * 20]
    signatures = dict(
        fingerprint_documents(table(spark, enumerate(texts)), 3000).collect()
    )
    for left_id, right_id in combinations(range(len(texts)), 2):
        x, y = (
            Counter(texts[doc_id].lower().split()) for doc_id in (left_id, right_id)
        )
        jaccard = (x & y).total() / (x | y).total()
        assert signature_similarity(
            signatures[left_id], signatures[right_id]
        ) == pytest.approx(jaccard, abs=0.035)


def test_sample_pruning_preserves_edge_case_fingerprints(spark, monkeypatch):
    docs = table(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (6, " ".join([generate_text(300, 8), *[generate_text(100, 8)] * 3])),
        ],
    )
    with_pruning = collect_sorted_rows(
        fingerprint_documents(docs), "doc_id", "fingerprint"
    )
    monkeypatch.setattr(fingerprints, "_HOPELESS", 10**9)
    assert (
        collect_sorted_rows(fingerprint_documents(docs), "doc_id", "fingerprint")
        == with_pruning
    )
    assert len(with_pruning) == docs.count() and {
        len(row[1]) for row in with_pruning
    } == {256}
    assert len({dict(with_pruning)[blank_id] for blank_id in (-3, -2, 3)}) == 1


@pytest.mark.parametrize("count", [1, 300])
def test_lead_returns_next_document_across_slice_boundaries(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "_MIN_SLICE_ROWS", 2)
    ids = [(i - 100) ** 7 for i in range(count)]
    sliced_df = slice_by_id(table(spark, [(doc_id, "text") for doc_id in ids[::-1]]))
    paired_df = sliced_df.withColumn("next", lead_in_slice("doc_id")).where(
        "NOT is_borrowed"
    )
    assert collect_sorted_rows(paired_df, "doc_id", "next") == sort_rows(
        zip(ids, ids[1:] + ids[:1])
    )


def test_compare_revisions_handles_edge_cases_without_python_udfs(spark, capsys):
    sliced_df = slice_by_id(table(spark, EDGE_CASE_DOCUMENTS[:-1]))
    result_df = compare_revisions(
        sliced_df.selectExpr("*", "if(doc_id = 1, NULL, text) AS edited")
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS) - 1
    assert (rows[1].near_edited, rows[2].near_edited, rows[-2].n_chars) == (0, 1, 0)
    assert (rows[-3].near_next, rows[3].near_next) == (1, 0)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(table(spark, [])).isEmpty()
    assert compare_revisions(
        slice_by_id(table(spark, [])).selectExpr("*", "'' edited")
    ).isEmpty()
