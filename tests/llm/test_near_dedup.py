"""Tests that near-duplicate classes match the connected components of an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from smeltery.llm import near_dedup
from smeltery.llm.near_dedup import find_near_duplicate_classes, remove_near_duplicates
from smeltery.llm.probminhash import Bags
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def shingles(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weights.items()
        )
        for (x_i, y_i), count_i in weights.items()
        if x_i and y_i
    )


def reference_near_dedup(documents):
    bags, labels = [shingles(text) for _, text in documents], list(
        range(len(documents))
    )
    for i, j in combinations(range(len(documents)), 2):
        if labels[i] == labels[j] or bags[i].keys().isdisjoint(bags[j].keys()):
            continue
        if probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-12:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), doc_label in zip(documents, labels):
        member_ids = [
            row[0] for row, label in zip(documents, labels) if label == doc_label
        ]
        yield doc_id, min((x for x in member_ids if x is not None), default=None), len(
            member_ids
        )


def test_exact_and_estimated_similarity_match_probability_jaccard():
    texts = [
        "a a a a a a b c",
        "a b b b c c c d",
        "a b c",
        "a a b b c c",
        "x y",
        generate_text(900, 1),
    ]
    texts.append(texts[-1] + " a" * 300)
    bags = Bags.of(pa.array(texts), 1)
    signatures = bags.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(shingles(texts[i], 1), shingles(texts[j], 1))
        assert bags.similarity(i, j) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(word_count, word_count) for word_count in (0, 3, 50, 5000)]
    batch_signatures = Bags.of(pa.array(texts), 5).signatures(64)
    for text, signature in zip(texts, batch_signatures):
        assert (Bags.of(pa.array([text]), 5).signatures(64) == signature).all()


def test_clusters_near_threshold_match_reference_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_SIDE_BYTES", 2**14)
    rng = random.Random(2)
    base = generate_text(100, 10)
    words = generate_text(400, 11).split()
    texts = [replace_words(base, *rng.sample(range(100), 2)) for _ in range(70)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        base.upper().replace(" ", "\n ")[:200],
        base[:200],
        "one two",
        "one two three",
    ]
    texts += [
        generate_text(44, 12),
        generate_text(54, 12),
        generate_text(43, 13),
        generate_text(53, 13),
    ]
    texts += [generate_text(60, 14) + " ho" * repeats for repeats in (5, 60)] + [
        "a copy"
    ] * 60
    documents = EDGE_CASE_DOCUMENTS + list(
        zip(rng.sample(range(10, 999), len(texts)), texts)
    )
    classes_df = find_near_duplicate_classes(table(spark, documents))
    expected = sort_rows(reference_near_dedup(documents))
    assert (
        collect_sorted_rows(classes_df, "doc_id", "class_id", "class_size") == expected
    )


def test_cluster_near_threshold_is_not_retiled_for_every_band(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_text(100, 15)
    documents = list(
        enumerate(replace_words(base, *rng.sample(range(100), 2)) for _ in range(120))
    )
    tile_row_counts = []
    original_screen = near_dedup._screen

    def screen_spy(tiles_df, rule):
        tile_row_counts.append(tiles_df.count())
        return original_screen(tiles_df, rule)

    monkeypatch.setattr(near_dedup, "_screen", screen_spy)
    classes_df = find_near_duplicate_classes(table(spark, documents))
    expected = sort_rows(reference_near_dedup(documents))
    assert (
        collect_sorted_rows(classes_df, "doc_id", "class_id", "class_size") == expected
    )
    assert 0 < sum(tile_row_counts) < 8 * len(documents)


def test_keeps_one_complete_row_per_class(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = remove_near_duplicates(docs_df)
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 4, 5, 7, 9, 10, 11)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert deduplicated_df.columns == docs_df.columns


def test_empty_input_returns_no_classes(spark):
    assert find_near_duplicate_classes(table(spark, [])).isEmpty()
