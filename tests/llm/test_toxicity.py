"""Tests for lexicon matching and model training. Insults and their obfuscations are synthetic."""

import random

import pytest

from smeltery.llm.lexicon import Lexicon, normalise_words
from smeltery.llm.queries import toxicity_report
from smeltery.llm.toxicity import (
    ToxicityModel,
    train_toxicity_model,
    remove_toxic_documents,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOTS!",
        "1d10t5",
        "id!ot$",
        "іdіоtѕ",
        "ｉｄｉｏｔｓ",
        "ídïóts",
        "id\u200biots",
        "@idiots",
    ],
)
def test_normalises_obfuscated_words(disguise):
    assert normalise_words(disguise) == ["idiots"]


def test_numbers_are_not_normalised_to_words():
    assert normalise_words("455, 7.50 or 2nd") == ["or", "2nd"]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("what a jerk", 1),
        ("jerk jerk", 2),
        ("beef jerky", 0),
        ("a knee-jerk reply", 0),
        ("knee jerk jerk", 1),
        ("moronic, not an oxymoron", 2),
        ("morons", 3),
        ("go  to\nhell", 4),
    ],
)
def test_lexicon_handles_words_stems_phrases_and_exceptions(text, weight):
    lexicon = Lexicon(
        {"jerk": 1, "moron*": 2, "morons": 3, "go to hell": 4}, ["knee jerk"]
    )
    assert lexicon.density(text) == pytest.approx(
        weight / (len(normalise_words(text)) + 50) ** 0.75
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark):
    toxic_doc = (9, generate_text(30_000, 6) + " you stup1d idiot" * 40)
    single_insult_doc = (10, generate_text(30_000, 7) + " idiot")
    docs_df = table(
        spark, [*EDGE_CASE_DOCUMENTS, toxic_doc, single_insult_doc]
    ).selectExpr("*", "'old' AS score")
    assert (
        score_toxicity(docs_df).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    filtered_df = remove_toxic_documents(docs_df, ToxicityModel())
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_DOCUMENTS, single_insult_doc]
    )
    assert filtered_df.dtypes == docs_df.dtypes


def test_training_learns_stems_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(1)
    duplicated_text = generate_text(80, -1)
    texts = [
        f"{generate_text(60, n)} zorb{generate_text(1, n)} zorb{generate_text(1, -n)}"
        for n in range(30)
    ]
    texts += [f"{duplicated_text} zorbish {generate_text(1, n)}" for n in range(40)]
    texts += [generate_text(rng.randrange(200), n) for n in range(100, 300)]
    labels = [(n, int(n < 70)) for n in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = train_toxicity_model(
        table(spark, [*enumerate(texts), (100, None)]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    toxic_score, benign_score = model.score(
        [f"{generate_text(60, 999)} Z0RBnew zorbother", duplicated_text]
    )
    assert toxic_score > 0.7 > 0.1 > benign_score


def test_empty_training_data_returns_default_model(spark):
    docs_df = table(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    assert train_toxicity_model(docs_df, labels_df) == ToxicityModel()
    assert score_toxicity(docs_df).isEmpty()


def test_high_precision_and_recall_on_held_out_documents(spark, samples):
    folder = samples / "sf0.1"
    labels_df = spark.read.parquet(str(folder / "labels.parquet"))
    predictions_df = (
        toxicity_report(spark, str(folder)).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = predictions_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
