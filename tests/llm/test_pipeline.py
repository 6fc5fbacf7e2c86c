"""Tests that each pipeline stage removes the content it targets. Toxic samples are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.vocabularies import resolve_vocabulary_path
from smeltery.runtime.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

FOOTER = generate_text(12, 20)
PASSAGE = generate_text(60, 21)
INJECTED_DOCUMENTS = {
    10: f"{generate_text(30, 10)} you stupid m0ron, you idiot",
    **{doc_id: f"{generate_text(40, doc_id)}\n{FOOTER}" for doc_id in range(11, 16)},
    16: generate_text(200, 16),
    17: replace_words(generate_text(200, 16), 70),
    18: f"{generate_text(90, 18)}({PASSAGE})",
    19: f"{generate_text(90, 19)}[{PASSAGE}]",
    20: PASSAGE[:-1],
}


def write_source_folder(folder, docs_df) -> str:
    pq.write_table(docs_df.toArrow(), folder / "documents.parquet")
    empty_labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    pq.write_table(empty_labels, folder / "labels.parquet")
    return str(folder)


def test_stages_preserve_schema_and_propagate_changes(spark, tmp_path):
    extra_columns = (
        "bigint(length(text)) AS n_chars",
        "'own' AS spans",
        "'own' AS n_dropped",
    )
    extra_columns += (
        "timestamp_seconds(1) AS seen",
        "map('a', array(1.5)) AS tags",
        "0.5D AS score",
    )
    docs_df = table(
        spark, [*EDGE_CASE_DOCUMENTS, *INJECTED_DOCUMENTS.items()]
    ).selectExpr("*", *extra_columns)
    folder, expected_texts = write_source_folder(tmp_path, docs_df), dict(
        INJECTED_DOCUMENTS
    )
    changes_per_stage = [
        {10: None},
        {doc_id: generate_text(40, doc_id) for doc_id in range(11, 15)},
        {17: None},
        {19: f"{generate_text(90, 19)}[]", 20: None},
    ]
    input_dtypes = docs_df.dtypes
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_per_stage):
        docs_df, expected_texts = (
            materialise(stage(spark, docs_df, folder)),
            expected_texts | changes,
        )
        injected_df = docs_df.filter(
            "doc_id BETWEEN 10 AND 20 AND spans = 'own' AND n_dropped = 'own'"
        )
        expected_rows = (
            (doc_id, text, len(text)) for doc_id, text in expected_texts.items() if text
        )
        assert collect_sorted_rows(
            injected_df, "doc_id", "text", "n_chars"
        ) == sort_rows(expected_rows)
        assert docs_df.dtypes == input_dtypes

    packed_chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
        .filter("doc_id = 19")
        .collect()
    )
    ids = np.frombuffer(b"".join(chunk.ids for chunk in packed_chunks), "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    assert (tokenizer.decode(ids[:-1]), ids[-1]) == (expected_texts[19], 0)


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_source_folder(tmp_path, table(spark, []))
    ).isEmpty()
