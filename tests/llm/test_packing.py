"""Tests that sequence packing keeps every token exactly once and adds little padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from smeltery.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit_decreasing,
    pack_pieces,
)
from smeltery.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_vocabulary_path("byte_bpe_50k.json")


def expected_chunks(documents, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), max_length):
            yield doc_id, start, len(ids), ids[start : start + max_length].tobytes()


@pytest.mark.parametrize("count", [0, 1, 2, 33, 500])
def test_tournament_tree_selects_same_bin_as_linear_search(count):
    lengths = np.random.default_rng(count).integers(1, 101, count)
    bin_loads, expected = [], {}
    for item in sorted(range(count), key=lambda item: -lengths[item]):
        bin_loads.append(0)
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 100
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 100)))) == expected


def test_chunk_token_ids_match_full_text_tokenization(spark, tokenizer_path):
    rng = random.Random(1)
    parts = [
        *" .,\n\t'",
        "  ",
        "'s",
        "ab",
        "Z",
        "é",
        "12",
        "\u00a0",
        "\u2003",
        "\u3000",
        "©",
        "…",
    ]
    fuzz_documents = [
        (n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(10, 3000)
    ]
    documents = EDGE_CASE_DOCUMENTS + fuzz_documents
    chunks_df = chunk_documents(table(spark, documents), tokenizer_path)
    expected = sort_rows(expected_chunks(documents, tokenizer_path, 1024))
    assert (
        collect_sorted_rows(chunks_df, "doc_id", "start", "doc_tokens", "ids")
        == expected
    )


def test_sequences_are_contiguous_nearly_full_and_contain_each_chunk_once(
    spark, tokenizer_path
):
    documents = EDGE_CASE_DOCUMENTS[:-1] + [
        (n, generate_text(n % 47, n)) for n in range(10, 1000)
    ]
    documents += [(7, "one row, repeated")] * 500
    chunks_df = chunk_documents(table(spark, documents), tokenizer_path, 128)
    packed_df = pack_pieces(chunks_df, len(documents), 128, group_size=200).cache()
    expected = sort_rows(expected_chunks(documents, tokenizer_path, 128))
    assert (
        collect_sorted_rows(packed_df, "doc_id", "start", "doc_tokens", "ids")
        == expected
    )

    contents = defaultdict(bytes)
    for chunk in packed_df.orderBy("offset").collect():
        assert 4 * chunk.offset == len(contents[chunk.sequence_id])
        contents[chunk.sequence_id] += chunk.ids
    assert sum(map(len, contents.values())) > 0.98 * 4 * 128 * len(contents)
    for sequence in assemble_sequences(packed_df).collect():
        content = contents.pop(sequence.sequence_id)
        is_power_of_two = len(content).bit_count() == 1
        assert sequence.ids == (
            content if is_power_of_two else content.ljust(4 * 128, b"\0")
        )
        assert len(sequence.ids) <= 4 * 128
    assert not contents


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert pack_pieces(chunk_documents(table(spark, []), tokenizer_path), 0).isEmpty()


def test_rejects_tokenizer_without_per_word_encoding_support(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(table(spark, []), resolve_vocabulary_path("word_bpe_49k.json"))
