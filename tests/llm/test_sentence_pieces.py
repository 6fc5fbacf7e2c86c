"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from smeltery.llm.piece_model import PieceType, PieceModel, iter_protobuf_fields
from smeltery.llm.sentence_pieces import (
    Decoder,
    Encoder,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from smeltery.llm.vocabularies import read_vocabulary, resolve_vocabulary_path
from smeltery.llm.word_cache import TOKEN_DTYPE, WordCache
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_rows, collect_sorted_rows, table


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path("piece_bpe_32k.model")


def load_precompiled_charsmap(rule_name: str) -> bytes:
    """Return SentencePiece's built-in character map for a normalisation rule."""
    model = dict(
        iter_protobuf_fields(
            SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
        )
    )
    return dict(iter_protobuf_fields(model[3]))[2]


def build_unigram_model(
    adds_prefix: bool,
    squeezes_spaces: bool,
    fallback: bool = True,
    character_map: bytes = b"",
) -> bytes:
    """Build a small unigram model as a manually encoded protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    def encode_piece_field(text: str, score: float, piece_type: PieceType) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(2)
    texts = "▁ a b c é ▁a ▁b ab bc ca abc cab ▁ab ▁abc bé".split()
    return b"".join(
        [
            encode_piece_field("<unk>", 0, PieceType.UNKNOWN),
            *(
                encode_piece_field(text, 0, PieceType.CONTROL)
                for text in ("<s>", "</s>")
            ),
            *(
                encode_piece_field(f"<0x{byte:02X}>", 0, PieceType.BYTE)
                for byte in range(256 * fallback)
            ),
            *(
                encode_piece_field(
                    text, -rng.uniform(2, 3 + 2 * len(text)), PieceType.NORMAL
                )
                for text in texts
            ),
            encode_field(2, bytes([0x18, 1, 0x98, 2, fallback])),
            encode_field(
                3,
                encode_field(2, character_map)
                + bytes([0x18, adds_prefix, 0x20, squeezes_spaces]),
            ),
        ]
    )


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]):
    model = PieceModel.parse(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = Encoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)

    rng = random.Random(3)
    vocab_size = len(model.pieces)
    random_ids = [
        rng.choices([0, *range(3, min(vocab_size, 400))], k=6) for _ in range(500)
    ]
    id_lists = [
        *ids.to_pylist(),
        *random_ids,
        *([1, *token_ids, 2] for token_ids in random_ids),
    ]
    assert Decoder(model).decode(pa.array(id_lists)) == list(
        map(reference.decode, id_lists)
    )


def test_shortest_path_matches_bpe_segmentation(model_path):
    model_proto = read_vocabulary(model_path)
    rng = random.Random(1)
    pieces = [
        text.replace("▁", " ")
        for text in PieceModel.parse(model_proto).ids_of(PieceType.NORMAL)
    ]
    edge_cases = [
        *" .,\n\t▁=-*a",
        "   ",
        "aa",
        "\U0001fae0",
        "\u00a0",
        "\x00",
        "<s>",
        "<0x41>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(12)))
        for parts in (pieces, pieces[:500], edge_cases, pieces[:30] + edge_cases)
        for _ in range(1500)
    ]
    assert_matches_sentencepiece(
        model_proto, texts + [" " * size + "x" for size in range(70)]
    )


@pytest.mark.parametrize("adds_prefix", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
def test_shortest_path_matches_most_likely_unigram_segmentation(
    adds_prefix, squeezes_spaces
):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aabbcc  éñ文", k=rng.randrange(16))) for _ in range(2000)
    ]
    assert_matches_sentencepiece(
        build_unigram_model(adds_prefix, squeezes_spaces), texts
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("adds_prefix", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
def test_character_map_is_applied_before_segmentation(
    rules, adds_prefix, squeezes_spaces
):
    rng = random.Random(5)
    # Characters that normalisation composes, expands, maps to spaces or removes.
    edge_cases = "abceA  é\u0301\u0323\u0344\u1100\u1161\u11a8ｶﾞａﬁ㍿ﷺ¨\t\u00a0\u3000\x00\x01\u200b"
    texts = ["".join(rng.choices(edge_cases, k=rng.randrange(10))) for _ in range(4000)]
    model_proto = build_unigram_model(
        adds_prefix, squeezes_spaces, character_map=load_precompiled_charsmap(rules)
    )
    assert_matches_sentencepiece(model_proto, texts)
    assert_matches_sentencepiece(model_proto, [""])


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(build_unigram_model(True, True, fallback=False))


def test_encodes_and_decodes_edge_case_rows(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    encoded = [
        (doc_id, reference.encode(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = sort_rows(
        (doc_id, ids, reference.decode(ids)) for doc_id, ids in encoded
    )
    existing_ids_df = docs_df.selectExpr("*", "'old' AS ids")
    round_trip_df = decode_pieces(
        encode_pieces(existing_ids_df, model_path), model_path
    )
    assert collect_sorted_rows(round_trip_df, "doc_id", "ids", "text") == expected
    assert set(round_trip_df.columns) == set(existing_ids_df.columns)


def test_handles_missing_or_invalid_ids_and_empty_input(spark, tmp_path):
    (path := tmp_path / "small.model").write_bytes(build_unigram_model(True, False))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(ids_df, str(path)), "text") == [
        (" ⁇ " * 3,),
        ("",),
        ("",),
    ]
    assert encode_and_decode(table(spark, []), str(path)).isEmpty()


def test_full_word_cache_encodes_new_words_without_retaining_them():
    cache = WordCache(max_bytes=1000)
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [TOKEN_DTYPE.type(len(word)).tobytes() for word in words]

    for repeats in [*range(20), 10]:
        ids, _ = cache.encode(pa.array([f"the {'x' * repeats}y"]), encode_as_lengths)
        assert np.array_equal(ids, [3, repeats + 2])
    assert cache_misses.count(b"the") == 1 and cache_misses.count(b" xxxxxxxxxxy") == 2
