"""Encode documents into SentencePiece ids, and decode ids into text.

The model is compiled once into a transducer (see :mod:`smeltery.llm.transducer`) and broadcast.
Neither encoding nor decoding requires a shuffle. The ids match the SentencePiece library's output.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.llm import documents
from smeltery.llm.arrays import (
    binary_array,
    to_bytes_list,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)
from smeltery.llm.character_map import CharacterMap
from smeltery.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from smeltery.llm.tasks import Columns, map_blocks
from smeltery.llm.transducer import Transducer
from smeltery.llm.vocabularies import read_vocabulary
from smeltery.llm.word_cache import TOKEN_DTYPE, WordCache

# Sentinel that never occurs in UTF-8. Distinguishes a text's first word from the same word elsewhere.
_TEXT_START = b"\xff"

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize every row, replacing ``text`` with ``ids``. No BOS or EOS ids are added.

    Null or empty text produces no ids. Out-of-vocabulary characters fall back to byte pieces.
    """
    model = PieceModel.parse(read_vocabulary(model_path))
    encoder_bc = docs.sparkSession.sparkContext.broadcast(Encoder(model))
    input_df = docs.select(documents.valid_text(), documents.carried(docs))

    def encode_block(block: pa.RecordBatch) -> Columns:
        return {
            "carried": block["carried"],
            "ids": encoder_bc.value.encode(block["text"]),
        }

    encoded = map_blocks(
        input_df,
        encode_block,
        documents.build_passthrough_schema(input_df, "ids array<int>"),
    )
    return documents.restore_columns(encoded, docs, "ids")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return every row with a ``text`` column decoded from its ``ids``.

    Null or empty ``ids`` decode to an empty string, as do control pieces. Null or out-of-range ids
    are treated as the unknown piece. Each byte piece outside a valid UTF-8 sequence becomes U+FFFD.
    """
    model = PieceModel.parse(read_vocabulary(model_path))
    decoder_bc = encoded.sparkSession.sparkContext.broadcast(Decoder(model))
    input_df = encoded.select(
        col("ids").cast("array<int>"), documents.carried(encoded.drop("ids"))
    )

    def decode_block(block: pa.RecordBatch) -> Columns:
        return dict(
            zip(block.column_names, block.columns),
            text=decoder_bc.value.decode(block["ids"]),
        )

    schema = documents.build_passthrough_schema(input_df, "ids array<int>, text string")
    return documents.restore_columns(
        map_blocks(input_df, decode_block, schema, "ids"), encoded, "ids", "text"
    )


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Fuse :func:`encode_pieces` and :func:`decode_pieces` to use only one Python worker per task."""
    model = PieceModel.parse(read_vocabulary(model_path))
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        (Encoder(model), Decoder(model))
    )
    input_df = docs.select(documents.valid_text(), documents.carried(docs))

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        encoder, decoder = codec_bc.value
        ids = encoder.encode(block["text"])
        return {"carried": block["carried"], "ids": ids, "text": decoder.decode(ids)}

    schema = documents.build_passthrough_schema(input_df, "ids array<int>, text string")
    return documents.restore_columns(
        map_blocks(input_df, round_trip_block, schema), docs, "ids", "text"
    )


class Encoder:
    """Encodes text, running the transducer only on words missing from the worker's cache.

    A character map can add or remove spaces, so it is applied before texts are split into words.
    """

    def __init__(self, model: PieceModel):
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._keeps_lone_prefix = model.adds_prefix and not model.squeezes_spaces
        self._transducer = Transducer(model)
        merged_punctuation = re.findall(
            "[A-Za-z]([.,])", " ".join(model.ids_of(PieceType.NORMAL))
        )
        self._cache = WordCache(
            "".join(set(".,").difference(merged_punctuation)).encode()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._cache.encode(
            self._mapped_and_marked(texts), self._encode_words
        )
        return list_array(ids.view(np.int32), offsets)

    def _mapped_and_marked(self, texts: pa.Array) -> pa.Array:
        normalised = (
            self._characters.apply(texts)
            if self._characters
            else texts.cast(pa.binary())
        )
        with_sentinel = pc.binary_join_element_wise(_TEXT_START, normalised, b"")
        if self._characters and self._keeps_lone_prefix:
            # Unlike empty input, text that becomes empty after normalisation still gets its prefix.
            became_empty = pc.and_(pc.equal(normalised, b""), pc.not_equal(texts, ""))
            return pc.if_else(became_empty, b" ", with_sentinel)
        return with_sentinel

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        is_first_word = np.array([word.startswith(_TEXT_START) for word in words])
        inputs = [word.removeprefix(_TEXT_START).decode() for word in words]
        ids, offsets = self._transducer.encode(inputs, is_first_word)
        return to_bytes_list(binary_array(ids.astype(TOKEN_DTYPE), offsets))


class Decoder:
    """Decodes ids with the inverse transducer. Each id has one arc, so no path search is needed."""

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        # Start-state arcs strip the added space marker and are stored after the other state's arcs.
        surfaces = [
            _piece_to_bytes(model, piece, at_start)
            for at_start in (False, True)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        arc_outputs = (
            surfaces[self._size :] if model.squeezes_spaces else surfaces[: self._size]
        )
        self._leaves_start = np.array([bool(surface) for surface in arc_outputs])

    def decode(self, id_lists: pa.Array) -> list[str]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        arcs = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        positions, ends = offsets[:-1], offsets[1:]
        while (in_bounds := positions < ends).any():
            positions = positions[in_bounds]
            ends = ends[in_bounds]
            in_start_state = ~self._leaves_start[arcs[positions]]
            arcs[positions] += self._size
            positions = positions[in_start_state] + 1
            ends = ends[in_start_state]
        data, byte_offsets = flat_bytes(self._surfaces.take(arcs))
        return list(
            map(_decode_utf8, to_bytes_list(binary_array(data, byte_offsets[offsets])))
        )


def _piece_to_bytes(model: PieceModel, piece: Piece, at_start: bool) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    if piece.kind != PieceType.NORMAL:
        return (
            model.unknown_surface.encode() if piece.kind == PieceType.UNKNOWN else b""
        )
    strip_prefix = at_start and (model.adds_prefix or model.squeezes_spaces)
    text = piece.text.removeprefix(SPACE_MARK) if strip_prefix else piece.text
    return text.replace(SPACE_MARK, " ").encode()


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", spelled.decode(errors="surrogateescape"))
