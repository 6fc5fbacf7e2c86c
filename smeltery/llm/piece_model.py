"""Parse a SentencePiece model file into its pieces, scores and normalisation settings."""

import enum
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"


class PieceType(enum.IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model with byte fallback, rejecting any that would encode incorrectly.

        The numeric keys below are field numbers from SentencePiece's protobuf schema.
        """
        fields = list(iter_protobuf_fields(content))
        pieces = tuple(
            _parse_piece(value) for field_number, value in fields if field_number == 1
        )
        trainer, normaliser, denormaliser = (
            dict(iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        texts = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
        unsupported = {
            "words or characters as its type": trainer.get(3, 1) not in (1, 2),
            "no byte fallback": sum(piece.kind == PieceType.BYTE for piece in pieces)
            != 256,
            "rules for decoded text": denormaliser.get(2),
            "spaces at the end of its pieces": trainer.get(24),
            "unescaped spaces": not normaliser.get(5, True),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
            "pieces that span words": any(
                SPACE_MARK in text.lstrip(SPACE_MARK) for text in texts
            ),
            "characters that are not pieces": not texts.issuperset("".join(texts)),
        }
        if problems := [
            problem for problem, is_present in unsupported.items() if is_present
        ]:
            raise ValueError(f"cannot compile a model with {', '.join(problems)}")
        return cls(
            pieces,
            is_bpe=trainer.get(3) == 2,
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def _parse_piece(message: bytes) -> Piece:
    fields = dict(iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceType(fields.get(3, PieceType.NORMAL)))


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
