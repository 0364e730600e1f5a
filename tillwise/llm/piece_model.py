"""Parse a SentencePiece model file and convert it to ``tokenizers`` library components."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace marker, which represents a space within pieces.
SPACE_MARKER = "▁"

# Model type and piece type enum values from sentencepiece_model.proto.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Size in bytes of each fixed-width protobuf wire type.
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings from a SentencePiece model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a ``ModelProto``. Raises ``ValueError`` if it is malformed or uses an unsupported feature."""
        try:
            fields = list(_iter_protobuf_fields(serialized))
            entries = [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer, normaliser, denormaliser = (
                dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
                for field_number in (2, 3, 5)
            )
            pieces = [
                Piece(
                    entry[1].decode(),
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    entry.get(3, NORMAL),
                )
                for entry in entries
            ]
        except (LookupError, TypeError, AttributeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error

        model = cls(
            pieces,
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
        )
        unsupported = {
            "no single unknown piece": len(model.ids_of(UNKNOWN)) != 1,
            "another algorithm than unigram or BPE": model.algorithm
            not in (UNIGRAM, BPE),
            "markers after words": trainer.get(24, False),
            "spaces without a marker": not normaliser.get(5, True),
            "a denormaliser": denormaliser.get(2, b""),
            "unused BPE pieces": model.algorithm == BPE and model.ids_of(UNUSED),
        }
        if violations := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(f"cannot rebuild a model with {', '.join(violations)}")
        return model

    def ids_of(self, *piece_types: int) -> list[int]:
        """Return the token ids of all pieces of the given types."""
        return [
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        ]

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding word by word matches encoding the full text, because no piece spans a word boundary."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) or " " in piece.text
            for piece in self.pieces
        )
        return (
            self.adds_prefix
            and not spans_words
            and (self.squeezes_spaces or not self.character_map)
        )


def build_encoder(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that produces the same token ids as SentencePiece.

    The two libraries round differently, so they can disagree when two unigram segmentations have the same score.
    """
    unk_id = model.ids_of(UNKNOWN)[0]
    symbols = sorted(
        (model.pieces[token_id].text for token_id in model.ids_of(USER_DEFINED)),
        key=len,
        reverse=True,
    )
    # Normalised text has no spaces, so prefixing a space stops a piece such as <s> from matching literal input text.
    tokens = [
        f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL, UNUSED) else piece.text
        for piece in model.pieces
    ]
    if model.algorithm == UNIGRAM:
        scores = [
            (token, piece.score)
            for token, piece in zip(tokens, model.pieces, strict=True)
        ]
        tokenizer = Tokenizer(models.Unigram(scores, unk_id, model.byte_fallback))
    else:
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        fallback = {
            "unk_token": tokens[unk_id],
            "fuse_unk": True,
            "byte_fallback": model.byte_fallback,
        }
        tokenizer = Tokenizer(
            models.BPE(
                vocabulary,
                _derive_merges(model),
                ignore_merges=bool(symbols),
                **fallback,
            )
        )

    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeezes_spaces:
        trailing_spaces = rf"(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"
        extra_spaces = r"\A +|(?<= ) +"
        steps += [
            normalizers.Replace(Regex(trailing_spaces), ""),
            normalizers.Replace(Regex(extra_spaces), ""),
        ]
    if model.adds_prefix:
        steps += [normalizers.Prepend(SPACE_MARKER)]
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )

    # Keep user-defined symbols intact, and split literal text such as <0x41> so it is not mistaken for a byte piece.
    splitters = (
        [pre_tokenizers.Split(Regex("|".join(map(re.escape, symbols))), "isolated")]
        if symbols
        else []
    )
    if model.byte_fallback and (symbols or model.algorithm == UNIGRAM):
        splitters += [
            pre_tokenizers.Split(Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous")
        ]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
    return tokenizer


def build_decoder(model: PieceModel) -> tuple[list[str], decoders.Decoder]:
    """Return the token string for every id, and a decoder that converts those strings to text."""
    surfaces = {UNKNOWN: model.unknown_surface, CONTROL: ""}
    steps = [decoders.ByteFallback(), decoders.Fuse()]
    if model.adds_prefix or model.squeezes_spaces:
        steps += [
            decoders.Replace(
                Regex(rf"\A{SPACE_MARKER}{'+' if model.squeezes_spaces else ''}"), ""
            )
        ]
    # Only a marker at the start of a piece can be the dummy prefix.
    texts = (
        piece.text[:1] + piece.text[1:].replace(SPACE_MARKER, " ")
        for piece in model.pieces
    )
    tokens = [
        surfaces.get(piece.kind, text)
        for piece, text in zip(model.pieces, texts, strict=True)
    ]
    return tokens, decoders.Sequence([*steps, decoders.Replace(SPACE_MARKER, " ")])


def _derive_merges(model: PieceModel) -> list[tuple[str, str]]:
    """Derive the ranked BPE merge rules from the vocabulary.

    SentencePiece merges any two pieces that concatenate to a third, highest score first, so each such pair is a rule.
    """
    normal_pieces = [piece for piece in model.pieces if piece.kind == NORMAL]
    vocabulary = {piece.text for piece in normal_pieces}
    # Break score ties (such as runs of markers) longest first, because SentencePiece extends the leftmost piece.
    ranked = sorted(normal_pieces, key=lambda piece: (-piece.score, -len(piece.text)))
    splits = (
        (piece.text[:i], piece.text[i:])
        for piece in ranked
        for i in range(len(piece.text) - 1, 0, -1)
    )
    return [split for split in splits if vocabulary.issuperset(split)]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (_FIXED_WIDTHS[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
            if len(value) < size:
                raise IndexError("the message ends within a field")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
