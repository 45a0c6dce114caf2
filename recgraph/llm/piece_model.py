"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# Represents a space inside pieces.
SPACE_MARKER = "▁"

# SentencePiece enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Unigram score for a user-defined piece, high enough to outrank any other segmentation of it.
SYMBOL_SCORE = -0.1

# Normalised text contains no plain spaces, so a piece with this suffix never matches.
UNMATCHABLE = " "


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields that determine encoding and decoding."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a model protobuf. Raises ``ValueError`` if it cannot be converted faithfully."""
        # Each lookup passes the protobuf field number, followed by that field's default.
        model_fields = _parse_protobuf_fields(serialized)
        entries = [_parse_protobuf_fields(entry) for entry in model_fields[1]]
        trainer_spec, normaliser_spec = (
            _parse_protobuf_fields(b"".join(model_fields[field_number]))
            for field_number in (2, 3)
        )
        model = cls(
            serialized,
            pieces=[_last_field_value(entry, 1, b"").decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last_field_value(entry, 2, bytes(4)))[0]
                for entry in entries
            ],
            kinds=[_last_field_value(entry, 3, NORMAL) for entry in entries],
            algorithm=_last_field_value(trainer_spec, 3, UNIGRAM),
            byte_fallback=bool(_last_field_value(trainer_spec, 35, False)),
            unknown_surface=_last_field_value(
                trainer_spec, 44, " ⁇ ".encode()
            ).decode(),
            character_map=_last_field_value(normaliser_spec, 2, b""),
            adds_prefix=bool(_last_field_value(normaliser_spec, 3, True)),
            trims_spaces=bool(_last_field_value(normaliser_spec, 4, True)),
        )
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in model.kinds:
            raise ValueError("not a unigram or BPE SentencePiece model")
        if model.algorithm == BPE and UNUSED in model.kinds:
            raise ValueError("unused pieces are supported in unigram models only")
        if model.character_map:
            normalise = normalizers.Precompiled(model.character_map).normalize_str
            if any(normalise(symbol) != symbol for symbol in model.symbols):
                raise ValueError("the character map would change a user-defined piece")
        if _last_field_value(trainer_spec, 24, False) or not _last_field_value(
            normaliser_spec, 5, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        return model

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, which are always encoded as single tokens."""
        return [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        ]

    @property
    def keeps_words_apart(self) -> bool:
        """True if no piece crosses a word boundary."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {UNKNOWN: self.unknown_surface, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. Control pieces in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normaliser_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            normaliser_steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.adds_prefix:
            normaliser_steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normaliser_steps, normalizers.Replace(" ", SPACE_MARKER)]
        )

        splitters = []
        if self.keeps_words_apart and self.algorithm == UNIGRAM:
            splitters.append(
                pre_tokenizers.Split(
                    Regex(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+"), "isolated"
                )
            )
        if self.symbols and self.algorithm == BPE:
            splitters.append(
                pre_tokenizers.Split(_longest_match_regex(self.symbols), "isolated")
            )
        if self.byte_fallback and (self.symbols or self.algorithm == UNIGRAM):
            # Without this split, the library would encode literal "<0x41>" text as a byte piece.
            splitters.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", int(self.adds_prefix), 0),
            ]
        )
        return tokenizer

    def _unigram(self) -> models.Unigram:
        vocabulary = [
            (
                piece + UNMATCHABLE * (kind in (UNKNOWN, CONTROL, UNUSED)),
                {NORMAL: score, USER_DEFINED: SYMBOL_SCORE}.get(kind, 0.0),
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, ranked by that piece's score.
        """
        scores = {
            p: s
            for p, s, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }
        merges = [
            (piece[:split_idx], piece[split_idx:])
            for piece in scores
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in scores and piece[split_idx:] in scores
        ]
        # Score ties go to the leftmost merge, so a run of characters merges from left to right.
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocabulary = {
            piece + UNMATCHABLE * (kind in (UNKNOWN, CONTROL)): token_id
            for token_id, (piece, kind) in enumerate(zip(self.pieces, self.kinds))
        }
        unk_token = self.pieces[self.kinds.index(UNKNOWN)] + UNMATCHABLE
        options = {
            "unk_token": unk_token,
            "fuse_unk": True,
            "byte_fallback": self.byte_fallback,
        }
        base_model = models.BPE(vocabulary, merges, **options)
        if not self.symbols:
            return base_model
        # No merge produces a user-defined piece, so each pre-token is first looked up directly in
        # the vocabulary. That lookup must not match normal pieces that merges cannot reach.
        unreachable = {piece for piece in scores if len(base_model.tokenize(piece)) > 1}
        return models.BPE(
            {
                piece + UNMATCHABLE * (piece in unreachable): token_id
                for piece, token_id in vocabulary.items()
            },
            [pair for pair in merges if unreachable.isdisjoint([*pair, "".join(pair)])],
            ignore_merges=True,
            **options,
        )


def _longest_match_regex(symbols: list[str]) -> Regex:
    by_length = sorted(symbols, key=len, reverse=True)
    return Regex(
        "|".join("".join(rf"\x{{{ord(c):x}}}" for c in symbol) for symbol in by_length)
    )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the model file is damaged")


def _last_field_value(fields: dict[int, list], field_number: int, default):
    return (fields[field_number] or [default])[-1]
