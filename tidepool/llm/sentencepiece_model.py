"""SentencePiece models run by the tokenizers library.

The model file (a protobuf message) is read here, field by field, and its parts are put
together again as a tokenizer: the normaliser with its character map, white space rules
and marker, the pieces with their scores, and bytes for characters without a piece. Two
kinds of model exist: for unigram models the scores weigh the pieces; for BPE models they
rank the merges, which follow from the pieces.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"  # stands for a space inside pieces

#: Field numbers of the model file's messages.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND, BYTE_FALLBACK, UNKNOWN_ID = 3, 35, 40
CHARACTER_MAP, DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def fields(message: bytes) -> Iterator[tuple[int, int | bytes | float]]:
    """The (field number, value) pairs of a protobuf message, nested messages as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        elif kind == 2:
            size = varint()
            yield tag >> 3, message[at:at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield tag >> 3, struct.unpack("<d" if kind == 1 else "<f", message[at:at + size])[0]
            at += size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {kind}")


@dataclass
class PieceModel:
    kind: int = UNIGRAM
    byte_fallback: bool = False
    unknown_id: int = 0
    character_map: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True
    escape_spaces: bool = True
    pieces: list[tuple[str, float, int]] = field(default_factory=list)

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        out = cls()
        for number, value in fields(data):
            if number == PIECES:
                piece = dict(fields(value))
                out.pieces.append((piece.get(PIECE_TEXT, b"").decode(), piece.get(PIECE_SCORE, 0.0),
                                   piece.get(PIECE_KIND, NORMAL)))
            elif number == TRAINER:
                trainer = dict(fields(value))
                out.kind = trainer.get(MODEL_KIND, UNIGRAM)
                out.byte_fallback = bool(trainer.get(BYTE_FALLBACK, 0))
                out.unknown_id = trainer.get(UNKNOWN_ID, 0)
            elif number == NORMALISER:
                rules = dict(fields(value))
                out.character_map = rules.get(CHARACTER_MAP, b"")
                out.dummy_prefix = bool(rules.get(DUMMY_PREFIX, 1))
                out.trim_spaces = bool(rules.get(EXTRA_SPACES, 1))
                out.escape_spaces = bool(rules.get(ESCAPE_SPACES, 1))
        return out


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of each piece of a SentencePiece model."""
    return [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARKER, " ").encode()
            for text, _, kind in PieceModel.parse(model).pieces]


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored results first."""
    rank = {text: (-score, i) for i, (text, score, kind) in enumerate(pieces)
            if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for text, order in rank.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in rank and right in rank:
                found.append((order, rank[left], rank[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that encodes and decodes as the SentencePiece model ``data`` does."""
    model = PieceModel.parse(data)
    if model.kind == UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], model.unknown_id, model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE({t: i for i, (t, _, _) in enumerate(model.pieces)}, _merges(model.pieces),
                          unk_token=model.pieces[model.unknown_id][0], fuse_unk=True,
                          byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"SentencePiece model type {model.kind} is neither unigram nor BPE")
    out = Tokenizer(core)
    steps = []
    if model.character_map:
        steps.append(normalizers.Precompiled(model.character_map))
    if model.trim_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", MARKER))
    out.normalizer = normalizers.Sequence(steps)
    if not any(MARKER in text[1:].lstrip(MARKER) for text, _, _ in model.pieces):
        # No piece has a marker after another character, so runs before one part freely.
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    ends = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    out.decoder = decoders.Sequence(ends + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix)
    special = [AddedToken(t, special=True, normalized=False) for t, _, k in model.pieces if k == USER_DEFINED]
    if special:
        out.add_tokens(special)
    return out
