"""SentencePiece encoding and decoding of text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.sentencepiece_model import MARKER, PieceModel, build_tokenizer, piece_tokens
from tidepool.llm.wordwise import WordwiseEncoder

#: Words end at spaces alone; other white space belongs to a word's pieces.
AT_SPACES = np.ones(256, np.uint8)
AT_SPACES[ord(" ")] = 0


def _not_by_words(column: pa.Array) -> np.ndarray:
    """Texts with outer or repeated spaces or the marker itself, which pieces may join."""
    column = column.cast(pa.string()).fill_null("")
    found = pc.or_(pc.match_substring_regex(column, r"^ | $|  "), pc.match_substring(column, MARKER))
    return found.to_numpy(zero_copy_only=False)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> WordwiseEncoder:
    """An encoder equal to the SentencePiece model. Each distinct word is encoded once,
    where the model cannot tell (no character map, and pieces end before a space). It is
    kept, with the words it knows, for the next tasks of the same Python process."""
    parsed = PieceModel.parse(model)
    by_words = (not parsed.character_map and parsed.dummy_prefix and parsed.escape_spaces
                and parsed.byte_fallback
                and not any(MARKER in text[1:].lstrip(MARKER) for text, _, _ in parsed.pieces))
    return WordwiseEncoder(build_tokenizer(model), AT_SPACES,
                           apart=_not_by_words if by_words else lambda c: np.ones(len(c), bool))


def _restored(encoder: WordwiseEncoder, tokens: list[bytes], ids: list[list[int]], texts: list[bytes | None]) -> list[bool]:
    """Whether each list of ids decodes to its text. If the bytes of the pieces are those of
    the text after its first space, it does; the tokenizer decodes the others."""
    same = [b"".join([tokens[i] for i in own]) == b" " + text if text else not own
            for own, text in zip(ids, texts, strict=True)]
    others = [row for row, found in enumerate(same) if not found]
    decoded = encoder.tokenizer.decode_batch([ids[row] for row in others], skip_special_tokens=False)
    for row, text in zip(others, decoded, strict=True):
        same[row] = text.encode() == (texts[row] or b"")
    return same


def encode_pieces(docs: DataFrame, model: bytes, name: str = "ids", text_col: str = "text",
                  restored: str | None = None) -> DataFrame:
    """Add the token ids of every text (array<int>).

    ``model`` is the content of a SentencePiece model file. NULL and empty texts have no
    ids (an empty array). ``restored`` names a column that says whether the ids decode to
    the text again, found while the text is at hand. Existing columns of these names are
    replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # about a megabyte

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = piece_encoder(sent.value), piece_tokens(sent.value) if restored else []
        for texts in batches:
            parts, same = [], []
            for first, ids, bounds in encoder.encode(texts):
                parts.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32)))
                if restored:
                    plain = texts.slice(first, len(parts[-1])).cast(pa.binary()).to_pylist()
                    same += _restored(encoder, tokens, parts[-1].to_pylist(), plain)
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32())),
                 pa.array(same if restored else [None] * len(texts), pa.bool_())], ["ids", "restored"])

    out = docs.withColumn("_encoded", encoded(F.col(text_col))).withColumn(name, F.col("_encoded.ids"))
    return (out.withColumn(restored, F.col("_encoded.restored")) if restored else out).drop("_encoded")


def decode_pieces(docs: DataFrame, model: bytes, name: str = "decoded", ids_col: str = "ids") -> DataFrame:
    """Add the text that each list of ids stands for (NULL for NULL). White space at the
    ends and of any length comes back as the model's normaliser kept it."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = piece_encoder(sent.value).tokenizer
        for lists in batches:
            out = []
            for at in range(0, len(lists), 256):  # lists of Python numbers take much memory
                rows = lists.slice(at, 256).to_pylist()
                texts = tokenizer.decode_batch([row or [] for row in rows], skip_special_tokens=False)
                out.append(pa.array([None if row is None else t for row, t in zip(rows, texts, strict=True)],
                                    pa.string()))
            yield pa.concat_arrays(out) if out else pa.array([], pa.string())

    return docs.withColumn(name, decoded(F.col(ids_col)))
