"""Document fingerprints from prefix polynomial hashes.

For a text's code points c, the prefix array holds sum(c[j] * B**j for j < i) modulo a
prime. The difference of two entries, divided by a power of B, is the hash of the span
between them wherever it stands, so any two spans are compared in constant time and the
longest common extension of two positions is found by binary search.

A fingerprint keeps such span hashes for a fixed ladder of lengths, from the front and
from the back, and the hash of the whole text. Two fingerprints alone then tell, again by
binary search, how much two texts have in common at both ends.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.blocks import block_count, block_number, block_of, block_starts

PRIME = np.uint64(2**31 - 1)
BASES = (np.uint64(1_000_003), np.uint64(754_974_721))
STEP = 1.125  # each length of the ladder is about this many times the one before


def _ladder() -> np.ndarray:
    out = [1]
    while out[-1] < 2**40:
        out.append(max(out[-1] + 1, int(out[-1] * STEP)))
    return np.array(out, np.int64)


LADDER = _ladder()
_tables = [[np.ones(1, np.uint64), np.ones(1, np.uint64)] for _ in BASES]


def _grown(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo the prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(int(base), len(out), int(PRIME))) % PRIME])
    return out


def _powers(which: int, size: int) -> list[np.ndarray]:
    if len(_tables[which][0]) < size:
        base = int(BASES[which])
        _tables[which] = [_grown(base, size), _grown(pow(base, -1, int(PRIME)), size)]
    return _tables[which]


class PrefixHashes:
    """Prefix arrays of one text; positions count code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = []
        for which in range(len(BASES)):
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * _powers(which, len(codes) + 1)[0][:len(codes)] % PRIME, out=sums[1:])
            self.sums.append(sums)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """62-bit hashes of the spans ``start[i]:end[i]``, the same wherever a span stands."""
        out = np.zeros(len(start), np.uint64)
        for which, sums in enumerate(self.sums):
            inverse = _powers(which, self.length + 1)[1]
            out = (out << np.uint64(31)) | ((sums[end] - sums[start]) % PRIME * inverse[start] % PRIME)
        return out

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        a, b = np.array([start]), np.array([other_start])
        return bool(self.spans(a, a + length)[0] == other.spans(b, b + length)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the two positions on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


@dataclass(frozen=True)
class Fingerprint:
    """Length, whole hash, and 24-bit hashes of the ladder's lengths from front and back."""

    length: int
    whole: int
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        hashes = PrefixHashes(text)
        n = hashes.length
        sizes = LADDER[:np.searchsorted(LADDER, n, "right")]
        zero = np.zeros(len(sizes), np.int64)
        spans = hashes.spans(np.concatenate([[0], zero, n - sizes]),
                             np.concatenate([[n], sizes, zero + n]))
        short = (spans[1:] & np.uint64(0xFFFFFF)).astype(np.uint32)
        return cls(n, int(spans[0]), short[:len(sizes)], short[len(sizes):])

    def __str__(self) -> str:
        three = np.concatenate([self.front, self.back]).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        return f"{self.length:x}.{self.whole:016x}.{base64.b64encode(three.tobytes()).decode()}"

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        length, whole, rest = text.split(".")
        three = np.frombuffer(base64.b64decode(rest), np.uint8).reshape(-1, 3)
        short = np.pad(three, ((0, 0), (0, 1))).reshape(-1).view("<u4")
        return cls(int(length, 16), int(whole, 16), short[:len(short) // 2], short[len(short) // 2:])

    def likeness(self, other: Fingerprint) -> float:
        """The share of the longer text that agrees at the front and the back, rounded down
        to the ladder: 1 for equal texts, near 0 for unrelated ones."""
        if (self.length, self.whole) == (other.length, other.whole):
            return 1.0
        common = _agreeing(self.front, other.front) + _agreeing(self.back, other.back)
        return min(common, self.length, other.length) / max(self.length, other.length)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle - 1] == b[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return int(LADDER[low - 1]) if low else 0


def likeness(a: str, b: str) -> float:
    """How alike two texts are, from their fingerprints' strings alone."""
    return Fingerprint.parse(a).likeness(Fingerprint.parse(b))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``id, text, block, guest`` laid out so that each row's successor follows it.

    The order is descending id (NULL last), equal ids by text; the first row follows the
    last. Rows are dealt out in blocks of consecutive ids; the first row of each block is
    sent to the block before it as well, as a guest.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    n = block_count(docs.sparkSession)
    starts = block_starts(rows, "key", n)
    heads = sorted(r["head"] for r in rows.groupBy(block_of("key", starts).alias("b"))
                   .agg(F.max("key").alias("head")).collect())  # one number per block
    before = heads[1:] + heads[:1]  # the block that ends just before each head
    targets = {head: block_number(other, starts) for head, other in zip(heads, before, strict=True)}
    guests = docs.sparkSession.createDataFrame(list(targets.items()), "key long, target int")
    own = F.struct(block_of("key", starts).alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("target").alias("block"), F.lit(True).alias("guest"))
    places = F.when(F.col("target").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (rows.join(F.broadcast(guests), "key", "left")
            .select("id", "key", "text", F.explode(places).alias("at"))
            .select("id", "key", "text", "at.block", "at.guest")
            .repartition(n // 4, "block")
            .sortWithinPartitions("block", "guest", F.desc("key"), "text"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text after an edit that replaces its last third.

    The last ``n_chars // 3`` code points give way to the first ones of the next document
    in descending order of ids (as many, or all it has). ``near_edited`` and ``near_next``
    are the likeness of the text to its edited form and to the next document. One row for
    each input row; NULL texts count as empty, and an empty text equals its edited form.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row whose successor has not come yet
        for batch in batches:
            out, ids = [], batch.column("id")
            for i, (text, block, guest) in enumerate(zip(
                    batch.column("text").to_pylist(), batch.column("block").to_pylist(),
                    batch.column("guest").to_pylist(), strict=True)):
                if guest and waiting is None:
                    continue
                text = text or ""
                mark = Fingerprint.of(text)
                if waiting is not None and waiting[3] == block:
                    out.append(_edited(*waiting[:3], text, mark))
                waiting = None if guest else (ids[i].as_py(), text, mark, block)
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t or ids.type) for c, t in zip(columns, types, strict=True)], names)

    spec = f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, " \
           "edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id_col, text_col).mapInArrow(judge, spec).withColumnRenamed("id", id_col)


def _edited(doc_id, text: str, mark: Fingerprint, following: str, following_mark: Fingerprint) -> tuple:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[:cut]
    other = Fingerprint.of(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            str(mark), str(other), mark.likeness(other), mark.likeness(following_mark))
