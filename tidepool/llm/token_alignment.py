"""Aligning the tokens of two tokenizers over a corpus, and counting which ones overlap.

Both tokenizers cut the same bytes. Where tokens of both end together, a group ends; two
tokens are linked wherever their bytes overlap. Almost all groups are one token of each
with the same bytes, and which two those are is known beforehand from the vocabularies. So
these links are counted in a vector with one number for each token, and only the links of
other groups are counted as pairs, in a shuffle.

Words are handled once per block of documents: both tokenizers end a token at the end of
every word, so a word's groups do not depend on its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tidepool.llm.piece_encoding import AT_SPACES, _not_by_words, piece_encoder
from tidepool.llm.sentencepiece_model import piece_tokens
from tidepool.llm.tokens import EXACT, tokenize
from tidepool.llm.wordwise import WordMemory, WordwiseEncoder
from tidepool.session import run_dir

SENT_PAIRS = 4_000_000  # so many linked pairs, 64 MB, are sent to every task; more are joined to the blocks
KEPT_WORDS = 250_000  # words that each encoder remembers, about 15 MB
BLOCK_BYTES = 1 << 20  # text of one block, about; a longer text is one alone


class Vocabulary:
    """The bytes of every token, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_spans(self.start[ids], self.size[ids])]


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the spans, one span after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of each token of a byte-level vocabulary. Its entries write printable Latin-1
    characters as they are, and the other bytes, in order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    out = [b""] * tokenizer.get_vocab_size()
    for text, number in tokenizer.get_vocab().items():
        out[number] = bytes(byte.get(c, 0) for c in text)
    return out


class Vocabularies:
    """The tokens of a byte-level tokenizer (its JSON) and of a SentencePiece model."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Vocabulary(byte_level_tokens(Tokenizer.from_str(byte_level)))
        self.b = Vocabulary(piece_tokens(pieces))
        known = {t: i for i, t in reversed(list(enumerate(self.b.tokens)))}
        #: For each token of the first one, the token of the second with the same bytes, or -1.
        self.same = np.array([known.get(t, -1) for t in self.a.tokens])


@lru_cache(maxsize=1)
def encoders(byte_level: str, pieces: bytes) -> tuple[WordwiseEncoder, WordwiseEncoder]:
    """Encoders of text with one space put before it. They are kept, with the words they
    know, for the next tasks of the same Python process."""
    tokenizer = Tokenizer.from_str(byte_level)
    tokenizer.encode_special_tokens = True  # their strings are plain text here
    tokenizer.normalizer = normalizers.Prepend(" ")
    return WordwiseEncoder(tokenizer, AT_SPACES, _not_by_words), piece_encoder(pieces)


def forget_encoders() -> None:
    """Free the memory that encoding took in this Python process."""
    encoders.cache_clear()
    piece_encoder.cache_clear()
    pa.default_memory_pool().release_unused()


@dataclass
class Block:
    """Documents as lists of words, and the tokens of every distinct word.

    ``n_words`` has the number of words of each document in ``ids``, and ``words`` their
    places among the distinct ones. In tables, lists are bytes of little-endian 32-bit
    numbers: Spark takes far less memory for them than for arrays.
    """

    ids: list
    n_words: np.ndarray
    words: np.ndarray
    a: np.ndarray
    n_a: np.ndarray
    b: np.ndarray
    n_b: np.ndarray

    LISTS = ("n_words", "words", "a", "n_a", "b", "n_b")
    SCHEMA = "block long, ids array<long>, " + ", ".join(f"{name} binary" for name in LISTS)

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> Block:
        lists = {name: np.frombuffer(batch.column(name)[row].as_buffer(), "<i4") for name in cls.LISTS}
        return cls(batch.column("ids")[row].as_py() if "ids" in batch.schema.names else [], **lists)

    def record(self, number: int) -> pa.RecordBatch:
        lists = [pa.array([getattr(self, name).astype("<i4").tobytes()], pa.binary()) for name in self.LISTS]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([self.ids], pa.list_(pa.int64())), *lists],
                                          ["block", "ids", *self.LISTS])


def encode_block(pair: Vocabularies, both: tuple[WordwiseEncoder, ...], ids: list, texts: pa.Array) -> Block:
    """Encode some documents, each distinct word once."""
    parts, whole = list(tokenize(texts, AT_SPACES, EXACT)), _not_by_words(texts)
    sizes = np.concatenate([[0], np.cumsum([len(p.data) for p in parts])])
    data = b"".join(p.data.tobytes() for p in parts)
    start = np.concatenate([p.start + before for p, before in zip(parts, sizes, strict=False)])
    size = np.concatenate([p.end - p.start for p in parts])
    n_words = np.concatenate([np.diff(p.bounds) for p in parts])
    own = np.repeat(~whole, n_words)
    _, first, words = np.unique(np.concatenate([p.key for p in parts])[own], return_index=True, return_inverse=True)
    spans = zip(start[own][first].tolist(), (start + size)[own][first].tolist(), strict=True)
    distinct = [data[begin:end].decode() for begin, end in spans]
    n_words = np.where(whole, 0, n_words)
    words = np.insert(words, np.cumsum(n_words)[whole], len(distinct) + np.arange(whole.sum()))
    n_words[whole] = 1
    distinct += texts.filter(pa.array(whole)).to_pylist()
    if not distinct:
        none = np.empty(0, np.int32)
        return Block(ids, n_words, words, none, none, none, none)
    distinct, encoded = pa.array(distinct, pa.large_string()), []
    for encoder in both:
        found = [(own, np.diff(bounds)) for _, own, bounds in encoder.encode(distinct)]
        encoded += [np.concatenate(part).astype(np.int32) for part in zip(*found, strict=True)]
    a, n_a, b, n_b = encoded

    # Words whose bytes the two tokenizers do not both keep lose their tokens, and so do
    # the documents with such words.
    good = (n := _sums(pair.a.size[a], n_a)) == _sums(pair.b.size[b], n_b)
    left, right = (v.joined(x[np.repeat(good, k)]) for v, x, k in ((pair.a, a, n_a), (pair.b, b, n_b)))
    good[good] = _sums(left != right, n[good]) == 0
    lost = _sums(~good[words], n_words) > 0
    return Block(ids, np.where(lost, 0, n_words), words[np.repeat(~lost, n_words)], a[np.repeat(good, n_a)],
                 np.where(good, n_a, 0), b[np.repeat(good, n_b)], np.where(good, n_b, 0))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive stretches of these sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Links:
    """The overlapping tokens of a block's distinct words, in order.

    A link is ``regular`` if it is a group of its own, one token of each side, and the
    vocabularies tell which token the other one is.
    """

    def __init__(self, pair: Vocabularies, block: Block):
        self.a_ends, self.b_ends = np.cumsum(pair.a.size[block.a]), np.cumsum(pair.b.size[block.b])
        # Between two neighbouring token ends, of either side, lies one pair of tokens.
        ends = np.union1d(self.a_ends, self.b_ends)
        i, j = np.searchsorted(self.a_ends, ends), np.searchsorted(self.b_ends, ends)
        self.a, self.b = block.a[i], block.b[j]
        self.closes = (self.a_ends[i] == ends) & (self.b_ends[j] == ends)  # a group
        alone = self.closes & np.insert(self.closes, 0, True)[:-1]
        self.regular = alone & (pair.same[self.a] == self.b)
        self.group_ends = ends[self.closes]
        words = np.cumsum(_sums(pair.a.size[block.a], block.n_a))
        self.n = np.diff(np.searchsorted(ends, words, "right"), prepend=0)  # of each word


def group_texts(block: Block, links: Links) -> list[bytes]:
    """Each distinct word's groups, as ``a1,a2|b1;`` with the ids of both sides."""
    groups, begins = links.group_ends, np.insert(links.group_ends, 0, 0)
    own_a, own_b = np.searchsorted(groups, links.a_ends), np.searchsorted(groups, links.b_ends)
    place_a = np.arange(len(own_a)) + np.searchsorted(links.b_ends, begins[own_a], "right")
    place_b = np.arange(len(own_b)) + np.searchsorted(links.a_ends, groups[own_b], "right")
    ids, marks = np.empty(len(own_a) + len(own_b), np.int64), np.full(len(own_a) + len(own_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = block.a, block.b
    marks[place_a[links.a_ends == groups[own_a]]] = ord("|")
    marks[place_b[links.b_ends == groups[own_b]]] = ord(";")
    numbers = _numbers(int(ids.max(initial=0)).bit_length())
    data, ends = numbers.joined(ids), np.concatenate([[0], np.cumsum(numbers.size[ids])])
    data[ends[1:] - 1] = marks
    data, cuts = data.tobytes(), ends[np.concatenate([[0], np.cumsum(block.n_a + block.n_b)])].tolist()
    return [data[begin:end] for begin, end in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=4)
def _numbers(bits: int) -> Vocabulary:
    return Vocabulary([b"%d," % i for i in range(1 << bits)])


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens of every text, with how common its links are in the whole corpus.

    ``byte_level`` is the JSON of a byte-level tokenizer, ``pieces`` a SentencePiece model
    that puts a space before texts; the other one gets the same space. Returns one row per
    row of ``docs`` with its (integer) id and
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``: numbers of tokens, groups and links;
    ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``;
    ``n_best``: links with a token of the second tokenizer that no other token of the first
    is linked with more often;
    ``count_sum``: for all links together, how often their two tokens are linked.
    NULL and empty texts, and those whose bytes one of the tokenizers does not keep, have no
    tokens: zeros and an empty ``groups``. Equal rows count as often as they occur.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "token_alignment")
    files = spark.sparkContext.broadcast((byte_level, pieces))  # a few megabytes, like the next
    tokens = spark.sparkContext.broadcast(pair := Vocabularies(byte_level, pieces))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = encoders(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            for rows in np.split(np.arange(len(sizes)), 1 + np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES))):
                part = batch.slice(rows[0] if len(rows) else 0, len(rows))  # small parts, as texts are copied
                yield encode_block(tokens.value, both, part.column("id").to_pylist(), part.column("text")).record(number)
                number += 1
                pa.default_memory_pool().release_unused()
                for encoder in both:
                    if encoder.memory.words > KEPT_WORDS:
                        encoder.memory = WordMemory()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        pair = tokens.value
        regular = np.zeros(len(pair.same), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                block = Block.read(batch, row)
                links = Links(pair, block)
                times = np.repeat(np.bincount(block.words, minlength=len(block.n_a)), links.n)
                np.add.at(regular, links.a[links.regular], times[links.regular])
                other = ~links.regular & (times > 0)
                both, which = np.unique(links.a[other].astype(np.int64) << 32 | links.b[other], return_inverse=True)
                n = np.bincount(which, times[other]).astype(np.int64)
                yield _counts([batch.column("block")[row].as_py()] * len(both), both >> 32, both & 0xFFFFFFFF, n)
        seen = np.flatnonzero(regular)
        yield _counts([None] * len(seen), seen, pair.same[seen], regular[seen])

    def _counts(block, a, b, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                           pa.array(n, pa.int64())], ["block", "a", "b", "n"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(encode, Block.SCHEMA).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.drop("ids").mapInArrow(count, "block long, a int, b int, n long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.groupBy("a", "b").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # One number for each token of either vocabulary.
    regular, best = np.zeros(len(pair.a.tokens), np.int64), np.zeros(len(pair.b.tokens), np.int64)
    for b, n in pairs.groupBy("b").agg(F.max("n")).collect():
        best[b] = n
    known = np.flatnonzero(pair.same >= 0)
    with_same = spark.createDataFrame(pa.table({"a": known.astype(np.int32), "b": pair.same[known].astype(np.int32)}))
    for a, n in pairs.join(F.broadcast(with_same), ["a", "b"]).select("a", "n").collect():
        regular[a] = n
    both = (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("both")
    if pairs.count() <= SENT_PAIRS:
        table = pairs.select(both, "n").toArrow().sort_by("both")
        sent = table.column("both").to_numpy(), table.column("n").to_numpy()
        counted = blocks
    else:
        sent = None
        counts = (links.where("block IS NOT NULL").select("block", "a", "b").join(pairs, ["a", "b"])
                  .groupBy("block").agg(F.array_sort(F.collect_list(F.struct(both, "n"))).alias("counts")))
        # As a hash join, for which Spark need not sort the blocks.
        counted = blocks.join(counts.hint("shuffle_hash"), "block", "left")
    totals = spark.sparkContext.broadcast((regular, best, sent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        pair, (regular, best, sent) = tokens.value, totals.value
        for batch in batches:
            for row in range(len(batch)):
                block = Block.read(batch, row)
                links = Links(pair, block)
                n = regular[links.a]
                key, times = sent or _listed(batch.column("counts")[row])
                if len(key):
                    own = links.a[~links.regular].astype(np.int64) << 32 | links.b[~links.regular]
                    place = np.minimum(np.searchsorted(key, own), len(key) - 1)
                    n[~links.regular] = times[place]  # words of no document may find another number
                texts = group_texts(block, links)
                words, ends = block.words.tolist(), np.cumsum(block.n_words).tolist()
                groups = [b"".join([texts[w] for w in words[end - size:end]])[:-1]
                          for end, size in zip(ends, block.n_words.tolist(), strict=True)]
                of_words = [block.n_a, block.n_b, _sums(links.closes, links.n), links.n,
                            _sums(n == best[links.b], links.n), _sums(n, links.n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids, pa.int64()), *(pa.array(_sums(x[block.words], block.n_words)) for x in of_words),
                     pa.array(groups, pa.binary()).cast(pa.string())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    scored = counted.mapInArrow(
        score, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return scored.withColumnRenamed("id", id_col)


def _listed(counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    if not counts.is_valid:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return counts.values.field("both").to_numpy(), counts.values.field("n").to_numpy()
