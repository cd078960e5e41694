"""Token ids in files of which a reader decompresses only the documents it asks for.

A file is a row of independent zstandard frames of a few dozen documents each, followed
by two frames that zstandard decoders skip: the documents' index and, last, the seek table
of the zstandard seekable format with a checksum for each frame. A frame's content is its
documents' number, ids and token counts (64-bit each) and the tokens (unsigned 32-bit),
all little-endian.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.blocks import block_count, block_of, block_starts
from tidepool.llm.wordwise import word_encoder

#: Numbers that the zstandard seekable format lays down.
SEEK_TABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
INDEX = 0x184D2A50  # the first of the frame types that decoders skip

FRAME_TOKENS = 1 << 16
MISSING_ID = -2**63  # stands for a NULL id


class TokenFileWriter:
    """Writes documents, given in ascending order of ids, to an open binary file."""

    def __init__(self, out, frame_tokens: int = FRAME_TOKENS, level: int = 3):
        self.out, self.frame_tokens = out, frame_tokens
        self.packer = zstandard.ZstdCompressor(level=level)
        self.ids: list[int] = []
        self.held: list[np.ndarray] = []
        self.waiting = self.written = 0  # tokens
        self.frames: list[tuple[int, int, int]] = []  # packed size, size, checksum
        self.index: list[tuple[int, int, int]] = []  # first id, last id, tokens before

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self.ids.append(MISSING_ID if doc_id is None else doc_id)
        self.held.append(tokens)
        self.waiting += len(tokens)
        if self.waiting >= self.frame_tokens:
            self._flush()

    def _flush(self) -> None:
        sizes = [len(t) for t in self.held]
        data = b"".join([struct.pack("<q", len(sizes)), np.array(self.ids, "<i8").tobytes(),
                         np.array(sizes, "<i8").tobytes(), *(t.astype("<u4").tobytes() for t in self.held)])
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.index.append((self.ids[0], self.ids[-1], self.written))
        self.written += self.waiting
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.ids, self.held, self.waiting = [], [], 0

    def close(self) -> None:
        if self.ids:
            self._flush()
        index = np.array(self.index, "<i8").tobytes()
        self.out.write(struct.pack("<II", INDEX, len(index)) + index)
        entries = [*self.frames, (len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack("<III", *entry) for entry in entries)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE))


class TokenFileReader:
    """Reads a token file; only the end of the file and the frames asked for are read."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        count, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file: it has no seek table")
        table = self._read(size - 9 - 12 * count, 12 * count)
        self.frames = list(struct.iter_unpack("<III", table))
        self.starts = np.concatenate([[0], np.cumsum([f[0] for f in self.frames])])
        index = self._read(int(self.starts[count - 1]) + 8, self.frames[-1][0] - 8)
        self.index = np.frombuffer(index, "<i8").reshape(-1, 3)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def frame(self, number: int) -> Iterator[tuple[int | None, np.ndarray]]:
        """The documents of one frame; a damaged frame raises ValueError."""
        packed, size, checksum = self.frames[number]
        data = zstandard.ZstdDecompressor().decompress(
            self._read(int(self.starts[number]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        n = struct.unpack_from("<q", data)[0]
        ids, sizes = np.frombuffer(data, "<i8", 2 * n, 8).reshape(2, n)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.frombuffer(data, "<u4", ends[-1], 8 + 16 * n)
        for i in range(n):
            yield None if ids[i] == MISSING_ID else int(ids[i]), tokens[ends[i]:ends[i + 1]]

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        for number in range(len(self.index)):
            yield from self.frame(number)

    def document(self, doc_id: int) -> list[np.ndarray]:
        """The tokens of every document with this id (none, one, or more if ids repeat)."""
        near = np.flatnonzero((self.index[:, 0] <= doc_id) & (doc_id <= self.index[:, 1]))
        return [tokens for number in near for own, tokens in self.frame(int(number)) if own == doc_id]


@dataclass(frozen=True)
class TokenFile:
    path: str
    block: int
    documents: int
    tokens: int


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> list[TokenFile]:
    """Encode every text, append ``end_id``, and write files in ascending order of ids.

    ``tokenizer`` is the JSON of a tokenizer that fits ``word_encoder``.
    ``folder`` is a new folder on storage that all executors reach (a path or URI that
    Arrow's file systems know). Each file holds one block of consecutive ids (NULL first,
    equal ids by text) and gets its name when it is complete, so a task that is run again
    only replaces it with the same content. NULL texts count as empty. Returns one entry
    per file, in order; an empty table gives none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(MISSING_ID))
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    n = block_count(docs.sparkSession)
    starts = block_starts(rows, "key", n)
    placed = (rows.withColumn("block", block_of("key", starts)).repartition(n // 4, "block")
              .sortWithinPartitions("block", "key", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        encode, block, done = word_encoder(sent.value), None, []

        def finish() -> None:
            writer.close()
            writer.out.close()
            path = posixpath.join(root, f"tokens-{block:06d}.zst")
            target.move(partial, path)
            done.append((posixpath.join(folder, f"tokens-{block:06d}.zst"), block, documents, tokens))

        for batch in batches:
            blocks, keys = batch.column("block").to_numpy(), batch.column("key").to_numpy()
            for first, ids, bounds in encode.encode(batch.column("text")):
                for i in range(len(bounds) - 1):
                    if blocks[first + i] != block:
                        if block is not None:
                            finish()
                        block, documents, tokens = int(blocks[first + i]), 0, 0
                        partial = posixpath.join(root, f".{block:06d}-{uuid.uuid4().hex}")
                        writer = TokenFileWriter(target.open_output_stream(partial))
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))
                    writer.add(int(keys[first + i]), own)
                    documents, tokens = documents + 1, tokens + len(own)
        if block is not None:
            finish()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)],
                                             ["path", "block", "documents", "tokens"])

    files = placed.mapInArrow(write, "path string, block long, documents long, tokens long").collect()
    return sorted((TokenFile(*f) for f in files), key=lambda f: f.block)


def read_token_files(spark, files: list[TokenFile]) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers)."""
    before, listed = 0, []
    for f in files:
        listed.append((f.path, before))
        before += f.tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                source, name = fs.FileSystem.from_uri(path)
                rows = []
                with source.open_input_file(name) as opened:
                    for doc_id, tokens in TokenFileReader(opened):
                        rows.append((doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
                        start += len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(listed, "path string, start long")
    return (table.repartition(max(1, len(listed)), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
