"""Near-duplicate documents: similarity sketches, banding, and exact confirmation.

A document is the set of its word shingles. Its sketch places the hashed shingles into
bins, in rounds with a new hash each, until every bin holds a value; a round after the
first ones addresses one bin with all shingles, so no bin can stay empty. Two sketches
agree in a bin as often as their sets overlap. Documents whose sketches agree in a whole
band of bins meet in a bucket, and there the links are confirmed on the full sets.

What keeps large groups cheap:

- documents with equal sets are one node from the start;
- buckets with the same members are looked at once;
- inside a bucket a search over linked documents compares each one only with those not
  reached yet, and reports one link for each document reached, never all pairs;
- a bucket with too many shingles for one task is cut into blocks, and every two blocks
  meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.tokens import grouped_unique, mix, tokenize, windows
from tidepool.session import shared_dir

BANDS = 32
MISSED = 1e-4  # chance that a pair right at the threshold shares no bucket
CELL_SHINGLES = 1_000_000  # shingles that one confirming step holds in memory
UNFILLED = np.uint64(2**64 - 1)


def band_rows(percent: int, bands: int = BANDS) -> int:
    """Bins in a band: as many as keep the chance of a missed link below ``MISSED``."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** bands <= MISSED:
        rows += 1
    return rows


def sketch(keys: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set ``keys[bounds[i]:bounds[i + 1]]``.

    Round r < ``bins`` puts each key into a bin of its hash's choice, round ``bins + b``
    puts every key into bin b; a bin keeps its smallest (round, hash). Rounds are done in
    doubling runs and only for sets that still have an empty bin: later rounds cannot
    change a bin that is filled. ``bins`` is a power of two. An empty set stays unfilled.
    """
    n = len(bounds) - 1
    table = np.full(n * bins, UNFILLED)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    done, step = 0, 1
    while done < 2 * bins and len(keys):
        rounds = np.arange(done, min(done + step, 2 * bins), dtype=np.uint64)
        hashed = mix(keys[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        place = (hashed & np.uint64(bins - 1)).astype(np.int64)
        fixed = rounds >= bins
        place[fixed] = (rounds[fixed].astype(np.int64) - bins)[:, None]
        value = (rounds << np.uint64(54))[:, None] | (hashed >> np.uint64(10))
        np.minimum.at(table, (owner * bins + place).ravel(), value.ravel())
        done, step = int(rounds[-1]) + 1, max(1, int(rounds[-1]) + 1)
        open_sets = (table.reshape(n, bins) == UNFILLED).any(axis=1)
        keep = open_sets[owner]
        keys, owner = keys[keep], owner[keep]
    return table.reshape(n, bins)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct shingle hashes and bounds for each slice of a text column."""
    for part in tokenize(column):
        yield part.first, *grouped_unique(*windows(part.key, part.bounds, width))


def set_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def links(keys: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect just what all links between these sets would connect.

    Sets x and y are linked if 100 * |x and y| >= percent * |x or y|. Starting anywhere,
    each set reached is compared with all sets not reached yet.
    """
    sizes = np.diff(bounds)
    universe, ids = np.unique(keys, return_inverse=True)
    marked = np.zeros(len(universe), np.int64)
    waiting, found, stack = np.arange(len(sizes)), [], []
    rest = ids
    while len(waiting):
        if not stack:
            stack.append(int(waiting[0]))
            rest, waiting = rest[sizes[waiting[0]]:], waiting[1:]
            continue
        at = stack.pop()
        own = ids[bounds[at]:bounds[at + 1]]
        marked[own] = 1
        starts = np.concatenate([[0], np.cumsum(sizes[waiting])])
        both = np.add.reduceat(marked[rest], starts[:-1])
        marked[own] = 0
        near = 100 * both >= percent * (sizes[at] + sizes[waiting] - both)
        if near.any():
            reached = waiting[near].tolist()
            found += [(at, other) for other in reached]
            stack += reached
            rest, waiting = rest[np.repeat(~near, sizes[waiting])], waiting[~near]
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80, bands: int = BANDS) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` percent.

    Words are separated by ASCII white space, with A-Z as a-z. A text with fewer than
    ``width`` words has its whole sequence as its one shingle. Returns one row for each
    input row: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that can be
    reached over links, itself included) and ``kept`` (it is that smallest one).

    Texts that are NULL or without words are linked with nothing. Rows with equal text are
    linked, also if they repeat an id. A NULL id counts only where a group has no other:
    then ``component_id`` is NULL and ``kept`` is true. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    rows = band_rows(percent, bands)
    bins = 1 << (bands * rows - 1).bit_length()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = plain.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, bounds in shingle_sets(batch.column("text"), width):
                sizes = np.diff(bounds)
                values = sketch(keys, bounds, bins)[:, :bands * rows].reshape(-1, bands, rows)
                bucket = np.zeros(values.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    bucket = mix(bucket + values[:, :, k])
                lists = pa.ListArray.from_arrays(
                    np.arange(0, bucket.size + 1, bands, dtype=np.int32), bucket.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(set_keys(keys, bounds), mask=sizes == 0), lists],
                    ["id", "n", "set_key", "buckets"])

    described = plain.mapInArrow(
        describe, f"id {id_type}, n long, set_key long, buckets array<long>").checkpoint()
    sets = (described.where("n > 0").groupBy("set_key")
            .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("buckets").alias("buckets")))
    root = connected_components(_confirmed(plain, sets, width, percent))
    named = sets.select("set_key", "id").join(root.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("root", F.coalesce("root", "set_key")).select("set_key", "root", "id")
    smallest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "root").select("set_key", "component_id")
    out = described.select("id", "n", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def _confirmed(plain: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between set keys that share a bucket, confirmed on the full shingle sets."""
    members = sets.select("set_key", "id", "n", F.explode("buckets").alias("bucket"))
    shared = (members.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("weight"),
                   F.bit_xor(F.xxhash64("set_key")).alias("who"))
              .where("size > 1")
              .groupBy("size", "weight", "who").agg(F.min("bucket").alias("bucket"))
              .select("bucket", F.ceil(F.col("weight") * 2 / CELL_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own)
    cells = F.when(F.col("blocks") <= 2, F.array(F.xxhash64("bucket"))).otherwise(
        F.transform(others, lambda k: F.xxhash64("bucket", F.least(k, own), F.greatest(k, own))))
    placed = members.join(shared, "bucket").select("set_key", "id", F.explode(cells).alias("cell"))
    texts = placed.join(plain.withColumnRenamed("id", "text_id"),
                        F.col("id").eqNullSafe(F.col("text_id"))).select("cell", "set_key", "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            parts = list(shingle_sets(table["text"], width))
            keys = np.concatenate([k for _, k, _ in parts])
            sizes = np.concatenate([np.diff(b) for _, _, b in parts])
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            name, cell = set_keys(keys, bounds), table["cell"].to_numpy()
            expected = table["set_key"].to_numpy()
            pairs = []
            edges = np.flatnonzero(np.diff(cell)) + 1
            for a, b in zip([0, *edges], [*edges, len(cell)], strict=True):
                rows = np.arange(a, b)[name[a:b] == expected[a:b]]  # not another text of a repeated id
                _, first = np.unique(name[rows], return_index=True)
                rows = rows[first]
                if len(rows) > 1:
                    own_keys = np.concatenate([keys[bounds[r]:bounds[r + 1]] for r in rows])
                    own_bounds = np.concatenate([[0], np.cumsum(sizes[rows])])
                    pairs += [(name[rows[x]], name[rows[y]]) for x, y in links(own_keys, own_bounds, percent)]
            found = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (texts.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(confirm, "a long, b long"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))  # where the last group begins
        if last or (held and held[-1].column(key)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
