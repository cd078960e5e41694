"""Adding up over all texts of a corpus: tables of fixed size, and counts of any rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tokens import FOLDED, SPACES, Tokens, tokenize

PARTS = 32
TASK_ROWS = 1_000_000  # distinct rows that a task holds before it passes counts on


def summed_table(docs: DataFrame, text_col: str, size: int,
                 add: Callable[[np.ndarray, pa.Array], None]) -> np.ndarray:
    """The sum of the tables that ``add(table, texts)`` fills, as ``size`` 64-bit integers.

    Each task fills one table for all of its texts; the tasks' tables are then added piece
    by piece in tasks again, and only the sum comes to the driver. No texts give zeros.
    """
    width = -(-size // PARTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(width * PARTS, np.int64)
        for batch in batches:
            add(table[:size], batch.column("text"))
        pieces = [(i, p.tobytes()) for i, p in enumerate(table.reshape(PARTS, width)) if p.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in pieces], pa.int64()),
                                          pa.array([p for _, p in pieces], pa.binary())], ["part", "sums"])

    def join(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in parts:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], ["part", "sums"])

    table = np.zeros((PARTS, width), np.int64)
    for part, sums in (docs.select(F.col(text_col).alias("text")).mapInArrow(fill, "part long, sums binary")
                       .groupBy("part").applyInArrow(join, "part long, sums binary").collect()):
        table[part] = np.frombuffer(sums, np.int64)
    return table.reshape(-1)[:size]


def tallied(docs: DataFrame, text_col: str, columns: list[str],
            read: Callable[[Tokens], tuple[np.ndarray, ...]], classes: np.ndarray = SPACES,
            values: np.ndarray = FOLDED) -> DataFrame:
    """How often each row that ``read`` gives for a slice of texts occurs in all of them: the
    ``columns`` and ``n``. The first array that ``read`` returns tells rows apart. ``classes``
    and ``values`` are those of ``tokenize``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in tokenize(batch.column("text"), classes, values):
                row, *own = read(part)
                held.append(_added([(row, *own, np.ones(len(row), np.int64))]))
                size += len(held[-1][0])
                if size > 2 * TASK_ROWS:
                    held = [_added(held)]
                    size = len(held[0][0])
                    if size > TASK_ROWS:
                        yield output(held.pop())
                        size = 0
        if held:
            yield output(_added(held))

    def output(rows: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in rows[1:]], [*columns, "n"])

    spec = ", ".join(f"{c} long" for c in columns)
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, f"{spec}, n long")
            .groupBy(*columns).agg(F.sum("n").alias("n")))


def _added(held: list[tuple]) -> tuple:
    """Rows with equal first values become one, and their last values are added up."""
    row, *values, n = (np.concatenate(c) for c in zip(*held, strict=True))
    order = np.argsort(row)
    new = np.ones(len(row), bool)
    new[1:] = row[order[1:]] != row[order[:-1]]
    first = np.flatnonzero(new)
    return row[order[first]], *(v[order[first]] for v in values), np.add.reduceat(n[order], first)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words, at most ``most``: all from a count on that a histogram of
    the counts' magnitudes gives, so that no task has to sort the words."""
    level = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)
