"""Finding stretches of text that repeat themselves, such as loops of a generator.

A run is a stretch of words that equals itself shifted by its period, and has at least
three periods. If a run's period is at least ``m`` words, then a block of ``m`` words that
starts at a multiple of ``m`` lies in it and occurs again one period later. So at every
scale m = 8, 16, 32, ... the blocks are compared with the words that follow them: the sum
of squared differences between block and words, for all distances at once, is a
convolution. It is computed exactly with a number-theoretic transform, and where it is
zero, the distance is tried as the period of a run around the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tidepool.llm.tokens import EXACT, Tokens, tokenize

#: Transforms of up to 2**20 values work modulo this prime, and a sum of 64 products of
#: two residues stays below 2**53, so floating-point matrix products are exact.
PRIME, ROOT = 7 * 2**20 + 1, 3
SMALL_BLOCK, LARGE_BLOCK = 8, 2**19
STEP = 64  # transforms are done as matrix products of at most this size
LEAST_WORDS, LEAST_PERIODS = 24, 3
PART = 1 << 17  # values that are transformed at once


def _residues(x: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 to 2**53 modulo the prime."""
    quotient = x * (1 / PRIME)
    np.floor(quotient, out=quotient)  # one too large or too small at most
    quotient *= PRIME
    x -= quotient
    np.add(x, PRIME, out=x, where=x < 0)
    np.subtract(x, PRIME, out=x, where=x >= PRIME)
    return x


@lru_cache(maxsize=64)
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``root ** (i * j)`` for a root of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    steps = [1]
    for _ in range(size - 1):
        steps.append(steps[-1] * root % PRIME)
    return np.array(steps, np.float64)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row (``size`` times too large if inverse)."""
    size = x.shape[-1]
    if size <= STEP:
        return _residues(x @ _powers(size, size, size, inverse))
    # Columns first, then rows, with a factor for each value between them.
    inner = size // STEP
    table = np.swapaxes(x.reshape(-1, STEP, inner), 1, 2)
    table = _residues(table @ _powers(STEP, STEP, STEP, inverse))
    table = _residues(table * _powers(size, inner, STEP, inverse))
    done = transform(np.swapaxes(table, 1, 2).reshape(-1, inner), inverse).reshape(-1, STEP, inner)
    return np.swapaxes(done, 1, 2).reshape(x.shape)


def equal_blocks(words: np.ndarray, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where blocks of ``m`` words seem to occur again: (starts, distances).

    Distances reach from ``m`` up to twice as far (from 1 for the smallest blocks, and as
    far as the words go for the largest ones). No true occurrence is missed; a few others
    are given too, as words are told apart by small numbers only.
    """
    n = len(words) // m
    # Numbers so small that no sum of their products reaches the prime.
    kinds = int(np.sqrt(PRIME / m))
    values = np.zeros((n + 3) * m)
    values[:len(words)] = words % np.uint64(kinds)
    squares = np.concatenate([[0], np.cumsum(values**2)])
    blocks = np.pad(values.reshape(-1, m), ((0, 0), (0, m)))
    shift = np.where(np.arange(2 * m) % 2, PRIME - 1.0, 1.0)  # moves a block by its own length
    windows = range(0 if m == SMALL_BLOCK else 1, n if m == LARGE_BLOCK else 2)
    count = max(1, PART // (2 * m))
    for first in range(0, n, count):
        starts = np.arange(first, min(n, first + count)) * m
        near = transform(blocks[first:first + len(starts) + 2])
        backwards = np.roll(near[:len(starts), ::-1], 1, axis=1)
        for away in windows:
            ahead = near[away:away + len(starts) + 1] if away < 2 else transform(
                blocks[first + away:first + away + len(starts) + 1])
            starts, backwards = starts[:len(ahead) - 1], backwards[:len(ahead) - 1]
            both = _residues(ahead[:-1] + ahead[1:] * shift)
            products = transform(_residues(backwards * both), inverse=True)[:, :m]
            products = _residues(products * float(pow(2 * m, -1, PRIME)))
            own = squares[starts + m] - squares[starts]
            there = starts[:, None] + (away * m + np.arange(m))
            block, distance = np.nonzero(own[:, None] + squares[there + m] - squares[there] == 2 * products)
            distance += away * m
            inside = (distance > 0) & (starts[block] + distance + m <= len(words))
            yield starts[block[inside]], distance[inside]


def _equal_words(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``distance`` further on;
    ``most`` at most."""
    count = np.zeros(len(at), np.int64)
    going, width = np.arange(len(at)), SMALL_BLOCK
    while len(going):
        steps = count[going, None] + np.arange(width)
        place = np.clip(at[going, None] + step * steps, 0, len(words) - 1)
        other = np.minimum(place + distance[going, None], len(words) - 1)
        same = (steps < most[going, None]) & (words[place] == words[other])
        run = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        count[going] += run
        going, width = going[run == width], min(2 * width, max(SMALL_BLOCK, PART // len(going)))
    return count


def _known(runs: np.ndarray, at: np.ndarray, distance: np.ndarray, m: int) -> np.ndarray:
    """Which repeated blocks lie in a run found before whose period divides their distance."""
    if not len(runs):
        return np.zeros(len(at), bool)
    order = np.argsort(runs[:, 0], kind="stable")
    start, length, period = runs[order].T
    last = np.searchsorted(start, at, "right") - 1
    run = np.maximum(last, 0)
    return (last >= 0) & (at + m + distance <= start[run] + length[run]) & (distance % period[run] == 0)


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs in the words of several texts, as rows (start, length, period) in order.

    ``bounds[i]:bounds[i + 1]`` are the words of the i-th text. A run has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times its smallest period, lies in one text,
    and cannot be made longer.
    """
    runs, m, sizes = np.empty((0, 3), np.int64), SMALL_BLOCK, np.diff(bounds)
    while m <= LARGE_BLOCK:
        # Texts too short for a period of this scale are left out.
        large = np.flatnonzero(sizes >= LEAST_PERIODS * m)
        if not len(large):
            break
        ends = np.cumsum(sizes[large])
        moved = np.repeat(bounds[large] - ends + sizes[large], sizes[large])  # from places here to places in ``words``
        here = words[np.arange(ends[-1]) + moved]
        for at, distance in equal_blocks(here, m):
            text = np.searchsorted(ends, at, "right")
            own = (at + distance + m <= ends[text]) & ~_known(runs, at + moved[at], distance, m)
            own[own] = _equal_words(here, at[own], distance[own], 1, np.full(own.sum(), m)) == m
            # Of neighbouring blocks that occur again at one distance, the first one leads to their run.
            order = np.flatnonzero(own)[np.lexsort((at[own], distance[own]))]
            follows = (np.diff(at[order]) == m) & (np.diff(distance[order]) == 0) & (np.diff(text[order]) == 0)
            own = order[np.insert(~follows, 0, True)[:len(order)]]
            at, distance, text = at[own], distance[own], text[own]
            ahead = _equal_words(here, at, distance, 1, ends[text] - at - distance)
            back = _equal_words(here, at - 1, distance, -1, at - ends[text] + sizes[large][text])
            length = back + ahead + distance
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
            runs = np.concatenate([runs, np.stack([at - back + moved[at], length, distance], 1)[long]])
            # The same stretch also repeats at multiples of its period.
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.insert((runs[1:, :2] != runs[:-1, :2]).any(axis=1), 0, True)] if len(runs) else runs
        m *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(part: Tokens, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, of every run only the first period."""
    change = np.zeros(len(part.key) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    text = part.text[kept]
    spaced = np.append(text[1:] == text[:-1], False)[:len(kept)]  # another word of the text follows
    sizes = part.end[kept] - part.start[kept] + spaced
    ends = np.cumsum(sizes)
    data = part.data[np.minimum(np.arange(sizes.sum()) + np.repeat(part.start[kept] - ends + sizes, sizes), len(part.data) - 1)]
    data[ends[spaced] - 1] = ord(" ")
    bounds = np.concatenate([[0], ends])[np.searchsorted(kept, part.bounds)]
    return pa.StringArray.from_buffers(part.n_texts, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find every text's runs of repeated words and cut each down to its first period.

    Words are parted by ASCII white space and compared as written. Adds ``runs``, an array
    of (start, length, period) in words, ordered by start and period, and ``collapsed``, the
    remaining words joined by one space; existing columns of these names are replaced.
    NULL, empty and blank texts have no runs and an empty ``collapsed``.
    """
    others = docs.drop("runs", "collapsed")
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    schema = StructType([*others.schema]).add("runs", ArrayType(run)).add("collapsed", StringType())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tokenize(batch.column(text_col), values=EXACT):
                runs = periodic_runs(part.key, part.bounds)
                rest = _without_repeats(part, runs)
                text = np.searchsorted(part.bounds, runs[:, 0], "right") - 1
                runs[:, 0] -= part.bounds[text]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                bounds = np.searchsorted(text, np.arange(part.n_texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(part.first, part.n_texts).columns, pa.ListArray.from_arrays(bounds, fields), rest],
                    schema.names)

    return others.mapInArrow(collapse, schema)
