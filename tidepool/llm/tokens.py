"""Splitting and hashing the words of many texts at once with numpy.

The operators of this package run over whole corpora inside Arrow batches. A loop over
words in Python costs about a microsecond per word; here the bytes of a few hundred texts
are handled together, so a word costs a few dozen nanoseconds. Words are known by 64-bit
hashes: two of ten million different words share one with a chance of about 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts are handled in slices of about this size; a longer text alone

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result (splitmix64's last steps)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


FOLDED, EXACT = _byte_values(True), _byte_values(False)

#: Byte classes; a token is a run of bytes of one class, and class 0 separates.
SPACES = np.ones(256, np.uint8)
SPACES[[9, 10, 11, 12, 13, 32]] = 0
#: Letters (with every byte of a non-ASCII character), digits and other signs apart.
KINDS = SPACES * 3
KINDS[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = 1
KINDS[ord("0"):ord("9") + 1] = 2

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Tokens:
    """The tokens of texts ``first`` to ``first + n_texts - 1`` of a batch, in order.

    ``bounds[i]:bounds[i + 1]`` are the tokens of the i-th text; ``start`` and ``end`` are
    byte positions in ``data``.
    """

    first: int
    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each token, its text's number within the slice."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and the offset of each text (NULL counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def tokenize(column: pa.Array, classes: np.ndarray = SPACES, values: np.ndarray = FOLDED,
             characters: bool = False) -> Iterator[Tokens]:
    """Yield the hashed tokens of a text column, slice by slice; every text is in one slice.

    ``classes`` says which bytes form a token (``SPACES``: whatever white space separates);
    ``values`` says which bytes count as equal (``FOLDED``: A-Z as a-z). With ``characters``,
    each character of a script written without spaces is a token of its own.
    """
    data, offsets = text_bytes(column)
    n, lo = len(offsets) - 1, 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        own = offsets[lo:hi + 1] - offsets[lo]
        yield _slice(lo, data[offsets[lo]:offsets[hi]], own, classes, values, characters)
        lo = hi


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters of Chinese, Japanese, Thai, Lao, Burmese and Khmer begin and end, and
    which of them are punctuation."""
    at = np.flatnonzero(data >= 0xE0)
    lead, second, third = data[at], data[at + 1], data[at + 2]
    wide = (lead == 0xEF) & ((second == 0xBC) | (second == 0xBD))  # full-width forms
    sign = (lead == 0xE3) & (second == 0x80) & ~np.isin(third, [0x85, 0x86, 0x87])
    sign |= wide & (second == 0xBC) & ((third < 0x90) | ((third > 0x99) & (third < 0xA1)) | (third > 0xBA))
    sign |= wide & (second == 0xBD) & ((third == 0x80) | ((third > 0x9A) & (third < 0xA6)))
    own = ((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB))
    own |= (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    own |= wide | ((lead == 0xEF) & (second >= 0xA4) & (second <= 0xAB)) | ((lead == 0xF0) & (second >= 0xA0))
    return at[own], (at + np.where(lead >= 0xF0, 4, 3))[own], sign[own]


def _slice(first, data, offsets, classes, values, characters=False) -> Tokens:
    size = len(data)
    kind = classes[data]
    edge = np.ones(size + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:size])
    edge[offsets] = True
    inside = kind != 0
    if characters:
        begin, close, sign = _unspaced(data)
        edge[begin] = edge[close] = True
        inside[(begin[sign, None] + np.arange(3)).ravel()] = False
    start = np.flatnonzero(edge[:-1] & inside)
    end = np.flatnonzero(edge[1:] & inside) + 1
    power, inverse = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[data] * power[:size], out=sums[1:])
    key = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Tokens(first, len(offsets) - 1, data, start, end, key,
                  np.searchsorted(start, offsets))


def windows(keys: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` tokens that lie within one text, and their bounds.

    A text with fewer tokens, but at least one, gives one run: its whole sequence.
    """
    count = np.diff(bounds)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    new = np.concatenate([[0], np.cumsum(n)])
    if not len(keys):
        return np.empty(0, np.uint64), new
    at = np.arange(new[-1]) - np.repeat(new[:-1] - bounds[:-1], n)
    last = np.repeat(bounds[1:], n)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        place = at + k
        there = place < last
        out = mix(out * BASE + np.uint64(k + 1)) if k else out
        out += np.where(there, keys[np.minimum(place, len(keys) - 1)], np.uint64(0))
    return mix(out), new


def grouped_unique(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each text in ascending order, and their bounds."""
    parts = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else keys), np.concatenate([[0], np.cumsum(sizes)])
