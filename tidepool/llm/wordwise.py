"""Encoding texts with a tokenizer that treats each word by itself, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidepool.llm.tokens import EXACT, SPACES, tokenize

KEPT_WORDS = 1_500_000  # words whose ids are kept, about 50 MB; beyond it the memory starts afresh
RECENT_WORDS = 50_000
BETWEEN = "\x01"  # parts words that are encoded together; no word that holds it is
TOGETHER = 256


class WordMemory:
    """Lists of token ids by 64-bit key, in a few flat arrays.

    New keys go to a small sorted table, which is merged into the large one when it has
    grown, so a lookup is two binary searches and learning does not copy everything.
    """

    def __init__(self):
        self.tables = [(np.empty(0, np.uint64), np.empty(0, np.int32)) for _ in range(2)]
        self.start, self.size = np.empty(1024, np.int64), np.empty(1024, np.int32)
        self.ids = np.empty(1024, np.uint32)
        self.words = self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        for known, place in self.tables:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out = np.where(known[at] == keys, place[at], out)
        return out

    def add(self, keys: np.ndarray, lists: list[list[int]]) -> None:
        """Learn new keys, given in ascending order."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))
        places = np.arange(self.words, self.words + len(keys))
        self.start = _put(self.start, self.words, self.used + np.cumsum(sizes) - sizes)
        self.size = _put(self.size, self.words, sizes)
        self.ids = _put(self.ids, self.used, ids)
        self.words, self.used = self.words + len(keys), self.used + len(ids)
        self.tables[1] = _merged(self.tables[1], (keys, places.astype(np.int32)))
        if len(self.tables[1][0]) > RECENT_WORDS:
            self.tables = [_merged(*self.tables), (np.empty(0, np.uint64), np.empty(0, np.int32))]

    def join(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, and where each word's begin and end."""
        sizes = self.size[places]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.start[places] - ends[:-1], sizes)], ends


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.empty(at + 2 * len(values), array.dtype)])
    array[at:at + len(values)] = values
    return array


def _merged(a: tuple, b: tuple) -> tuple:
    at = np.searchsorted(a[0], b[0])
    return np.insert(a[0], at, b[0]), np.insert(a[1], at, b[1])


class WordwiseEncoder:
    """Token ids of whole texts, equal to ``tokenizer.encode(text)`` for each.

    Fits tokenizers whose ids for a text are those of its words in a row. ``classes`` says
    at which bytes words end. Texts for which ``apart`` is true are encoded as a whole.
    Batches use as many threads as the tokenizers library is allowed.
    """

    def __init__(self, tokenizer: Tokenizer, classes: np.ndarray = SPACES,
                 apart: Callable[[pa.Array], np.ndarray] | None = None):
        self.tokenizer, self.classes, self.apart = tokenizer, classes, apart
        self.memory = WordMemory()
        self.between = self._ids([f"{BETWEEN} {BETWEEN}"])[0]
        self.between = self.between[:len(self.between) // 2]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of single words; many are encoded in one text, which saves most of the cost."""
        gap, last = len(self.between), self.between[-1]
        odd = [i for i, w in enumerate(words) if BETWEEN in w]
        plain = [w for w in words if BETWEEN not in w] if odd else words
        out: list[list[int]] = []
        groups = [plain[i:i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for ids in self._ids([f" {BETWEEN} ".join(g) + f" {BETWEEN}" for g in groups]):
            begin = 0
            while begin < len(ids):
                end = ids.index(last, begin)
                out.append(ids[begin:end + 1 - gap])
                begin = end + 1
        for i, ids in zip(odd, self._ids([words[i] for i in odd]), strict=True):
            out.insert(i, ids)
        return out

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each slice of the column: its first row, all ids, and each text's bounds in them."""
        alone = np.zeros(len(column), bool) if self.apart is None else self.apart(column)
        for part in tokenize(column, self.classes, EXACT):
            if self.memory.words > KEPT_WORDS:
                self.memory = WordMemory()
            keys, first, which = np.unique(part.key, return_index=True, return_inverse=True)
            places = self.memory.find(keys)
            new = np.flatnonzero(places < 0)
            if len(new):
                data = part.data.tobytes()
                spans = zip(part.start[first[new]].tolist(), part.end[first[new]].tolist(), strict=True)
                self.memory.add(keys[new], self._word_ids([data[a:b].decode() for a, b in spans]))
                places = self.memory.find(keys)
            ids, ends = self.memory.join(places[which])
            bounds = ends[part.bounds]
            rows = np.flatnonzero(alone[part.first:part.first + part.n_texts])
            if len(rows):
                pieces = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                texts = [column[part.first + int(i)].as_py() or "" for i in rows]
                for i, own in zip(rows, self._ids(texts), strict=True):
                    pieces[i] = np.array(own, np.uint32)
                ids = np.concatenate(pieces)
                bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
            yield part.first, ids, bounds


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordwiseEncoder:
    """The encoder of a tokenizer's JSON, kept with the words it knows for the next tasks of
    the same Python process. The tokenizer must drop white space and treat words singly."""
    return WordwiseEncoder(Tokenizer.from_str(tokenizer))
