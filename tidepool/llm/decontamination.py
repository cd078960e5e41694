"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: each number, name and unit becomes a placeholder of its
type, all other words stay. Windows of eight template words are hashed and looked up among
the benchmark's windows. Where windows of one item line up in a document, the placeholders
must have been filled consistently: a value of the question always with the same value of
the document. That catches a question that was only given other values, and drops texts
that share nothing but common phrasing.

A capitalised word at the start of a sentence may be a name ("Tom has 12 apples.") or not, so
each text has two templates: one takes such words as they are, the other takes all of them for
names.

Questions with too few plain words for that, such as "Who wrote Hamlet?", are looked up as
they are written. Text without spaces is taken character by character.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.llm.tokens import FOLDED, KINDS, Tokens, mix, tokenize, windows

WINDOW = 8
LEAST_WORDS = 4  # plain words that a window needs beside its placeholders
BLOCK_ITEMS = 20_000  # benchmark items that are looked up at a time

NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))
NO_NAMES, NAMES_WITHIN, NAMES_ANYWHERE = range(3)  # where in a sentence capitalised words are names
AS_WRITTEN = -1

#: Units of measure and currency that may follow a number.
UNIT_WORDS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds "
    "ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute "
    "minutes h hour hours day days week weeks month months year years mph kmh degrees percent usd eur gbp "
    "dollar dollars cent cents euro euros").split()

WORDS = np.where(KINDS == 3, 0, KINDS)  # letters and digits; signs separate
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 128)
_INSIDE = np.isin(np.arange(256), [ord(",")]) | (WORDS > 0)  # before a space within a sentence
_JOINS = np.isin(np.arange(256), [ord(c) for c in ".,:"])  # within a number
_UNIT_KEYS = np.sort(next(tokenize(pa.array([" ".join(UNIT_WORDS)]), WORDS, FOLDED)).key)


def templates(part: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words and original words (hashed) of each text, and the bounds.

    There is a row of template words without names, one with those capitalised words as names
    that do not begin a sentence, and one with all of them. A number with points, commas or
    colons inside is one number, with one hash for all of it.
    """
    data, start, end = part.data, part.start, part.end
    if not len(start):
        return np.tile(part.key, (3, 1)), part.key, part.bounds
    number = WORDS[data[start]] == 2
    first = np.zeros(len(start), bool)
    first[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
    after = np.concatenate([[False], number[:-1]]) & ~first
    gap = np.concatenate([[9], start[1:] - end[:-1]])
    joined = number & after & (gap == 1) & _JOINS[data[np.maximum(start - 1, 0)]]
    template = np.tile(part.key, (3, 1))
    capital = _UPPER[data[start]] & (end - start > 1) & _LOWER[data[np.minimum(start + 1, len(data) - 1)]]
    within = ~first & (gap >= 1) & (data[np.maximum(start - 1, 0)] == 32) & _INSIDE[data[np.maximum(start - 2, 0)]]
    template[NAMES_WITHIN, capital & within] = NAME
    template[NAMES_ANYWHERE, capital] = NAME
    template[:, after & np.isin(part.key, _UNIT_KEYS)] = UNIT
    template[:, number] = NUMBER
    keep = ~joined
    place = np.arange(len(start))
    digits = place - np.maximum.accumulate(np.where(keep, place, 0))  # groups since the number began
    sign = data[np.maximum(start - 1, 0)].astype(np.uint64)
    more = np.where(joined, mix(part.key + mix(digits.astype(np.uint64) * np.uint64(256) + sign)), np.uint64(0))
    words = np.add.reduceat(np.where(keep, part.key, more), np.flatnonzero(keep))
    return template[:, keep], words, np.concatenate([[0], np.cumsum(keep)])[part.bounds]


def _usable(template: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows have enough plain words."""
    sums = np.concatenate([[0], np.cumsum(template > NAME)])
    size = np.diff(bounds)
    n = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    at = np.arange(n.sum()) - np.repeat(np.concatenate([[0], np.cumsum(n)[:-1]]) - bounds[:-1], n)
    return sums[np.minimum(at + width, np.repeat(bounds[1:], n))] - sums[at] >= LEAST_WORDS


class Questions:
    """The template windows of some benchmark items, by hash.

    An item is held by all of its templates; the one without names is what a copy in other
    case looks like. Items shorter than a window are one window of their own
    length. Without a window of ``LEAST_WORDS`` plain words a template cannot be told from
    chance; such an item is held by its original words.
    """

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.originals, self.n_windows = [], [], []
        found = defaultdict(list)
        for part in tokenize(pa.array(texts, pa.string()), WORDS, FOLDED, characters=True):
            template, words, bounds = templates(part)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                width = min(WINDOW, int(b - a))
                if not width:
                    continue
                own = np.array([0, b - a])
                for names in (NAMES_WITHIN, NO_NAMES, NAMES_ANYWHERE):
                    held, kind = template[names, a:b], max(names, NAMES_WITHIN)
                    good = np.flatnonzero(_usable(held, own, width))
                    if names == NAMES_WITHIN and not len(good):
                        held, kind, good = words[a:b], AS_WRITTEN, np.arange(b - a - width + 1)
                    if len(good):
                        keys, _ = windows(held, own, width)
                        item = len(self.ids)
                        self.ids.append(ids[part.first + i])
                        self.originals.append((held, words[a:b]))
                        self.n_windows.append(len(good))
                        found[width, kind] += [(keys[p], item, p) for p in good]
        self.tables = {}
        for kind, rows in found.items():
            keys = np.array([r[0] for r in rows], np.uint64)
            order = np.argsort(keys, kind="stable")
            self.tables[kind] = (keys[order], np.array([r[1:] for r in rows], np.int64)[order])

    def matches(self, part: Tokens, least_share: float) -> Iterator[tuple[int, int, float, bool]]:
        """Text, item, share of the item's windows found, and whether all values are the same."""
        template, words, bounds = templates(part)
        hits = defaultdict(set)
        for (width, kind), (known, rows) in self.tables.items():
            keys, ends = windows(words if kind == AS_WRITTEN else template[kind], bounds, width)
            low = np.searchsorted(known, keys)
            there = np.flatnonzero((low < len(known)) & (known[np.minimum(low, len(known) - 1)] == keys))
            text = np.searchsorted(ends, there, "right") - 1
            for at, t in zip(there, text, strict=True):
                if bounds[t + 1] - bounds[t] < width:
                    continue  # a text shorter than the window
                place = int(at - ends[t] + bounds[t])
                for item, p in rows[low[at]:np.searchsorted(known, keys[at], "right")]:
                    hits[int(t), int(item)].add((place - int(p), int(p), width))
        for (text, item), found in hits.items():
            if len({p for _, p, _ in found}) < least_share * self.n_windows[item]:
                continue
            covered, same = self._consistent(item, found, words)
            share = len(covered) / self.n_windows[item]
            if share >= least_share:
                yield text, item, share, same

    def _consistent(self, item: int, found: set, words: np.ndarray) -> tuple[set, bool]:
        """Windows whose placeholders are filled consistently; whether with the same values.

        A person with two names makes another question of the whole run. Numbers may be equal
        by chance, so one with two values only costs the windows that hold it.
        """
        template, original = self.originals[item]
        runs = defaultdict(set)
        for shift, p, width in found:
            runs[shift].add((p, width))
        covered, same = set(), True
        for shift, places in runs.items():
            at = np.unique(np.concatenate([np.arange(p, p + width) for p, width in places]))
            slots = at[template[at] <= NAME]
            filled = defaultdict(Counter)
            for s in slots:
                filled[int(original[s])][int(words[s + shift])] += 1
            usual = {a: b.most_common(1)[0][0] for a, b in filled.items()}
            odd = [int(s) for s in slots if usual[int(original[s])] != int(words[s + shift])]
            if any(template[s] == NAME for s in odd):
                continue
            kept = {p for p, width in places if not any(p <= s < p + width for s in odd)}
            covered |= kept
            same &= not kept or (not odd and all(a == b for a, b in usual.items()))
        return covered, same


FINDING = "array<struct<item:{},share:double,verbatim:boolean>>"


def add_findings(docs: DataFrame, benchmark: DataFrame, name: str = "findings", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.5) -> DataFrame:
    """Add the benchmark items that each text contains, as an array of structs.

    An item is found if at least ``least_share`` of its windows are there with consistent
    values: ``item``, ``share`` and ``verbatim`` (false: with other numbers, names or
    units). Items are looked up in blocks of a fixed size, so a benchmark may have any
    length. NULL and empty texts contain nothing (an empty array); repeated items count
    once. An existing column ``name`` is replaced.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where(
        "item IS NOT NULL AND text IS NOT NULL").distinct()
    item_type = items.schema["item"].dataType
    spec = FINDING.format(item_type.simpleString())
    arrow_type = pa.list_(pa.struct([("item", to_arrow_type(item_type)), ("share", pa.float64()),
                                     ("verbatim", pa.bool_())]))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        sent = docs.sparkSession.sparkContext.broadcast(
            Questions([r["item"] for r in rows], [r["text"] for r in rows]))

        found.append(_look_up(sent, spec, arrow_type, least_share)(F.col(text_col)))
    return docs.withColumn(name, F.concat(*found) if len(found) > 1 else found[0])


def _look_up(questions: Broadcast, spec: str, arrow_type: pa.DataType, least_share: float):
    @F.arrow_udf(spec)
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [{} for _ in range(len(texts))]
            for part in tokenize(texts, WORDS, FOLDED, characters=True):
                for text, item, share, same in questions.value.matches(part, least_share):
                    own, key = out[part.first + text], questions.value.ids[item]
                    own[key] = max(own.get(key, (0.0, False)), (share, same))
            yield pa.array([[{"item": i, "share": s, "verbatim": v} for i, (s, v) in sorted(own.items())]
                            for own in out], arrow_type)

    return look_up


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       item_col: str = "item_id", **settings) -> DataFrame:
    """Pairs of documents and the items they contain: ``id_col``, ``item_col``, ``share``
    and ``verbatim``. See ``add_findings``; documents without findings have no row."""
    rows = add_findings(docs, benchmark, "_findings", item_col=item_col, **settings)
    return rows.select(F.col(id_col), F.explode("_findings").alias("_f")).select(
        id_col, F.col("_f.item").alias(item_col), "_f.share", "_f.verbatim")
