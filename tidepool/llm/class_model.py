"""A language model over word classes: Brown-style bigrams.

Each word belongs to one class. A word's probability after another is that of its class
after the other's class, times that of the word within its class. Classes are found by
exchange, in two steps:

1. The most frequent words, each by itself, and all other words grouped by their last
   letters move one at a time to the class that raises the likelihood of the corpus most.
2. Then every word with ``LEAST_SEEN`` occurrences takes part. The classes of its neighbours
   are added up over the whole corpus, and it moves to the class that suits them best; all
   words move at once, and the next sweep counts neighbours by the new classes.

Rarer words, and words not seen at all, have the class of their last letters.

The corpus is counted in full. Classes and counts of the most frequent words are looked up
in memory, a table of bounded size; those of all other words stay in a distributed table
and are joined. A word outside the memory has its own class when it is predicted, and that
of its last letters when the word after it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.sums import most_frequent, summed_table, tallied
from tidepool.llm.tokens import BASE, FOLDED, SPACES, Tokens, mix, tokenize
from tidepool.session import shared_dir

CLASSES = 64
UNIT_WORDS = 768  # words that the first step moves by themselves
ENDINGS = 255
UNITS = UNIT_WORDS + ENDINGS + 1  # the last one is the end of a text
LEAST_SEEN = 5  # occurrences from which on a word has a class of its own choice
SWEEPS = 2  # of the second step
HELD_WORDS = 1 << 18  # words looked up in memory
END = np.uint64(0xE0D)  # the key of the end of a text


def with_ends(part: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and endings of a slice's words with an end after each text, and the bounds."""
    last = part.data[part.end - 1] if len(part.end) else part.data[:0]
    before = np.where(part.end - part.start > 1, part.data[np.maximum(part.end - 2, 0)] if len(part.end) else 0, 0)
    ending = mix(FOLDED[last] + FOLDED[before] * BASE) % np.uint64(ENDINGS)
    places = part.bounds[1:]
    bounds = part.bounds + np.arange(len(part.bounds))
    return np.insert(part.key, places, END), np.insert(ending.astype(np.int64), places, ENDINGS), bounds


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct word of the corpus: ``word`` (its hash), ``ending`` and ``n``."""
    def read(part: Tokens) -> tuple[np.ndarray, ...]:
        keys, endings, _ = with_ends(part)
        return keys, keys.view(np.int64), endings

    return tallied(docs, text_col, ["word", "ending"], read)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 15) -> np.ndarray:
    """The class of each unit, from how often unit i stands before unit j."""
    units = len(pairs)
    size = pairs.sum(axis=0) + pairs.sum(axis=1)
    own = np.zeros(units, np.int64)
    own[np.argsort(-size, kind="stable")] = np.arange(units) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1e-300))
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in np.argsort(-size, kind="stable"):
            if not size[unit]:
                continue
            after = np.bincount(own, pairs[unit], classes)
            before = np.bincount(own, pairs[:, unit], classes)
            itself, old = pairs[unit, unit], own[unit]
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            rows = gain(table + after) - gain(table)
            columns = gain(table.T + before) - gain(table.T)
            value = rows.sum(axis=1) + columns.sum(axis=1) - rows[diagonal, diagonal] - columns[diagonal, diagonal]
            corner = table[diagonal, diagonal]
            value += gain(corner + after + before + itself) - gain(corner)
            for total, more in ((table.sum(axis=1) + before, after.sum() + itself),
                                (table.sum(axis=0) + after, before.sum() + itself)):
                value -= gain(total + more) - gain(total)
            new = int(np.argmax(value)) if value.max() > value[old] + 1e-6 else old
            moved += new != old
            own[unit] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
        if moved <= units // 200:
            break
    return own


@dataclass
class ClassModel:
    """``tokens`` (N) and ``words`` (V) of the training texts, and the model's tables, whose
    size is bounded."""

    tokens: int
    words: int
    keys: np.ndarray  # of the words in memory, sorted
    counts: np.ndarray
    classes: np.ndarray
    ending_classes: np.ndarray  # of words that are rare or not in memory
    follows: np.ndarray  # log10 of a class's probability after a class
    spread: np.ndarray  # log10 of the denominator within each class

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each word is in memory, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def read(self, part: Tokens) -> tuple[np.ndarray, ...]:
        """Keys, endings, places and classes of a slice's words, the class before each one (a
        text begins after the end of a text), and the bounds."""
        keys, endings, bounds = with_ends(part)
        place = self.places(keys)
        own = self.ending_classes[endings]
        own[place >= 0] = self.classes[place[place >= 0]]
        before = np.empty_like(own)
        before[1:] = own[:-1]
        before[bounds[:-1]] = own[bounds[1:] - 1]
        return keys, endings, place, own, before, bounds


def first_classes(docs: DataFrame, text_col: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exchange between ``keys`` (at most ``UNIT_WORDS``) and the groups of words with equal
    endings: the classes of both, and how often each class follows each."""
    order = np.argsort(keys)
    known = keys[order]

    def add(table: np.ndarray, column: pa.Array) -> None:
        for part in tokenize(column, SPACES, FOLDED):
            words, endings, bounds = with_ends(part)
            unit = UNIT_WORDS + endings
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                unit = np.where(known[at] == words, order[at], unit)
            before = np.empty_like(unit)
            before[1:] = unit[:-1]
            before[bounds[:-1]] = UNITS - 1
            table += np.bincount(before * UNITS + unit, minlength=UNITS * UNITS)

    pairs = summed_table(docs, text_col, UNITS * UNITS, add).reshape(UNITS, UNITS).astype(np.float64)
    classes = exchange(pairs)
    member = np.eye(CLASSES)[classes]
    return classes[:len(keys)], classes[UNIT_WORDS:], member.T @ pairs @ member


def class_pairs(docs: DataFrame, text_col: str, model: ClassModel) -> np.ndarray:
    """How often a word in memory of each class (column) follows each class (row)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def add(table: np.ndarray, column: pa.Array) -> None:
        for part in tokenize(column, SPACES, FOLDED):
            _, _, place, own, before, _ = sent.value.read(part)
            table += np.bincount((before * CLASSES + own)[place >= 0], minlength=CLASSES * CLASSES)

    return summed_table(docs, text_col, CLASSES * CLASSES, add).reshape(CLASSES, CLASSES).astype(np.float64)


def best_classes(neighbours: DataFrame, pairs: np.ndarray, both_sides: bool) -> DataFrame:
    """The class that suits each word's neighbours best: ``word``, ``ending``, ``n`` and ``class``.

    ``neighbours`` has a row for each ``word``, ``ending`` and ``side``: the class before the
    word, or ``CLASSES`` more than the class after it, with their number ``n``. Words seen
    less than ``LEAST_SEEN`` times have class -1.
    """
    table = np.log(pairs + 1)
    suits = table - np.log(pairs.sum(axis=0) + CLASSES)
    if both_sides:
        suits = np.concatenate([suits, table.T - np.log(pairs.sum(axis=1) + CLASSES)])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column("sides")
            side, n = sides.flatten().flatten()
            seen = np.zeros((len(batch), len(suits)))
            seen[np.repeat(np.arange(len(batch)), sides.value_lengths()), side.to_numpy()] = n.to_numpy()
            total = seen[:, :CLASSES].sum(axis=1).astype(np.int64)
            own = np.where(total >= LEAST_SEEN, np.argmax(seen @ suits, axis=1), -1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("ending"), pa.array(total), pa.array(own)],
                                             ["word", "ending", "n", "class"])

    return (neighbours.groupBy("word", "ending").agg(F.collect_list(F.struct("side", "n")).alias("sides"))
            .mapInArrow(choose, "word long, ending long, n long, class long"))


def exchanged(docs: DataFrame, text_col: str, model: ClassModel, pairs: np.ndarray) -> ClassModel:
    """One sweep over the words in memory: each moves to the class that suits it best."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(part: Tokens) -> tuple[np.ndarray, ...]:
        _, _, place, own, before, bounds = sent.value.read(part)
        often = place >= 0
        often[often] = sent.value.counts[place[often]] >= LEAST_SEEN
        last = np.zeros(len(own), bool)
        last[bounds[1:] - 1] = True
        after = np.flatnonzero(often & ~last)
        row = np.concatenate([place[often] * 2 * CLASSES + before[often],
                              place[after] * 2 * CLASSES + CLASSES + own[np.minimum(after + 1, len(own) - 1)]])
        return row, row

    neighbours = tallied(docs, text_col, ["row"], read).select(
        F.expr(f"row div {2 * CLASSES}").alias("word"), F.lit(0).cast("long").alias("ending"),
        (F.col("row") % (2 * CLASSES)).alias("side"), "n")
    chosen = best_classes(neighbours, pairs, both_sides=True).select("word", "class").where("class >= 0").toArrow()
    classes = model.classes.copy()
    classes[chosen["word"].to_numpy()] = chosen["class"].to_numpy()
    return replace(model, classes=classes)


def other_words(docs: DataFrame, text_col: str, model: ClassModel) -> DataFrame:
    """The neighbours before each word that is not in memory, as ``best_classes`` reads them."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def read(part: Tokens) -> tuple[np.ndarray, ...]:
        keys, endings, place, _, before, _ = sent.value.read(part)
        keys, endings, before = (v[place < 0] for v in (keys, endings, before))
        return keys + before.astype(np.uint64) * BASE, keys.view(np.int64), endings, before

    return tallied(docs, text_col, ["word", "ending", "side"], read)


def fit_class_model(docs: DataFrame, text_col: str = "text") -> tuple[ClassModel, DataFrame]:
    """Fit to all texts of ``docs``: the model, and ``word``, ``n`` and ``class`` of every word
    that is not in its memory."""
    counts = word_counts(docs, text_col).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    top = most_frequent(counts, HELD_WORDS).toArrow()
    keys = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, n, ending = keys[order], top["n"].to_numpy()[order], top["ending"].to_numpy()[order]
    first = np.lexsort((keys, -n))
    first = first[keys[first] != END][:UNIT_WORDS]
    own, ending_classes, pairs = first_classes(docs, text_col, keys[first])
    classes = ending_classes[ending]
    classes[first] = own
    model = ClassModel(int(total[0]), int(total[1]), keys, n, classes, ending_classes, pairs, np.zeros(CLASSES))
    for _ in range(SWEEPS):
        model = exchanged(docs, text_col, model, pairs)
        pairs = class_pairs(docs, text_col, model)

    neighbours = other_words(docs, text_col, model).checkpoint()
    by_ending = F.element_at(F.lit(ending_classes.tolist()), (F.col("ending") + 1).cast("int"))
    others = best_classes(neighbours, pairs, both_sides=False).select(
        "word", "n", F.when(F.col("class") >= 0, F.col("class")).otherwise(by_ending).alias("class")).checkpoint()
    size = np.bincount(model.classes, n, CLASSES)  # tokens and distinct words of each class
    words = np.bincount(model.classes, minlength=CLASSES)
    for row in others.groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        size[row[0]] += row[1]
        words[row[0]] += row[2]
    for row in (neighbours.join(others.select("word", "class"), "word").groupBy("side", "class")
                .agg(F.sum("n")).collect()):
        pairs[row[0], row[1]] += row[2]
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    follows = np.log10((pairs + kinds * share) / (pairs.sum(axis=1, keepdims=True) + kinds))
    return replace(model, follows=follows, spread=np.log10(size + 0.5 * (words + 1))), others


def score_texts(docs: DataFrame, train: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model of the texts of ``train``.

    Words are separated by ASCII white space, with A-Z as a-z; the end of a text counts as
    a token. Returns one row for each input row: ``id_col``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (single words with half a
    count added to each), ``score`` (the class model) and ``perplexity``. A word not seen in
    training has half a count. NULL texts count as empty. An empty ``train`` is allowed.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    model, others = fit_class_model(train, text_col)
    sent = spark.sparkContext.broadcast(model)  # a few megabytes, whatever the corpus
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            for part in tokenize(batch.column("text"), SPACES, FOLDED):
                keys, _, place, own, before, bounds = m.read(part)
                held = place >= 0
                weight, step = np.zeros(len(keys)), np.zeros(len(keys))
                weight[held] = np.log10(m.counts[place[held]] + 0.5)
                step[held] = (m.follows[before, own] - m.spread[own])[held]
                rest = pa.StructArray.from_arrays(
                    [pa.array(v[~held].astype(np.int64)) for v in (keys, before * CLASSES, own)], ["word", "before", "own"])
                ends = np.concatenate([[0], np.cumsum(~held)])[bounds]
                n = part.n_texts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, n), batch.column("row").slice(part.first, n),
                     pa.array(np.diff(bounds)), pa.array(np.add.reduceat(held.astype(np.int64), bounds[:-1])),
                     pa.array(np.add.reduceat(weight, bounds[:-1])), pa.array(np.add.reduceat(step, bounds[:-1])),
                     pa.ListArray.from_arrays(ends.astype(np.int32), rest)],
                    ["id", "row", "n_tokens", "known", "weight", "step", "rest"])

    texts = (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.col(text_col).alias("text"))
             .mapInArrow(score, f"id {id_type}, row long, n_tokens long, known long, weight double, step double, "
                                "rest array<struct<word:long,before:long,own:long>>").checkpoint())
    steps = spark.createDataFrame(pa.table({"pair": np.arange(CLASSES**2), "move": (model.follows - model.spread).ravel()}))
    seen = F.coalesce(F.col("n"), F.lit(0))
    rest = (texts.select("row", F.inline("rest")).join(others, "word", "left")
            .withColumn("pair", F.col("before") + F.coalesce("class", "own")).join(F.broadcast(steps), "pair")
            .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(seen + 0.5)).alias("more"),
                                F.sum("move").alias("moves")))
    out = texts.drop("rest").join(rest, "row", "left").na.fill(0, ["more_known", "more", "moves"])
    weight, size = F.col("weight") + F.col("more"), F.col("n_tokens")
    score = weight + F.col("step") + F.col("moves")
    base = np.log10(model.tokens + 0.5 * (model.words + 1))
    return out.select(F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
                      F.lit(model.tokens).cast("long").alias("train_tokens"),
                      (weight - size * float(base)).alias("base_score"), score.alias("score"),
                      F.pow(F.lit(10.0), -score / size).alias("perplexity"))
