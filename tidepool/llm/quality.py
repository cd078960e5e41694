"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives each word a vector without any factorisation: every word has a fixed
sparse pattern of +1 and -1, and a word's vector is the sum of the patterns of the words
that stand beside it anywhere in the corpus. Each frequent word has a vector of its own, and
rarer words share some by their hash, so the table has a bounded size for every corpus, while
all of its texts count.

A text is the mean of its words' vectors with a few more pooled figures: its length and
how often neighbours repeat. A two-layer network, trained on a bounded labelled sample,
turns that into a probability, and a temperature fitted on rows held back from the training
corrects its confidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.sums import most_frequent, summed_table, tallied
from tidepool.llm.tokens import EXACT, KINDS, Tokens, mix, tokenize
from tidepool.session import shared_dir

OWN_WORDS = 1 << 15  # at most so many words have a vector of their own
SHARED = 1 << 12  # vectors for all others
DIMENSIONS = 64
PATTERN = 4  # entries of a word's pattern that are not 0
SAMPLE_ROWS = 10_000
HIDDEN = 32


@dataclass
class WordVectors:
    """Vectors of the frequent words, whose sorted hashes are ``keys``, then the shared ones."""

    keys: np.ndarray
    vectors: np.ndarray | None = None

    def slots(self, part: Tokens) -> np.ndarray:
        """The place of each word's vector."""
        shared = len(self.keys) + (part.key & np.uint64(SHARED - 1)).astype(np.int64)
        if not len(self.keys):
            return shared
        at = np.minimum(np.searchsorted(self.keys, part.key), len(self.keys) - 1)
        return np.where(self.keys[at] == part.key, at, shared)

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """For each vector's words, the places of their pattern's entries and the signs."""
        words = np.concatenate([self.keys, np.arange(SHARED, dtype=np.uint64)])
        seed = mix(words[:, None] * np.uint64(PATTERN) + np.arange(PATTERN, dtype=np.uint64) + np.uint64(77))
        return (seed % np.uint64(DIMENSIONS)).astype(np.int64), np.where(seed >> np.uint64(63), 1, -1)


def frequent_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the most frequent words, at most ``OWN_WORDS``."""
    shared_dir(docs.sparkSession)
    counts = tallied(docs, text_col, ["word"], lambda part: (part.key, part.key.view(np.int64)), KINDS, EXACT).checkpoint()
    return np.sort(most_frequent(counts, OWN_WORDS).select("word").toArrow()["word"].to_numpy().view(np.uint64))


def word_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Vectors of unit length for all words, from every text of the corpus."""
    words = WordVectors(frequent_words(docs, text_col))
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def add(table: np.ndarray, column: pa.Array) -> None:
        places, signs = sent.value.patterns()
        for part in tokenize(column, KINDS, EXACT):
            slot, text = sent.value.slots(part), part.text
            near = np.flatnonzero(text[1:] == text[:-1])
            for word, other in ((slot[near], slot[near + 1]), (slot[near + 1], slot[near])):
                for k in range(PATTERN):
                    np.add.at(table, word * DIMENSIONS + places[other, k], signs[other, k])

    size = len(words.keys) + SHARED
    table = summed_table(docs, text_col, size * DIMENSIONS, add).reshape(size, DIMENSIONS)
    length = np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    return WordVectors(words.keys, (table / length).astype(np.float32))


def pooled(words: WordVectors, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """One row of figures per text: its mean vector, length and shares of repeated neighbours."""
    for part in tokenize(column, KINDS, EXACT):
        sizes = np.diff(part.bounds)
        out = np.zeros((part.n_texts, DIMENSIONS + 3), np.float32)
        full = np.flatnonzero(sizes)
        if len(full):
            starts, text = part.bounds[:-1][full], part.text
            out[full, :DIMENSIONS] = np.add.reduceat(words.vectors[words.slots(part)], starts)
            for k in (1, 2):
                same = np.zeros(len(text), np.float32)
                same[k:] = (part.key[k:] == part.key[:-k]) & (text[k:] == text[:-k])
                out[full, DIMENSIONS + k] = np.add.reduceat(same, starts)
            out /= np.maximum(sizes, 1)[:, None]
        out[:, DIMENSIONS] = np.log1p(sizes) / 10
        yield part.first, out


@dataclass
class QualityNetwork:
    """Two layers of weights over standardised figures, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.first + self.first_bias)
        return 1 / (1 + np.exp(-np.clip((hidden @ self.second + self.second_bias) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 3e-3,
                decay: float = 1e-4) -> QualityNetwork:
    """Train on four fifths of the rows and fit the temperature on the rest.

    Without rows of both labels, every text gets the share of label 1 (0.5 without rows).
    """
    x, y = x.astype(np.float64), y.astype(np.float64)
    width = x.shape[1]
    if len(y) < 10 or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return QualityNetwork(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1),
                              np.zeros(1), float(np.log(share / (1 - share))))
    random = np.random.default_rng(5)
    order = random.permutation(len(y))
    held, train = order[::5], np.setdiff1d(order, order[::5])
    net = QualityNetwork(x[train].mean(axis=0), x[train].std(axis=0) + 1e-6,
                         random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                         random.normal(0, HIDDEN**-0.5, HIDDEN), 0.0)
    z = (x - net.mean) / net.scale
    values = [net.first, net.first_bias, net.second, np.array([0.0])]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        random.shuffle(train)
        for at in range(0, len(train), 128):
            rows = train[at:at + 128]
            hidden = np.tanh(z[rows] @ values[0] + values[1])
            off = (1 / (1 + np.exp(-np.clip(hidden @ values[2] + values[3], -30, 30))) - y[rows]) / len(rows)
            back = off[:, None] * values[2] * (1 - hidden**2)
            step += 1
            for i, g in enumerate((z[rows].T @ back + decay * values[0], back.sum(axis=0),
                                   hidden.T @ off + decay * values[2], off.sum(keepdims=True))):
                means[i] = 0.9 * means[i] + 0.1 * g
                squares[i] = 0.999 * squares[i] + 0.001 * g * g
                values[i] = values[i] - rate * (means[i] / (1 - 0.9**step)) / (
                    np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    net.first, net.first_bias, net.second, net.second_bias = *values[:3], float(values[3][0])

    def loss(temperature: float) -> float:
        net.temperature = temperature
        p = np.clip(net.score(x[held]), 1e-9, 1 - 1e-9)
        return -np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p))

    net.temperature = min(np.geomspace(0.25, 8, 60), key=loss)
    return net


def score_quality(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  limit: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, high for good texts) and ``predicted`` (1 from ``limit`` on).

    ``sample`` is a bounded labelled sample (``labelled_sample``) with 0 and 1 in
    ``_target``; ids only serve to find its texts. Every row is kept, and empty and NULL
    texts are scored by their length of 0. Columns with the added names are replaced.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_col))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in pooled(vectors.value, batch.column("text")):
                lists = pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([lists, batch.column("_target").slice(first, len(x))], ["x", "y"])

    labelled = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                .join(F.broadcast(sample.select("_id", F.col("_target").cast("int"))), "_id")
                .select("text", "_target").mapInArrow(figures, "x array<float>, y int").toArrow())
    x = labelled["x"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS + 3)
    y = labelled["y"].to_numpy()
    order = np.lexsort((y, *x.T))  # the network must not depend on the order in which rows arrive
    net = docs.sparkSession.sparkContext.broadcast(fit_network(x[order], y[order]))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [net.value.score(x) for _, x in pooled(vectors.value, texts)]
            yield pa.array(np.concatenate(found) if found else np.empty(0))

    rows = docs.drop(*[c for c in ("score", "predicted") if c not in (text_col, id_col)])
    return (rows.withColumn("score", score(F.col(text_col)))
            .withColumn("predicted", (F.col("score") >= limit).cast("int")))
