"""Toxicity grades by ordinal regression over the words of a text and their beginnings.

Grades are ordered (0: clean, then ever more severe). A text's words give it one score,
and each grade begins at a threshold on that score: P(grade > k) = s(score - threshold k),
with s the logistic function. All thresholds share the words' weights. The result is the
expected grade, so texts can be ordered by severity and not only be told apart.

Words are hashed into a fixed number of weights. Each weight is scaled by how strongly the
word leans towards toxic texts in the labelled sample, which keeps the thousands of
neutral words of a long text from adding up.

Many languages give one insult many endings, each of them rare. So the beginnings of words
have weights too, and further ones for being there twice, three times and more often: a
stem that any text may hold once can still tell a text that repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tokens import BASE, FOLDED, KINDS, Tokens, grouped_unique, mix, tokenize

SLOTS = 1 << 22
BEGINNINGS = (4, 6, 8)  # bytes
SAMPLE_ROWS = 8_000
LEAST_TEXTS = 4  # a word or beginning in fewer labelled texts gets no weight
WORDS = np.where(KINDS == 3, 0, KINDS)  # letters and digits; signs separate


def beginnings(part: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the beginnings of a slice's words, and the text of each.

    A beginning has one key for being there at all, and one more for each of the counts 2,
    3, 4, 8, 16 and so on that it reaches in its text.
    """
    keys, texts = [], []
    start, size, text = part.start, part.end - part.start, part.text
    key = np.zeros(len(start), np.uint64)
    for length in range(1, max(BEGINNINGS) + 1):
        long = size >= length
        start, size, text, key = start[long], size[long], text[long], key[long]
        key = key * BASE + FOLDED[part.data[start + length - 1]]
        if length in BEGINNINGS:
            own = mix(key + np.uint64(length))
            order = np.lexsort((own, text))
            own, where = own[order], text[order]
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (where[1:] != where[:-1])
            first = np.flatnonzero(new)
            count = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own)))) + 1
            told = (count == 3) | (count & (count - 1) == 0)
            keys.append(mix(own[told] + count[told].astype(np.uint64)))
            texts.append(where[told])
    return np.concatenate(keys), np.concatenate(texts)


def word_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct words of each text and their beginnings, as slots of the weight table."""
    for part in tokenize(column, WORDS, FOLDED):
        keys, text = beginnings(part)
        keys, text = np.concatenate([part.key, keys]), np.concatenate([part.text, text])
        order = np.argsort(text, kind="stable")
        keys, bounds = grouped_unique(keys[order] % np.uint64(SLOTS),
                                      np.searchsorted(text[order], np.arange(part.n_texts + 1)))
        yield part.first, keys.astype(np.int64), bounds


@dataclass
class OrdinalModel:
    weights: np.ndarray  # one per slot
    thresholds: np.ndarray  # ascending, one less than there are grades

    def above(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        score = sums[bounds[1:]] - sums[bounds[:-1]]
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_ordinal(slots: np.ndarray, bounds: np.ndarray, grade: np.ndarray, steps: int = 300,
                rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
    """Fit shared weights and ordered thresholds to graded texts by gradient descent.

    With texts of one grade only (or none), every text is given grade 0.
    """
    grade = grade.astype(np.int64)
    top = int(grade.max(initial=0))
    if not top or grade.min() == top:
        return OrdinalModel(np.zeros(SLOTS, np.float32), np.full(max(top, 1), 50.0))
    text = np.repeat(np.arange(len(grade)), np.diff(bounds))
    lean = word_leaning(slots, text, grade > 0)
    used = np.flatnonzero(lean)
    number = np.full(SLOTS, -1)
    number[used] = np.arange(len(used))
    keep = number[slots] >= 0
    word, text, scale = number[slots[keep]], text[keep], lean[used]

    share = np.array([(grade > k).mean() for k in range(top)])
    first, gaps = np.log(1 / share[0] - 1), np.log(np.maximum(np.diff(np.log(1 / share - 1)), 0.1))
    values = [np.full(len(used), 0.3), np.array([first]), gaps]  # log gaps keep the order
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights, first, gaps = values
        edges = np.concatenate([[-np.inf], first, first + np.cumsum(np.exp(gaps)), [np.inf]])
        score = np.bincount(text, (weights * scale)[word], len(grade))
        upper = 1 / (1 + np.exp(np.clip(score[:, None] - edges[None, :], -50, 50)))  # P(grade < k)
        slope = upper * (1 - upper)
        chance = np.maximum(upper[rows, grade + 1] - upper[rows, grade], 1e-12)
        to_score = (slope[rows, grade + 1] - slope[rows, grade]) / chance / len(grade)
        to_edge = np.zeros(top + 2)
        np.add.at(to_edge, grade + 1, -slope[rows, grade + 1] / chance / len(grade))
        np.add.at(to_edge, grade, slope[rows, grade] / chance / len(grade))
        after = np.cumsum(to_edge[1:-1][::-1])[::-1]  # an edge moves all edges behind it
        slopes = [np.bincount(word, to_score[text], len(used)) * scale + decay * weights,
                  after[:1], after[1:] * np.exp(gaps)]
        for i, g in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            values[i] = values[i] - rate * (means[i] / (1 - 0.9**step)) / (
                np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    table = np.zeros(SLOTS, np.float32)
    table[used] = values[0] * scale
    return OrdinalModel(table, np.concatenate([values[1], values[1] + np.cumsum(np.exp(values[2]))]))


def word_leaning(slots: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often a word stands in toxic texts, as a logarithm in standard errors
    beyond two; 0 for neutral and rare words."""
    bad = np.bincount(slots, toxic[text], SLOTS)
    good = np.bincount(slots, minlength=SLOTS) - bad
    lean = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    error = np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    sure = np.sign(lean) * np.maximum(np.abs(lean) / error - 2, 0)
    return np.where(bad + good >= LEAST_TEXTS, sure, 0.0)


def severity_grades(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean texts; toxic texts get 2 if more of
    their words and beginnings lean strongly to toxic texts than in the median one, else 1."""
    text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    strong = word_leaning(slots, text, toxic)[slots] > 3
    count = np.bincount(text[strong], minlength=len(toxic))
    middle = np.median(count[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (count > middle), 0)


def fit_toxicity(docs: DataFrame, sample: DataFrame, graded: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> OrdinalModel:
    """Fit to the texts of a bounded labelled sample (``labelled_sample``).

    ``_target`` holds grades from 0 on, or with ``graded`` false 0 and 1 for clean and
    toxic. The sample's ids are sent to the documents, and only its words come back.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, slots, bounds in word_slots(batch.column("text")):
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), slots.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [lists, batch.column("_target").slice(first, len(lists)).cast(pa.int32())], ["slots", "target"])

    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    table = (chosen.join(F.broadcast(sample), "_id").select("text", "_target")
             .mapInArrow(words, "slots array<int>, target int").toArrow())
    lists = table["slots"].combine_chunks()
    slots = lists.flatten().to_numpy().astype(np.int64)
    sizes = [len(x) for x in lists]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    target = table["target"].to_numpy().astype(np.int64)
    return fit_ordinal(slots, bounds, target if graded else severity_grades(slots, bounds, target > 0))


def score_toxicity(docs: DataFrame, model: OrdinalModel, text_col: str = "text",
                   limit: float = 0.5) -> DataFrame:
    """Add ``severity`` (the expected grade), ``toxic_chance`` (P(grade > 0)) and ``toxic``
    (that chance is at least ``limit``) to every row.

    Texts without words, empty and NULL texts get severity 0 and are not toxic. Columns
    of ``docs`` with these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # the weight table has a fixed size

    @F.arrow_udf("struct<severity:double,toxic_chance:double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.zeros((len(texts), 2))
            for first, slots, bounds in word_slots(texts):
                above = sent.value.above(slots, bounds)
                above[np.diff(bounds) == 0] = 0
                out[first:first + len(above)] = np.stack([above.sum(axis=1), above[:, 0]], axis=1)
            yield pa.StructArray.from_arrays([out[:, 0], out[:, 1]], ["severity", "toxic_chance"])

    rows = docs.drop(*[c for c in ("severity", "toxic_chance", "toxic") if c != text_col])
    rows = rows.withColumn("_judged", judge(F.col(text_col)))
    return rows.withColumns({"severity": F.col("_judged.severity"), "toxic_chance": F.col("_judged.toxic_chance"),
                             "toxic": F.col("_judged.toxic_chance") >= limit}).drop("_judged")
