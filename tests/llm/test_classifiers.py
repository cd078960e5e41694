"""Toxicity and quality on held-out made-up texts; decontamination with changed values."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import good_quality, without_toxic
from tidepool.llm.decontamination import add_findings, find_contamination
from tidepool.llm.labels import labelled_sample
from tidepool.llm.quality import score_quality
from tidepool.llm.toxicity import fit_ordinal, fit_toxicity, score_toxicity, word_slots

SCHEMA = "doc_id long, text string, score string, toxic string, severity int, _target int"


def labelled_texts(n: int = 400) -> list[tuple]:
    """Made-up texts: every fourth one has insults, every fifth one repeats and shouts."""
    random.seed(4)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text = [random.choice(words) for _ in range(random.randrange(20, 80))]
        if i % 4 == 0:
            text[5:5] = random.sample(["idiot", "Moron", "scum,", "pathetic"], 1 + i % 3)
        if i % 5 == 0:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), "x", "y", 1, 2))
    return rows + [(n, None, "x", "y", 1, 2), (n + 1, "", None, None, None, None), (None, "word1", "", "", 0, 0),
                   (n + 2, "word1 " * 50_000, "", "", 0, 0), (n + 2, "word1 word2", "", "", 0, 0)]


def test_toxic_texts_are_found(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labelled_sample(labels, "toxic", 1000))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(got[i].toxic == (i % 4 == 0) for i in range(200, 400))
    assert got[400].severity == got[401].severity == 0 and not got[402].toxic
    assert score_toxicity(docs.limit(0), model).collect() == []
    none = fit_toxicity(docs, labelled_sample(labels.limit(0), "toxic", 1000))
    assert not any(r.toxic for r in score_toxicity(docs, none).collect())


def test_repeated_stem_with_ever_new_endings_is_toxic(spark):
    """Made-up texts: toxic ones repeat one stem, clean ones have it once at most."""
    random.seed(5)
    ending = lambda: "".join(random.choice("abcdefghijklmnop") for _ in range(5))
    rows = []
    for i in range(600):
        text = [ending() for _ in range(40)] + ["grübnak" + ending() for _ in range(4 if i % 4 == 0 else i % 2)]
        random.shuffle(text)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sample = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "_id long, _target int")
    got = score_toxicity(docs, fit_toxicity(docs, sample)).where("doc_id >= 400").collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in got) >= 198


def test_expected_severity_follows_the_grades():
    random.seed(6)
    texts, grades = [], []
    for i in range(600):
        grade = i % 3
        insults = ["bad", "worse"][:grade]
        texts.append(" ".join([random.choice("abcdefghij") * 3 for _ in range(20)] + insults))
        grades.append(grade)
    _, slots, bounds = next(word_slots(pa.array(texts)))
    above = fit_ordinal(slots, bounds, np.array(grades)).above(slots, bounds)
    severity = above.sum(axis=1)
    assert (above[:, 0] >= above[:, 1]).all()
    means = [severity[np.array(grades) == g].mean() for g in range(3)]
    assert means[0] < 0.4 < means[1] - 0.2 < means[2] - 0.5


def test_quality_of_held_out_texts(spark):
    docs = spark.createDataFrame(labelled_texts(), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(250)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labelled_sample(labels, "quality", 1000)).collect()}
    assert sum(got[i].predicted == (i % 5 != 0) for i in range(250, 400)) > 142
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert score_quality(docs.limit(0), labelled_sample(labels, "quality", 10)).collect() == []
    assert len(score_quality(docs, labelled_sample(labels.limit(0), "quality", 10)).collect()) == 405


def test_quality_does_not_depend_on_the_order_of_rows(spark):
    docs = spark.createDataFrame(labelled_texts(), SCHEMA).where("doc_id IS NOT NULL")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(250)], "doc_id long, quality int")
    sample = labelled_sample(labels, "quality", 1000)
    one, other = ({(r.doc_id, r.text): r.score for r in score_quality(d, sample).collect()}
                  for d in (docs.coalesce(1), docs.repartition(7, F.rand(3))))
    assert one == pytest.approx(other)


def test_sample_is_bounded_and_the_same_each_time(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    first = labelled_sample(labels, "quality", 7).collect()
    assert len(first) == 7
    assert first == labelled_sample(labels.repartition(5), "quality", 7).collect()


ITEM = ("A train leaves Boston at 9:30 and travels 120 miles to meet Alice. Later Alice walks 3 miles home, "
        "so how many miles did they cover together?")


def found(spark, texts: list[str | None], items: list[str | None]) -> dict:
    docs = spark.createDataFrame([(i, t, "x", "", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id): r.verbatim for r in find_contamination(docs, benchmark).collect()}


def test_questions_are_found_with_other_values(spark):
    other = ITEM.replace("Boston", "Denver").replace("Alice", "Bob").replace("120", "75").replace("9:30", "8")
    mixed = other.replace("Later Bob", "Later Carol")  # the same person has two names
    texts = ["Some words before. " + ITEM + " And after.", other, mixed, ITEM.upper(), "Nothing of that kind here at all, really.",
             None, "", "so how many miles did they cover together?", "long " * 40_000 + ITEM]
    assert found(spark, texts, [ITEM, None, "", "12 km", ITEM]) == {
        (0, 0): True, (1, 0): False, (3, 0): True, (8, 0): True, (0, 4): True, (1, 4): False, (3, 4): True, (8, 4): True}


def test_names_at_the_start_of_sentences(spark):
    forms = ["{0} has {1} apples. {0} buys {2} more apples at the market. How many apples does {0} have now?",
             "{0} reads {1} pages every day. {0} has a book of {2} pages. After how many days is the book finished?",
             "{0} and {3} share {1} marbles. {3} gives {2} of them away. How many marbles are left for both of them?",
             "Every week {0} saves {1} dollars. {3} saves {2} dollars more than that. How much do they save together?",
             "{0} drives {1} miles to work and back. {0} works on {2} days. How far does the car go in all?"]
    items = [form.format("Tom", 12, 5, "Anna") for form in forms]
    others = [form.format("Sarah", 31, 8, "Peter") for form in forms]
    clean = ["Tom has a garden. Anna buys apples at the market. How many people does Tom know there by now?",
             "Sarah reads the news every day. Peter has a book. After many days the story is finished at last."]
    assert found(spark, items + others + clean, items) == {
        (i + 5 * other, i): not other for i in range(5) for other in (0, 1)}


def test_whole_numbers_are_compared(spark):
    item = ("A pen costs 1.50 euros and a book costs 1.75 euros in the small shop at the corner, "
            "so how much do two pens and four books cost there together?")
    other = item.replace("1.50", "2.25").replace("1.75", "3.10")
    assert found(spark, [item, other, item.replace("1.50", "1.99")], [item]) == {
        (0, 0): True, (1, 0): False, (2, 0): False}
    chance = item.replace("1.50", "3").replace("1.75", "3")  # equal prices that differ in the copy
    assert found(spark, [chance.replace("3", "4", 1)], [chance]) == {(0, 0): False}


def test_short_items_and_text_without_spaces(spark):
    items = ["Who wrote Hamlet?", "谁写了哈姆雷特这部著名的戏剧?", "ใครเขียนแฮมเล็ต", "Who met Alice and Bob?"]
    texts = ["Asked: who wrote Hamlet? Nobody knew.", "Who wrote Faust?", "老师问:谁写了哈姆雷特这部著名的戏剧?没有人知道。",
             "เขาถามว่าใครเขียนแฮมเล็ตเมื่อวาน", "今天天气很好", "Who met Alice and Bob?"]
    assert found(spark, texts, items) == {(0, 0): True, (2, 1): True, (3, 2): True, (5, 3): True}


def test_items_in_blocks_and_no_items(spark, monkeypatch):
    items = [f"question number {w} asks about the {w} thing and nothing else" for w in ("red", "blue", "green", "grey")]
    whole = found(spark, items, items)
    monkeypatch.setattr("tidepool.llm.decontamination.BLOCK_ITEMS", 1)
    assert found(spark, items, items) == whole == {(i, i): True for i in range(4)}
    assert found(spark, items, [None]) == {}
    docs = spark.createDataFrame([(1, None, "x", "", 0, 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id int, text string")
    assert add_findings(docs, benchmark).first().findings == []


@pytest.mark.parametrize("stage", [without_toxic, good_quality])
def test_pipeline_keeps_columns_named_like_scores(spark, sf_small, stage):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select(
        "*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in ("score", "toxic", "predicted", "severity")))
    kept = stage(spark, docs, sf_small)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.where("score != concat('score ', doc_id) OR toxic != concat('toxic ', doc_id)").count() == 0
