"""Near duplicates, fingerprints and class model against brute force on small odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import one_of_each
from tidepool.llm.class_model import exchange, fit_class_model, score_texts
from tidepool.llm.components import connected_components
from tidepool.llm.fingerprints import Fingerprint, PrefixHashes, fingerprint_edits, likeness
from tidepool.llm.near_duplicates import band_rows, near_duplicates, shingle_sets, sketch
from tidepool.llm.tokens import tokenize
from tidepool.session import shared_dir

SCHEMA = "doc_id long, text string, n_shingles string, id string, _id int"  # the last ones clash with names in use


def made_up_texts() -> list[tuple]:
    """Made-up documents: copies, edited copies, very short, empty, NULL and very long ones."""
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [random.choice(words) for _ in range(120)]
    for i in range(60):
        text = list(base) if i % 3 else [random.choice(words) for _ in range(60)]
        for _ in range(i % 7):
            text[random.randrange(len(text))] = "Edit%d" % random.randrange(10**6)
        rows.append((i, " ".join(text)))
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "ONE"), (105, "one two"), (106, "é ñ 日本"),
             (107, " ".join(words * 60)), (108, " ".join(words * 60) + " more"), (109, "one two three")]
    return rows


def odd_rows() -> list[tuple]:
    return [(i, t, "x", None, 1) for i, t in made_up_texts()]


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rows = odd_rows()
    sets = {r[0]: shingles(r[1], width) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_of_empty_table_repeated_rows_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(5, "a b c", "", "", 0), (5, "a b c", "", "", 0), (None, "a b c", "", "", 0), (None, "alone", "", "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("5", "5", True), ("5", "5", True), ("None", "5", False), ("None", "None", True)]


def test_one_of_each_keeps_different_texts_without_or_with_equal_ids(spark):
    rows = [(None, "red green blue"), (None, "one two three"), (None, "one two three"), (7, "a b c"), (7, "d e f"),
            (9, "d e f"), (3, "x y z"), (None, "x y z"), (4, "x y z")]
    got = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [
        ("3", "x y z"), ("7", "a b c"), ("7", "d e f"), ("None", "one two three"), ("None", "red green blue")]


def test_large_bucket_in_blocks_keeps_all_links(spark, monkeypatch):
    monkeypatch.setattr("tidepool.llm.near_duplicates.CELL_SHINGLES", 900)
    rows = [(i, " ".join(f"w{k}" for k in range(i, i + 100)), "", "", 0) for i in range(40)]  # a chain
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r.component_id for r in got} == {0}


def test_sketches_agree_as_often_as_sets_overlap():
    random.seed(1)
    common, rest = [f"c{i}" for i in range(70)], [[f"{s}{i}" for i in range(15)] for s in "ab"]
    column = pa.array([" ".join(common + r) for r in rest] + ["lone", ""])
    _, keys, bounds = next(shingle_sets(column, 1))
    table = sketch(keys, bounds, 256)
    assert abs((table[0] == table[1]).mean() - 0.7) < 0.12
    assert (table[:3] != np.uint64(2**64 - 1)).all()  # one key fills all bins
    assert band_rows(85) == 8


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(5, 5), (None, 3), (50, 40), (40, 50)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 31)} | {40: 40, 50: 40}


def test_tokens_are_those_of_a_plain_split():
    texts = [t for _, t in made_up_texts()]
    found = []
    for part in tokenize(pa.array(texts)):
        for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            found.append([part.data[s:e].tobytes().decode() for s, e in zip(part.start[a:b], part.end[a:b], strict=True)])
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


def test_prefix_hashes_answer_spans_and_extensions():
    a, b = "xx" + "añb😀" * 50 + "end", "añb😀" * 50 + "other"
    one, two = PrefixHashes(a), PrefixHashes(b)
    assert one.equal(2, two, 0, 200) and not one.equal(2, two, 0, 201)
    assert one.common_extension(2, two, 0) == 200
    assert one.common_extension(0, two, 0) == 0


def test_fingerprints_of_edits(spark):
    rows = odd_rows() + [(7, "repeated id", "", "", 0), (None, "no id", "", "", 0)]
    got = fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -2**63), r[1] or ""))
    expected = []
    for row, after in zip(order, order[1:] + order[:1], strict=True):
        text, cut = row[1] or "", len(row[1] or "") // 3
        edited = text[:len(text) - cut] + (after[1] or "")[:cut]
        expected.append((str(row[0]), len(text), hashlib.sha256(edited.encode()).hexdigest(), str(Fingerprint.of(text)),
                         likeness(str(Fingerprint.of(text)), str(Fingerprint.of(edited)))))
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256, r.fingerprint, r.near_edited) for r in got) == sorted(expected)
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
    assert likeness(str(Fingerprint.of("")), str(Fingerprint.of(""))) == 1


def test_class_model_counts_and_gain(spark):
    random.seed(2)
    groups = [[f"{g}{i}" for i in range(30)] for g in "abc"]  # words of one group follow each other
    rows = [(i, " ".join(random.choice(groups[i % 3]) for _ in range(80)), "", "", 0) for i in range(90)] + odd_rows()[60:]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 5 != 1")).collect()}
    words = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()), None] for r in rows}
    count = Counter(w for i, own in words.items() if i % 5 != 1 for w in own)
    total = sum(count.values())
    for i, own in words.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
    held = [i for i in range(90) if i % 5 == 1]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 20 * len(held)
    assert len(score_texts(docs, docs.limit(0)).collect()) == len(rows)
    assert score_texts(docs.limit(0), docs).collect() == []


def test_every_frequent_word_joins_words_used_like_it(spark, monkeypatch):
    monkeypatch.setattr("tidepool.llm.class_model.HELD_WORDS", 1200)
    random.seed(8)
    words = [f"{i:04d}" for i in range(2000)]  # the words of each half are followed by those of the other
    weights = [1 if i % 4 < 2 else 3 for i in range(1000)]
    halves = [random.choices(words[h::2], weights, k=40_000) for h in (0, 1)]
    flat = [w for pair in zip(*halves, strict=True) for w in pair]
    docs = spark.createDataFrame([(i, " ".join(flat[i * 800:i * 800 + 800])) for i in range(100)], "doc_id long, text string")
    shared_dir(spark)
    model, others = fit_class_model(docs)
    keys = next(tokenize(pa.array([" ".join(words)]))).key
    own = dict(zip(model.keys, model.classes, strict=True))
    own |= {np.uint64(r.word % 2**64): r["class"] for r in others.collect()}
    assert 768 < len(model.keys) <= 1200 and len(own) == 2001
    together = [Counter(i % 2 for i, key in enumerate(keys) if own[key] == c) for c in range(64)]
    assert sum(min(c[0], c[1]) for c in together) <= 20


def test_exchange_finds_words_that_stand_alike():
    pairs = np.zeros((12, 12))
    pairs[:6, 6:], pairs[6:, :6] = 5, 5
    own = exchange(pairs, classes=2)
    assert len(set(own[:6])) == len(set(own[6:])) == 1 and own[0] != own[6]
