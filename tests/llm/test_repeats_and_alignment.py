"""Repeated lines, runs of repeated words and aligned tokens against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidepool.llm import periodic_runs
from tidepool.llm.jobs import run_report, tokenizer_file
from tidepool.llm.line_dedup import drop_repeated_lines
from tidepool.llm.periodic_runs import collapse_runs
from tidepool.llm.token_alignment import align_tokens
from tidepool.llm.tokens import mix

SCHEMA = "doc_id long, text string, kept string, n_a string, runs int, _text_hash int"  # the last ones clash


def odd(rows: list[tuple]) -> list[tuple]:
    return [(i, text, "x", "y", 1, 2) for i, text in rows]


def made_up_pages() -> list[tuple]:
    """Made-up pages that share menu lines, with odd white space, letters and ids."""
    random.seed(4)
    menu = ["Home | Products | Contact us", "\tALL RIGHTS RESERVED, 2024 \r", "Ärger über Öl in ÄPFELN und Öfen", "short line",
            "a line that two pages share"]
    rows = []
    for i in range(40):
        lines = [f"only in page {i} and nowhere else {k}" for k in range(i % 4)] + random.sample(menu[:4], i % 5 if i % 5 < 4 else 3)
        lines += [line.swapcase() if line.isascii() else line for line in random.sample(menu[:3], 2)]
        lines += [menu[4]] * (i in (3, 30))
        random.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    return rows + [(50, None), (51, ""), (52, "\n\n"), (53, "\n".join([menu[0]] * 3000)), (None, menu[0]), (None, menu[0]),
                   (None, menu[1] + "\nno id"), (7, menu[2] + "\nsecond row of page 7")]


def plain_line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_repeated_lines_stay_in_the_newest_document(spark, batches):
    rows = made_up_pages()
    own = [(-1, r[1]) if r[0] is None else r[0] for r in rows]  # rows without an id differ by text
    order = {o: -1 if isinstance(o, tuple) else o for o in own}
    found: dict[str, set] = {}
    for o, (_, text) in zip(own, rows, strict=True):
        for line in (text or "").split("\n"):
            found.setdefault(plain_line_key(line), set()).add(o)
    expected = []
    for o, (i, text) in zip(own, rows, strict=True):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := plain_line_key(line)) < 20 or len(found[k]) < 3
                or order[o] == max(order[x] for x in found[k])]
        expected.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(spark.createDataFrame(odd(rows), SCHEMA), batches=batches)
    assert got.columns == ["doc_id", "text", "n_a", "runs", "_text_hash", "kept", "n_lines", "n_dropped"]
    assert sorted((str(r.doc_id), r.kept, r.n_lines, r.n_dropped) for r in got.collect()) == sorted(expected)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying all periods from the smallest on."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_loops() -> list[list[int]]:
    """Made-up sequences of stretches that repeat, with few different words."""
    texts = []
    for _ in range(60):
        words = []
        for _ in range(random.randrange(6)):
            period = random.choice([1, 2, 7, 8, 9, 15, 16, 17, 33, 70])
            loop = [random.randrange(random.choice([2, 40])) for _ in range(period)]
            words += [loop[i % period] for i in range(random.randrange(5 * period + 1))]
            words += [random.randrange(40) for _ in range(random.randrange(9))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("largest", [16, 2**19])
def test_runs_of_many_texts_at_once(monkeypatch, largest):
    monkeypatch.setattr(periodic_runs, "LARGE_BLOCK", largest)  # beyond it, more windows are searched
    random.seed(largest)
    texts = made_up_loops()
    bounds = np.cumsum([0] + [len(t) for t in texts])
    got = periodic_runs.periodic_runs(mix(np.array(sum(texts, []), np.uint64)), bounds)
    assert [tuple(r) for r in got.tolist()] == [(s + at, n, p) for at, t in zip(bounds, texts, strict=False)
                                                for s, n, p in plain_runs(t)]


def test_transform_is_exact():
    values = np.floor(np.random.default_rng(1).random((2, 4096)) * periodic_runs.PRIME)
    there = periodic_runs.transform(values.copy())
    assert there[0, 1] == sum(int(v) * pow(pow(3, (periodic_runs.PRIME - 1) // 4096, periodic_runs.PRIME), i, periodic_runs.PRIME)
                              for i, v in enumerate(values[0].tolist())) % periodic_runs.PRIME
    back = periodic_runs.transform(there, inverse=True)
    assert [int(v) for v in back[1]] == [int(v) * 4096 % periodic_runs.PRIME for v in values[1]]


def test_collapsed_texts_keep_one_period(spark):
    random.seed(9)
    rows = [(i, " \n".join(f"é{w}" for w in words)) for i, words in enumerate(made_up_loops())]
    rows += [(100, None), (101, ""), (102, " \t"), (103, "again " * 50_000), (103, "again " * 30), (None, "a b " * 12)]
    docs = spark.createDataFrame(odd(rows), SCHEMA)
    for r, (i, text) in zip(collapse_runs(docs).collect(), rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 50_000, 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert (r.doc_id, r.n_a, [tuple(x) for x in r.runs]) == (i, "y", runs)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[None].n_runs, report[None].start, report[None].length, report[None].period, report[None].exponent_milli) == (
        1, 0, 24, 2, 12_000)
    assert report[100].length is None and report[100].runs_sha256 == report[101].collapsed_sha256
    assert collapse_runs(docs.limit(0)).collect() == []


def plain_alignment(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[list, str]:
    """Links and groups of two token sequences over the same bytes."""
    links, groups, i, j, left, right, own = [], [], 0, 0, a_sizes[0], b_sizes[0], ([a[0]], [b[0]])
    while True:
        links.append((a[i], b[j]))
        if ends := left == right:
            groups.append("|".join(",".join(map(str, side)) for side in own))
            own = ([], [])
        if ends and i + 1 == len(a):
            return links, ";".join(groups)
        first, second = ends or left < right, ends or right < left
        if first:
            i, left = i + 1, left + a_sizes[i + 1]
            own[0].append(a[i])
        if second:
            j, right = j + 1, right + b_sizes[j + 1]
            own[1].append(b[j])


@pytest.mark.parametrize("sent_pairs", [0, 4_000_000])
def test_alignment_matches_a_walk_over_both_token_lists(spark, monkeypatch, sent_pairs):
    monkeypatch.setattr("tidepool.llm.token_alignment.SENT_PAIRS", sent_pairs)
    monkeypatch.setattr("tidepool.llm.token_alignment.BLOCK_BYTES", 9000)
    random.seed(6)
    some = ["tokenization", "re-encode", "naïve", "日本語", "\n\ndef", "x=1;", "the", "of", "1234567", "antidisestablishment", "😀", "I'll"]
    rows = [(i, " ".join(random.choice(some) for _ in range(random.randrange(80)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " "), (103, "two  spaces "), (104, "a▁b"), (105, "<s> <|endoftext|> <0x41>"),
             (106, "long " * 20_000), (106, "same id"), (None, "no id"), (None, "no id")]
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected, count = [], Counter()
    for i, text in rows:
        if not text or "▁" in text:
            expected.append((i, 0, 0, [], ""))
            continue
        encoded = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        pieces = [second.id_to_piece(t) for t in b]
        a_sizes = [len(first.id_to_token(t)) for t in encoded.ids]  # one character for each byte
        b_sizes = [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in pieces]
        links, groups = plain_alignment(encoded.ids, b, a_sizes, b_sizes)
        count.update(links)
        expected.append((i, len(a_sizes), len(b), links, groups))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    expected = [(str(i), n_a, n_b, groups.count("|"), len(links), groups, sum(count[x] == best[x[1]] for x in links),
                 sum(count[x] for x in links)) for i, n_a, n_b, links, groups in expected]
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame(odd(rows), SCHEMA)
    got = [(str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
           for r in align_tokens(docs, *files).collect()]
    assert sorted(got) == sorted(expected)
    assert align_tokens(docs.limit(0), *files).collect() == []
