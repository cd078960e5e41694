"""Tokenizer parity, token files, URL verdicts and revisits."""

from __future__ import annotations

import io
import os
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidepool.llm.jobs import END_OF_TEXT, URL_RULES, judged_urls, tokenizer_file
from tidepool.llm.piece_encoding import _restored, decode_pieces, encode_pieces
from tidepool.llm.revisits import resolve_revisits
from tidepool.llm.sentencepiece_model import PieceModel, build_tokenizer, piece_tokens
from tidepool.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from tidepool.llm.url_reputation import filter_urls, host_reputation
from tidepool.session import run_dir

TEXTS = ["Plain words, with signs.", None, "", " ", " outer  and repeated   spaces ", "tab\tline\n\nend\r\n", "naïve ÉCOLE ñ",
         "日本語 😀 \x01 \x01x", "a▁b ▁", "<s> </s> <|endoftext|> x", "word " * 20_000, "it's 1234,5 km's", "Plain words, with signs."]
SCHEMA = "doc_id long, text string, ids string, key string, block int"


def rows() -> list[tuple]:
    return [(10 * i, t, "x", None, 0) for i, t in enumerate(TEXTS)]


def test_pieces_equal_the_sentencepiece_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in decode_pieces(
        encode_pieces(spark.createDataFrame(rows(), SCHEMA), model, restored="same"), model).collect()}
    for i, text in enumerate(TEXTS):
        assert got[10 * i].ids == library.encode(text or "")
        assert got[10 * i].decoded == library.decode(got[10 * i].ids)
        assert got[10 * i].same == (got[10 * i].decoded == (text or ""))
    assert encode_pieces(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_only_texts_unlike_their_pieces_are_decoded():
    model = tokenizer_file("piece_bpe_32k.model")
    tokenizer, decoded = build_tokenizer(model), []

    class Watched:
        class tokenizer:
            @staticmethod
            def decode_batch(lists, **options):
                decoded.extend(lists)
                return tokenizer.decode_batch(lists, **options)

    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids if t else [] for t in TEXTS]
    same = _restored(Watched, piece_tokens(model), ids, [None if t is None else t.encode() for t in TEXTS])
    assert same == [a == (b or "") for a, b in zip(tokenizer.decode_batch(ids, skip_special_tokens=False), TEXTS, strict=True)]
    assert decoded == [own for own, restored in zip(ids, same, strict=True) if not restored]


def test_unigram_model_takes_the_best_scored_pieces():
    def field(number: int, kind: int, value: bytes) -> bytes:
        return bytes([number << 3 | kind]) + (bytes([len(value)]) if kind == 2 else b"") + value

    pieces = [("<unk>", 0.0, 2), ("▁", -4.0, 1), ("a", -3.0, 1), ("b", -3.0, 1), ("ab", -3.5, 1), ("▁a", -5.0, 1)]
    data = b"".join(field(1, 2, field(1, 2, t.encode()) + field(2, 5, np.float32(s).tobytes()) + field(3, 0, bytes([k])))
                    for t, s, k in pieces) + field(2, 2, field(3, 0, b"\x01"))
    assert PieceModel.parse(data).pieces == pieces
    assert build_tokenizer(data).encode("ab", add_special_tokens=False).tokens == ["▁", "ab"]  # -7.5 against -8


def test_token_files_hold_whole_documents_in_order(spark):
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    plain = Tokenizer.from_str(tokenizer)
    table = [*rows(), (None, "no id", "", "", 0)]
    files = write_token_files(spark.createDataFrame(table, SCHEMA), run_dir(spark, "token_files"), tokenizer, END_OF_TEXT)
    got = {r.doc_id: r for r in read_token_files(spark, files).collect()}
    start = 0
    for doc_id, text, *_ in sorted(table, key=lambda r: -2**63 if r[0] is None else r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    none = write_token_files(spark.createDataFrame([], SCHEMA), run_dir(spark, "token_files"), tokenizer, END_OF_TEXT)
    assert none == [] and read_token_files(spark, none).collect() == []


class CountingFile(io.BytesIO):
    taken = 0

    def read(self, size=-1):
        out = super().read(size)
        self.taken += len(out)
        return out


def test_reader_takes_only_the_frames_it_needs():
    random = np.random.default_rng(1)
    documents = {i: random.integers(0, 2**32, 500, np.uint32) for i in range(100)}
    out = io.BytesIO()
    writer = TokenFileWriter(out, frame_tokens=2000)
    for i, tokens in documents.items():
        writer.add(i, tokens)
    writer.close()
    data = out.getvalue()
    source = CountingFile(data)
    reader = TokenFileReader(source)
    assert np.array_equal(reader.document(57)[0], documents[57]) and reader.document(1000) == []
    assert source.taken < len(data) / 10
    assert all(np.array_equal(t, documents[i]) for i, t in reader)
    joined = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(joined) == 25 * 8 + 100 * 16 + 100 * 2000  # any zstandard reader skips the tables
    broken = bytearray(data)
    broken[reader.starts[3] + 300] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(TokenFileReader(io.BytesIO(bytes(broken))).frame(3))


def test_url_parts_and_rules(spark):
    urls = {"https://Sub.Example.ORG/es/x?q": ("sub.example.org", "/es/x", "example.org/es/", "block"),
            "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://other.org/es/": ("other.org", "/es/", "org/", "allow"),
            "http://notexample.org": ("notexample.org", "", None, "allow"),
            "http://a.com/de/http://b.org/": ("a.com", "/de/http://b.org/", "com/de/", "block"),
            "http://a.com?x=/fr/": ("a.com", "", None, "allow"), "no scheme/fr/": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, None, "x", 1) for u in urls], "url string, bad int, host string, labelled int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, URL_RULES).collect()}
    assert got == urls
    assert filter_urls(pages.limit(0), URL_RULES).collect() == []


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("bad.x.com", 1)] * 40 + [("new.x.com", None), ("few.x.com", 0), ("other.net", 1)]
    rows += [(f"h{i}.x.com", 1) for i in range(20)] + [(f"g{i}.good.org", 0) for i in range(50)] + [(None, None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["bad.x.com"].bad_at_least > 0.5 > got["g1.good.org"].bad_share
    assert got["new.x.com"].labelled == 0 and got["few.x.com"].bad_share < got["new.x.com"].bad_share
    assert got["new.x.com"].bad_share > got["g1.good.org"].bad_share
    assert got["new.x.com"].bad_at_least < got["bad.x.com"].bad_at_least


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    full, again = "http://A.com:80/p", "http://a.com/p#x"
    old = {"ETag": '"1"', "Content-Length": "3", "X": "old"}
    table = [(1, full, at(1), 200, old, "one"), (2, full, at(5), 200, {"ETag": '"2"', "etag": "z"}, "two"),
             (3, again, at(3), 304, {"etag": 'W/"1"', "x": "new", "Content-Length": "0"}, None),
             (4, again, at(9), 304, {"ETag": '"1"'}, None), (5, again, at(0), 304, None, None),
             (6, again, at(5), 304, {}, None), (7, None, at(5), 304, {}, None), (8, again, None, 304, {}, None),
             (9, "http://a.com/q", at(9), 304, {}, None), (10, again, at(8), 404, {}, "gone")]
    schema = "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(table, schema).withColumn("source_id", F.lit(1))
    got = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    assert {i: (r.source_id, r.outcome, r.body) for i, r in got.items()} == {
        3: (1, "resolved", "one"), 4: (2, "changed", None), 5: (None, "missing", None), 6: (2, "resolved", "two"),
        7: (None, "missing", None), 8: (None, "missing", None), 9: (None, "missing", None)}
    assert got[3].headers == {"etag": 'W/"1"', "content-length": "3", "x": "new"}
    assert resolve_revisits(captures.limit(0)).collect() == []


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        assert before * 0.7 < kept.count() <= before, name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name
    assert corpus_pipeline.run(spark, odd_dir).count() > before / 2


def test_pages_with_several_labels_are_judged_once(spark, tmp_path):
    pages = [(1, "http://a.net/x"), (2, "http://b.net/y"), (2, "http://b.net/y"), (None, "http://c.net/"), (3, None)]
    labels = [(1, 1, 0), (1, 0, 0), (1, None, None), (2, 1, 0), (None, 0, 1)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = judged_urls(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.host) for r in got) == [(0, "c.net"), (1, "a.net"), (2, "b.net"), (2, "b.net"), (3, "")]
