"""Corpus jobs over a folder of tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import toxicity
from tidepool.llm.class_model import score_texts
from tidepool.llm.decontamination import find_contamination
from tidepool.llm.fingerprints import fingerprint_edits
from tidepool.llm.labels import fold, labelled_sample
from tidepool.llm.line_dedup import drop_repeated_lines
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.periodic_runs import collapse_runs
from tidepool.llm.piece_encoding import encode_pieces
from tidepool.llm.quality import SAMPLE_ROWS, score_quality
from tidepool.llm.token_alignment import align_tokens
from tidepool.llm.token_files import read_token_files, write_token_files
from tidepool.llm.url_reputation import filter_urls
from tidepool.session import run_dir, table_path

#: Which URLs are always taken or left, by host and path.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))

END_OF_TEXT = 2  # closes each document in token files


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's URL, from the rules or the host's reputation.

    A page counts as bad if one of its labels says poor quality or toxic; pages and labels
    share ids.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = (_table(spark, data_dir, "labels").where("doc_id IS NOT NULL")
              .groupBy(F.col("doc_id").alias("page_id")).agg(F.max(bad).alias("bad")))
    pages = _table(spark, data_dir, "pages").select("page_id", "url").join(labels, "page_id", "left")
    return filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "labelled", "bad_share", "bad_at_least")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(_table(spark, data_dir, "labels"), "toxic", toxicity.SAMPLE_ROWS)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, sample)).drop("text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), restored="restored")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "restored")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "perplexity")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files, and report what the files hold."""
    files = write_token_files(_table(spark, data_dir, "documents"), run_dir(spark, "token_files"),
                              tokenizer_file("word_bpe_49k.json").decode(), END_OF_TEXT)
    return read_token_files(spark, files)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    sample = labelled_sample(_table(spark, data_dir, "labels").where(~held_out), "quality", SAMPLE_ROWS)
    return score_quality(docs, sample).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how common the
    links between their tokens are; each document's groups as a checksum."""
    aligned = align_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(),
                           tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return aligned.withColumn("groups_sha256", groups).drop("groups")


def run_report(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: their number, the one with most repeats, and
    checksums of all runs and of the text without them."""
    runs, top = F.col("runs"), F.col("top")
    # Of equal numbers of repeats the first run counts, then the one with the smallest period.
    most = F.array_max(F.transform(runs, lambda run: F.struct(
        (run["length"] / run["period"]).alias("repeats"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length"))))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("top", most).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-top["start"]).alias("start"), top["length"].alias("length"),
        (-top["period"]).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because newer documents repeat them, and a checksum
    of the rest."""
    return drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
