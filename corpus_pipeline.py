"""From raw documents to token ids: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the labels and the
benchmark come from ``data_dir``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import toxicity
from tidepool.llm.decontamination import add_findings
from tidepool.llm.jobs import tokenizer_file
from tidepool.llm.labels import labelled_sample
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.piece_encoding import encode_pieces
from tidepool.llm.quality import SAMPLE_ROWS, score_quality
from tidepool.session import run_dir, table_path


def _apart(docs: DataFrame) -> DataFrame:
    """What a model reads, with the whole document in one column, so that the model's columns
    cannot take the place of the document's own."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labelled_sample(labels, "toxic", toxicity.SAMPLE_ROWS))
    return toxicity.score_toxicity(_apart(docs), model).where(~F.col("toxic")).select("_document.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_quality(_apart(docs), labelled_sample(labels, "quality", SAMPLE_ROWS))
    return scored.where("predicted = 1").select("_document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or one
    without an id if the group has no other. Texts that are not alike all stay, also if they
    share an id or have none."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, id_col="_row").select("_row", F.col("component_id").alias("_group")).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = (rows.select("doc_id", "_row").join(groups, "_row").groupBy("_group").agg(first.alias("_first"))
            .select("_first._row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return add_findings(docs, benchmark, "_findings").where(F.size("_findings") == 0).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    encoded = encode_pieces(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored before the
    next stage reads it, in a new folder of the shared storage."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
