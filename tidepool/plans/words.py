"""The word-count job over server log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import text as ops
from tidepool.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct space-separated token of the log lines with its count."""
    return ops.word_count(read_table(spark, data_dir, "db_logs"), "line")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent tokens, ranked."""
    return ops.top_words(word_count(spark, data_dir), n=20)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each log line, with its position."""
    return (ops.tokenize(read_table(spark, data_dir, "db_logs"), "line", keep=["line_id"])
            .select("line_id", F.col("pos").cast("int").alias("pos"), "word"))


# SQL stating each expected result, over a view named db_logs.
WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT UNNEST(string_split(line, ' ')) AS word FROM db_logs WHERE line IS NOT NULL)
GROUP BY word
"""

TOP_WORDS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, COUNT(*) AS count
      FROM (SELECT UNNEST(string_split(line, ' ')) AS word FROM db_logs WHERE line IS NOT NULL)
      GROUP BY word)
ORDER BY count DESC, word LIMIT 20
"""

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, parts[pos] AS word
FROM (SELECT line_id, string_split(line, ' ') AS parts,
             generate_subscripts(string_split(line, ' '), 1) AS pos
      FROM db_logs WHERE line IS NOT NULL)
"""
