"""Tokenizing and counting words.

Text splits at every single space (U+0020) and nowhere else: tabs and newlines stay
inside tokens, repeated, leading or trailing spaces give empty tokens, and an empty text
gives one empty token. Tokens keep case, punctuation and Unicode. Counting is one
``groupBy``: partial counts are combined before the shuffle, so even a token that makes
up a third of all text only ships one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _tokens(text_col: str):
    return F.split(F.col(text_col), " ", -1)


def tokenize(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based position ``pos`` and the token as ``word``."""
    keep = keep or []
    return (df.filter(F.col(text_col).isNotNull())
            .select(*keep, F.posexplode(_tokens(text_col)).alias("pos", "word")))


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """``word, count`` over all tokens of all texts."""
    return (df.filter(F.col(text_col).isNotNull())
            .select(F.explode(_tokens(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties to the smaller word, with ``rank`` from 1.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of ``n`` rows per
    task, so only the winners reach the final ranking.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")
