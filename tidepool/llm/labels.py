"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, target: str, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled ids, chosen by their hash: the same ones in every run.

    Rows without an id or a label do not count. Of an id with several labels the largest
    holds. Columns: ``_id`` and ``_target``.
    """
    return (labels.select(F.col(id_col).alias("_id"), F.col(target).alias("_target"))
            .where("_id IS NOT NULL AND _target IS NOT NULL")
            .groupBy("_id").agg(F.max("_target").alias("_target"))
            .orderBy(F.xxhash64("_id"), "_id").limit(rows))


def fold(id_col: str, folds: int):
    """Which of ``folds`` parts an id falls into: crc32 of its decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
