"""Cutting a table into blocks of consecutive ids, so that order needs no single task."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS_PER_TASK = 4


def block_count(spark: SparkSession) -> int:
    return BLOCKS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_starts(df: DataFrame, key: str, n: int) -> list[int]:
    """At most ``n`` ids at which a new block begins, so that blocks are about equally large.

    Reads the ids alone. One number per block comes to the driver.
    """
    shares = [i / n for i in range(1, n)]
    row = df.agg(F.percentile_approx(key, F.array(*map(F.lit, shares)), F.lit(10 * n))).first()
    return sorted(set(row[0] or []))


def block_of(key: str | Column, starts: list[int]) -> Column:
    """The number of the block that an id (not NULL) lies in."""
    edges = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), "right").astype(np.int32))

    return number(key)


def block_number(value: int, starts: list[int]) -> int:
    return bisect_right(starts, value)
