"""The numeric job: features, per-bucket aggregates, a global order, a dense row index and a
trailing rolling mean over the whole ordered table.

A plain ``Window.orderBy(...)`` without a partition key moves every row into one task.
Here the global order is built instead from a range-partitioned sort:

1. ``orderBy`` samples the sort keys (with a unique tie-breaker, so heavy ties cannot
   skew a range) and range-partitions the table; the sorted table is checkpointed to the
   shared folder so every later step sees the same partitions.
2. Each partition's row count gives its offset (one number per partition, a bounded
   table that is broadcast); ``monotonically_increasing_id`` gives the position inside
   the partition, so ``row_idx = offset + position`` is dense from 0.
3. The rolling mean runs per block of ``B`` consecutive indices. Each block also receives
   the last ``size - 1`` rows of the block before it, so every frame is complete inside
   one block. The indices are also cut into tiles of ``size`` rows. A frame is the end of
   one tile and the start of the next, so two running sums per tile give every frame's sum.
   Nothing is subtracted: large values leave no error behind and NaN stays in its frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordered import dense_index


def random_column(df: DataFrame, seed: int | None = None, key: str | None = None,
                  name: str = "random_value") -> DataFrame:
    """Uniform values in [0, 1): ``rand(seed)``, or a hash of ``key`` for repeatable runs."""
    if key is not None:
        h = F.xxhash64(F.col(key), F.lit(seed or 0))
        value = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    else:
        value = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn(name, value)


def math_features(df: DataFrame, col: str = "random_value") -> DataFrame:
    """Add ``sin_val, cos_val, sqrt_val, log_val = ln(x + 1)`` and
    ``composite = sin^2 + cos^2 + sqrt``; a negative x has no square root (NULL)."""
    x = F.col(col)
    sqrt_val = F.when(x >= 0, F.sqrt(x))
    return (df.withColumn("sin_val", F.sin(x))
            .withColumn("cos_val", F.cos(x))
            .withColumn("sqrt_val", sqrt_val)
            .withColumn("log_val", F.when(x > -1, F.ln(x + 1)))
            .withColumn("composite", F.pow(F.col("sin_val"), 2) + F.pow(F.col("cos_val"), 2)
                        + F.col("sqrt_val")))


def bucket_key(df: DataFrame, col: str = "id", n: int = 1000, name: str = "partition") -> DataFrame:
    """``id % n`` as an ordinary column (the sign follows the dividend)."""
    return df.withColumn(name, (F.col(col) % F.lit(n)).cast("bigint"))


def bucket_moments(df: DataFrame, key: str = "partition") -> DataFrame:
    return df.groupBy(key).agg(F.avg("composite").alias("avg_composite"),
                               F.stddev_samp("random_value").alias("std_random"),
                               F.count("id").alias("count_id"))


def bucket_extremes(df: DataFrame, key: str = "partition") -> DataFrame:
    return df.groupBy(key).agg(F.min("sin_val").alias("min_sin"),
                               F.max("cos_val").alias("max_cos"),
                               F.sum("sqrt_val").alias("sum_sqrt"))


def join_aggregates(left: DataFrame, right: DataFrame, key: str = "partition") -> DataFrame:
    """Inner equi-join of two per-bucket aggregates."""
    return left.join(right, key, "inner")


def bucket_stats(df: DataFrame, key: str = "partition") -> DataFrame:
    """Moments and extremes per bucket in one aggregate: the same rows as joining
    :func:`bucket_moments` and :func:`bucket_extremes`, with one scan and one shuffle."""
    return df.groupBy(key).agg(F.avg("composite").alias("avg_composite"),
                               F.stddev_samp("random_value").alias("std_random"),
                               F.count("id").alias("count_id"),
                               F.min("sin_val").alias("min_sin"),
                               F.max("cos_val").alias("max_cos"),
                               F.sum("sqrt_val").alias("sum_sqrt"))


def global_sort(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort the whole table (a range-partitioned sort; end ``order`` with a unique key for
    a deterministic result)."""
    return df.orderBy(*order)


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in an order, numbered from 1 (a per-task top-n, then a merge)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def row_index(df: DataFrame, order: list[Column], name: str = "row_idx") -> tuple[DataFrame, int]:
    """Add a dense ``row_idx`` (0, 1, 2, ...) following ``order``; also return the row count.

    ``order`` must be a total order (end it with a unique key) so the index is
    deterministic. See :func:`tidepool.operators.ordered.dense_index`.
    """
    return dense_index(df, order, name)


def choose_block(total: int, size: int, parallelism: int,
                 max_block: int = 2_000_000) -> int:
    """Rows per rolling-mean block: enough blocks for the cluster, never below 8 frames."""
    per_task = -(-max(total, 1) // max(4 * parallelism, 1))
    return max(8 * size, min(per_task, max_block))


def rolling_mean(indexed: DataFrame, value_col: str, size: int = 1000, idx: str = "row_idx",
                 name: str = "rolling_avg", block: int = 100_000) -> DataFrame:
    """Mean of ``value_col`` over the rows with index in ``[idx - size + 1, idx]``.

    Early rows use a shorter frame; NULL values are skipped and an all-NULL frame gives
    NULL; a frame with NaN gives NaN. Row ``i`` is copied into blocks ``i div block`` through
    ``(i + size - 1) div block``, so every block holds the ``size - 1`` rows before its
    own rows and each frame is complete inside one window partition; with
    ``block >= size - 1`` that is at most two copies of a row.
    """
    if block < 1 or size < 1:
        raise ValueError("block and size must be positive")
    i = F.col(idx)
    own = F.floor(i / F.lit(block)).cast("long")
    last = F.floor((i + F.lit(size - 1)) / F.lit(block)).cast("long")
    copies = indexed.withColumn("_blk", F.explode(F.sequence(own, last)))
    tile = Window.partitionBy("_blk", F.floor(i / F.lit(size)))
    w = Window.partitionBy("_blk").orderBy(idx)
    v = F.col(value_col).cast("double")
    sums = (copies.withColumn("_to_end", F.struct(F.sum(v).over(tile.orderBy(i.desc())).alias("s"),
                                                  F.count(v).over(tile.orderBy(i.desc())).alias("n")))
            .withColumn("_from_start", F.struct(F.sum(v).over(tile.orderBy(i)).alias("s"),
                                                F.count(v).over(tile.orderBy(i)).alias("n")))
            # The frame's first row lies in the tile before, unless the frame is a whole tile.
            .withColumn("_before", F.when(i % size != size - 1, F.lag("_to_end", size - 1).over(w))))
    total, count = (F.coalesce(F.col(f"_from_start.{f}"), F.lit(0)) + F.coalesce(F.col(f"_before.{f}"), F.lit(0))
                    for f in ("s", "n"))
    return (sums.withColumn(name, F.when(count > 0, total / count)).filter(F.col("_blk") == own)
            .drop("_blk", "_to_end", "_from_start", "_before"))
