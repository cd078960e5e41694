"""Order-dependent computations over a whole table without a single-partition window.

A window with an ``ORDER BY`` but no partition key runs in one task. These helpers build
the same results from a range-partitioned sort instead: the sorted table is checkpointed
(so its partitions are fixed), each partition contributes one summary value (its row
count or its maximum), the summaries are combined into per-partition offsets on the
driver (one number per partition, a bounded list) and broadcast, and the remaining work
is a window per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def sorted_with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    from tidepool.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    return (ordered.withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright(F.col("_mid"), PARTITION_BITS)))


def dense_index(df: DataFrame, order: list[Column], name: str = "row_idx") -> tuple[DataFrame, int]:
    """Add a dense index (0, 1, 2, ...) following ``order``; also return the row count.

    ``order`` must be a total order (end it with a unique key) so the index is
    deterministic.
    """
    spark = df.sparkSession
    mid = sorted_with_position(df, order)
    counts = mid.groupBy("_part").count().collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    position = F.col("_mid").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    indexed = (mid.join(F.broadcast(offset_df), "_part")
               .withColumn(name, F.col("_offset") + position)
               .drop("_mid", "_part", "_offset"))
    return indexed, total


def exclusive_prefix_max(df: DataFrame, key: str, value: str,
                         name: str = "prefix_max") -> tuple[DataFrame, object]:
    """For each row, the maximum of ``value`` over the rows with a strictly smaller ``key``
    (NULL when there is none); also returns the maximum over all rows. ``key`` must be
    unique.
    """
    spark = df.sparkSession
    mid = sorted_with_position(df, [F.col(key).asc()])
    maxima = mid.groupBy("_part").agg(F.max(value).alias("m")).collect()
    carry, best = [], None
    for row in sorted(maxima, key=lambda r: r["_part"]):
        carry.append((row["_part"], best))
        if row["m"] is not None:
            best = row["m"] if best is None else max(best, row["m"])
    value_type = dict(df.dtypes)[value]
    carry_df = spark.createDataFrame(carry or [(0, None)], f"_part long, _carry {value_type}")
    w = (Window.partitionBy("_part").orderBy(key)
         .rowsBetween(Window.unboundedPreceding, -1))
    out = (mid.join(F.broadcast(carry_df), "_part")
           .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(w)))
           .drop("_mid", "_part", "_carry"))
    return out, best
