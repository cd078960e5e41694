"""The numeric job over the ``points`` table (``id``, ``random_value``).

Step 1 adds trigonometric, root and log features; step 2 aggregates them per id bucket;
steps 3 and 4 order every point by ``composite`` (ties by id), number the rows and take a
1,000-row trailing mean. Nothing is sampled: every row of the table counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import numeric as ops
from tidepool.sources.tables import read_table

FRAME_ROWS = 1000
BUCKETS = 1000
TOP_ROWS = 20


def composite_order():
    """Composite descending (NULL last), ties by id: a total order."""
    return [F.col("composite").desc_nulls_last(), F.col("id").asc()]


def _features(spark, data_dir) -> DataFrame:
    return ops.math_features(read_table(spark, data_dir, "points"), "random_value")


def math_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigonometric, root and log features of each point's random value."""
    return _features(spark, data_dir).select(
        "id", "random_value", "sin_val", "cos_val", "sqrt_val", "log_val", "composite")


def bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id bucket (``id % 1000``): moments and extremes of the features."""
    keyed = ops.bucket_key(_features(spark, data_dir), "id", BUCKETS)
    return ops.bucket_stats(keyed).select(
        "partition", "avg_composite", "std_random", "count_id", "min_sin", "max_cos", "sum_sqrt")


def top_composite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 points with the largest composite, ranked."""
    top = ops.top_n(_features(spark, data_dir).select("id", "random_value", "composite"),
                    composite_order(), TOP_ROWS)
    return top.select("rank", "id", "random_value", "composite")


def rolling_composite_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point ordered by composite, numbered, with a 1,000-row trailing mean."""
    features = _features(spark, data_dir).select("id", "composite")
    indexed, total = ops.row_index(features, composite_order())
    block = ops.choose_block(total, FRAME_ROWS, spark.sparkContext.defaultParallelism)
    return (ops.rolling_mean(indexed, "composite", FRAME_ROWS, block=block)
            .select("id", "composite", "row_idx", "rolling_avg"))


# SQL stating each expected result, over a view named points.
FEATURES_SQL = """
WITH f AS (
  SELECT id, random_value, sin(random_value) AS sin_val, cos(random_value) AS cos_val,
         CASE WHEN random_value >= 0 THEN sqrt(random_value) END AS sqrt_val,
         CASE WHEN random_value > -1 THEN ln(random_value + 1) END AS log_val
  FROM points),
g AS (SELECT *, pow(sin_val, 2) + pow(cos_val, 2) + sqrt_val AS composite FROM f)
"""

MATH_FEATURES_SQL = FEATURES_SQL + """
SELECT id, random_value, sin_val, cos_val, sqrt_val, log_val, composite FROM g
"""

BUCKET_STATS_SQL = FEATURES_SQL + """
SELECT id % 1000 AS "partition", AVG(composite) AS avg_composite, STDDEV_SAMP(random_value) AS std_random,
       COUNT(id) AS count_id, MIN(sin_val) AS min_sin, MAX(cos_val) AS max_cos, SUM(sqrt_val) AS sum_sqrt
FROM g GROUP BY 1
"""

TOP_COMPOSITE_ROWS_SQL = FEATURES_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY composite DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, random_value, composite
FROM g ORDER BY composite DESC NULLS LAST, id LIMIT 20
"""

ROLLING_COMPOSITE_MEAN_SQL = FEATURES_SQL + """
SELECT id, composite, ROW_NUMBER() OVER w - 1 AS row_idx,
       AVG(composite) OVER (w ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS rolling_avg
FROM g WINDOW w AS (ORDER BY composite DESC NULLS LAST, id)
"""
