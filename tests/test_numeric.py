from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import numeric as ops
from tidepool.operators.ordered import dense_index, exclusive_prefix_max


def test_features_at_known_points(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.25), (3, -1.0), (4, None)], "id long, random_value double")
    rows = {r["id"]: r for r in ops.math_features(df).collect()}
    assert rows[1]["sin_val"] == 0.0 and rows[1]["cos_val"] == 1.0 and rows[1]["composite"] == 1.0
    assert rows[1]["log_val"] == 0.0
    assert rows[2]["composite"] == pytest.approx(1.5, abs=1e-12)
    assert rows[3]["sqrt_val"] is None and rows[3]["composite"] is None
    assert rows[4]["composite"] is None


def test_rolling_mean_small_frame(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([8, 6, 4, 2])], "row_idx long, v double")
    got = [r["rolling_avg"] for r in ops.rolling_mean(df, "v", size=3, block=3).orderBy("row_idx").collect()]
    assert got == [8.0, 7.0, 6.0, 4.0]


@pytest.mark.parametrize("block", [1, 2, 5, 7, 64])
def test_rolling_mean_equals_plain_window(spark, block):
    rnd = random.Random(block)
    values = [None if rnd.random() < 0.1 else round(rnd.random(), 2) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_idx long, v double")
    size = 5
    got = {r["row_idx"]: r["rolling_avg"] for r in ops.rolling_mean(df, "v", size=size, block=block).collect()}
    w = Window.orderBy("row_idx").rowsBetween(-(size - 1), 0)
    plain = {r["row_idx"]: r["a"] for r in df.select("row_idx", F.avg(F.col("v").cast("decimal(38,18)")).over(w).cast("double").alias("a")).collect()}
    assert got.keys() == plain.keys()
    for k in got:
        assert (got[k] is None and plain[k] is None) or got[k] == pytest.approx(plain[k], abs=1e-15)


def test_rolling_mean_keeps_nan_and_huge_values_in_their_frames(spark):
    values = [1.0, 1e21, 2.0, 3.0, 4.0, float("nan"), 5.0, 6.0, 7.0]
    df = spark.createDataFrame(list(enumerate(values)), "row_idx long, v double")
    got = [r["rolling_avg"] for r in ops.rolling_mean(df, "v", size=2, block=4).orderBy("row_idx").collect()]
    assert [str(v) for v in got] == [str(v) for v in [1.0, 5e20, 5e20, 2.5, 3.5, float("nan"), float("nan"), 5.5, 6.5]]


def test_dense_index_is_a_permutation_with_ties(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(1000)], "id long, c double").repartition(7)
    indexed, total = dense_index(df, [F.col("c").desc(), F.col("id").asc()])
    rows = indexed.collect()
    assert total == 1000 and sorted(r["row_idx"] for r in rows) == list(range(1000))
    first = sorted(rows, key=lambda r: r["row_idx"])[:3]
    assert [(r["c"], r["id"]) for r in first] == [(2.0, 2), (2.0, 5), (2.0, 8)]


def test_rolling_plan_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(100)], "row_idx long, v double")
    plan = ops.rolling_mean(df, "v", size=3, block=10)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_exclusive_prefix_max(spark):
    rows = [(1, 5), (2, 3), (3, 9), (4, 1), (5, 10)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    out, overall = exclusive_prefix_max(df, "k", "v", "p")
    got = {r["k"]: r["p"] for r in out.collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 9, 5: 9} and overall == 10


def test_top_n_and_bucket_join_agree_with_single_aggregate(spark):
    df = ops.math_features(spark.createDataFrame([(i, (i * 37 % 101) / 101) for i in range(2000)],
                                                 "id long, random_value double"))
    keyed = ops.bucket_key(df, "id", 10)
    joined = ops.join_aggregates(ops.bucket_moments(keyed), ops.bucket_extremes(keyed))
    single = ops.bucket_stats(keyed)
    assert sorted(tuple(r) for r in joined.select(*single.columns).collect()) == \
        sorted(tuple(r) for r in single.collect())
    top = ops.top_n(df.select("id", "composite"), [F.col("composite").desc(), F.col("id")], 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_random_column_keyed_is_repeatable_and_in_range(spark):
    df = spark.range(0, 2000)
    a = [r["random_value"] for r in ops.random_column(df, seed=3, key="id").orderBy("id").collect()]
    b = [r["random_value"] for r in ops.random_column(df.repartition(5), seed=3, key="id").orderBy("id").collect()]
    assert a == b and all(0.0 <= v < 1.0 for v in a) and len(set(a)) > 1990
    seeded = ops.random_column(df, seed=1).agg(F.min("random_value"), F.max("random_value")).first()
    assert 0.0 <= seeded[0] and seeded[1] < 1.0


def test_exclusive_prefix_max_over_many_partitions(spark):
    import random as _r

    rnd = _r.Random(4)
    rows = [(k, rnd.randint(0, 1000)) for k in rnd.sample(range(100000), 500)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    out, overall = exclusive_prefix_max(df, "k", "v", "p")
    expected, best = {}, None
    for k, v in sorted(rows):
        expected[k] = best
        best = v if best is None else max(best, v)
    assert {r["k"]: r["p"] for r in out.collect()} == expected
    assert overall == best
