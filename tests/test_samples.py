from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import samples as ops
from tidepool.operators.responses import latency_histogram
from tidepool.plans import metrics

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double, ingested_at timestamp"


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _samples(spark, rows):
    return spark.createDataFrame(
        [(m, labels, _at(s), float(v), _at(s + 1)) for m, labels, s, v in rows], SCHEMA)


def test_counter_rates_with_reset_and_extrapolation(spark):
    rows = ([("c_total", {"s": "steady"}, s, v) for s, v in [(0, 100), (30, 130), (60, 160)]]
            + [("c_total", {"s": "reset"}, s, v) for s, v in [(10, 100), (30, 120), (50, 10)]]
            + [("c_total", {"s": "young"}, s, v) for s, v in [(40, 1), (50, 11), (60, 21)]]
            + [("c_total", {"s": "lone"}, 30, 5.0)])
    df = _samples(spark, rows)
    grid = ops.Grid(F.lit(int(_at(60).timestamp() * 1e6)), ops.MINUTE_US, F.lit(1))
    got = {r["series"]: r["rate"] for r in ops.counter_rate(df, grid).collect()}
    assert got.keys() == {'c_total{s="steady"}', 'c_total{s="reset"}', 'c_total{s="young"}'}
    assert got['c_total{s="steady"}'] == pytest.approx(1.0, abs=1e-12)
    assert got['c_total{s="reset"}'] == pytest.approx(0.75, abs=1e-12)
    assert got['c_total{s="young"}'] == pytest.approx(0.35, abs=1e-12)


def test_counter_rate_keeps_greatest_value_of_repeated_time(spark):
    rows = [("c_total", {}, 0, 100), ("c_total", {}, 0, 90), ("c_total", {}, 0, 100),
            ("c_total", {}, 30, 130), ("c_total", {}, 60, 160)]
    grid = ops.Grid(F.lit(int(_at(60).timestamp() * 1e6)), ops.MINUTE_US, F.lit(1))
    (r,) = ops.counter_rate(_samples(spark, rows), grid).collect()
    assert r["rate"] == pytest.approx(1.0, abs=1e-12)


def test_dedupe_prefers_nan_then_earliest_arrival(spark):
    df = spark.createDataFrame(
        [("g", {}, _at(0), 1.0, _at(5)), ("g", {}, _at(0), float("nan"), _at(9)),
         ("g", {}, _at(0), float("nan"), _at(7)), ("g", {}, _at(10), 2.0, _at(11)),
         ("g", {}, _at(10), 2.0, _at(11))], SCHEMA)
    rows = sorted(ops.dedupe_samples(df).collect(), key=lambda r: r["ts"])
    assert len(rows) == 2
    assert math.isnan(rows[0]["value"]) and rows[0]["ingested_at"] == _at(7).replace(tzinfo=None)
    assert rows[1]["value"] == 2.0


def test_latest_value_and_lookback(spark):
    rows = [("g", {"a": "1"}, 0, 1.0), ("g", {"a": "1"}, 200, 2.0), ("g", {"a": "2"}, 100, 5.0),
            ("g", {"a": "3"}, 500, 7.0)]
    df = _samples(spark, rows)
    got = {r["series"]: r["value"] for r in ops.latest_value(df, ops.newest_ts(df)).collect()}
    assert got == {'g{a="1"}': 2.0, 'g{a="3"}': 7.0}


def test_resample_grid(spark):
    rows = [("g", {}, 0, 1.0), ("g", {}, 90, 2.0), ("g", {}, 500, 3.0)]
    df = _samples(spark, rows)
    got = sorted((r["t"], r["value"]) for r in ops.resample(df, ops.Grid.whole_minutes(df)).collect())
    minutes = [(t - T0.replace(tzinfo=None)).total_seconds() / 60 for t, _ in got]
    # The grid ends at the last whole minute (8); at 7 and 8 nothing lies within 5 minutes.
    assert minutes == [0, 1, 2, 3, 4, 5, 6]
    assert [v for _, v in got] == [1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 2.0]


def _bucket_rows(latencies, bounds=(0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0,
                                    2.5, 5.0, 7.5, 10.0, math.inf)):
    out = []
    for b in bounds:
        le = "+Inf" if math.isinf(b) else repr(b)
        out.append(("h_bucket", {"le": le, "w": "x"}, 0, float(sum(1 for x in latencies if x <= b))))
    return out


@pytest.mark.parametrize("latencies,expected", [([0.02, 0.04, 0.1, 0.3], 0.45), ([12.0], 10.0)])
def test_histogram_quantile(spark, latencies, expected):
    df = _samples(spark, _bucket_rows(latencies))
    grid = ops.Grid(F.lit(int(T0.timestamp() * 1e6)), ops.MINUTE_US, F.lit(1))
    (r,) = ops.histogram_quantile(df, grid).collect()
    assert r["group"] == 'h_bucket{w="x"}'
    assert r["value"] == pytest.approx(expected, abs=1e-12)


def test_histogram_quantile_covers_samples_of_push_gateways(spark, tmp_path):
    unbounded = ("h_bucket", {"w": "x"}, 0, 4.0)  # made up: a sample that lost its bound
    df = _samples(spark, [*_bucket_rows([0.02, 0.04, 0.1, 0.3]), unbounded]).withColumn("ingested_at", F.col("ts")).withColumn(
        "metric", F.lit("spark_http_request_duration_seconds_bucket"))
    df.limit(0).write.parquet(str(tmp_path / "metric_samples.parquet"))
    df.write.parquet(str(tmp_path / "gateway_samples.parquet"))
    (r,) = metrics.histogram_quantile(spark, str(tmp_path)).collect()
    assert (r["group"], r["value"]) == ('spark_http_request_duration_seconds_bucket{w="x"}', pytest.approx(0.45))


def test_latency_histogram_rows(spark):
    log = spark.createDataFrame(
        [(1, "w", 200, 20.0, None), (2, "w", 500, 40.0, "HTTP 500"), (2, "w", 500, 40.0, "HTTP 500"),
         (3, "w", None, 5.0, "timeout"), (4, "w", 200, 12000.0, None)],
        "response_id long, worker string, status_code int, elapsed_ms double, error string")
    rows = {r["le"]: r for r in latency_histogram(log).collect()}
    assert rows["0.025"]["bucket_count"] == 1 and rows["0.05"]["bucket_count"] == 2
    assert rows["10.0"]["bucket_count"] == 2 and rows["+Inf"]["bucket_count"] == 3
    assert rows["1.0"]["count"] == 3 and rows["1.0"]["sum_seconds"] == pytest.approx(12.06)
    assert len(rows) == 15


def test_approx_distinct_series_within_tolerance(spark, sf_mid):
    samples = spark.read.parquet(f"{sf_mid}/metric_samples.parquet")
    exact = {r["metric"]: r["n"] for r in ops.with_series(samples).groupBy("metric")
             .agg(F.countDistinct("series").alias("n")).collect()}
    est = {r["metric"]: r["series_estimate"] for r in ops.approx_distinct_series(samples).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= (1 if n < 20 else 0.05 * n)


def test_latest_push_keeps_all_pushes_at_newest_time(spark):
    pushes = spark.createDataFrame(
        [(1, "j", "w", _at(0), "m", {"s": "a"}, 1.0), (2, "j", "w", _at(10), "m", {"s": "a"}, 2.0),
         (3, "j", "w", _at(10), "m", {"s": "b"}, 3.0), (4, "j", "v", _at(5), "m", {}, 4.0)],
        "push_id long, job string, worker string, pushed_at timestamp, metric string, "
        "labels map<string,string>, value double")
    assert sorted(r["push_id"] for r in ops.latest_push(pushes).collect()) == [2, 3, 4]


def test_threshold_band(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.99,), (1.0,), (float("nan"),), (None,)], "v double")
    steps = [(None, "green"), (0.5, "yellow"), (1.0, "red")]
    got = [r["band"] for r in ops.threshold_band(df, "v", steps).collect()]
    assert got == ["green", "yellow", "yellow", "red", "green", "green"]


def test_latency_histogram_successes_only(spark):
    log = spark.createDataFrame(
        [(1, "w", 200, 20.0, None), (2, "w", 500, 40.0, "HTTP 500"), (3, "w", None, 5.0, "timeout")],
        "response_id long, worker string, status_code int, elapsed_ms double, error string")
    rows = {r["le"]: r for r in latency_histogram(log, successes_only=True).collect()}
    assert rows["+Inf"]["bucket_count"] == 1 and rows["+Inf"]["count"] == 1


def test_panels_with_explicit_now_equal_default(spark, sf_small):
    from tidepool.plans import metrics

    # Collected timestamps are naive in the session time zone, which the tests set to UTC.
    newest = spark.read.parquet(f"{sf_small}/metric_samples.parquet").agg(F.max("ts")).first()[0]
    newest = newest.replace(tzinfo=dt.timezone.utc)
    for job in (metrics.cpu_usage_panel, metrics.workers_alive_panel, metrics.memory_usage_panel,
                metrics.latency_p95_panel):
        default = sorted(map(tuple, job(spark, sf_small).collect()))
        given = sorted(map(tuple, job(spark, sf_small, at=newest).collect()))
        assert default == given, job.__name__


def test_retention_prunes_day_partitions(spark, tmp_path):
    import os

    from tidepool.sources.tables import utc_day, write_partitioned

    rows = [("m", {}, T0 - dt.timedelta(days=d), float(d), T0) for d in range(10)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("day", utc_day("ts"))
    out = os.path.join(tmp_path, "by_day")
    write_partitioned(df, out, "day")
    stored = spark.read.parquet(out)
    kept = ops.retain_recent(stored, F.lit(T0), 3 * 24 * 60 * ops.MINUTE_US)
    assert sorted(r["value"] for r in kept.collect()) == [0.0, 1.0, 2.0, 3.0]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def _plain_rate(points: list[tuple[int, float]], t: int, reach: int) -> float | None:
    """The rate over [t - reach, t], straight from all samples there."""
    inside = sorted((s, v) for s, v in points if t - reach <= s <= t)
    if len(inside) < 2:
        return None
    increase = sum(b if b < a else b - a for (_, a), (_, b) in zip(inside, inside[1:], strict=False))
    (first, value), (last, _) = inside[0], inside[-1]
    span, gap = last - first, (last - first) / (len(inside) - 1)
    head, tail = first - (t - reach), t - last
    if increase > 0 and value >= 0:
        head = min(head, span * value / increase)
    head, tail = (gap / 2 if x >= 1.1 * gap else x for x in (head, tail))
    return increase * (span + head + tail) / span / reach


@pytest.mark.parametrize(("reach", "step"), [(60, 60), (300, 60), (150, 60), (20, 60), (90, 45)])
def test_rates_over_ranges_that_overlap_or_leave_gaps(spark, reach, step):
    random.seed(reach + step)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = sorted(random.sample(range(-200, 900), 150) + [x for x in range(0, 600, 30)])
    points = {t: float(random.randrange(50)) for t in times}
    rows = [("c_total", {"i": "1"}, start + dt.timedelta(seconds=t), v, start) for t, v in points.items()]
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double, ingested_at timestamp")
    begin = int(start.timestamp()) * 1_000_000
    grid = ops.Grid(F.lit(begin), step * 1_000_000, F.lit(10))
    got = {int(r.us - begin) // 1_000_000: r.rate for r in ops.counter_rate(samples, grid, reach * 1_000_000)
           .select(F.unix_micros("t").alias("us"), "rate").collect()}
    expected = {t: _plain_rate(list(points.items()), t, reach) for t in range(0, 10 * step, step)}
    assert got == pytest.approx({t: r for t, r in expected.items() if r is not None})
