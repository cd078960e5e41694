"""Send times per host, requests that keep to them, and latency percentiles from stored summaries."""

from __future__ import annotations

import datetime as dt
import random
import time
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F
from tidepool.operators.pacing import send_times
from tidepool.plans.responses import latency_history


def test_one_host_with_most_requests_over_many_partitions(spark):
    random.seed(8)
    start = 1_700_000_000_000_000
    rows = [(i, f"https://{random.choice(['a.test'] * 8 + ['b.test', 'c.test', '0.test'])}/{i}", start + random.randrange(900) * 10**6)
            for i in range(400)]
    requests = spark.createDataFrame(rows, "req_id long, url string, us long").withColumn("created_at", F.timestamp_micros("us"))
    got = {r.req_id: r.sent for r in send_times(requests).select("req_id", F.unix_micros("send_at").alias("sent")).collect()}
    last: dict[str, int] = {}
    for i, url, us in sorted(rows, key=lambda r: (r[2], r[0])):
        host = url.split("/")[2]
        last[host] = max(us, last.get(host, 0) + 5_000_000)
        assert got[i] == last[host]
    assert send_times(requests.limit(0)).collect() == []


def test_percentiles_of_six_hours_from_hourly_summaries(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/fetch_responses.parquet").dropDuplicates(["response_id"])
    hour = F.date_trunc("hour", "fetched_at")
    times = defaultdict(list)
    for worker, at, ms in log.select("worker", hour, "elapsed_ms").collect():
        times[worker, at].append(ms)
    got = latency_history(spark, sf_mid).collect()
    assert {(r.worker, r.hour) for r in got} == set(times)
    for r in got:
        own = sorted(ms for k in range(6) for ms in times.get((r.worker, r.hour - dt.timedelta(hours=k)), []))
        assert r.n == len(own) and r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            first, last = bisect_left(own, value) + 1, bisect_right(own, value)
            assert first <= last and first - (0.01 * r.n + 1) <= q * r.n <= last + 0.01 * r.n + 1
