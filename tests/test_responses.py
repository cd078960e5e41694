from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidepool.operators import responses as ops
from tidepool.plans import responses as jobs


def test_approx_quantiles_are_values_within_rank_error(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/fetch_responses.parquet")
    got = {r["worker"]: r for r in ops.approx_latency_quantiles(log).collect()}
    distinct = log.dropDuplicates(["response_id"]).select("worker", "elapsed_ms").collect()
    for worker, row in got.items():
        values = sorted(r["elapsed_ms"] for r in distinct if r["worker"] == worker)
        n = len(values)
        assert row["n"] == n
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            v = row[col]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert min(abs(lo + 1 - q * n), abs(hi + 1 - q * n), 0 if lo + 1 <= q * n <= hi + 1 else n) \
                <= 0.01 * n + 1


def test_strict_post_job_fails_before_writing(spark, sf_mid, tmp_path):
    out = os.path.join(tmp_path, "strict")
    with pytest.raises(RuntimeError, match="response_id [0-9]+"):
        jobs.post_records_strict(spark, sf_mid, out_dir=out)
    assert not os.path.exists(out)


def test_outcomes_and_validation(spark):
    df = spark.createDataFrame([(1, 100), (2, 204), (3, 304), (4, 400), (5, 599), (6, None), (7, 600)],
                               "response_id long, status_code int")
    got = {r[0]: r[1] for r in df.select("response_id", ops.outcome(F.col("status_code"))).collect()}
    assert got == {1: "success", 2: "success", 3: "success", 4: "http_error", 5: "http_error",
                   6: "transport_error", 7: "success"}
    reqs = spark.createDataFrame(
        [(1, None, "GET"), (2, "ftp://x", "GET"), (3, " https://x ", " get "), (4, "http://x", "FETCH"),
         (5, "HTTPS://x", "GET"), (6, "https://x", "")], "req_id long, url string, method string")
    checked = {r["req_id"]: (r["valid"], r["reason"]) for r in ops.validate_requests(reqs).collect()}
    assert checked == {1: (False, "null_url"), 2: (False, "bad_scheme"), 3: (True, None),
                       4: (False, "bad_method"), 5: (False, "bad_scheme"), 6: (False, "bad_method")}


def test_latest_per_key_ties_by_greatest_id(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame([(1, 10, t), (2, 10, t), (3, 11, t), (3, 11, t)],
                                "response_id long, req_id long, fetched_at timestamp")
    got = {r["req_id"]: r["response_id"] for r in ops.latest_per_key(log).collect()}
    assert got == {10: 2, 11: 3}


def test_merge_keeps_newest_per_request_across_runs(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    cols = "response_id long, req_id long, status_code int, fetched_at timestamp"
    first = spark.createDataFrame([(1, 10, 500, t), (2, 11, 200, t)], cols)
    later = spark.createDataFrame([(3, 10, 200, t + dt.timedelta(minutes=1)),
                                   (4, 11, 503, t - dt.timedelta(minutes=1)), (5, 12, 200, t)], cols)
    target = os.path.join(tmp_path, "latest")
    jobs.merge_latest_responses(spark, first, target)
    got = {r["req_id"]: r["response_id"] for r in jobs.merge_latest_responses(spark, later, target).collect()}
    assert got == {10: 3, 11: 2, 12: 5}
