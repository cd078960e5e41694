"""Streaming jobs equal their batch forms, including across a stop and restart.

The sample and response rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import samples as sops
from tidepool.streaming import jobs
from tidepool.streaming.folded import FoldedTable

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "metric string, labels map<string,string>, ts timestamp, value double, ingested_at timestamp"


def _made_up_samples(n=600, seed=7):
    rnd = random.Random(seed)
    rows, counters = [], {}
    for i in range(n):
        series = rnd.choice(["a", "b", "c"])
        metric = rnd.choice(["c_total", "g"])
        ts_s = i * 5 + rnd.choice([0, 0, 0, -400, -1200])  # some late rows
        key = (metric, series)
        counters[key] = counters.get(key, 0) + rnd.randint(0, 10)
        if rnd.random() < 0.05:
            counters[key] = 0  # a reset
        value = float(counters[key])
        arrival = T0 + dt.timedelta(seconds=i * 5 + 2)
        row = (metric, {"s": series}, T0 + dt.timedelta(seconds=ts_s), value, arrival)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # a repeated row
    return rows


def _stage(spark, rows, folder, start, files):
    """Write rows (in arrival order) as ``files`` files named so they sort in that order."""
    df = spark.createDataFrame(rows, SCHEMA)
    chunk = -(-len(rows) // files)
    stamp = 1_700_000_000 + start * 10
    for k in range(files):
        part = rows[k * chunk:(k + 1) * chunk]
        if not part:
            continue
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        dst = os.path.join(folder, f"feed-{start + k:04d}.parquet")
        shutil.copy(os.path.join(tmp, src), dst)
        os.utime(dst, (stamp + k, stamp + k))
    return df


def test_sample_ingest_survives_restart(spark, tmp_path):
    rows = _made_up_samples()
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    _stage(spark, rows[:300], feed, 0, 3)
    jobs.ingest_samples(spark, feed, table, ckpt, files_per_batch=1)
    _stage(spark, rows[300:], feed, 3, 3)
    got = jobs.ingest_samples(spark, feed, table, ckpt, files_per_batch=1)
    expected = sops.dedupe_samples(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == \
        sorted(map(tuple, expected.collect()))


def test_latest_value_and_replayed_batch(spark, tmp_path):
    rows = _made_up_samples(seed=3)
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    _stage(spark, rows, feed, 0, 4)
    got = sorted(map(tuple, jobs.stream_latest_value(spark, feed, table, ckpt, files_per_batch=1).collect()))
    # A replayed batch overwrites its own output; the state table does not change.
    first = spark.read.parquet(os.path.join(table, "changes", "0", "0"))
    batch0 = spark.createDataFrame(first.collect(), first.schema)
    jobs.latest_values(spark, table).write(batch0, 0)
    again = jobs.read_latest_values(spark, table)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = (sops.with_series(df).groupBy("series").agg(F.max(F.struct("ts", "value")).alias("b"))
                .select("series", "b.ts", "b.value"))
    exp = sorted(map(tuple, expected.collect()))
    assert got == exp
    assert sorted(map(tuple, again.collect())) == exp


def test_a_batch_of_many_files_has_more_tasks_not_larger_ones(spark, tmp_path):
    feed, seen = str(tmp_path / "feed"), []
    spark.range(0, 96, 1, 96).write.parquet(feed)
    stream = jobs.stream_source(spark, feed, "id long", files_per_batch=96)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    jobs.run_until_drained(stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.rdd.getNumPartitions()))
                           .option("checkpointLocation", str(tmp_path / "ckpt")))
    assert len(seen) == 1 and seen[0] >= 24  # of 4 MB each, as Spark counts small files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_folded_table_reads_one_snapshot_and_survives_a_stop_while_folding(spark, tmp_path):
    def newest(changes):
        return changes.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id"))

    table = FoldedTable(spark, str(tmp_path), newest, batches=3)
    expected = {}
    for batch in range(11):
        changed = {key: 100 * batch + key for key in range(12) if (key + batch) % 4 == 0}
        if batch == 9:  # as a job leaves it that stops while it folds the third group
            shutil.copytree(tmp_path / "snapshots" / "1", tmp_path / "snapshots" / "2")
            os.rename(tmp_path / "snapshots" / "2" / "_SUCCESS", tmp_path / "snapshots" / "2" / "_temporary")
            assert dict(table.read().collect()) == expected
        table.write(spark.createDataFrame(list(changed.items()), "key int, value int"), batch)
        expected |= changed
        assert dict(table.read().collect()) == expected
    files = table.read().inputFiles()
    assert {f.split("/snapshots/")[1].split("/")[0] for f in files if "/snapshots/" in f} == {"2"}
    assert {f.split("/changes/")[1].split("/")[0] for f in files if "/changes/" in f} == {"3"}


def _kept_by_rule(rows, horizon):
    """Brute force: drop a row when ts < (max ts of strictly earlier arrivals) - horizon."""
    kept = []
    for r in rows:
        earlier = [q[2] for q in rows if q[4] < r[4]]
        if not earlier or r[2] >= max(earlier) - horizon:
            kept.append(r)
    return kept


def test_counter_rate_stream_matches_batch_over_kept_rows(spark, tmp_path):
    rows = _made_up_samples(n=500, seed=11)
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    _stage(spark, rows[:250], feed, 0, 2)
    jobs.stream_counter_rate(spark, feed, table, ckpt, files_per_batch=1)
    _stage(spark, rows[250:], feed, 2, 3)
    got = jobs.stream_counter_rate(spark, feed, table, ckpt, files_per_batch=1, end_of_input=True)
    kept = _kept_by_rule(rows, dt.timedelta(minutes=11))
    assert len(kept) < len(rows)
    counters = spark.createDataFrame(kept, SCHEMA).filter(F.col("metric").endswith("_total"))
    expected = sops.counter_rate(counters, sops.Grid.whole_minutes(counters))
    assert sorted((r[0], r[1], round(r[2], 9)) for r in got.collect()) == \
        sorted((r[0], r[1], round(r[2], 9)) for r in expected.collect())


def _sample(metric, second, value, arrival):
    return (metric, {"s": "a"}, T0 + dt.timedelta(seconds=second), float(value),
            T0 + dt.timedelta(seconds=arrival))


def _rates(df):
    return sorted((r[0], r[1], round(r[2], 9)) for r in df.collect())


def test_counter_rate_windows_stay_after_resume(spark, tmp_path):
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    run = lambda end: _rates(jobs.stream_counter_rate(spark, feed, table, ckpt, files_per_batch=1, end_of_input=end))
    _stage(spark, [_sample("c_total", 20 * i, i, 20 * i) for i in range(20)], feed, 0, 2)
    assert run(False) == []  # the newest sample is not late enough to close any window
    closed = run(True)
    assert len(closed) == 6
    assert run(True) == closed
    _stage(spark, [_sample("g", 5000, 1, 5000)], feed, 2, 1)  # only a newer gauge sample
    assert run(True) == closed
    late = [_sample("c_total", 350, 900, 5000), _sample("c_total", 5010, 950, 5010), _sample("c_total", 5035, 975, 5040)]
    _stage(spark, late, feed, 3, 1)
    after = run(True)
    assert [r for r in after if r in closed] == closed
    assert len(after) == len(set(r[:2] for r in after))


def test_counter_rate_with_equal_arrivals_and_early_last_counter(spark, tmp_path):
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    together = [_sample("g", 9000, 1, 100)] + [_sample("c_total", 15 * i, i * i, 100) for i in range(15)]
    rows = [_sample("c_total", 0, 3, 50), *together, *[_sample("g", 9000 + i, 1, 9000 + i) for i in range(4)]]
    _stage(spark, rows, feed, 0, 4)  # the rows that arrive together span several batches
    got = _rates(jobs.stream_counter_rate(spark, feed, table, ckpt, files_per_batch=1, end_of_input=True))
    kept = _kept_by_rule(rows, dt.timedelta(minutes=11))
    assert len(kept) == len(rows)
    counters = spark.createDataFrame(kept, SCHEMA).filter(F.col("metric").endswith("_total"))
    assert got == _rates(sops.counter_rate(counters, sops.Grid.whole_minutes(counters)))
    assert got[-1][1] == T0.replace(tzinfo=None) + dt.timedelta(minutes=3)


def test_response_ingest_and_request_metrics(spark, tmp_path):
    resp_schema = jobs.RESPONSE_SCHEMA
    base = T0.replace(tzinfo=None)
    rows = []
    for i in range(40):
        status = [200, 404, None][i % 3]
        err = None if status == 200 else ("HTTP 404" if status == 404 else "ReadTimeout: made up")
        rows.append((i, i, f"https://t.test/{i}", status, "{}", "application/json", 10.0 * i,
                     f"w{i % 2}", err, base + dt.timedelta(seconds=i)))
    rows += rows[5:9]  # copies arriving later
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    df = spark.createDataFrame(rows, resp_schema)
    for k in range(4):
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(rows[k * 11:(k + 1) * 11], resp_schema).coalesce(1).write.mode("overwrite").parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        dst = os.path.join(feed, f"r-{k}.parquet")
        shutil.copy(os.path.join(tmp, src), dst)
        os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
    landed = jobs.ingest_responses(spark, feed, os.path.join(tmp_path, "t1"), os.path.join(tmp_path, "c1"),
                                   files_per_batch=1)
    assert landed.count() == 40 and landed.select("response_id").distinct().count() == 40
    metrics = {r["worker"]: r for r in jobs.stream_request_metrics(
        spark, feed, os.path.join(tmp_path, "t2"), os.path.join(tmp_path, "c2"), files_per_batch=1).collect()}
    distinct = df.dropDuplicates(["response_id"]).collect()
    for w in ("w0", "w1"):
        mine = [r for r in distinct if r["worker"] == w]
        assert metrics[w]["successes"] == sum(1 for r in mine if r["error"] is None)
        assert metrics[w]["errors"] == sum(1 for r in mine if r["error"] is not None)
        assert metrics[w]["p95_seconds"] is not None


def test_request_metrics_survive_restart(spark, tmp_path):
    from tidepool.operators.responses import latency_quantile

    resp_schema = jobs.RESPONSE_SCHEMA
    base = T0.replace(tzinfo=None)
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        status = rnd.choice([200, 200, 200, 404, 503, None])
        err = None if status == 200 else (f"HTTP {status}" if status else "ConnectTimeout: made up")
        rows.append((i, i, f"https://t.test/{i}", status, "{}", "application/json",
                     rnd.uniform(1, 3000), rnd.choice(["w0", "w1", "spark-worker-1"]), err,
                     base + dt.timedelta(seconds=i)))
    rows += [rows[3], rows[70], rows[71]]  # copies arriving later
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "t"), os.path.join(tmp_path, "c")

    def stage(part, start):
        for k, chunk in enumerate([part[j:j + 25] for j in range(0, len(part), 25)]):
            tmp = tempfile.mkdtemp()
            spark.createDataFrame(chunk, resp_schema).coalesce(1).write.mode("overwrite").parquet(tmp)
            (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
            dst = os.path.join(feed, f"r-{start + k:03d}.parquet")
            shutil.copy(os.path.join(tmp, src), dst)
            os.utime(dst, (1_700_000_000 + start + k, 1_700_000_000 + start + k))

    stage(rows[:60], 0)
    jobs.stream_request_metrics(spark, feed, table, ckpt, files_per_batch=1)
    stage(rows[60:], 10)
    got = {r["worker"]: r for r in jobs.stream_request_metrics(spark, feed, table, ckpt,
                                                                files_per_batch=1).collect()}
    log = spark.createDataFrame(rows, resp_schema)
    p95 = {r["worker"]: r["p95_seconds"] for r in latency_quantile(log).collect()}
    distinct = log.dropDuplicates(["response_id"]).collect()
    for w, row in got.items():
        mine = [r for r in distinct if r["worker"] == w]
        assert row["successes"] == sum(1 for r in mine if r["error"] is None)
        assert row["errors"] == sum(1 for r in mine if r["error"] is not None)
        assert row["p95_seconds"] == p95[w]
    assert set(got) == {"w0", "w1", "spark-worker-1"}


def test_copies_land_once_and_late_new_responses_stay(spark, tmp_path):
    resp_schema = jobs.RESPONSE_SCHEMA
    base = T0.replace(tzinfo=None)
    rows = [(i, i, f"https://t.test/{i}", 200, "{}", "application/json", 5.0, "w", None,
             base + dt.timedelta(seconds=i)) for i in range(30)]
    rows += rows[10:14]  # copies arriving in a later file
    rows.append((99, 99, "https://t.test/99", 200, "{}", "application/json", 5.0, "w", None,
                 base - dt.timedelta(days=3)))  # new, but days late
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    for k, chunk in enumerate([rows[:17], rows[17:]]):
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(chunk, resp_schema).coalesce(1).write.mode("overwrite").parquet(tmp)
        (src,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        dst = os.path.join(feed, f"r-{k}.parquet")
        shutil.copy(os.path.join(tmp, src), dst)
        os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
    landed = jobs.ingest_responses(spark, feed, os.path.join(tmp_path, "t"), os.path.join(tmp_path, "c"),
                                   files_per_batch=1)
    assert sorted(r["response_id"] for r in landed.collect()) == [*range(30), 99]


def test_compacted_samples_equal_merged_table(spark, tmp_path):
    rows = _made_up_samples(n=200, seed=2)
    feed = os.path.join(tmp_path, "feed")
    os.makedirs(feed)
    table, ckpt = os.path.join(tmp_path, "table"), os.path.join(tmp_path, "ckpt")
    _stage(spark, rows, feed, 0, 3)
    merged = sorted(map(tuple, jobs.ingest_samples(spark, feed, table, ckpt, files_per_batch=1).collect()))
    compacted = jobs.compact_samples(spark, table, os.path.join(tmp_path, "compact"))
    assert sorted(map(tuple, compacted.collect())) == merged
