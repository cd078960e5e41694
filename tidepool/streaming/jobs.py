"""Structured Streaming forms of the ingest and monitoring jobs.

Every job reads a stream with a declared schema (a folder of files, or a Kafka topic with
JSON payloads) and writes through ``foreachBatch``. Sinks are idempotent per micro-batch:
batch ``n`` writes only to ``.../batch_id=n`` and overwrites it, so a batch that is
replayed after a failure replaces its own output instead of adding to it. Together with
the checkpointed source offsets and state this gives exactly-once tables across stops
and restarts.

* ``ingest_samples``: the scraped-sample feed into a de-duplicated sample table. Each
  batch is reduced to one row per series and time; the table merges the batches on read
  (the merge keeps the greatest value and earliest arrival, so batch order and replays
  do not matter), and ``compact_samples`` writes the merged table out. Late and
  backfilled samples are kept.
* ``ingest_responses``: the fetcher's response batches into one table with one row per
  ``response_id`` (streaming de-duplication state, so copies arriving apart count once).
* ``stream_latest_value``: per series, the sample with the greatest time seen so far
  (stateful aggregate, update mode); an older late sample never replaces a newer one.
* ``stream_request_metrics``: per worker, success and error counts and the latency
  histogram (stateful aggregate over de-duplicated responses); P95 is read from it.
  Both keep their table as one snapshot and the changes since (``FoldedTable``).
* ``stream_counter_rate``: one-minute counter rates per series, each window emitted
  once. A sample is dropped when its time is more than ``lateness + range`` older than
  the newest sample time among earlier arrivals; that rule is applied exactly, row by row,
  with a distributed prefix maximum over arrival times in each micro-batch.

State notes: the de-duplication state of ``ingest_responses`` and
``stream_request_metrics`` holds every response id;
use the RocksDB state store provider for large logs. ``stream_latest_value`` keeps one row per series and
``stream_request_metrics`` one per worker.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.series import render_series
from tidepool.operators import ordered
from tidepool.operators import samples as sops
from tidepool.operators.responses import DEFAULT_BUCKETS
from tidepool.operators.samples import MINUTE_US, Grid
from tidepool.sources.tables import path_exists, utc_day, write_partitioned
from tidepool.streaming.folded import FoldedTable

SAMPLE_SCHEMA = ("metric string, labels map<string,string>, ts timestamp, value double, "
                 "ingested_at timestamp")
RESPONSE_SCHEMA = ("response_id bigint, req_id bigint, url string, status_code int, body string, "
                   "content_type string, elapsed_ms double, worker string, error string, "
                   "fetched_at timestamp")
DAY_US = 24 * 60 * MINUTE_US
# Files of a batch that one task reads together. Samples take about twenty times their file size
# as rows, so Spark's usual 128 MB of small files would be gigabytes for a task that sorts them.
SCAN_BYTES = 16 << 20


def stream_source(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                  files_per_batch: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """A file-folder stream with a declared schema (no inference at start-up)."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str, schema: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic whose message values are JSON documents of ``schema``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return (raw.select(F.from_json(F.col("value").cast("string"), schema).alias("r"))
            .select("r.*"))


def run_until_drained(stream_writer, state_partitions: int | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    ``state_partitions`` sizes the query's shuffle and state partitions when it first
    starts (the count is then fixed in the checkpoint); by default the session's
    ``spark.sql.shuffle.partitions`` applies. A task reads at most ``SCAN_BYTES`` of small
    files, so a batch of more files has more tasks, not larger ones.
    """
    spark = stream_writer._df.sparkSession
    key, scan = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    previous, previous_scan = spark.conf.get(key), spark.conf.get(scan)
    scan_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set(scan, str(min(scan_bytes, SCAN_BYTES)))
    try:
        if state_partitions:
            spark.conf.set(key, str(state_partitions))
        try:
            query = stream_writer.trigger(availableNow=True).start()
        finally:
            spark.conf.set(key, previous)
        query.awaitTermination()  # the source reads its files with the settings of this session
    finally:
        spark.conf.set(scan, previous_scan)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent micro-batch write: batch ``n`` owns ``<table>/batch_id=<n>``."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def _start(stream: DataFrame, sink: Callable, checkpoint: str, mode: str = "append"):
    return (stream.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint))


# --- sample ingest --------------------------------------------------------------------

def merge_sample_partials(partials: DataFrame) -> DataFrame:
    """One row per ``(series, ts)`` from per-batch partial tables."""
    return sops.dedupe_samples(partials)


def ingest_samples(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None,
                   state_partitions: int | None = None) -> DataFrame:
    """Stream the sample feed into the de-duplicated sample table; return the table."""
    stream = stream_source(spark, source, SAMPLE_SCHEMA, files_per_batch=files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(sops.dedupe_samples(batch), table, batch_id)

    run_until_drained(_start(stream, sink, checkpoint), state_partitions)
    return read_samples_table(spark, table)


def read_samples_table(spark: SparkSession, table: str) -> DataFrame:
    """The de-duplicated sample table: the per-batch partials merged on read."""
    return merge_sample_partials(spark.read.parquet(table).drop("batch_id"))


def compact_samples(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the merged sample table to ``out``, partitioned by UTC day.

    Reads of a long-running ingest merge every batch's partial; compacting into a new
    location turns that into a plain day-partitioned table (older days are pruned by time
    filters). The partials are left in place; the ingest keeps appending to them.
    """
    merged = read_samples_table(spark, table).withColumn("day", utc_day("ts"))
    write_partitioned(merged, out, "day")
    return spark.read.parquet(out).select("series", "metric", "ts", "value", "ingested_at")


# --- response ingest ------------------------------------------------------------------

def distinct_responses_stream(stream: DataFrame) -> DataFrame:
    """Responses with repeated rows once, whatever the delay between copies.

    The state keeps every response id seen; the RocksDB state store holds it on disk.
    """
    return stream.dropDuplicates(["response_id"])


def ingest_responses(spark: SparkSession, source: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None,
                     state_partitions: int | None = None) -> DataFrame:
    """Land response batches into one table, one row per response id, exactly once."""
    stream = distinct_responses_stream(
        stream_source(spark, source, RESPONSE_SCHEMA, files_per_batch=files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_until_drained(_start(stream, sink, checkpoint), state_partitions)
    return spark.read.parquet(table).drop("batch_id")


# --- latest value -----------------------------------------------------------------------

def stream_latest_value(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Keep each series' newest sample as samples arrive; return the current state."""
    stream = stream_source(spark, source, SAMPLE_SCHEMA, files_per_batch=files_per_batch)
    state = (stream.withColumn("series", render_series("metric", "labels"))
             .groupBy("series").agg(F.max(F.struct("ts", "value")).alias("b")))

    latest = latest_values(spark, table)

    def sink(changed: DataFrame, batch_id: int) -> None:
        latest.write(changed.select("series", "b.ts", "b.value"), batch_id)

    run_until_drained(_start(state, sink, checkpoint, mode="update"), state_partitions)
    return latest.read()


def latest_values(spark: SparkSession, table: str) -> FoldedTable:
    """The state table: each series' greatest time wins (the state only moves forward)."""
    def newest(changes: DataFrame) -> DataFrame:
        return (changes.groupBy("series").agg(F.max(F.struct("ts", "value", "batch_id")).alias("b"))
                .select("series", "b.*"))

    return FoldedTable(spark, table, newest)


def read_latest_values(spark: SparkSession, table: str) -> DataFrame:
    """Each series' newest sample, from one snapshot and the changes since."""
    return latest_values(spark, table).read()


# --- request metrics --------------------------------------------------------------------

def stream_request_metrics(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None, q: float = 0.95,
                           state_partitions: int | None = None) -> DataFrame:
    """Running success and error counts and the latency histogram per worker."""
    stream = distinct_responses_stream(
        stream_source(spark, source, RESPONSE_SCHEMA, files_per_batch=files_per_batch))
    observed = F.col("status_code").isNotNull()
    latency = F.col("elapsed_ms") / 1000.0
    buckets = [F.count_if(observed & (latency <= F.lit(b))).alias(f"le_{i}")
               for i, b in enumerate(DEFAULT_BUCKETS)]
    state = stream.groupBy("worker").agg(
        F.count_if(F.col("error").isNull()).alias("successes"),
        F.count_if(F.col("error").isNotNull()).alias("errors"), *buckets)

    metrics = request_metrics(spark, table)
    run_until_drained(_start(state, metrics.write, checkpoint, mode="update"), state_partitions)
    return read_request_metrics(spark, table, q)


def request_metrics(spark: SparkSession, table: str) -> FoldedTable:
    """The state table: each worker's row of the latest batch that changed it."""
    def newest(changes: DataFrame) -> DataFrame:
        others = [c for c in changes.columns if c != "worker"]
        return (changes.groupBy("worker").agg(F.max_by(F.struct(*others), "batch_id").alias("s"))
                .select("worker", "s.*"))

    return FoldedTable(spark, table, newest)


def read_request_metrics(spark: SparkSession, table: str, q: float = 0.95) -> DataFrame:
    """Per worker, the newest state row, with the quantile read from its histogram."""
    latest = request_metrics(spark, table).read()
    hist = F.array(*[F.struct(F.lit(float(b)).alias("bound"),
                              F.col(f"le_{i}").cast("double").alias("count"))
                     for i, b in enumerate(DEFAULT_BUCKETS)])
    p = F.when(sops.has_total(hist), sops.bucket_quantile(q, hist))
    return latest.select("worker", "successes", "errors", p.alias("p95_seconds"))


# --- continuous counter rate -------------------------------------------------------------

# Steps of a counter-rate table: batch ``n`` is step ``2n``, the end of the input after it
# step ``2n + 1``. Every step owns its folders, so a replay replaces what it wrote before.
PROGRESS_SCHEMA = ("arrived_us bigint, before_us bigint, newest_us bigint, counted_us bigint, "
                   "emit_from_us bigint, emit_until_us bigint, step bigint")
# Kept samples lie in day folders, with times as integers: the scan then skips row groups
# outside the windows that a step emits.
KEPT_SCHEMA = "series string, ts_us bigint, value double, step bigint, ts_day bigint"


class CounterProgress(NamedTuple):
    """What a counter-rate stream knows after a step (times in microseconds).

    ``arrived_us`` is the newest arrival time, ``newest_us`` the greatest sample time and
    ``before_us`` the greatest among strictly earlier arrivals than the newest;
    ``counted_us`` is the greatest time of a kept counter sample. The step emitted the
    windows from ``emit_from_us`` up to, not including, ``emit_until_us``.
    """

    arrived_us: int | None = None
    before_us: int | None = None
    newest_us: int | None = None
    counted_us: int | None = None
    emit_from_us: int | None = None
    emit_until_us: int | None = None
    step: int = -1


def _greatest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


def _progress(spark: SparkSession, table: str, before_step: int | None = None) -> CounterProgress:
    """The progress of the newest step, or of the newest one before ``before_step``."""
    path = f"{table}/progress"
    if not path_exists(spark, path):
        return CounterProgress()
    steps = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    if before_step is not None:
        steps = steps.filter(F.col("step") < before_step)
    rows = steps.orderBy(F.col("step").desc()).limit(1).collect()
    return CounterProgress(**rows[0].asDict()) if rows else CounterProgress()


def _write_progress(spark: SparkSession, table: str, progress: CounterProgress) -> None:
    (spark.createDataFrame([progress], PROGRESS_SCHEMA).drop("step").coalesce(1)
     .write.mode("overwrite").parquet(f"{table}/progress/step={progress.step}"))


def _minute_ceil(us: int) -> int:
    return -(-us // MINUTE_US) * MINUTE_US


def _emit(spark: SparkSession, table: str, progress: CounterProgress, range_us: int) -> None:
    """Write the rates of the windows that a step emits, from the kept samples they cover."""
    if progress.emit_until_us is None:
        return
    kept = spark.read.schema(KEPT_SCHEMA).parquet(f"{table}/kept")
    from_us = progress.emit_from_us
    if from_us is None:
        from_us = kept.select(F.min("ts_us")).first()[0]
    start = _minute_ceil(from_us)
    last = _minute_ceil(progress.emit_until_us) - MINUTE_US
    if last < start:
        return
    first_us = start - range_us
    window = (kept.filter(F.col("ts_day").between(first_us // DAY_US, last // DAY_US)
                          & F.col("ts_us").between(first_us, last))
              .select("series", F.timestamp_micros("ts_us").alias("ts"), "value"))
    grid = Grid(F.lit(start), MINUTE_US, F.lit((last - start) // MINUTE_US + 1))
    (sops.counter_rate(window, grid, range_us)
     .write.mode("overwrite").parquet(f"{table}/emitted/step={progress.step}"))


def _keep_samples(batch: DataFrame, table: str, step: int, seen: CounterProgress, horizon: int,
                  counters: Callable[[DataFrame], DataFrame]) -> CounterProgress:
    """Write a batch's counter samples that are not too late; return what is known after it."""
    # Read twice rather than kept in memory: the first time needs only the two times.
    rows = batch.withColumn("_iu", F.unix_micros("ingested_at")).withColumn("_tu", F.unix_micros("ts"))
    arrivals = rows.filter(F.col("_iu").isNotNull()).groupBy("_iu").agg(F.max("_tu").alias("_m"))
    earlier, batch_newest = ordered.exclusive_prefix_max(arrivals, "_iu", "_m", "_w")
    # Rows that arrived together may span two batches: the newest arrival time seen so far
    # is not earlier than itself.
    before = F.lit(seen.before_us).cast("bigint")
    if seen.arrived_us is not None:
        before = F.when(F.col("_iu") > seen.arrived_us, F.lit(seen.newest_us)).otherwise(before)
    earlier = earlier.select("_iu", F.greatest("_w", before).alias("_w"))
    judged = rows.join(earlier, "_iu", "left")
    kept = judged.filter(F.col("_w").isNull() | (F.col("_tu") >= F.col("_w") - horizon))
    samples = counters(kept).select(render_series("metric", "labels").alias("series"),
                                    F.col("_tu").alias("ts_us"), "value",
                                    F.floor(F.col("_tu") / DAY_US).alias("ts_day"))
    write_partitioned(samples, f"{table}/kept/step={step}", "ts_day")
    last = earlier.agg(F.max(F.struct("_iu", "_w")).alias("last")).select("last.*").first()
    counted = (batch.sparkSession.read.schema(KEPT_SCHEMA).parquet(f"{table}/kept")
               .filter(F.col("step") == step).select(F.max("ts_us")).first()[0])
    arrived, before_us = seen.arrived_us, seen.before_us
    if last["_iu"] is not None:
        if arrived is None or last["_iu"] >= arrived:
            arrived, before_us = last["_iu"], last["_w"]
        else:
            before_us = _greatest(before_us, batch_newest)
    return CounterProgress(arrived, before_us, _greatest(seen.newest_us, batch_newest),
                           _greatest(seen.counted_us, counted), seen.emit_until_us, seen.emit_until_us, step)


def stream_counter_rate(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None, lateness_us: int = 10 * MINUTE_US,
                        range_us: int = MINUTE_US,
                        counters: Callable[[DataFrame], DataFrame] | None = None,
                        state_partitions: int | None = None, end_of_input: bool = False) -> DataFrame:
    """Continuous per-second counter rates, each window emitted once and never revised.

    The stream is read in order of arrival. A sample is dropped when
    ``ts < W - lateness - range``, ``W`` being the greatest sample time among rows that
    arrived strictly earlier. Window ``t`` is emitted once no sample that it covers can be
    kept any more and a counter sample of ``t`` or later is there, so the windows end where
    those of the batch job over the same samples end.

    With ``end_of_input`` the windows still open are emitted too after the last batch. They
    are final like all others: a later run over more input goes on behind them.
    """
    counters = counters or (lambda df: df.filter(F.col("metric").endswith("_total")))
    stream = stream_source(spark, source, SAMPLE_SCHEMA, files_per_batch=files_per_batch)
    horizon = lateness_us + range_us
    latest = _progress(spark, table)
    if latest.step % 2 and latest.step > 0 and not path_exists(spark, f"{table}/emitted/step={latest.step}/_SUCCESS"):
        _emit(spark, table, latest, range_us)  # the last run stopped while it closed its windows
    known = {latest.step: latest}

    def sink(batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        seen = known.get(step - 1) or known.get(step - 2) or _progress(spark, table, step)
        now = _keep_samples(batch, table, step, seen, horizon, counters)
        if now.before_us is not None and now.counted_us is not None:
            closed = min(now.before_us - horizon, now.counted_us // MINUTE_US * MINUTE_US + 1)
            now = now._replace(emit_until_us=_greatest(closed, now.emit_from_us))
        _emit(spark, table, now, range_us)
        _write_progress(spark, table, now)
        known.clear()
        known[step] = now

    run_until_drained(_start(stream, sink, checkpoint), state_partitions)
    if end_of_input:
        close_counter_rate(spark, table, range_us)
    return read_counter_rates(spark, table)


def close_counter_rate(spark: SparkSession, table: str, range_us: int = MINUTE_US) -> None:
    """Emit every window not emitted yet, for good.

    The decision is recorded before the rates are written: if the job stops in between, the
    next run writes them first.
    """
    latest = _progress(spark, table)
    if latest.counted_us is None or latest.step % 2:
        return
    end = _greatest(latest.counted_us // MINUTE_US * MINUTE_US + 1, latest.emit_until_us)
    closing = latest._replace(emit_from_us=latest.emit_until_us, emit_until_us=end, step=latest.step + 1)
    _write_progress(spark, table, closing)
    _emit(spark, table, closing, range_us)


def read_counter_rates(spark: SparkSession, table: str) -> DataFrame:
    schema = "series string, t timestamp, rate double"
    path = f"{table}/emitted"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("series", "t", "rate")
