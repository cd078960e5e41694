"""Metric jobs: the cleaned sample table, instant and range queries, and the dashboard.

Each function reads ``metric_samples`` (or ``metric_pushes``) from a data folder. The
dashboard panels are the tables behind a Spark cluster dashboard: live workers, active
applications, successful requests by worker, request latency P95, and CPU, memory,
network and disk per container over the last 15 minutes.

"Now" is the newest sample time by default, which costs a scan of the ``ts`` column first;
a dashboard that knows its clock passes ``at`` and skips that scan. Either way it is a
literal in the query, so only the panel's minutes are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.series import label, render_series
from tidepool.operators import samples as ops
from tidepool.operators.samples import MINUTE_US, SECOND_US, Grid
from tidepool.session import run_dir
from tidepool.sources.tables import read_table, utc_day, write_partitioned

PANEL_SPAN_US = 15 * MINUTE_US
PANEL_STEP_US = 15 * SECOND_US
RATE_RANGE_US = MINUTE_US
LOOKBACK_US = 5 * MINUTE_US
SPARK_CONTAINER = "spark-.*"
# Dashboard colour steps: live workers turn green at two; request latency P95 turns
# yellow at 0.5 s and red at 1 s.
WORKER_BANDS = [(None, "red"), (2.0, "green")]
LATENCY_BANDS = [(None, "green"), (0.5, "yellow"), (1.0, "red")]


def _samples(spark, data_dir):
    return read_table(spark, data_dir, "metric_samples")


def _all_samples(spark, data_dir):
    """Every sample, spread over the cluster before the per-row series rendering."""
    return read_table(spark, data_dir, "metric_samples")


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and timestamp, repeats removed."""
    return ops.dedupe_samples(_all_samples(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-transmit samples of Spark containers on eth0."""
    chosen = ops.select_series(_samples(spark, data_dir), "container_network_transmit_bytes_total",
                               equals={"interface": "eth0"}, matches={"name": SPARK_CONTAINER})
    return ops.dedupe_samples(chosen).select("series", "ts", "value")


def _now(samples: DataFrame, at: dt.datetime | None):
    """The evaluation time: ``at`` when given (no scan), else the newest sample time."""
    if at is not None:
        return F.lit(at)
    newest = samples.select(F.max(ops.ts_us())).first()[0]
    return F.timestamp_micros(F.lit(newest).cast("bigint"))


def latest_value(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Newest sample of every series at the end of the data, five-minute lookback."""
    samples = _samples(spark, data_dir)
    return ops.latest_value(samples, _now(samples, at), LOOKBACK_US)


def resample_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The memory gauge at every whole minute of its data, five-minute lookback."""
    memory = ops.select_series(_samples(spark, data_dir), "container_memory_usage_bytes")
    return ops.resample(memory, Grid.whole_minutes(memory), LOOKBACK_US)


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second rate of every counter over one minute, at each whole minute."""
    samples = _samples(spark, data_dir)
    counters = samples.filter(F.col("metric").endswith("_total"))
    return ops.counter_rate(counters, Grid.whole_minutes(counters), RATE_RANGE_US)


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """P95 request latency from the scraped histogram buckets at every whole minute."""
    buckets = ops.select_series(_scraped_samples(spark, data_dir),
                                "spark_http_request_duration_seconds_bucket")
    return ops.histogram_quantile(buckets, Grid.whole_minutes(buckets), 0.95,
                                  LOOKBACK_US)


RETAIN_AS_OF = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
RETAIN_AGE_US = 7 * 24 * 60 * MINUTE_US


def retain_recent(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  as_of: dt.datetime = RETAIN_AS_OF, age_us: int = RETAIN_AGE_US) -> DataFrame:
    """Samples younger than seven days at ``as_of``, written as the new stored table.

    The stored table is partitioned by UTC day, so the next retention run (and any
    time-bounded query) prunes whole day folders instead of reading them.
    """
    kept = ops.retain_recent(_samples(spark, data_dir), F.lit(as_of), age_us)
    out = out_dir or run_dir(spark, "retained_samples")
    write_partitioned(kept.withColumn("day", utc_day("ts")), out, "day")
    return spark.read.parquet(out).select("metric", "labels", "ts", "value", "ingested_at")


def latest_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of the newest push of each job and worker."""
    pushes = read_table(spark, data_dir, "metric_pushes")
    return ops.latest_push(pushes).select(
        "job", "worker", "push_id", "pushed_at",
        render_series("metric", "labels").alias("series"), "value")


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct series per metric name."""
    return ops.approx_distinct_series(_all_samples(spark, data_dir))


def samples_table_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned samples partitioned by UTC day, then describe each partition."""
    out = out_dir or run_dir(spark, "samples_by_day")
    cleaned = ops.dedupe_samples(_all_samples(spark, data_dir)).withColumn("day", utc_day("ts"))
    write_partitioned(cleaned, out, "day")
    stored = spark.read.parquet(out)
    return (stored.groupBy(F.col("day").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("samples"), F.countDistinct("series").alias("series")))


def _scraped_samples(spark, data_dir):
    """The samples of all scrape targets, push gateways included."""
    return _samples(spark, data_dir).unionByName(read_table(spark, data_dir, "gateway_samples"))


def hourly_metric_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long-term history: every series condensed to one row per hour, stored by UTC day."""
    out = out_dir or run_dir(spark, "hourly_metrics")
    hourly = ops.hourly_rollup(_scraped_samples(spark, data_dir))
    write_partitioned(hourly.withColumn("day", utc_day("hour")), out, "day")
    return spark.read.parquet(out).drop("day")


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each scrape target was silent for more than five minutes."""
    return ops.scrape_outages(_scraped_samples(spark, data_dir))


# --- dashboard panels ---------------------------------------------------------------

def _stat_panel(spark, data_dir, metric: str, equals: dict[str, str] | None = None,
                at: dt.datetime | None = None) -> DataFrame:
    samples = _samples(spark, data_dir)
    chosen = ops.select_series(samples, metric, equals=equals)
    return ops.latest_value(chosen, _now(samples, at), LOOKBACK_US, keep=["labels"])


def workers_alive_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Live workers now; red below two, green from two (NaN is red)."""
    latest = _stat_panel(spark, data_dir, "metrics_master_aliveWorkers_Value", at=at)
    return ops.threshold_band(latest, "value", WORKER_BANDS).select("series", "value", "band")


def active_apps_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Active applications now."""
    return _stat_panel(spark, data_dir, "metrics_master_apps_Value", at=at).select("series", "value")


def http_requests_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Successful requests by worker: the counter's current value."""
    latest = _stat_panel(spark, data_dir, "spark_http_requests_total", equals={"status": "success"},
                         at=at)
    return latest.select("series", label("labels", "worker").alias("worker"), "value")


def latency_p95_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """P95 request latency now, per label set without ``le``: yellow from 0.5 s, red from 1 s."""
    samples = _samples(spark, data_dir)
    end = _now(samples, at)
    buckets = ops.select_series(ops.within(samples, end, LOOKBACK_US), "spark_http_request_duration_seconds_bucket")
    now = Grid(F.unix_micros(end), MINUTE_US, F.lit(1))
    p95 = ops.histogram_quantile(buckets, now, 0.95, LOOKBACK_US)
    return ops.threshold_band(p95, "value", LATENCY_BANDS).select("group", "value", "band")


def _rate_panel(spark, data_dir, metric: str, equals: dict[str, str] | None = None,
                at: dt.datetime | None = None) -> DataFrame:
    samples = _samples(spark, data_dir)
    end = _now(samples, at)
    chosen = ops.select_series(ops.within(samples, end, PANEL_SPAN_US + RATE_RANGE_US), metric, equals=equals,
                               matches={"name": SPARK_CONTAINER})
    grid = Grid.trailing(end, PANEL_SPAN_US, PANEL_STEP_US)
    rates = ops.counter_rate(chosen.withColumn("name", label("labels", "name")), grid,
                             RATE_RANGE_US, keep=["name"])
    return rates.select("series", "name", "t", "rate")


def cpu_usage_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """CPU seconds per second of each Spark container, last 15 minutes."""
    return _rate_panel(spark, data_dir, "container_cpu_usage_seconds_total", at=at)


def network_tx_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Bytes per second sent on eth0 by each Spark container, last 15 minutes."""
    return _rate_panel(spark, data_dir, "container_network_transmit_bytes_total",
                       equals={"interface": "eth0"}, at=at)


def network_rx_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Bytes per second received on eth0 by each Spark container, last 15 minutes."""
    return _rate_panel(spark, data_dir, "container_network_receive_bytes_total",
                       equals={"interface": "eth0"}, at=at)


def disk_read_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Bytes per second read from disk by each Spark container, last 15 minutes."""
    return _rate_panel(spark, data_dir, "container_fs_reads_bytes_total", at=at)


def disk_write_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Bytes per second written to disk by each Spark container, last 15 minutes."""
    return _rate_panel(spark, data_dir, "container_fs_writes_bytes_total", at=at)


def memory_usage_panel(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Memory bytes of each Spark container at every 15 s of the last 15 minutes."""
    samples = _samples(spark, data_dir)
    end = _now(samples, at)
    chosen = ops.select_series(ops.within(samples, end, PANEL_SPAN_US + LOOKBACK_US), "container_memory_usage_bytes",
                               matches={"name": SPARK_CONTAINER})
    grid = Grid.trailing(end, PANEL_SPAN_US, PANEL_STEP_US)
    return (ops.resample(chosen.withColumn("name", label("labels", "name")), grid,
                         LOOKBACK_US, keep=["name"])
            .select("series", "name", "t", "value"))


# --- SQL stating each expected result, over views named metric_samples and metric_pushes

def series_sql(labels: str = "labels", metric: str = "metric", drop: str | None = None) -> str:
    keys = f"map_keys({labels})"
    if drop:
        keys = f"list_filter({keys}, lambda k: k <> '{drop}')"
    pairs = (f"list_transform(list_sort({keys}), lambda k: k || '=\"' || "
             f"replace(replace(replace(coalesce({labels}[k], ''), '\\', '\\\\'), '\"', '\\\"'), "
             f"chr(10), '\\n') || '\"')")
    return f"({metric} || '{{' || array_to_string({pairs}, ',') || '}}')"


SERIES = series_sql()
TS_US = "epoch_us(ts)"


def _ts(us: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(CAST({us} AS BIGINT)))"


DEDUPE_SAMPLES_SQL = f"""
SELECT series, metric, ts, value, ingested_at FROM (
  SELECT {SERIES} AS series, metric, ts, value, ingested_at,
         ROW_NUMBER() OVER (PARTITION BY {SERIES}, ts ORDER BY value DESC, ingested_at) AS rn
  FROM metric_samples) WHERE rn = 1
"""

SELECT_SERIES_SQL = f"""
SELECT series, ts, value FROM (
  SELECT {SERIES} AS series, ts, value,
         ROW_NUMBER() OVER (PARTITION BY {SERIES}, ts ORDER BY value DESC) AS rn
  FROM metric_samples
  WHERE metric = 'container_network_transmit_bytes_total'
    AND coalesce(labels['interface'], '') = 'eth0'
    AND regexp_full_match(coalesce(labels['name'], ''), 'spark-.*')) WHERE rn = 1
"""

LATEST_VALUE_SQL = f"""
WITH a AS (SELECT max({TS_US}) AS at FROM metric_samples)
SELECT series, ts, value FROM (
  SELECT {SERIES} AS series, ts, value,
         ROW_NUMBER() OVER (PARTITION BY {SERIES} ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples, a WHERE {TS_US} BETWEEN a.at - 300000000 AND a.at) WHERE rn = 1
"""


def _asof_grid_sql(source: str, grid: str, lookback_us: int, extra: str = "") -> str:
    """Newest sample per series in [t - lookback, t] at each grid time (t_us)."""
    return f"""
  SELECT series, t_us, value{extra} FROM (
    SELECT s.*, g.t_us, ROW_NUMBER() OVER (PARTITION BY s.series, g.t_us
                                           ORDER BY s.ts_us DESC, s.value DESC) AS rn
    FROM {source} s JOIN {grid} g ON s.ts_us <= g.t_us AND s.ts_us >= g.t_us - {lookback_us})
  WHERE rn = 1"""


RESAMPLE_GAUGE_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, {TS_US} AS ts_us, value FROM metric_samples
           WHERE metric = 'container_memory_usage_bytes'),
b AS (SELECT CAST(ceil(min(ts_us) / 60000000) * 60000000 AS BIGINT) AS lo,
             CAST(floor(max(ts_us) / 60000000) * 60000000 AS BIGINT) AS hi FROM s),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t_us FROM b),
r AS ({_asof_grid_sql("s", "g", 5 * MINUTE_US)})
SELECT series, {_ts("t_us")} AS t, value FROM r
"""


def rate_sql(source: str, grid: str, range_us: int, extra: str = "") -> str:
    """Counter rate per series at each grid time over [t - range, t]."""
    return f"""
w AS (SELECT s.series, g.t_us, s.ts_us, s.value{extra}
      FROM (SELECT series, ts_us, max(value) AS value{extra} FROM {source} GROUP BY ALL) s
      JOIN {grid} g ON s.ts_us <= g.t_us AND s.ts_us >= g.t_us - {range_us}),
d AS (SELECT *, lag(value) OVER (PARTITION BY series, t_us ORDER BY ts_us) AS prev FROM w),
a AS (SELECT series, t_us{extra}, COUNT(*) AS n, min(ts_us) AS f_ts, max(ts_us) AS l_ts,
             arg_min(value, ts_us) AS f_v,
             SUM(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) AS inc
      FROM d GROUP BY ALL HAVING COUNT(*) >= 2),
e AS (SELECT *, (l_ts - f_ts) / 1e6 AS span, (l_ts - f_ts) / 1e6 / (n - 1) AS gap,
             (f_ts - (t_us - {range_us})) / 1e6 AS head0, (t_us - l_ts) / 1e6 AS tail0 FROM a),
f AS (SELECT *, CASE WHEN inc > 0 AND f_v >= 0 AND span * f_v / inc < head0
                     THEN span * f_v / inc ELSE head0 END AS head1 FROM e),
h AS (SELECT *, CASE WHEN head1 >= 1.1 * gap THEN gap / 2 ELSE head1 END AS head,
                CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail FROM f)
"""


COUNTER_RATE_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, {TS_US} AS ts_us, value FROM metric_samples
           WHERE metric LIKE '%\\_total' ESCAPE '\\'),
b AS (SELECT CAST(ceil(min(ts_us) / 60000000) * 60000000 AS BIGINT) AS lo,
             CAST(floor(max(ts_us) / 60000000) * 60000000 AS BIGINT) AS hi FROM s),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t_us FROM b),
{rate_sql("s", "g", MINUTE_US)}
SELECT series, {_ts("t_us")} AS t, inc * (span + head + tail) / span / 60 AS rate FROM h
"""


def rate_panel_sql(metric: str, eth0: bool) -> str:
    iface = "AND coalesce(labels['interface'], '') = 'eth0'" if eth0 else ""
    return f"""
WITH s AS (SELECT {SERIES} AS series, {TS_US} AS ts_us, value,
                  coalesce(labels['name'], '') AS name
           FROM metric_samples
           WHERE metric = '{metric}' {iface}
             AND regexp_full_match(coalesce(labels['name'], ''), 'spark-.*')),
e0 AS (SELECT max({TS_US}) AS end_us FROM metric_samples),
g AS (SELECT end_us - 900000000 + k * 15000000 AS t_us FROM e0, range(0, 61) r(k)),
{rate_sql("s", "g", MINUTE_US, extra=", name")}
SELECT series, name, {_ts("t_us")} AS t, inc * (span + head + tail) / span / 60 AS rate FROM h
"""


MEMORY_USAGE_PANEL_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, {TS_US} AS ts_us, value,
                  coalesce(labels['name'], '') AS name
           FROM metric_samples
           WHERE metric = 'container_memory_usage_bytes'
             AND regexp_full_match(coalesce(labels['name'], ''), 'spark-.*')),
e0 AS (SELECT max({TS_US}) AS end_us FROM metric_samples),
g AS (SELECT end_us - 900000000 + k * 15000000 AS t_us FROM e0, range(0, 61) r(k)),
r AS ({_asof_grid_sql("s", "g", 5 * MINUTE_US, extra=", name")})
SELECT series, name, {_ts("t_us")} AS t, value FROM r
"""


def stat_panel_sql(metric: str, status_success: bool = False) -> str:
    cond = "AND labels['status'] = 'success'" if status_success else ""
    return f"""
WITH a AS (SELECT max({TS_US}) AS at FROM metric_samples)
SELECT series, worker, ts, value FROM (
  SELECT {SERIES} AS series, coalesce(labels['worker'], '') AS worker, ts, value,
         ROW_NUMBER() OVER (PARTITION BY {SERIES} ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples, a
  WHERE metric = '{metric}' {cond} AND {TS_US} BETWEEN a.at - 300000000 AND a.at) WHERE rn = 1
"""


WORKERS_ALIVE_PANEL_SQL = f"""
SELECT series, value, CASE WHEN isnan(value) OR value < 2 THEN 'red' ELSE 'green' END AS band
FROM ({stat_panel_sql("metrics_master_aliveWorkers_Value")})
"""

ACTIVE_APPS_PANEL_SQL = f"""
SELECT series, value FROM ({stat_panel_sql("metrics_master_apps_Value")})
"""

HTTP_REQUESTS_PANEL_SQL = f"""
SELECT series, worker, value FROM ({stat_panel_sql("spark_http_requests_total", True)})
"""

SCRAPED = "(SELECT * FROM metric_samples UNION ALL BY NAME SELECT * FROM gateway_samples)"

HISTOGRAM_QUANTILE_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, {series_sql(drop="le")} AS grp, labels['le'] AS le,
                  {TS_US} AS ts_us, value
           FROM {SCRAPED} a WHERE metric = 'spark_http_request_duration_seconds_bucket'),
b AS (SELECT CAST(ceil(min(ts_us) / 60000000) * 60000000 AS BIGINT) AS lo,
             CAST(floor(max(ts_us) / 60000000) * 60000000 AS BIGINT) AS hi FROM s),
g AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t_us FROM b),
l AS ({_asof_grid_sql("s", "g", 5 * MINUTE_US, extra=", grp, le")}),
n AS (SELECT grp, t_us, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
             value AS cnt FROM l),
o AS (SELECT *, lag(bound) OVER w AS prev_bound, lag(cnt) OVER w AS prev_cnt,
             max(CASE WHEN bound = 'inf'::DOUBLE THEN cnt END) OVER (PARTITION BY grp, t_us) AS total,
             max(CASE WHEN bound < 'inf'::DOUBLE THEN bound END) OVER (PARTITION BY grp, t_us) AS top
      FROM n WINDOW w AS (PARTITION BY grp, t_us ORDER BY bound)),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY grp, t_us ORDER BY bound) AS rn FROM o
      WHERE total > 0 AND cnt >= 0.95 * total)
SELECT grp AS "group", {_ts("t_us")} AS t,
  CASE WHEN bound = 'inf'::DOUBLE THEN top
       ELSE coalesce(prev_bound, 0) + (bound - coalesce(prev_bound, 0))
            * (0.95 * total - coalesce(prev_cnt, 0)) / (cnt - coalesce(prev_cnt, 0)) END AS value
FROM p WHERE rn = 1
"""

LATENCY_P95_PANEL_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, {series_sql(drop="le")} AS grp, labels['le'] AS le,
                  {TS_US} AS ts_us, value
           FROM metric_samples WHERE metric = 'spark_http_request_duration_seconds_bucket'),
g AS (SELECT max({TS_US}) AS t_us FROM metric_samples),
l AS ({_asof_grid_sql("s", "g", 5 * MINUTE_US, extra=", grp, le")}),
n AS (SELECT grp, t_us, CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
             value AS cnt FROM l),
o AS (SELECT *, lag(bound) OVER w AS prev_bound, lag(cnt) OVER w AS prev_cnt,
             max(CASE WHEN bound = 'inf'::DOUBLE THEN cnt END) OVER (PARTITION BY grp, t_us) AS total,
             max(CASE WHEN bound < 'inf'::DOUBLE THEN bound END) OVER (PARTITION BY grp, t_us) AS top
      FROM n WINDOW w AS (PARTITION BY grp, t_us ORDER BY bound)),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY grp, t_us ORDER BY bound) AS rn FROM o
      WHERE total > 0 AND cnt >= 0.95 * total),
q AS (SELECT grp AS "group",
        CASE WHEN bound = 'inf'::DOUBLE THEN top
             ELSE coalesce(prev_bound, 0) + (bound - coalesce(prev_bound, 0))
                  * (0.95 * total - coalesce(prev_cnt, 0)) / (cnt - coalesce(prev_cnt, 0)) END AS value
      FROM p WHERE rn = 1)
SELECT "group", value,
  CASE WHEN value IS NULL OR isnan(value) THEN 'green' WHEN value >= 1.0 THEN 'red'
       WHEN value >= 0.5 THEN 'yellow' ELSE 'green' END AS band
FROM q
"""

RETAIN_RECENT_SQL = """
SELECT metric, labels, ts, value, ingested_at FROM metric_samples
WHERE ts >= TIMESTAMPTZ '2026-02-24 00:00:00+00'
"""

LATEST_PUSH_SQL = f"""
SELECT job, worker, push_id, pushed_at, {SERIES} AS series, value
FROM metric_pushes p
WHERE pushed_at = (SELECT max(pushed_at) FROM metric_pushes q WHERE q.job = p.job AND q.worker = p.worker)
"""

SAMPLES_TABLE_WRITE_SQL = f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS samples, COUNT(DISTINCT series) AS series
FROM (SELECT DISTINCT {SERIES} AS series, ts FROM metric_samples) GROUP BY ALL
"""

CPU_USAGE_PANEL_SQL = rate_panel_sql("container_cpu_usage_seconds_total", False)
NETWORK_TX_PANEL_SQL = rate_panel_sql("container_network_transmit_bytes_total", True)
NETWORK_RX_PANEL_SQL = rate_panel_sql("container_network_receive_bytes_total", True)
DISK_READ_PANEL_SQL = rate_panel_sql("container_fs_reads_bytes_total", False)
DISK_WRITE_PANEL_SQL = rate_panel_sql("container_fs_writes_bytes_total", False)

HOURLY_METRIC_ROLLUP_SQL = f"""
WITH s AS (SELECT {SERIES} AS series, ts, max(value) AS value FROM {SCRAPED} a GROUP BY ALL)
SELECT series, {_ts(f"{TS_US} - {TS_US} % 3600000000")} AS hour, COUNT(*) AS samples, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, arg_max(value, ts) AS last_value
FROM s WHERE NOT isnan(value) GROUP BY series, hour
"""

SCRAPE_OUTAGES_SQL = f"""
WITH s AS (SELECT DISTINCT coalesce(labels['job'], '') AS job, coalesce(labels['instance'], '') AS instance, ts
           FROM {SCRAPED} a WHERE ingested_at - ts <= INTERVAL 1 DAY),
g AS (SELECT job, instance, ts AS down_from, lead(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS up_again,
             max(ts) OVER () AS newest FROM s)
SELECT job, instance, down_from, up_again, (epoch_us(coalesce(up_again, newest)) - epoch_us(down_from)) / 1e6 AS seconds
FROM g WHERE epoch_us(coalesce(up_again, newest)) - epoch_us(down_from) > 300000000
"""
