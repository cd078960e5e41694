"""Scrape jobs: metrics pages from the response log into labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.series import render_series
from tidepool.operators import scrapes as ops
from tidepool.plans.metrics import series_sql
from tidepool.session import run_dir
from tidepool.sources.tables import read_table


def parse_scrapes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples parsed from every metrics page; skipped-line counts per page are written
    beside them (``<out>/skipped``) so broken exporters can be found."""
    samples, skipped = ops.parse_scrapes(read_table(spark, data_dir, "fetch_responses"))
    out = out_dir or run_dir(spark, "scrape_report")
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    return samples.select("response_id", "line_no", "metric", "series", "value", "ts")


def attach_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed samples with ``job`` and ``instance`` target labels attached."""
    samples, _ = ops.parse_scrapes(read_table(spark, data_dir, "fetch_responses"))
    return ops.attach_target_labels(samples)


def target_scrape_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scraped samples with the labels of the target they came from, written as a table."""
    scrapes = read_table(spark, data_dir, "target_scrapes").dropDuplicates(["sample_id"])
    labelled = ops.label_by_target(scrapes, read_table(spark, data_dir, "scrape_targets"))
    out = out_dir or run_dir(spark, "target_scrapes")
    labelled.select("sample_id", "target_id", render_series("metric", "labels").alias("series"),
                    F.col("scraped_at").alias("ts"), "value").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# SQL stating the expected samples, over a view named fetch_responses. The line pattern
# is the same grammar as the parser's: name, optional labels, one space, value, optional
# space and integer millisecond timestamp.
_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
_LABEL = r'[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\\n]|\\[\\"n])*"'
_LINE = (rf"({_NAME})(\{{(?:{_LABEL}(?:,{_LABEL})*,?)?\}})? "
         r"(NaN|[+-]Inf|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?: (-?[0-9]+))?")
_PAIR = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'

PARSED_LINES_SQL = f"""
WITH pages AS (
  SELECT DISTINCT response_id, url, body, fetched_at FROM fetch_responses
  WHERE status_code = 200 AND starts_with(content_type, 'text/plain')
    AND ends_with(regexp_extract(regexp_replace(url, '^\\s+|\\s+$', '', 'g'),
                                 '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/metrics')),
lines AS (
  SELECT response_id, url, fetched_at, CAST(i AS INTEGER) AS line_no, parts[i] AS line
  FROM (SELECT *, string_split(body, chr(10)) AS parts,
               generate_subscripts(string_split(body, chr(10)), 1) AS i FROM pages)),
content AS (SELECT * FROM lines WHERE line <> '' AND NOT starts_with(line, '#')),
m AS (
  SELECT *, regexp_full_match(line, '{_LINE}') AS matched,
         regexp_extract(line, '^{_LINE}$', 1) AS metric,
         regexp_extract(line, '^{_LINE}$', 2) AS labels_text,
         regexp_extract(line, '^{_LINE}$', 3) AS value_text,
         regexp_extract(line, '^{_LINE}$', 4) AS ts_text
  FROM content),
p AS (
  SELECT *, regexp_extract_all(labels_text, '{_PAIR}', 1) AS names,
         list_transform(regexp_extract_all(labels_text, '{_PAIR}', 2),
           lambda v: array_to_string(list_transform(regexp_extract_all(v, '\\\\.|[^\\\\]+'),
             lambda t: CASE WHEN t = '\\\\' THEN '\\' WHEN t = '\\"' THEN '"'
                            WHEN t = '\\n' THEN chr(10) ELSE t END), '')) AS vals
  FROM m WHERE matched),
ok AS (
  SELECT * FROM p
  WHERE len(list_distinct(names)) = len(names) AND (ts_text = '' OR TRY_CAST(ts_text AS BIGINT) IS NOT NULL))
SELECT response_id, url, line_no, metric, map(names, vals) AS labels,
  CASE WHEN value_text = 'NaN' THEN 'nan'::DOUBLE WHEN value_text = '+Inf' THEN 'inf'::DOUBLE
       WHEN value_text = '-Inf' THEN '-inf'::DOUBLE ELSE CAST(value_text AS DOUBLE) END AS value,
  CASE WHEN ts_text = '' THEN fetched_at
       ELSE to_timestamp(0) + to_milliseconds(CAST(ts_text AS BIGINT)) END AS ts
FROM ok
"""

PARSE_SCRAPES_SQL = f"""
SELECT response_id, line_no, metric, {series_sql()} AS series, value, ts
FROM ({PARSED_LINES_SQL})
"""

ATTACH_TARGET_LABELS_SQL = f"""
WITH s AS ({PARSED_LINES_SQL}),
t AS (
  SELECT *, regexp_replace(regexp_extract(regexp_replace(url, '^\\s+|\\s+$', '', 'g'),
                                          '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)', 1), '^.*@', '') AS auth
  FROM s),
u AS (
  SELECT *, regexp_extract(auth, ':([0-9]+)$', 1) AS port,
         CASE WHEN starts_with(regexp_replace(url, '^\\s+', ''), 'https://') THEN '443' ELSE '80' END AS dport
  FROM t),
v AS (
  SELECT *, CASE WHEN port <> '' THEN auth ELSE auth || ':' || dport END AS target_instance,
         CASE coalesce(nullif(port, ''), dport) WHEN '8080' THEN 'spark-master'
              WHEN '8081' THEN 'spark-workers' WHEN '9091' THEN 'pushgateway'
              ELSE 'spark-apps' END AS target_job
  FROM u),
w AS (
  SELECT *, CASE WHEN target_job = 'pushgateway'
      THEN map_concat(map(['instance', 'job'], [target_instance, target_job]), labels)
      ELSE map_concat(
        map(list_transform(map_keys(labels), lambda k: CASE WHEN k IN ('job', 'instance')
                                                           THEN 'exported_' || k ELSE k END),
            map_values(labels)),
        map(['instance', 'job'], [target_instance, target_job])) END AS final
  FROM v)
SELECT response_id, line_no, {series_sql(labels="final")} AS series,
       final['job'] AS job, final['instance'] AS instance, value, ts
FROM w
"""

_FREE = """list_filter(list_transform(range(1, len(map_keys(labels)) + 2), lambda i: repeat('exported_', i) || '{0}'),
                       lambda n: NOT list_contains(map_keys(labels), n))[1]"""

TARGET_SCRAPE_LOAD_SQL = f"""
WITH s AS (SELECT * FROM target_scrapes QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
t AS (
  SELECT s.*, target_id, job, honor_labels FROM s LEFT JOIN scrape_targets t
    ON s.address = t.address AND s.path = t.path AND valid_from <= scraped_at
       AND (valid_to IS NULL OR scraped_at < valid_to)
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY valid_from DESC, target_id DESC) = 1),
k AS (
  SELECT *, map_keys(labels) AS names, map(['instance', 'job'], [address, job]) AS own,
         {_FREE.format("job")} AS free_job, {_FREE.format("instance")} AS free_instance FROM t),
f AS (
  SELECT *, list_filter(names, lambda n: n NOT IN ('job', 'instance') OR labels[n] <> '') AS kept FROM k),
w AS (
  SELECT *, CASE WHEN target_id IS NULL THEN labels WHEN honor_labels THEN map_concat(own, labels)
    ELSE map_concat(map(list_transform(kept, lambda n: CASE n WHEN 'job' THEN free_job WHEN 'instance' THEN free_instance
                                                              ELSE n END),
                        list_transform(kept, lambda n: labels[n])), own) END AS final FROM f)
SELECT sample_id, target_id, {series_sql(labels="final")} AS series, scraped_at AS ts, value FROM w
"""
