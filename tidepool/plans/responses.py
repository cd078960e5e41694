"""Jobs over the fetcher's response log and request table.

These read ``fetch_responses`` (the written response log) and ``fetch_requests`` from a
data folder. Jobs whose output is a table also write it: typed records as JSON lines,
validated requests split into a fetch input and a quarantine, the per-request merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import strip_whitespace
from tidepool.operators import responses as ops
from tidepool.operators.enrich import build_urls
from tidepool.operators.pacing import send_times
from tidepool.session import run_dir
from tidepool.sources.files import id_range, json_scan, json_sink
from tidepool.sources.tables import path_exists, read_table
from tidepool.sources.versions import complete_versions, read_version, write_version

POSTS_PREFIX = "https://api.example.test/posts/"
ENTITIES_PREFIX = "https://catalog.example.test/api/v2/entities/"
POST_URL_TEMPLATE = "https://api.example.test/posts/{id}"

POST_RECORD_SCHEMA = ("response_id bigint, id int, user_id int, title string, "
                      "title_length int, worker string")
ENTITY_RECORD_SCHEMA = ("response_id bigint, url string, worker string, elapsed_ms double, "
                        "name string, pokedex_id int, height int, weight int, base_xp int")


def _log(spark, data_dir):
    # Every report starts by de-duplicating on response_id, which spreads the rows.
    return read_table(spark, data_dir, "fetch_responses")


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "fetch_requests")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct response marked success, HTTP error or transport error."""
    return ops.classify_responses(_log(spark, data_dir)).select(
        "response_id", "worker", "status_code", "outcome")


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success table: distinct responses without an error."""
    return ops.successful_responses(_log(spark, data_dir))


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure report: URL, error text and worker of each failed response."""
    return ops.failed_responses(_log(spark, data_dir))


def requests_per_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses served by each worker."""
    return ops.requests_per_worker(_log(spark, data_dir))


def fetch_summary(spark: SparkSession, data_dir: str, wall_seconds: float = 60.0) -> DataFrame:
    """Totals, successes, failures and wall time per response of a fetch run."""
    return ops.fetch_summary(_log(spark, data_dir), wall_seconds)


def request_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request counter: responses by worker and success/error status."""
    return ops.request_counter(_log(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram per worker with the default bounds."""
    return ops.latency_histogram(_log(spark, data_dir))


def p95_latency_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """P95 latency per worker from the response log's latency histogram."""
    return ops.latency_quantile(_log(spark, data_dir), 0.95)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per worker, for very large logs."""
    return ops.approx_latency_quantiles(_log(spark, data_dir))


def host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, failures and failure share per target host."""
    return ops.host_error_rates(_log(spark, data_dir))


def merge_latest_responses(spark: SparkSession, updates: DataFrame, target: str,
                           key: str = "req_id", fmt: str = "parquet") -> DataFrame:
    """Merge responses into the table at ``target``, keeping each key's newest response.

    Parquet: every merge writes the next version of the table beside the earlier ones, so
    ``read_version`` (of ``tidepool.sources.versions``) always finds a whole table at
    ``target``, also after a stop. Delta (``fmt="delta"``, needs
    the Delta package): a ``MERGE`` that only rewrites the files holding changed keys.
    """
    if fmt == "delta":
        return _merge_into_delta(spark, updates, target, key)
    versions = complete_versions(spark, target)
    number = versions[-1] + 1 if versions else 0
    if versions:
        current = read_version(spark, target, versions[-1])
        updates = current.unionByName(updates.select(*current.columns))
    write_version(ops.latest_per_key(updates, key=key), target, number)
    return read_version(spark, target, number)


def _merge_into_delta(spark: SparkSession, updates: DataFrame, target: str, key: str) -> DataFrame:
    from delta.tables import DeltaTable

    newest = ops.latest_per_key(updates, key=key)
    if not path_exists(spark, target):
        newest.write.format("delta").save(target)
    else:
        newer = ("s.fetched_at > t.fetched_at OR "
                 "(s.fetched_at = t.fetched_at AND s.response_id > t.response_id)")
        (DeltaTable.forPath(spark, target).alias("t")
         .merge(newest.alias("s"), f"t.{key} = s.{key}")
         .whenMatchedUpdateAll(condition=newer)
         .whenNotMatchedInsertAll()
         .execute())
    return spark.read.format("delta").load(target)


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests of each worker and host needed retries, and what those cost."""
    return ops.retry_report(_log(spark, data_dir), read_table(spark, data_dir, "fetch_attempts"))


def upsert_latest_responses(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The response log merged into a table keyed by request."""
    target = target or run_dir(spark, "latest_responses")
    return merge_latest_responses(spark, _log(spark, data_dir), target).select(
        "req_id", "response_id", "url", "status_code", "body", "content_type", "elapsed_ms",
        "worker", "error", "fetched_at")


def responses_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole log written as JSON lines and read back with an inferred schema."""
    out = out_dir or run_dir(spark, "responses_json")
    json_sink(_log(spark, data_dir), out)
    return json_scan(spark, out)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without any written response: the input of a resumed fetch."""
    return ops.pending_requests(_requests(spark, data_dir), _log(spark, data_dir)).select(
        "req_id", "url", "method")


def validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every request; write the valid ones as the fetch input and the rest,
    with their reason, to a quarantine, in one pass partitioned by ``valid``."""
    out = out_dir or run_dir(spark, "validated_requests")
    checked = ops.validate_requests(_requests(spark, data_dir))
    checked.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.parquet(out).select("req_id", F.col("valid").cast("boolean").alias("valid"),
                                          "reason")


def polite_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A send time for every valid request, at least five seconds apart for each host."""
    valid = ops.validate_requests(_requests(spark, data_dir)).where("valid").select("req_id", "url", "created_at")
    wait = (F.unix_micros("send_at") - F.unix_micros("created_at")) / 1e6
    return send_times(valid).select("req_id", "host", "send_at", wait.alias("wait_seconds"))


def latency_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, hours: int = 6) -> DataFrame:
    """Latency percentiles of each worker over the ``hours`` that end with each of its hours.

    Only the stored summaries are read for that: one sketch per worker and hour.
    """
    out = out_dir or run_dir(spark, "latency_summaries")
    ops.latency_summaries(_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    return ops.latency_over_periods(spark.read.parquet(out), hours)


def range_post_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 1..n for n requests, each with its post URL."""
    n = _requests(spark, data_dir).count()
    return build_urls(id_range(spark, 1, n + 1), POST_URL_TEMPLATE, "id").select("id", "url")


def _in_scope_posts(spark, data_dir) -> DataFrame:
    reqs = (_requests(spark, data_dir)
            .filter(ops.normalised_method(F.col("method")) == "GET")
            .filter(strip_whitespace(F.col("url")).startswith(POSTS_PREFIX))
            .select("req_id", "item_id"))
    log = _log(spark, data_dir).select("response_id", "req_id", "body", "worker", "error")
    return log.join(reqs, "req_id").dropDuplicates(["req_id", "response_id"])


def post_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post records; a failed request keeps its input id and worker."""
    scoped = _in_scope_posts(spark, data_dir)
    ok = F.col("error").isNull() & ops.is_json_object(F.col("body"))
    return ops.post_fields(scoped, ok, "body", F.col("item_id")).select(
        "response_id", "id", "user_id", "title", "title_length", "worker")


def post_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tolerant post job: records written as JSON lines, then read back for display."""
    out = out_dir or run_dir(spark, "post_records")
    json_sink(post_record_rows(spark, data_dir), out)
    return json_scan(spark, out, POST_RECORD_SCHEMA)


def post_records_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict post job: any failed request, bad JSON or missing key fails the whole job.

    The check runs before anything is written, so a failing job writes nothing.
    """
    scoped = _in_scope_posts(spark, data_dir)
    body = F.col("body")
    problem = (F.when(F.col("error").isNotNull(), F.concat(F.lit("request failed: "), F.col("error")))
               .when(~ops.is_json_object(body), F.lit("body is not a JSON object"))
               .when(~ops.json_has_keys(body, ["id", "userId", "title"]),
                     F.lit("missing key id, userId or title")))
    first_bad = (scoped.select("response_id", problem.alias("problem"))
                 .filter(F.col("problem").isNotNull())
                 .orderBy("response_id").limit(1).collect())
    if first_bad:
        row = first_bad[0]
        raise RuntimeError(f"post records job failed at response_id {row['response_id']}: "
                           f"{row['problem']}")
    out = out_dir or run_dir(spark, "post_records_strict")
    records = ops.post_fields(scoped, F.lit(True), "body", F.col("item_id")).select(
        "response_id", "id", "user_id", "title", "title_length", "worker")
    json_sink(records, out)
    return json_scan(spark, out, POST_RECORD_SCHEMA)


def entity_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entity records from successful entity responses (not written)."""
    found = _log(spark, data_dir).filter(
        F.col("error").isNull() & strip_whitespace(F.col("url")).startswith(ENTITIES_PREFIX))
    scoped = ops.distinct_responses(found, ["url", "worker", "elapsed_ms", "body", "error"])
    return ops.entity_fields(scoped, "body").select(
        "response_id", "url", "worker", "elapsed_ms", "name", "pokedex_id", "height", "weight",
        "base_xp")


def entity_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entity example job: typed fields of successful entity responses, as JSON lines."""
    out = out_dir or run_dir(spark, "entity_records")
    json_sink(entity_record_rows(spark, data_dir), out)
    return json_scan(spark, out, ENTITY_RECORD_SCHEMA)


# SQL stating each expected result, over views named fetch_responses and fetch_requests.
DISTINCT_LOG = "(SELECT DISTINCT * FROM fetch_responses)"

CLASSIFY_RESPONSES_SQL = f"""
SELECT response_id, worker, status_code,
  CASE WHEN status_code IS NULL THEN 'transport_error'
       WHEN status_code BETWEEN 400 AND 599 THEN 'http_error' ELSE 'success' END AS outcome
FROM {DISTINCT_LOG} r
"""

SUCCESSFUL_RESPONSES_SQL = f"""
SELECT response_id, req_id, url, status_code, body, content_type, elapsed_ms, worker, fetched_at
FROM {DISTINCT_LOG} r WHERE error IS NULL
"""

FAILED_RESPONSES_SQL = f"""
SELECT response_id, url, error, worker FROM {DISTINCT_LOG} r WHERE error IS NOT NULL
"""

REQUESTS_PER_WORKER_SQL = f"""
SELECT worker, COUNT(*) AS count FROM {DISTINCT_LOG} r WHERE error IS NULL GROUP BY worker
"""

FETCH_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE error IS NULL) AS succeeded,
       COUNT(*) FILTER (WHERE error IS NOT NULL) AS failed,
       CASE WHEN COUNT(*) > 0 THEN 60000.0 / COUNT(*) END AS ms_per_request
FROM {DISTINCT_LOG} r
"""

REQUEST_COUNTER_SQL = f"""
SELECT worker, CASE WHEN error IS NULL THEN 'success' ELSE 'error' END AS status, COUNT(*) AS count
FROM {DISTINCT_LOG} r GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH r AS (SELECT worker, elapsed_ms / 1000.0 AS s FROM {DISTINCT_LOG} d
           WHERE status_code IS NOT NULL),
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05),
  ('0.075', 0.075), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1.0', 1.0),
  ('2.5', 2.5), ('5.0', 5.0), ('7.5', 7.5), ('10.0', 10.0), ('+Inf', 'inf'::DOUBLE)),
t AS (SELECT worker, SUM(s) AS sum_seconds, COUNT(*) AS count FROM r GROUP BY worker)
SELECT t.worker, b.le,
  (SELECT COUNT(*) FROM r WHERE r.worker = t.worker AND r.s <= b.bound::DOUBLE) AS bucket_count,
  t.sum_seconds, t.count
FROM t, b
"""

P95_LATENCY_BY_WORKER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM fetch_responses),
w AS (SELECT DISTINCT worker FROM d),
o AS (SELECT worker, elapsed_ms / 1000.0 AS s FROM d WHERE status_code IS NOT NULL),
b(bound) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75),
                    (1.0), (2.5), (5.0), (7.5), (10.0), ('inf'::DOUBLE)),
h AS (SELECT w.worker, b.bound::DOUBLE AS bound,
             (SELECT COUNT(*) FROM o WHERE o.worker = w.worker AND o.s <= b.bound::DOUBLE) AS cnt
      FROM w, b),
r AS (SELECT *, lag(bound) OVER x AS pb, lag(cnt) OVER x AS pc,
             max(cnt) OVER (PARTITION BY worker) AS total FROM h
      WINDOW x AS (PARTITION BY worker ORDER BY bound)),
p AS (SELECT worker,
        CASE WHEN bound = 'inf'::DOUBLE THEN 10.0
             ELSE coalesce(pb, 0) + (bound - coalesce(pb, 0)) * (0.95 * total - coalesce(pc, 0))
                  / (cnt - coalesce(pc, 0)) END AS p95_seconds,
        ROW_NUMBER() OVER (PARTITION BY worker ORDER BY bound) AS rn
      FROM r WHERE total > 0 AND cnt >= 0.95 * total)
SELECT w.worker, p.p95_seconds FROM w LEFT JOIN p ON p.worker = w.worker AND p.rn = 1
"""

HOST_ERROR_RATES_SQL = f"""
WITH d AS (SELECT url, error, trim(url) AS u FROM {DISTINCT_LOG} r),
h AS (SELECT CASE WHEN u LIKE 'http://%' OR u LIKE 'https://%'
             THEN lower(regexp_replace(regexp_replace(regexp_extract(u, '^https?://([^/?#]*)', 1),
                                                      '^.*@', ''), ':[0-9]*$', '')) END AS host,
             error FROM d)
SELECT host, COUNT(*) AS responses, COUNT(error) AS failed, COUNT(error) / COUNT(*) AS failure_share
FROM h GROUP BY host
"""

UPSERT_LATEST_RESPONSES_SQL = f"""
SELECT req_id, response_id, url, status_code, body, content_type, elapsed_ms, worker, error, fetched_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY req_id ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM {DISTINCT_LOG} r) WHERE rn = 1
"""

RESPONSES_JSON_ROUNDTRIP_SQL = """
SELECT body, content_type, elapsed_ms, error,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS fetched_at,
       req_id, response_id, CAST(status_code AS BIGINT) AS status_code, url, worker
FROM fetch_responses
"""

PENDING_REQUESTS_SQL = """
SELECT req_id, url, method FROM fetch_requests q
WHERE NOT EXISTS (SELECT 1 FROM fetch_responses r WHERE r.req_id = q.req_id)
"""

VALIDATE_REQUESTS_SQL = """
SELECT req_id, reason IS NULL AS valid, reason FROM (
  SELECT req_id,
    CASE WHEN url IS NULL THEN 'null_url'
         WHEN NOT (regexp_replace(url, '^\\s+|\\s+$', '', 'g') LIKE 'http://%'
                   OR regexp_replace(url, '^\\s+|\\s+$', '', 'g') LIKE 'https://%') THEN 'bad_scheme'
         WHEN upper(regexp_replace(method, '^\\s+|\\s+$', '', 'g'))
              NOT IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH') THEN 'bad_method' END AS reason
  FROM fetch_requests)
"""

POLITE_FETCH_PLAN_SQL = f"""
WITH v AS (
  SELECT r.req_id, epoch_us(created_at) AS us,
         lower(regexp_replace(regexp_replace(regexp_extract(regexp_replace(url, '^\\s+|\\s+$', '', 'g'),
           '^https?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM fetch_requests r JOIN ({VALIDATE_REQUESTS_SQL}) c ON r.req_id = c.req_id AND c.valid),
n AS (SELECT *, 5000000 * row_number() OVER (PARTITION BY host ORDER BY us, req_id) AS turn FROM v),
s AS (SELECT *, turn + max(us - turn) OVER (PARTITION BY host ORDER BY turn) AS sent FROM n)
SELECT req_id, host, to_timestamp(0) + to_microseconds(CAST(sent AS BIGINT)) AS send_at, (sent - us) / 1e6 AS wait_seconds FROM s
"""

RANGE_POST_URLS_SQL = """
SELECT id, 'https://api.example.test/posts/' || id AS url
FROM range(1, (SELECT COUNT(*) FROM fetch_requests) + 1) t(id)
"""

_LENIENT = ("CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]*)?') "
            "THEN TRY_CAST(regexp_extract(trim({x}), '^[+-]?[0-9]+') AS INTEGER) END")


def _lenient_sql(expr: str) -> str:
    return _LENIENT.format(x=expr)


POST_RECORDS_SQL = f"""
WITH s AS (
  SELECT r.response_id, r.body, r.worker, r.error, q.item_id,
         r.error IS NULL AND coalesce(json_type(CASE WHEN json_valid(r.body) THEN r.body END)
                                      = 'OBJECT', false) AS ok
  FROM {DISTINCT_LOG} r JOIN fetch_requests q ON r.req_id = q.req_id
  WHERE upper(trim(q.method)) = 'GET' AND starts_with(trim(q.url), '{POSTS_PREFIX}'))
SELECT response_id,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.id')")}
       ELSE TRY_CAST(item_id AS INTEGER) END AS id,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.userId')")} END AS user_id,
  CASE WHEN ok THEN json_extract_string(jbody, '$.title') END AS title,
  CAST(CASE WHEN ok THEN length(json_extract_string(jbody, '$.title')) END AS INTEGER) AS title_length,
  worker
FROM (SELECT *, CASE WHEN ok THEN body ELSE '{{}}' END AS jbody FROM s)
"""

ENTITY_RECORDS_SQL = f"""
WITH s AS (
  SELECT response_id, url, worker, elapsed_ms, body,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
  FROM {DISTINCT_LOG} r
  WHERE error IS NULL AND starts_with(trim(url), '{ENTITIES_PREFIX}'))
SELECT response_id, url, worker, elapsed_ms,
  CASE WHEN ok THEN json_extract_string(jbody, '$.name') END AS name,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.id')")} END AS pokedex_id,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.height')")} END AS height,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.weight')")} END AS weight,
  CASE WHEN ok THEN {_lenient_sql("json_extract_string(jbody, '$.base_experience')")} END AS base_xp
FROM (SELECT *, CASE WHEN ok THEN body ELSE '{{}}' END AS jbody FROM s)
"""

FETCH_RETRY_REPORT_SQL = f"""
WITH r AS (SELECT response_id, worker, req_id, trim(url) AS u FROM {DISTINCT_LOG} r),
h AS (SELECT response_id, worker, req_id, CASE WHEN u LIKE 'http://%' OR u LIKE 'https://%'
        THEN lower(regexp_replace(regexp_replace(regexp_extract(u, '^https?://([^/?#]*)', 1),
                                                  '^.*@', ''), ':[0-9]*$', '')) END AS host FROM r),
a AS (SELECT response_id, SUM(wait_ms + elapsed_ms) AS ms FROM (SELECT DISTINCT * FROM fetch_attempts)
      WHERE attempt > 1 GROUP BY response_id)
SELECT worker, host, COUNT(DISTINCT req_id) AS requests,
       COUNT(DISTINCT CASE WHEN ms IS NOT NULL THEN req_id END) AS retried_requests, coalesce(SUM(ms), 0) AS retry_ms
FROM h LEFT JOIN a USING (response_id) GROUP BY worker, host
"""
