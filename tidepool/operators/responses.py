"""Analytics over the fetcher's written response log.

The response log has one row per written attempt: ``response_id, req_id, url,
status_code, body, content_type, elapsed_ms, worker, error, fetched_at``. Reruns can
write the same row twice; such rows share ``response_id`` and are one response.

Every report reads the log once it is written (it never fetches again), prunes to the
columns it needs before de-duplicating, and aggregates with partial aggregation, so a
worker or host holding a third of all responses only ships one partial row per task.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import lenient_int, strip_whitespace
from tidepool.functions.text import url_host

RESPONSE_COLUMNS = ["response_id", "req_id", "url", "status_code", "body", "content_type",
                    "elapsed_ms", "worker", "error", "fetched_at"]

# Default latency histogram bounds in seconds (the Prometheus client defaults), upper
# bounds inclusive, ending with +Inf.
DEFAULT_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0,
                   7.5, 10.0, math.inf)


def bound_label(bound: float) -> str:
    """A bucket bound as the ``le`` label text: ``0.005``, ``1.0``, ``10.0``, ``+Inf``."""
    if math.isinf(bound):
        return "+Inf" if bound > 0 else "-Inf"
    return repr(float(bound))


def distinct_responses(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The log pruned to ``columns`` with repeated rows (same ``response_id``) once."""
    cols = list(dict.fromkeys(["response_id"] + (columns or RESPONSE_COLUMNS)))
    return log.select(*cols).dropDuplicates(["response_id"])


def outcome(status_code: Column) -> Column:
    """``transport_error`` without a status, ``http_error`` for 400-599, else ``success``."""
    return (F.when(status_code.isNull(), F.lit("transport_error"))
            .when(status_code.between(400, 599), F.lit("http_error"))
            .otherwise(F.lit("success")))


def classify_responses(log: DataFrame) -> DataFrame:
    return (distinct_responses(log, ["worker", "status_code"])
            .withColumn("outcome", outcome(F.col("status_code"))))


def successful_responses(log: DataFrame) -> DataFrame:
    """Responses without an error, every column but ``error``."""
    cols = [c for c in RESPONSE_COLUMNS if c != "error"]
    return (log.filter(F.col("error").isNull()).select(*cols)
            .dropDuplicates(["response_id"]))


def failed_responses(log: DataFrame) -> DataFrame:
    """URL, error text and worker of every failed response."""
    return (log.filter(F.col("error").isNotNull())
            .select("response_id", "url", "error", "worker")
            .dropDuplicates(["response_id"]))


def requests_per_worker(log: DataFrame) -> DataFrame:
    """Successful responses per worker."""
    return (log.filter(F.col("error").isNull()).select("response_id", "worker")
            .dropDuplicates(["response_id"])
            .groupBy("worker").agg(F.count(F.lit(1)).alias("count")))


def fetch_summary(log: DataFrame, wall_seconds: float) -> DataFrame:
    """Totals and ``wall_seconds * 1000 / total`` (wall time per response, not latency)."""
    d = distinct_responses(log, ["error"])
    return (d.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("error").isNull()).alias("succeeded"),
                  F.count_if(F.col("error").isNotNull()).alias("failed"))
            .withColumn("ms_per_request",
                        F.when(F.col("total") > 0, F.lit(wall_seconds * 1000.0) / F.col("total"))))


def request_counter(log: DataFrame) -> DataFrame:
    """The request counter: responses by worker and ``success``/``error`` status."""
    status = F.when(F.col("error").isNull(), F.lit("success")).otherwise(F.lit("error"))
    return (distinct_responses(log, ["worker", "error"])
            .groupBy("worker", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("count")))


def latency_histogram(log: DataFrame, bounds=DEFAULT_BUCKETS,
                      observed: Column | None = None, successes_only: bool = False) -> DataFrame:
    """Cumulative latency histogram per worker: ``worker, le, bucket_count, sum_seconds, count``.

    One aggregate computes every bucket (``count_if(latency <= bound)``), so the log is
    read and shuffled once however many bounds there are. ``observed`` selects the
    responses that enter the histogram; by default those with a status code, or only the
    successful ones with ``successes_only``.
    """
    if observed is None:
        observed = F.col("error").isNull() if successes_only else F.col("status_code").isNotNull()
    d = distinct_responses(log, ["worker", "status_code", "error", "elapsed_ms"]).filter(observed)
    latency = F.col("elapsed_ms") / 1000.0
    buckets = [F.struct(F.lit(bound_label(b)).alias("le"),
                        F.count_if(latency <= F.lit(b)).alias("bucket_count"))
               for b in bounds]
    agg = d.groupBy("worker").agg(F.array(*buckets).alias("buckets"),
                                  F.sum(latency).alias("sum_seconds"),
                                  F.count(F.lit(1)).alias("count"))
    return agg.select("worker", F.inline("buckets"), "sum_seconds", "count")


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of ``elapsed_ms`` per worker, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per worker and task, so this scales to
    logs too large to sort; its rank error is at most ``n / accuracy``.
    """
    d = distinct_responses(log, ["worker", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (d.groupBy("worker").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("worker", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


HOUR_US = 3_600_000_000
SKETCH_SIZE = 1000  # ranks are then off by about 0.3 %


def latency_summaries(log: DataFrame) -> DataFrame:
    """One row per worker and UTC hour with responses: their number ``n`` and a quantile
    sketch of ``elapsed_ms``, a few kilobytes. Summaries of any hours can be merged."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("fetched_at") / HOUR_US) * HOUR_US)
    return (distinct_responses(log, ["worker", "elapsed_ms", "fetched_at"]).groupBy("worker", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("elapsed_ms", F.lit(SKETCH_SIZE)).alias("sketch")))


def latency_over_periods(summaries: DataFrame, hours: int) -> DataFrame:
    """Number of responses and approximate p50, p95 and p99 latency of each worker over
    ``hours`` hours, for each hour of the summaries as the last one."""
    last = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("later")
    moved = F.timestamp_micros(F.unix_micros("hour") + F.col("later") * HOUR_US).alias("hour")
    merged = (summaries.select("*", last).select("worker", moved, "n", "sketch", (F.col("later") == 0).alias("own"))
              .groupBy("worker", "hour").agg(F.sum("n").alias("n"), F.max("own").alias("own"),
                                             F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}_ms")
    return merged.where("own").select("worker", "hour", "n", *map(quantile, (0.5, 0.95, 0.99)))


def host_error_rates(log: DataFrame) -> DataFrame:
    """Responses, failures and failure share per target host (NULL host included)."""
    d = distinct_responses(log, ["url", "error"])
    return (d.groupBy(url_host(F.col("url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("error").isNotNull()).alias("failed"))
            .withColumn("failure_share", F.col("failed") / F.col("responses")))


def retry_report(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per worker and target host: ``requests``, ``retried_requests`` (with an attempt above
    the first) and ``retry_ms``, the time that those attempts and their pauses took.

    Requests are combined before workers and hosts, so a busy pair is spread over its requests.
    """
    retries = (attempts.filter((F.col("attempt") > 1) & F.col("response_id").isNotNull())
               .dropDuplicates(["attempt_id"]).groupBy("response_id")
               .agg(F.sum(F.col("wait_ms") + F.col("elapsed_ms")).alias("retry_ms")))
    by_request = (distinct_responses(log, ["req_id", "worker", "url"]).join(retries, "response_id", "left")
                  .groupBy("worker", url_host(F.col("url")).alias("host"), "req_id")
                  .agg(F.sum("retry_ms").alias("retry_ms")))
    return by_request.groupBy("worker", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.count("retry_ms").alias("retried_requests"),
        F.coalesce(F.sum("retry_ms"), F.lit(0.0)).alias("retry_ms"))


def latest_per_key(log: DataFrame, key: str = "req_id",
                   order: tuple[str, ...] = ("fetched_at", "response_id")) -> DataFrame:
    """For each key, the row with the greatest ``order`` tuple, all columns unchanged.

    ``max_by`` is an ordinary aggregate, so a key with very many rows is reduced in
    partial aggregates before the shuffle rather than sorted in one window partition.
    """
    cols = [c for c in log.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return log.groupBy(key).agg(best.alias("_best")).select(key, *[F.col("_best")[c].alias(c)
                                                                   for c in cols])


# --- requests -------------------------------------------------------------------------

VALID_METHODS = ["GET", "POST", "PUT", "DELETE", "PATCH"]


def normalised_method(method: Column) -> Column:
    return F.upper(strip_whitespace(method))


def request_problem(url: Column, method: Column) -> Column:
    """Why a request cannot be sent, or NULL: ``null_url``, ``bad_scheme``, ``bad_method``."""
    trimmed = strip_whitespace(url)
    return (F.when(url.isNull(), F.lit("null_url"))
            .when(~(trimmed.startswith("http://") | trimmed.startswith("https://")),
                  F.lit("bad_scheme"))
            .when(~F.coalesce(normalised_method(method).isin(VALID_METHODS), F.lit(False)),
                  F.lit("bad_method")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """``req_id, valid, reason`` for every request, plus the request's own columns."""
    reason = request_problem(F.col("url"), F.col("method"))
    return requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def pending_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests with no response in the log yet (any outcome counts as answered)."""
    answered = log.select("req_id")
    return requests.join(answered, "req_id", "left_anti")


# --- typed records from JSON bodies ---------------------------------------------------

def is_json_object(body: Column) -> Column:
    """True when the text is one JSON object and nothing else (NULL-safe).

    The parser stops after the first value, so the text must also be the only element of
    an array, and the only value of an object, around it.
    """
    return F.coalesce(F.json_object_keys(body).isNotNull()
                      & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                      & F.json_object_keys(F.concat(F.lit('{"w":'), body, F.lit("}"))).isNotNull(),
                      F.lit(False))


def json_text(body: Column, path: str) -> Column:
    """The JSON value at ``path`` as text (strings unquoted); JSON null or missing is NULL."""
    return F.get_json_object(body, path)


def json_has_keys(body: Column, keys: list[str]) -> Column:
    keys_arr = F.json_object_keys(body)
    cond = None
    for k in keys:
        c = F.array_contains(keys_arr, k)
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


# A number outside strings, with all that comes before it since the last match.
BARE_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def with_json_fields(df: DataFrame, body: str, keys: list[str], prefix: str = "_j_") -> DataFrame:
    """Add the text of top-level JSON keys as ``<prefix><key>`` columns, parsing each body
    once (``json_tuple``); strings come unquoted, JSON null or a missing key is NULL.
    Numbers are put in quotes first, so that they come as they are written."""
    names = [prefix + k for k in keys]
    return df.select("*", F.json_tuple(F.regexp_replace(F.col(body), BARE_NUMBER, '$1"$2"'), *keys).alias(*names))


def post_fields(df: DataFrame, ok: Column, body: str, fallback_id: Column) -> DataFrame:
    """Typed post fields: from the body when ``ok``, else the fallback id and NULLs."""
    parsed = with_json_fields(df, body, ["id", "userId", "title"])
    title = F.when(ok, F.col("_j_title"))
    return (parsed
            .withColumn("id", F.when(ok, lenient_int(F.col("_j_id")))
                        .otherwise(fallback_id.try_cast("int")))
            .withColumn("user_id", F.when(ok, lenient_int(F.col("_j_userId"))))
            .withColumn("title", title)
            .withColumn("title_length", F.char_length(title))
            .drop("_j_id", "_j_userId", "_j_title"))


ENTITY_KEYS = {"name": "name", "pokedex_id": "id", "height": "height", "weight": "weight",
               "base_xp": "base_experience"}


def entity_fields(df: DataFrame, body: str) -> DataFrame:
    """Typed entity fields from a JSON body; a body that is not JSON gives NULLs."""
    ok = is_json_object(F.col(body))
    parsed = with_json_fields(df, body, list(ENTITY_KEYS.values()))
    out = parsed.withColumn("name", F.when(ok, F.col("_j_name")))
    for name, key in ENTITY_KEYS.items():
        if name != "name":
            out = out.withColumn(name, F.when(ok, lenient_int(F.col("_j_" + key))))
    return out.drop(*["_j_" + k for k in ENTITY_KEYS.values()])


def json_fields(df: DataFrame, body_col: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Extract and type JSON paths: ``{name: (path, type)}``; ``int`` uses the lenient rule.

    A missing path or a body that is not JSON gives NULL; the row stays. When every path
    is a top-level key (``$.key``) the body is parsed once for all of them.
    """
    top_level = all(re.fullmatch(r"\$\.[A-Za-z_][A-Za-z0-9_]*", p) for p, _ in fields.values())
    out = df
    if top_level:
        keys = list(dict.fromkeys(p[2:] for p, _ in fields.values()))
        out = with_json_fields(out, body_col, keys, prefix="_jf_")
    for name, (path, dtype) in fields.items():
        raw = F.col("_jf_" + path[2:]) if top_level else json_text(F.col(body_col), path)
        if dtype in ("int", "integer"):
            value = lenient_int(raw)
        elif dtype == "string":
            value = raw
        else:
            value = raw.try_cast(dtype)
        out = out.withColumn(name, value)
    if top_level:
        out = out.drop(*["_jf_" + k for k in keys])
    return out


def text_length(df: DataFrame, col: str, name: str = "title_length") -> DataFrame:
    """Length in Unicode code points."""
    return df.withColumn(name, F.char_length(F.col(col)))


def latency_quantile(log: DataFrame, q: float = 0.95, bounds=DEFAULT_BUCKETS,
                     name: str = "p95_seconds") -> DataFrame:
    """Per worker, the ``q``-quantile of latency read from its cumulative histogram.

    Only responses with a status code are observed; a worker without one gets NULL. One
    aggregate builds every bucket count, then the quantile is interpolated within the
    bucket that holds it.
    """
    from tidepool.operators.samples import bucket_quantile, has_total

    d = distinct_responses(log, ["worker", "status_code", "elapsed_ms"])
    observed = F.col("status_code").isNotNull()
    latency = F.col("elapsed_ms") / 1000.0
    hist = F.array(*[F.struct(F.lit(float(b)).alias("bound"),
                              F.count_if(observed & (latency <= F.lit(b))).cast("double").alias("count"))
                     for b in bounds])
    per_worker = d.groupBy("worker").agg(hist.alias("h"))
    return per_worker.select("worker", F.when(has_total(F.col("h")),
                                              bucket_quantile(q, F.col("h"))).alias(name))
