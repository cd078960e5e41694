"""Turning fetched metrics pages into samples, and attaching scrape-target labels.

A metrics page in the text exposition format has one sample per line:
``name{label="value",...} value [timestamp_ms]``. Comments start with ``#``. Label values
may hold commas and the escapes ``\\\\``, ``\\"`` and ``\\n``. Each line is validated by one
anchored regular expression and split into fields with column expressions, so parsing
runs inside Spark's generated code; a line that does not parse is counted and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.parsing import strip_whitespace
from tidepool.functions.series import render_series

NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
LABEL_NAME = r"[a-zA-Z_][a-zA-Z0-9_]*"
# Possessive, so that a label of any length is matched without recursion.
LABEL_TEXT = r'[^"\\\n]*+(?:\\[\\"n][^"\\\n]*+)*+'
LABEL_VALUE = f'"{LABEL_TEXT}"'
LABEL = f"{LABEL_NAME}={LABEL_VALUE}"
LABELS = rf"\{{(?:{LABEL}(?:,{LABEL})*+,?)?\}}"
VALUE = r"NaN|[+-]Inf|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIMESTAMP = r"-?[0-9]+"
LINE = rf"^({NAME})({LABELS})? ({VALUE})(?: ({TIMESTAMP}))?\z"
LABEL_PAIR = f'({LABEL_NAME})="({LABEL_TEXT})"'
MOST_MILLIS = (2**63 - 1) // 1000  # what a timestamp can hold

# Scrape targets by port: the job name a target on that port is scraped under.
JOBS_BY_PORT = {"8080": "spark-master", "8081": "spark-workers", "9091": "pushgateway"}
DEFAULT_JOB = "spark-apps"
HONOR_LABELS_JOBS = ["pushgateway"]


def unescape_label_value(value: Column) -> Column:
    """Undo ``\\\\``, ``\\"`` and ``\\n`` escapes exactly (each escape is read once)."""
    tokens = F.regexp_extract_all(value, F.lit(r"\\.|[^\\]+"), 0)
    decoded = F.transform(tokens, lambda t: (F.when(t == "\\\\", F.lit("\\"))
                                             .when(t == '\\"', F.lit('"'))
                                             .when(t == "\\n", F.lit("\n"))
                                             .otherwise(t)))
    return F.array_join(decoded, "")


def sample_value(text: Column) -> Column:
    return (F.when(text == "NaN", F.lit(float("nan")))
            .when(text == "+Inf", F.lit(float("inf")))
            .when(text == "-Inf", F.lit(float("-inf")))
            .otherwise(text.try_cast("double")))


def url_path(url: Column) -> Column:
    return F.regexp_extract(strip_whitespace(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def url_authority(url: Column) -> Column:
    auth = F.regexp_extract(strip_whitespace(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    return F.regexp_replace(auth, r"^.*@", "")


def metrics_pages(responses: DataFrame) -> DataFrame:
    """Distinct successful ``text/plain`` responses whose URL path ends in ``/metrics``."""
    return (responses.filter((F.col("status_code") == 200)
                             & F.col("content_type").startswith("text/plain")
                             & url_path(F.col("url")).endswith("/metrics"))
            .select("response_id", "url", "body", "fetched_at")
            .dropDuplicates(["response_id"]))


def page_lines(pages: DataFrame) -> DataFrame:
    """One row per content line (not empty, not a comment), numbered from 1."""
    lines = pages.select("response_id", "url", "fetched_at",
                         F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "line"))
    return (lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))
            .withColumn("line_no", (F.col("pos") + 1).cast("int"))
            .drop("pos"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse content lines; adds ``ok`` and the parsed ``metric, labels, value, ts``."""
    line = F.col("line")
    matched = line.rlike(LINE)
    labels_text = F.regexp_extract(line, LINE, 2)
    names = F.regexp_extract_all(labels_text, F.lit(LABEL_PAIR), 1)
    raw_values = F.regexp_extract_all(labels_text, F.lit(LABEL_PAIR), 2)
    ts_text = F.regexp_extract(line, LINE, 4)
    ts_ms = F.when(ts_text != "", ts_text.try_cast("bigint"))
    ts_ms = F.when(ts_ms.between(-MOST_MILLIS, MOST_MILLIS), ts_ms)
    parsed = (lines
              .withColumn("_names", names)
              .withColumn("_values", F.transform(raw_values, unescape_label_value))
              .withColumn("_unique", F.size(F.array_distinct("_names")) == F.size("_names"))
              .withColumn("_ts_ok", (ts_text == "") | ts_ms.isNotNull()))
    ok = matched & F.col("_unique") & F.col("_ts_ok")
    return (parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))
            .withColumn("metric", F.when(F.col("ok"), F.regexp_extract(line, LINE, 1)))
            .withColumn("labels", F.when(F.col("ok"), F.map_from_arrays("_names", "_values")))
            .withColumn("value", F.when(F.col("ok"), sample_value(F.regexp_extract(line, LINE, 3))))
            .withColumn("ts", F.when(F.col("ok"), F.coalesce(F.timestamp_millis(ts_ms),
                                                               F.col("fetched_at"))))
            .drop("_names", "_values", "_unique", "_ts_ok"))


def parse_scrapes(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sample rows from metrics pages, and the number of skipped lines per page.

    Returns ``(samples, skipped)``: samples have ``response_id, url, line_no, metric,
    labels, series, value, ts``; skipped has ``response_id, skipped_lines`` for pages with
    at least one line that did not parse.
    """
    parsed = parse_lines(page_lines(metrics_pages(responses)))
    samples = (parsed.filter("ok")
               .select("response_id", "url", "line_no", "metric", "labels",
                       render_series("metric", "labels").alias("series"), "value", "ts"))
    skipped = (parsed.filter(~F.col("ok")).groupBy("response_id")
               .agg(F.count(F.lit(1)).alias("skipped_lines")))
    return samples, skipped


def target_job(port: Column) -> Column:
    expr = F.lit(DEFAULT_JOB)
    for p, job in JOBS_BY_PORT.items():
        expr = F.when(port == p, F.lit(job)).otherwise(expr)
    return expr


def make_room(labels: Column, scraped: Column | None = None) -> Column:
    """Labels with ``job`` and ``instance`` moved to the first free one of
    ``exported_job``, ``exported_exported_job`` and so on. Names in ``scraped``, by default
    the labels themselves, are not free."""
    scraped = labels if scraped is None else scraped

    def free(name: str) -> Column:
        tries = F.transform(F.sequence(F.lit(1), F.size(scraped) + 1),
                            lambda times: F.concat(F.repeat(F.lit("exported_"), times), F.lit(name)))
        return F.get(F.filter(tries, lambda other: ~F.map_contains_key(scraped, other)), F.lit(0))

    return F.transform_keys(labels, lambda k, v: F.when(k == "job", free("job")).when(
        k == "instance", free("instance")).otherwise(k))


def label_by_target(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``target_id`` and the target labels ``job`` and ``instance`` to scraped samples.

    A sample belongs to the target of its ``address`` and ``path`` that was valid at
    ``scraped_at`` (``valid_from`` included, ``valid_to`` not, NULL: still valid); where
    periods overlap, to the one that began last, then to the greatest ``target_id``. Samples
    without a target keep their labels. With ``honor_labels``, scraped ``job`` and
    ``instance`` labels stay; otherwise they are dropped if empty and else moved to a free
    name, so no scraped value is lost.

    Targets are listed by day, so a sample meets only those of its own day, however long the
    history of an address is.
    """
    span = scrapes.agg(F.min("scraped_at"), F.max("scraped_at")).first()
    first, last = (F.lit(t).cast("timestamp") for t in span)
    day = lambda time: F.floor(F.unix_micros(time) / 86_400_000_000)
    known = F.struct("valid_from", "target_id", "valid_to", "job", "honor_labels")
    begin, end = F.greatest("valid_from", first), F.least(F.coalesce("valid_to", last), last)
    listed = (targets.where(begin <= end).select("address", "path", F.explode(F.sequence(day(begin), day(end))).alias("_day"),
                                                 known.alias("target"))
              .groupBy("address", "path", "_day").agg(F.collect_list("target").alias("_targets")))
    valid = F.filter("_targets", lambda t: (t["valid_from"] <= F.col("scraped_at"))
                     & (t["valid_to"].isNull() | (t["valid_to"] > F.col("scraped_at"))))
    found, scraped = F.col("_target"), F.col("labels")
    own = F.create_map(F.lit("instance"), F.col("address"), F.lit("job"), found["job"])
    honoured = F.map_concat(F.map_filter(own, lambda k, v: ~F.map_contains_key(scraped, k)), scraped)
    filled = F.map_filter(scraped, lambda k, v: ~(k.isin("job", "instance") & (v == "")))
    labels = F.when(found.isNull(), scraped).when(found["honor_labels"], honoured).otherwise(
        F.map_concat(make_room(filled, scraped), own))
    return (scrapes.withColumn("_day", day(F.col("scraped_at"))).join(listed, ["address", "path", "_day"], "left")
            .withColumn("_target", F.array_max(valid))
            .withColumn("target_id", found["target_id"]).withColumn("labels", labels)
            .drop("_day", "_targets", "_target"))


def attach_target_labels(samples: DataFrame) -> DataFrame:
    """Add ``job`` and ``instance`` target labels to parsed samples.

    ``instance`` is the page URL's ``host:port`` and ``job`` follows the port. Only the
    push gateway honours scraped labels (a scraped ``job`` or ``instance`` stays there);
    elsewhere a scraped ``job`` or ``instance`` moves to a free name (``make_room``) and the
    target's value is set.
    """
    authority = url_authority(F.col("url"))
    port = F.regexp_extract(authority, r":([0-9]+)$", 1)
    scheme_port = F.when(strip_whitespace(F.col("url")).startswith("https://"), F.lit("443")).otherwise(F.lit("80"))
    instance = F.when(port != "", authority).otherwise(F.concat(authority, F.lit(":"), scheme_port))
    job = target_job(F.when(port != "", port).otherwise(scheme_port))
    target = F.create_map(F.lit("instance"), F.col("_instance"), F.lit("job"), F.col("_job"))
    scraped = F.col("labels")
    honoured = F.map_concat(F.map_filter(target, lambda k, v: ~F.map_contains_key(scraped, k)), scraped)
    relabelled = F.map_concat(make_room(scraped), target)
    final = F.when(F.col("_job").isin(HONOR_LABELS_JOBS), honoured).otherwise(relabelled)
    return (samples.withColumn("_instance", instance).withColumn("_job", job)
            .withColumn("labels", final)
            .select("response_id", "line_no", render_series("metric", "labels").alias("series"),
                    F.col("labels")["job"].alias("job"), F.col("labels")["instance"].alias("instance"),
                    "value", "ts"))
