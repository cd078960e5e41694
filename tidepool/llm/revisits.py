"""Web captures that only say "not modified", filled from the response they refer to.

A crawler that already holds a page asks for it conditionally; the server answers 304 with
a few headers and no content. Such a revisit stands for the latest earlier full response of
the same URL, if its validators (entity tag, last change) do not contradict it. The result
is that response, with the headers that a 304 may renew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordered import exclusive_prefix_max

#: Headers that describe the stored content or one connection; a 304 never replaces them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same resource: scheme and host in lower case, no
    default port, no fragment, and ``/`` for an empty path. Text without ``://`` stays."""
    url = F.regexp_replace(F.trim(url), r"(?s)#.*", "")
    scheme = F.lower(F.regexp_extract(url, r"(?s)^([^:/?#]+)://", 1))
    host = F.lower(F.regexp_extract(url, r"(?s)^[^:/?#]+://([^/?]*)", 1))
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).otherwise(
        F.when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(host))
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]+://[^/?]*(.*)$", 1)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(scheme == "", url).otherwise(F.concat(scheme, F.lit("://"), host, path))


def plain_headers(headers: Column) -> Column:
    """Headers with names in lower case; of a repeated name the first value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def _agree(new: Column, old: Column) -> Column:
    """Whether a 304's validators fit the stored response's; missing ones do not contradict.
    Entity tags are compared without regard to weakness, and decide where both have one."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(new) == tag(old), new["last-modified"] == old["last-modified"], F.lit(True))


def resolve_revisits(captures: DataFrame, id_col: str = "capture_id", url_col: str = "url",
                     time_col: str = "fetched_at", status_col: str = "status",
                     headers_col: str = "headers", body_col: str = "body") -> DataFrame:
    """Fill every 304 capture from the latest earlier 200 capture of its canonical URL.

    Returns one row per 304 capture: ``id_col``, ``url``, ``source_id`` (the response it
    refers to), ``outcome``, ``headers`` and ``body``. The outcome is ``resolved``,
    ``changed`` (the validators contradict that response) or ``missing`` (there is none);
    only resolved rows have a body, the others keep their own headers. A response of the
    same instant counts as earlier; of several the one with the largest id counts. Ids
    should be unique: of repeated ids one row counts. Rows without id, URL or time
    cannot be ordered: 304 captures among them are ``missing``, others are ignored.

    All captures are ordered at once, by URL and time, and each row looks back over that
    order in blocks, so a URL with a large part of all captures is spread over tasks.
    """
    rows = captures.select(F.col(id_col).alias("id"), canonical_url(F.col(url_col)).alias("url"),
                           F.col(time_col).alias("at"), F.col(status_col).alias("status"),
                           plain_headers(F.col(headers_col)).alias("headers"), F.col(body_col).alias("body"))
    full, revisit = F.col("status") == 200, F.col("status") == 304
    place = F.struct("url", "at", revisit.alias("late"), "id")
    light = (rows.where((full | revisit) & F.col("id").isNotNull() & F.col("url").isNotNull() & F.col("at").isNotNull())
             .select(place.alias("place"), F.when(full, place).alias("response")).dropDuplicates(["place"]))
    found, _ = exclusive_prefix_max(light, "place", "response", "latest")
    targets = (found.where(F.col("place.late") & (F.col("latest.url") == F.col("place.url")))
               .groupBy(F.col("place.id").alias("id")).agg(F.max("latest.id").alias("source_id")))
    sources = (rows.where(full).dropDuplicates(["id"])
               .select(F.col("id").alias("wanted"), F.col("headers").alias("old"), F.col("body").alias("content")))
    # Revisits without a response are spread by their own id instead of meeting on one NULL key.
    waiting = (rows.where(revisit).select("id", "url", "headers").join(targets, "id", "left")
               .withColumn("wanted_by", F.coalesce("source_id", "id")))
    out = waiting.join(sources, (F.col("wanted_by") == F.col("wanted")) & F.col("source_id").isNotNull(), "left")
    fits = _agree(F.col("headers"), F.col("old"))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(fits, "resolved").otherwise("changed")
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    resolved = outcome == "resolved"
    return out.select(F.col("id").alias(id_col), "url", "source_id", outcome.alias("outcome"),
                      F.when(resolved, F.map_concat(kept, renewed)).otherwise(F.col("headers")).alias("headers"),
                      F.when(resolved, F.col("content")).alias("body"))
