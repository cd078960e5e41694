"""URL filter: hand-kept rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages. Few labels say little, so a
host's counts are added to a beta prior whose mean is the estimate for its registered
domain; the domain's prior mean is its suffix's estimate, the suffix's the overall share.
How much weight each prior gets follows from the data: the less hosts of one domain differ
beyond chance, the heavier the domain's prior. A host is blocked when even the lower
bound of its share of bad pages lies above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Endings under which names are registered one label further left.
TWO_PART_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za",
                     "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL.

    A rule (host, path, verdict) fits the host and its subdomains where the path starts
    with the rule's. Rules are settings kept by hand: hundreds, not a table.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad",
                    deviations: float = 1.645) -> DataFrame:
    """One row per host: ``labelled``, ``bad_share`` (posterior mean) and ``bad_at_least``.

    ``bad_col`` is 1 for a bad page, 0 for a good one and NULL for a page without a label;
    hosts without labels get their domain's estimate. ``bad_at_least`` lies ``deviations``
    standard deviations of the posterior below the mean. A NULL host is a host of its own.
    """
    hosts = (outcomes.groupBy(F.col(host_col).alias("host"))
             .agg(F.count(bad_col).alias("n"), F.coalesce(F.sum(F.col(bad_col).cast("long")), F.lit(0)).alias("k")))
    labels = F.split(F.coalesce(F.col("host"), F.lit("")), r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    parts = F.when(two.isin(*TWO_PART_SUFFIXES), 2).otherwise(1)
    ending = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    hosts = hosts.withColumn("domain", ending(parts + 1)).withColumn("suffix", ending(parts))
    hosts = hosts.checkpoint()
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    total = suffixes.agg(F.sum("n"), F.sum("k")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)

    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("mean").alias("prior")),
                               ["domain", "suffix"]))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + F.col("n") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), F.col("mean").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("mean") - deviations * spread).alias("bad_at_least"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add the posterior ``mean`` under a beta prior around ``prior`` and its ``strength``.

    The strength is matched to the variance between groups: of n labels with share p, the
    squared distance from n * p is n * p * (1 - p) * (1 + (n - 1) * r) on average, and the
    prior counts as much as 1 / r - 1 labels.
    """
    var = F.col("n") * F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(F.sum(F.pow(F.col("k") - F.col("n") * F.col("prior"), 2) - var),
                     F.sum(var * (F.col("n") - 1))).first()
    alike = row[0] / row[1] if row[0] is not None and row[1] else 0.0
    strength = min(max(1 / alike - 1, 1.0), 1000.0) if alike > 0 else 1000.0
    return (groups.withColumn("strength", F.lit(strength))
            .withColumn("mean", (F.col("k") + strength * F.col("prior")) / (F.col("n") + strength)))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url",
                bad_col: str = "bad", most_bad: float = 0.5) -> DataFrame:
    """Judge every row's URL: adds ``host``, ``path``, ``rule``, ``verdict`` and the reputation.

    The longest fitting rule decides; without one, the host's reputation does: ``block``
    where ``bad_at_least`` exceeds ``most_bad``, else ``allow``. A NULL URL or one without
    ``://`` has an empty host and path and is judged like any host. Columns of ``pages``
    with the names of added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict", "labelled", "bad_share", "bad_at_least"]
    url = F.col(url_col)
    rows = pages.withColumns({"_host": url_host(url), "_path": url_path(url)})
    known = host_reputation(rows.select("_host", bad_col), "_host", bad_col).withColumnRenamed("host", "_host")
    rows = rows.drop(*[c for c in added if c not in (url_col, bad_col)]).join(known, "_host", "left")
    rows = rows.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    own = F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")
    return (rows.withColumns({"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.rule"),
                              "verdict": F.coalesce("_rule.verdict", own)})
            .drop("_host", "_path", "_rule"))
