"""Labelled time series: cleaning, instant and range lookups, counter rates, quantiles.

Samples are rows ``(metric, labels, ts, value)``; a series is ``(metric, labels)``,
rendered as text by :func:`tidepool.functions.series.render_series`.

Every time-grid query here is written without a window over a series. A sample is
copied to each evaluation time whose range or lookback covers it (``explode`` of a short
``sequence``), and the work then groups by ``(series, t)``. A series holding a third of all
samples is therefore spread over as many groups as it has evaluation times, each group
holds only the samples of one range, and partial aggregation combines duplicates before
the shuffle. The copy factor is ``range / step + 1`` (``lookback / step + 1``), fixed by
the query, not by the data.

Grid bounds that depend on the data (the newest sample, the first whole minute) are
scalar subqueries, so the plans stay lazy and Spark evaluates each bound once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.series import label, render_series

MINUTE_US = 60 * 1_000_000
SECOND_US = 1_000_000


def ts_us(col: str | Column = "ts") -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def with_series(samples: DataFrame, name: str = "series", drop: Iterable[str] = ()) -> DataFrame:
    """Add the rendered series, unless the rows already carry it."""
    if name in samples.columns and not drop:
        return samples
    return samples.withColumn(name, render_series("metric", "labels", drop))


def best_value() -> Column:
    """Greatest value (NaN ranks above every number), then earliest arrival."""
    return F.max(F.struct(F.col("value").alias("value"),
                          (-ts_us("ingested_at")).alias("neg_ingested")))


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per ``(series, ts)``: the greatest value, with the earliest arrival among
    the rows that carry it. Repeated rows are one sample; late rows stay.

    Rows are dealt out before they are grouped: grouping sorts them, and few are repeats, so
    a task that reads a large part of a table would sort all of it for nothing."""
    rendered = with_series(samples).repartition("series", "ts")
    return (rendered.groupBy("series", "ts")
            .agg(F.first("metric").alias("metric"), best_value().alias("b"))
            .select("series", "metric", "ts", F.col("b.value").alias("value"),
                    F.timestamp_micros(-F.col("b.neg_ingested")).alias("ingested_at")))


def regex_full(value: Column, pattern: str) -> Column:
    """Anchored regular-expression match on the whole value."""
    return value.rlike(f"^(?:{pattern})\\z")


def select_series(samples: DataFrame, metric: str, equals: dict[str, str] | None = None,
                  matches: dict[str, str] | None = None) -> DataFrame:
    """Samples of one metric whose labels equal or fully match the given values.

    A missing label counts as the empty string, as in the selector language.
    """
    cond = F.col("metric") == metric
    for k, v in (equals or {}).items():
        cond = cond & (label("labels", k) == v)
    for k, pattern in (matches or {}).items():
        cond = cond & regex_full(label("labels", k), pattern)
    return samples.filter(cond)


def newest_ts(samples: DataFrame) -> Column:
    """The greatest ``ts`` of a table, as a scalar subquery column."""
    return samples.select(F.max("ts")).scalar()


def within(samples: DataFrame, end: Column, span_us: int) -> DataFrame:
    """Samples with ``ts`` in ``[end - span, end]``. With a literal ``end`` the scan skips
    everything outside."""
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(span_us))
    return samples.filter((F.col("ts") >= start) & (F.col("ts") <= end))


def latest_value(samples: DataFrame, at: Column, lookback_us: int = 5 * MINUTE_US,
                 keep: Iterable[str] = ()) -> DataFrame:
    """Each series' newest sample with ``ts`` in ``[at - lookback, at]``.

    At equal ``ts`` the greater value wins (NaN above numbers), so repeats need no
    separate cleaning. Series without a recent sample give no row.
    """
    keep = list(keep)
    rendered = with_series(within(samples, at, lookback_us))
    extra = [F.first(F.col(k)).alias(k) for k in keep]
    return (rendered.groupBy("series")
            .agg(F.max(F.struct("ts", "value")).alias("b"), *extra)
            .select("series", F.col("b.ts").alias("ts"), F.col("b.value").alias("value"), *keep))


class Grid:
    """Evaluation times ``start + k * step`` for ``k = 0 .. count - 1``.

    ``start_us`` and ``count`` are columns (often scalar subqueries), ``step_us`` a number.
    """

    def __init__(self, start_us: Column, step_us: int, count: Column):
        self.start_us = start_us
        self.step_us = step_us
        self.count = count

    @classmethod
    def whole_minutes(cls, samples: DataFrame) -> "Grid":
        """Every whole UTC minute from the first at or after the smallest ``ts`` to the
        last at or before the greatest."""
        bounds = samples.select(F.min(ts_us()).alias("lo"), F.max(ts_us()).alias("hi"))
        lo = bounds.select(F.ceil(F.col("lo") / MINUTE_US) * MINUTE_US).scalar()
        hi = bounds.select(F.floor(F.col("hi") / MINUTE_US) * MINUTE_US).scalar()
        return cls(lo, MINUTE_US, (hi - lo) / MINUTE_US + 1)

    @classmethod
    def trailing(cls, end: Column, span_us: int, step_us: int) -> "Grid":
        """``end - span + k * step`` for ``k = 0 .. span / step``."""
        return cls(F.unix_micros(end) - F.lit(span_us), step_us, F.lit(span_us // step_us + 1))

    def t(self, k: Column) -> Column:
        return F.timestamp_micros(self.start_us + k * F.lit(self.step_us))

    def covering(self, sample_us: Column, reach_us: int) -> Column:
        """Grid indices ``k`` whose time ``t`` satisfies ``t - reach <= sample <= t``."""
        rel = sample_us - self.start_us
        lo = F.greatest(F.ceil(rel / F.lit(self.step_us)), F.lit(0)).cast("bigint")
        hi = F.least(F.floor((rel + F.lit(reach_us)) / F.lit(self.step_us)),
                     self.count.cast("bigint") - 1).cast("bigint")
        return F.when(lo <= hi, F.sequence(lo, hi))


def spread_over_grid(samples: DataFrame, grid: Grid, reach_us: int) -> DataFrame:
    """Copy each sample to every grid index ``k`` whose range ``[t - reach, t]`` holds it."""
    return samples.select("*", F.explode(grid.covering(ts_us(), reach_us)).alias("k"))


def resample(samples: DataFrame, grid: Grid, lookback_us: int = 5 * MINUTE_US,
             keep: Iterable[str] = ()) -> DataFrame:
    """Each series' newest sample in ``[t - lookback, t]`` at every grid time ``t``.

    Of the samples between two grid times only the newest can be the newest at a later one,
    so only that one is copied. Rows are dealt out before, as in :func:`dedupe_samples`."""
    keep = list(keep)
    extra = [F.first(F.col(k)).alias(k) for k in keep]
    newest = F.max(F.struct("ts", "value")).alias("b")
    covering = grid.covering(ts_us(), lookback_us)
    steps = (with_series(samples).withColumn("step", F.get(covering, F.lit(0))).where("step IS NOT NULL")
             .repartition("series", "step").groupBy("series", "step").agg(newest, *extra)
             .select("series", "b.*", *keep))
    return (spread_over_grid(steps, grid, lookback_us).groupBy("series", "k").agg(newest, *extra)
            .select("series", grid.t(F.col("k")).alias("t"), F.col("b.value").alias("value"),
                    *keep))


def unique_by_time(s: Column) -> Column:
    """From points ``struct(ts_us, value)`` already sorted, keep the last point of each
    time, which is the greatest value there (NaN above numbers, as Spark orders doubles)."""
    return F.filter(s, lambda p, i: F.coalesce(p["ts_us"] != F.get(s, i + 1)["ts_us"], F.lit(True)))


def _increase(before: Column, after: Column) -> Column:
    """From one value of a counter to the next; after a drop (a reset) all of it is new."""
    return F.when(after < before, after).otherwise(after - before)


def stretch_of(pts: Column) -> Column:
    """Summary of a counter's stretch, from its sorted, unique points (see
    :func:`unique_by_time`): first and last point, increase and number of points."""
    n = F.size(pts)

    def step(acc, i):
        return acc + _increase(F.get(pts, i - 1)["value"], F.get(pts, i)["value"])

    first, last = F.get(pts, F.lit(0)), F.get(pts, n - 1)
    inside = F.when(n > 1, F.aggregate(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), F.lit(0.0), step)).otherwise(0.0)
    return F.struct(first["ts_us"].alias("first_us"), first["value"].alias("first"), last["ts_us"].alias("last_us"),
                    last["value"].alias("last"), inside.alias("increase"), n.alias("n"))


def merged_stretches(parts: Column) -> Column:
    """The summary of a stretch from those of its parts, sorted by time: resets between two
    parts count like those inside them."""
    def add(all_, part):
        between = _increase(all_["last"], part["first"])
        return F.struct(all_["first_us"].alias("first_us"), all_["first"].alias("first"), part["last_us"].alias("last_us"),
                        part["last"].alias("last"), (all_["increase"] + between + part["increase"]).alias("increase"),
                        (all_["n"] + part["n"]).alias("n"))

    rest = F.slice(parts, F.lit(2), F.size(parts))
    return F.aggregate(rest, F.get(parts, F.lit(0)), add)


def stretch_rate(s: Column, t_us: Column, range_us: int) -> Column:
    """Per-second rate of a counter over ``[t - range, t]``, from the summary of its points there.

    The increase is extrapolated toward the range edges as the selector language
    does: the head is capped where the counter would reach zero, and a distance of at
    least 1.1 average gaps is replaced by half a gap. Fewer than two points give NULL.
    """
    span = (s["last_us"] - s["first_us"]) / 1e6
    gap = F.try_divide(span, s["n"] - 1)
    head = (s["first_us"] - (t_us - F.lit(range_us))) / 1e6
    tail = (t_us - s["last_us"]) / 1e6
    to_zero = span * F.try_divide(s["first"], s["increase"])
    head = F.when((s["increase"] > 0) & (s["first"] >= 0) & (to_zero < head), to_zero).otherwise(head)
    threshold = gap * 1.1
    head = F.when(head >= threshold, gap / 2).otherwise(head)
    tail = F.when(tail >= threshold, gap / 2).otherwise(tail)
    rate = F.try_divide(s["increase"] * (span + head + tail), span) / F.lit(range_us / 1e6)
    return F.when(s["n"] >= 2, rate)


def counter_rate(samples: DataFrame, grid: Grid, range_us: int = MINUTE_US,
                 keep: Iterable[str] = ()) -> DataFrame:
    """Per-second increase of every counter series at each grid time over the closed
    range ``[t - range, t]``; fewer than two samples in a range give no row.

    Samples are first summed up between the times where any range begins or ends, so a
    range that overlaps many others costs a few summaries, not a copy of its samples."""
    keep = list(keep)
    since = F.pmod(ts_us() - grid.start_us, F.lit(grid.step_us))
    edge = -range_us % grid.step_us  # where ranges begin, as seen from the grid time before
    # A sample on an edge belongs to the ranges on both sides, so it is a piece of its own.
    piece = (F.when(since == 0, 0).when(since < edge, 1).when(since == edge, 2).otherwise(3)).alias("piece")
    step = F.floor((ts_us() - grid.start_us) / F.lit(grid.step_us)).alias("at")
    firsts = [F.first(F.col(k)).alias(k) for k in keep]
    point = F.struct(ts_us().alias("ts_us"), F.col("value"))
    # Sort inside the aggregate: elsewhere Spark would repeat it for every element.
    parts = (with_series(samples).where(grid.covering(ts_us(), range_us).isNotNull())
             .groupBy("series", step, piece).agg(F.array_sort(F.collect_list(point)).alias("pts"), *firsts)
             .withColumn("pts", unique_by_time(F.col("pts"))).withColumn("part", stretch_of(F.col("pts"))))
    ranges = (parts.select("series", "part", *keep, F.explode(grid.covering(F.col("part.first_us"), range_us)).alias("k"))
              .groupBy("series", "k").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n"), *firsts)
              .filter("n >= 2").withColumn("all", merged_stretches(F.col("parts"))))
    t_us = grid.start_us + F.col("k") * F.lit(grid.step_us)
    return ranges.select("series", grid.t(F.col("k")).alias("t"),
                         stretch_rate(F.col("all"), t_us, range_us).alias("rate"), *keep)


def le_number(le: Column) -> Column:
    """A bucket bound as a number; ``+Inf`` is infinity."""
    return (F.when(le == "+Inf", F.lit(float("inf")))
            .when(le == "-Inf", F.lit(float("-inf")))
            .otherwise(le.try_cast("double")))


def bucket_quantile(q: float, s: Column) -> Column:
    """Interpolated quantile from a sorted array of ``struct(bound, count)`` (cumulative).

    No +Inf bucket, or a zero total, gives NULL. In the first bucket whose count reaches
    ``q * total`` the value is interpolated linearly from the previous bound (0 for the
    first bucket); landing in the +Inf bucket gives the highest finite bound (NULL when
    there is no finite bucket).
    """
    n = F.size(s)
    last = F.get(s, n - 1)
    has_inf = (n > 0) & (last["bound"] == F.lit(float("inf")))
    total = last["count"]
    rank = F.lit(q) * total
    pos = F.array_position(F.transform(s, lambda b: b["count"] >= rank), True)
    i = pos - 1
    cur = F.get(s, i)
    prev_bound = F.when(i == 0, F.lit(0.0)).otherwise(F.get(s, i - 1)["bound"])
    prev_count = F.when(i == 0, F.lit(0.0)).otherwise(F.get(s, i - 1)["count"])
    interp = prev_bound + (cur["bound"] - prev_bound) * F.try_divide(rank - prev_count,
                                                                    cur["count"] - prev_count)
    highest_finite = F.when(n >= 2, F.get(s, n - 2)["bound"])
    value = F.when(cur["bound"] == F.lit(float("inf")), highest_finite).otherwise(interp)
    return F.when(has_inf & (total > 0) & (pos > 0), value)


def has_total(s: Column) -> Column:
    """True when sorted buckets end with a +Inf bucket of positive count."""
    last = F.get(s, F.size(s) - 1)
    return F.coalesce((last["bound"] == F.lit(float("inf"))) & (last["count"] > 0), F.lit(False))


def histogram_quantile(buckets: DataFrame, grid: Grid, q: float = 0.95,
                       lookback_us: int = 5 * MINUTE_US) -> DataFrame:
    """``q``-quantile of cumulative histogram buckets at each grid time, per label set
    without ``le``, from each bucket series' newest value within the lookback."""
    latest = resample(buckets.withColumn("group", render_series("metric", "labels", ["le"]))
                      .withColumn("le", F.element_at("labels", F.lit("le"))),
                      grid, lookback_us, keep=["group", "le"])
    per_group = (latest.select("group", "t", le_number(F.col("le")).alias("bound"), F.col("value").alias("count"))
                 .where("bound IS NOT NULL")  # a series without a bound is no bucket
                 .groupBy("group", "t").agg(F.array_sort(F.collect_list(F.struct("bound", "count"))).alias("b")))
    return (per_group.filter(has_total(F.col("b")))
            .select("group", "t", bucket_quantile(q, F.col("b")).alias("value")))


def threshold_band(df: DataFrame, col: str, steps: list[tuple[float | None, str]],
                   name: str = "band") -> DataFrame:
    """Label a value by the highest step it reaches.

    ``steps`` is ``[(None, base), (t1, label1), (t2, label2), ...]`` in increasing order,
    for example ``[(None, "green"), (0.5, "yellow"), (1.0, "red")]``. NULL and NaN take the
    base label.
    """
    v = F.col(col)
    base = steps[0][1]
    expr = F.lit(base)
    for threshold, label_text in steps[1:]:
        expr = F.when(~F.isnan(v) & (v >= F.lit(threshold)), F.lit(label_text)).otherwise(expr)
    return df.withColumn(name, F.when(v.isNull(), F.lit(base)).otherwise(expr))


def retain_recent(samples: DataFrame, as_of: Column, age_us: int, day_col: str = "day") -> DataFrame:
    """Rows with ``ts >= as_of - age`` (newer rows, repeats included, stay).

    When the table is partitioned by UTC day (``day_col``), the same bound is applied to
    the day too, so whole older day folders are pruned instead of read.
    """
    cutoff_us = F.unix_micros(as_of) - F.lit(age_us)
    kept = samples.filter(F.col("ts") >= F.timestamp_micros(cutoff_us))
    if day_col in samples.columns:
        cutoff_day = F.date_from_unix_date(F.floor(cutoff_us / F.lit(86_400_000_000)).cast("int"))
        kept = kept.filter(F.col(day_col) >= cutoff_day)
    return kept


def latest_push(pushes: DataFrame, keys: tuple[str, ...] = ("job", "worker")) -> DataFrame:
    """Every sample of the newest push per key: a push replaces the previous one.

    The newest push time per key is an aggregate (tiny after partial aggregation), joined
    back on ``keys + pushed_at``; a worker that pushes from everywhere is spread over its
    many push times instead of sorting in one window partition.
    """
    keys = list(keys)
    newest = pushes.groupBy(*keys).agg(F.max("pushed_at").alias("pushed_at"))
    return pushes.join(newest, keys + ["pushed_at"], "left_semi")


def approx_distinct_series(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct label sets per metric (HyperLogLog++)."""
    return (with_series(samples).groupBy("metric")
            .agg(F.approx_count_distinct("series", rsd).alias("series_estimate")))


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """One row per series and UTC hour: how many samples, their least, greatest, mean and last
    value. Repeats count once; NaN samples only mark a series as gone and are left out."""
    hour_us = ts_us() - F.pmod(ts_us(), F.lit(60 * MINUTE_US))
    return (dedupe_samples(samples).filter(~F.isnan("value"))
            .groupBy("series", F.timestamp_micros(hour_us).alias("hour"))
            .agg(F.count("value").alias("samples"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
                 F.max_by("value", "ts").alias("last_value")))


def scrape_outages(samples: DataFrame, gap_us: int = 5 * MINUTE_US,
                   backfill_us: int = 24 * 60 * MINUTE_US) -> DataFrame:
    """When each target (labels ``job`` and ``instance``) gave no sample for longer than
    ``gap_us``; ``up_again`` is NULL if it is still silent at the newest sample.

    Samples that arrived more than ``backfill_us`` late do not show that a target was up. Two
    samples of one time slot of ``gap_us`` are never too far apart, so the first and last sample
    of each slot are enough: a busy target shrinks to its slots before any row is compared.
    """
    live = samples.filter(ts_us("ingested_at") - ts_us() <= backfill_us)
    slots = live.groupBy(label("labels", "job").alias("job"), label("labels", "instance").alias("instance"),
                         F.floor(ts_us() / F.lit(gap_us)).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("down_from"))
    following = Window.partitionBy("job", "instance").orderBy("slot")
    silent_us = ts_us(F.coalesce(F.col("up_again"), newest_ts(live))) - ts_us("down_from")
    return (slots.withColumn("up_again", F.lead("first").over(following))
            .withColumn("silent_us", silent_us).filter(F.col("silent_us") > gap_us)
            .select("job", "instance", "down_from", "up_again", (F.col("silent_us") / 1e6).alias("seconds")))
