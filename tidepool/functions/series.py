"""Series identity for labelled time series.

A series is a metric name plus a map of labels. Spark can group by a map but cannot join
on one, so every metric job renders the series as text, the way the text exposition
format writes it: ``metric{a="1",b="x"}`` with label pairs sorted by key (code-point
order, which is Spark's binary string order) and values escaped. An empty map gives
``metric{}``. The rendering is a pure column expression and stays inside codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_label_value(value: Column) -> Column:
    """Escape backslash, double quote and newline as the exposition format does."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def render_labels(labels: Column, drop: Iterable[str] = ()) -> Column:
    """``{k="v",...}`` with keys sorted; keys listed in ``drop`` are left out."""
    drop = list(drop)
    if drop:
        labels = F.map_filter(labels, lambda k, v: ~k.isin(drop))
    entries = F.array_sort(F.map_entries(labels))
    pairs = F.transform(
        entries,
        lambda e: F.concat(e["key"], F.lit('="'),
                           escape_label_value(F.coalesce(e["value"], F.lit(""))), F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def render_series(metric: Column | str, labels: Column | str, drop: Iterable[str] = ()) -> Column:
    """The series text ``metric{labels}``."""
    metric = F.col(metric) if isinstance(metric, str) else metric
    labels = F.col(labels) if isinstance(labels, str) else labels
    return F.concat(metric, render_labels(labels, drop))


def label(labels: Column | str, key: str) -> Column:
    """A label's value, with a missing label read as the empty string."""
    labels = F.col(labels) if isinstance(labels, str) else labels
    return F.coalesce(F.element_at(labels, F.lit(key)), F.lit(""))

