from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.functions.parsing import lenient_int
from tidepool.functions.series import render_series


def test_lenient_int_rule(spark):
    cases = [(" 7 ", 7), ("12.7", 12), ("-2.9", -2), ("abc", None), ("1e3", None),
             ("3000000000", None), ("+5", 5), (None, None), ("12.", 12), ("-0.5", 0)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(lenient_int(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_series_rendering_sorts_and_escapes(spark):
    df = spark.createDataFrame(
        [("m", {"b": 'say "hi"', "a": "x\\y", "c": "l1\nl2"}), ("empty", {})],
        "metric string, labels map<string,string>")
    got = [r[0] for r in df.select(render_series("metric", "labels")).collect()]
    assert got == ['m{a="x\\\\y",b="say \\"hi\\"",c="l1\\nl2"}', "empty{}"]


def test_text_length_counts_code_points(spark):
    from tidepool.operators.responses import text_length

    df = spark.createDataFrame([("é😀",), ("",), (None,)], "title string")
    assert [r["title_length"] for r in text_length(df, "title").collect()] == [2, 0, None]
