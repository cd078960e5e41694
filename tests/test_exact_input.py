"""Fields, labels and bodies that are almost well formed, and unusually long ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidepool.functions.parsing import strict_date, strict_double, strict_int
from tidepool.operators.responses import is_json_object, with_json_fields
from tidepool.operators.samples import regex_full
from tidepool.operators.scrapes import parse_lines


def test_a_final_line_break_is_part_of_the_field(spark):
    row = spark.createDataFrame([("5\n", "2025-01-02\n", "spark-a\n")], "n string, d string, name string").select(
        strict_int(F.col("n")), strict_double(F.col("n")), strict_date(F.col("d")), regex_full(F.col("name"), "spark-.*")).first()
    assert tuple(row) == (None, None, None, False)


def test_long_labels_and_impossible_timestamps(spark):
    long = "x" * 1_000_000
    lines = [f'up{{a="{long}",b="q\\"\\n"}} 1', "up 1 9223372036854775807", "up 1 1700000000000", 'up{a="x} 1']
    rows = [(1, "u", datetime(2026, 1, 1), line, i) for i, line in enumerate(lines)]
    got = parse_lines(spark.createDataFrame(rows, "response_id long, url string, fetched_at timestamp, line string, line_no int")
                      ).orderBy("line_no").collect()
    assert [r.ok for r in got] == [True, False, True, False]
    assert got[0].labels == {"a": long, "b": 'q"\n'}


def test_json_objects_and_numbers_as_written(spark):
    bodies = {'{"id": 1e3}\n': (True, "1e3"), ' {"id":12345678.5, "x": [1, {"y": 2}]}': (True, "12345678.5"),
              '{"id": "7 \\" 8"}': (True, '7 " 8'), '{"id": 1} x}': (False, None), '{"id": 1}}': (False, None),
              '{"id": 1}]}': (False, None), '{"id": 1}, {"id": 2}': (False, None), "[1]": (False, None), "": (False, None),
              '{"id": -5, "t": "a 5"}': (True, "-5"), '{"id": null}': (True, None)}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("ok", is_json_object(F.col("body")))
    got = {r.body: (r.ok, r._j_id if r.ok else None) for r in with_json_fields(df, "body", ["id"]).collect()}
    assert got == bodies
