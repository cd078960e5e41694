from __future__ import annotations

import datetime as dt
import os
from fractions import Fraction

from pyspark.sql import functions as F

from tidepool.operators import sales, text

SALES_CSV = """date,product,category,quantity,price
2024-01-01,pen,office,2,1.25
2024-01-02,pen,office,4,1.25
2024-01-02,desk,furniture,1,100.5
bad,desk,furniture,2,100.5
2024-01-03,lamp,furniture,x,20.0
2024-01-04,,,1,3.0
"""


def test_strict_typing_of_raw_fields(spark):
    raw = spark.createDataFrame(
        [(1, "2025-02-30", " 2", "1,25"), (2, "2025-03-04", "-1", "1e3"),
         (3, " 2025-05-06", "99999999999", "$3.00"), (4, None, "3.0", "NaN"),
         (5, "2025/03/04", "007", "-4.50")],
        "line_id long, date string, quantity string, price string")
    typed = {r["line_id"]: r for r in sales.type_sales_fields(raw).collect()}
    assert typed[1]["date"] is None and typed[1]["quantity"] is None and typed[1]["price"] is None
    assert typed[2]["date"] == dt.date(2025, 3, 4) and typed[2]["quantity"] == -1
    assert typed[2]["price"] == 1000.0
    assert typed[3]["date"] is None and typed[3]["quantity"] is None
    assert typed[4]["quantity"] is None and typed[4]["price"] is None
    assert typed[5]["quantity"] == 7 and typed[5]["price"] == -4.5
    bad = sorted(tuple(r) for r in sales.bad_fields(raw).collect())
    assert (1, "date", "2025-02-30") in bad and (4, "price", "NaN") in bad
    assert all(r[0] != 2 for r in bad)
    assert (4, "date", None) not in bad


def test_mean_rounds_half_up_exactly(spark):
    # 1.005 is not exact as a double; the exact decimal mean rounds up to 1.01.
    df = spark.createDataFrame([("a", 1, "1.005"), ("a", 1, "1.005")],
                               "category string, q string, p string")
    typed = sales.type_sales_fields(df.select("category", F.col("q").alias("quantity"),
                                              F.col("p").alias("price"), F.lit(None).cast("string").alias("date")))
    row = sales.category_sales(typed).collect()[0]
    assert row["total_revenue"] == 2.01 and row["avg_transaction_value"] == 1.01


def test_money_is_exact_at_any_size(spark):
    lines = [("a", 3, "1e15"), ("a", 2, "0.004999"), ("a", -1, "1234567890123456789012345.675"), ("a", 1, None),
             ("b", 1, "0.0049999999"), ("c", -1, "0.005"), ("d", 2, "1e308"), ("e", 5, "1e-400"), ("e", 1, "-0.0"),
             ("f", None, "2"), ("g", 7, "1E+2"), ("g", 1, "0005.10")]
    df = spark.createDataFrame([(k, str(q) if q is not None else None, p, None) for k, q, p in lines],
                               "category string, quantity string, price string, date string")
    got = {r["category"]: r for r in sales.category_sales(sales.type_sales_fields(df)).collect()}
    exact = 3 * Fraction("1e15") + 2 * Fraction("0.004999") - Fraction("1234567890123456789012345.675")
    assert got["a"]["total_revenue"] == float(exact) and got["a"]["transactions"] == 4
    assert got["a"]["total_items"] == 5 and got["a"]["avg_transaction_value"] == float(exact / 3)
    assert {k: got[k]["total_revenue"] for k in "bcdefg"} == {
        "b": 0.0, "c": -0.01, "d": float("inf"), "e": 0.0, "f": None, "g": 705.1}


def test_monthly_trend_needs_the_month_directly_before(spark):
    df = spark.createDataFrame(
        [("2024-12-05", "1", "1.005"), ("2025-01-01", "1", "2"), ("2025-01-31", "1", "x"), ("2025-03-01", "2", "1"),
         ("2025-04-01", "y", "1"), ("bad", "1", "9")], "date string, quantity string, price string")
    rows = sales.monthly_trend(sales.type_sales_fields(df.withColumn("category", F.lit("a")))).collect()
    assert {str(r["month"]): tuple(r)[2:] for r in rows} == {
        "2024-12-01": (1.01, None, 1.01), "2025-01-01": (2.0, 1.0, 2.0), "2025-03-01": (2.0, None, 4.0),
        "2025-04-01": (None, None, 4.0), "None": (9.0, None, None)}


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "Go go, go"), (4, "x\ny"), (5, None),
                                (6, "é😀 tab\there")], "id long, t string")
    tokens = {}
    for r in text.tokenize(df, "t", keep=["id"]).collect():
        tokens.setdefault(r["id"], []).append((r["pos"], r["word"]))
    assert [w for _, w in sorted(tokens[1])] == ["a", "", "b", ""]
    assert tokens[2] == [(0, "")]
    assert [w for _, w in sorted(tokens[3])] == ["Go", "go,", "go"]
    assert tokens[4] == [(0, "x\ny")]
    assert 5 not in tokens
    assert [w for _, w in sorted(tokens[6])] == ["é😀", "tab\there"]
    counts = {r["word"]: r["count"] for r in text.word_count(df, "t").collect()}
    assert counts[""] == 3 and counts["go"] == 1 and counts["Go"] == 1
    assert sum(counts.values()) == sum(len(v) for v in tokens.values())


def test_top_words_ties_go_to_smaller_word(spark):
    df = spark.createDataFrame([("b a c",), ("a b",), ("c",)], "t string")
    top = [tuple(r) for r in text.top_words(text.word_count(df, "t"), n=2).collect()]
    assert top == [(1, "a", 2), (2, "b", 2)]
