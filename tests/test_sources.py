from __future__ import annotations

import datetime as dt
import os

import pytest

from tidepool.sources import  tables


def test_partitioned_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-02")], "id long, day string")
    out = os.path.join(tmp_path, "t")
    tables.write_any(df, out, partition_by=["day"])
    assert sorted(os.listdir(out))[-2:] == ["day=2026-03-01", "day=2026-03-02"]
    assert tables.read_any(spark, out).filter("day = '2026-03-02'").count() == 1
    assert tables.path_exists(spark, out) and not tables.path_exists(spark, out + "-missing")


def _derby_available(spark) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.derby.jdbc.EmbeddedDriver")
        return True
    except Exception:
        return False
