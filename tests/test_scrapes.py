"""The metrics-page parser against a plain-Python reading of the same pages.

The pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from tests import plain_scrape_parser as ref
from tidepool.operators import scrapes
from tidepool.operators.scrapes import label_by_target

FETCHED = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)

PAGE = "\n".join([
    "# HELP up made up",
    "up 1",
    'req_total{path="/a,b",note="say \\"hi\\"\\nnext\\\\"} 3 1772409600123',
    "empty{} 2.5e3",
    "trailing{a=\"1\",} +Inf",
    "neg{x=\"y\"} -Inf",
    "nan_value NaN",
    "bad line without value",
    "dup{a=\"1\",a=\"2\"} 1",
    "bad_escape{a=\"\\t\"} 1",
    "two  spaces 1",
    "ts_bad 1 12x",
    "",
    "last 7 -5",
])

RESPONSES_SCHEMA = ("response_id long, url string, status_code int, content_type string, "
                    "body string, fetched_at timestamp")


def _responses(spark):
    return spark.createDataFrame([
        (1, " http://10.0.0.1:9091/metrics ", 200, "text/plain; version=0.0.4", PAGE, FETCHED),
        (1, " http://10.0.0.1:9091/metrics ", 200, "text/plain; version=0.0.4", PAGE, FETCHED),
        (2, "http://10.0.0.2:8080/metrics?x=1", 200, "text/plain", 'up{job="scraped",instance="i"} 1', FETCHED),
        (3, "http://10.0.0.3:8080/metrics", 503, "text/plain", "up 1", FETCHED),
        (4, "http://10.0.0.3:8080/other", 200, "text/plain", "up 1", FETCHED),
        (5, "http://10.0.0.3:8080/metrics", 200, "application/json", "up 1", FETCHED),
    ], RESPONSES_SCHEMA)


def test_parser_matches_plain_reading(spark):
    samples, skipped = scrapes.parse_scrapes(_responses(spark))
    got = sorted((r["response_id"], r["line_no"], r["series"],
                  "nan" if math.isnan(r["value"]) else r["value"],
                  r["ts"].replace(tzinfo=dt.timezone.utc)) for r in samples.collect())
    expected = []
    for rid, body in [(1, PAGE), (2, 'up{job="scraped",instance="i"} 1')]:
        rows, _ = ref.parse_page(body, FETCHED)
        expected += [(rid, no, ref.render(n, lab), "nan" if math.isnan(v) else v, ts)
                     for no, n, lab, v, ts in rows]
    assert got == sorted(expected)
    assert {r["response_id"]: r["skipped_lines"] for r in skipped.collect()} == {1: 5}
    assert ('req_total{note="say \\"hi\\"\\nnext\\\\",path="/a,b"}') in {g[2] for g in got}


def test_target_labels(spark):
    samples, _ = scrapes.parse_scrapes(_responses(spark))
    rows = {(r["response_id"], r["line_no"]): r for r in scrapes.attach_target_labels(samples).collect()}
    gw = rows[(1, 2)]
    assert gw["job"] == "pushgateway" and gw["instance"] == "10.0.0.1:9091"
    master = rows[(2, 1)]
    assert master["job"] == "spark-master" and master["instance"] == "10.0.0.2:8080"
    assert master["series"] == ('up{exported_instance="i",exported_job="scraped",'
                                'instance="10.0.0.2:8080",job="spark-master"}')


def test_targets_on_one_port_and_labels_that_clash(spark):
    """Made-up targets: two jobs on one address, one after the other on another address."""
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    targets = spark.createDataFrame(
        [(1, "master", "a:8080", "/metrics", None, day(1), None), (2, "containers", "a:8080", "/cadvisor", False, day(1), None),
         (3, "old", "b:9091", "/metrics", True, day(1), day(3)), (4, "new", "b:9091", "/metrics", True, day(2), day(2, 6))],
        "target_id long, job string, address string, path string, honor_labels boolean, valid_from timestamp, valid_to timestamp")
    rows = [("a:8080", "/metrics", day(9), {"job": "x", "exported_job": "y", "instance": ""}, 1,
             {"job": "master", "instance": "a:8080", "exported_exported_job": "x", "exported_job": "y"}),
            ("a:8080", "/cadvisor", day(9), {}, 2, {"job": "containers", "instance": "a:8080"}),
            ("b:9091", "/metrics", day(2), {"job": ""}, 4, {"job": "", "instance": "b:9091"}),
            ("b:9091", "/metrics", day(2, 6), {}, 3, {"job": "old", "instance": "b:9091"}),
            ("b:9091", "/metrics", day(3), {"job": "kept"}, None, {"job": "kept"}),
            (None, "/metrics", day(3), {"job": "kept"}, None, {"job": "kept"})]
    scrapes = spark.createDataFrame([(i, *r[:4]) for i, r in enumerate(rows)],
                                    "n int, address string, path string, scraped_at timestamp, labels map<string,string>")
    got = label_by_target(scrapes, targets).orderBy("n").collect()
    assert [(r.target_id, r.labels) for r in got] == [r[4:] for r in rows]
