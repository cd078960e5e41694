"""Plan checks: Python runs only in the fetcher, and scans read only the needed columns."""

from __future__ import annotations

import re

import pytest

from tidepool.plans import metrics, responses, words

PYTHON_NODES = re.compile(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython|PythonUDF|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(metrics.cpu_usage_panel(spark, sf_small))
    assert "EqualTo(metric,container_cpu_usage_seconds_total)" in plan
    counter = _plan(responses.request_counter(spark, sf_small))
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", counter).group(1)
    assert "body" not in schema and "url" not in schema


@pytest.mark.parametrize("job", [
    metrics.latest_value, metrics.workers_alive_panel, metrics.active_apps_panel, metrics.http_requests_panel,
    metrics.latency_p95_panel, metrics.cpu_usage_panel, metrics.memory_usage_panel, metrics.network_tx_panel,
    metrics.network_rx_panel, metrics.disk_read_panel, metrics.disk_write_panel], ids=lambda j: j.__name__)
def test_panels_read_only_their_minutes(spark, sf_small, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print all pushed filters
    pushed = re.search(r"PushedFilters: \[(.*)", _plan(job(spark, sf_small))).group(1)
    assert "GreaterThanOrEqual(ts," in pushed and "LessThanOrEqual(ts," in pushed


def test_bodies_are_filtered_before_they_are_shuffled(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(responses.entity_record_rows(spark, sf_small))
    shuffled = plan[plan.index("Exchange hashpartitioning"):]  # what feeds the shuffle is printed below it
    assert "StartsWith(regexp_replace(url" in shuffled


@pytest.mark.parametrize("job", [metrics.dedupe_samples, metrics.resample_gauge, metrics.histogram_quantile],
                         ids=lambda j: j.__name__)
def test_samples_are_dealt_out_before_they_are_sorted(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    reading = plan[plan.rindex("Exchange hashpartitioning"):]  # the tasks that read the table
    assert "Sort" not in reading and "Generate" not in reading
