"""Plan shape: no Python in the hot path, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from tallystack.plans import jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_orders", "enrich_orders", "monthly_trends", "top_customers_30d",
                                  "customer_segmentation_approx", "seasonal_bundle", "report_json", "xml_scan"])
def test_no_python_nodes(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def scans(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().sparkPlan().toString().split("\n") if "FileScan" in line]


def test_scans_prune_columns_and_push_filters(spark, sf001):
    for line in scans(jobs.monthly_trends(spark, sf001)):
        assert not any(c in line for c in ("file_modified_at", "sku_id", "source_file:", "record_index")) or "customer_rows" in line
    customer_scans = [s for s in scans(jobs.repeat_customers(spark, sf001)) if "customer_rows" in s]
    assert customer_scans and all("isnotnull(customer_id" in s for s in customer_scans)
    order_scans = [s for s in scans(jobs.product_analysis(spark, sf001)) if "order_records" in s]
    assert order_scans and all("file_modified_at" not in s for s in order_scans)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    base = sorted(map(tuple, jobs.monthly_trends(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, jobs.monthly_trends(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert base == other
