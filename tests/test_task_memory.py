"""Plans that keep the memory of one task small on many order lines."""

from __future__ import annotations

import pytest
from helpers import CUSTOMER_SCHEMA, ORDER_SCHEMA

from tallystack.plans import jobs


@pytest.fixture
def data_dir(spark, scratch_dir):
    customers = [(f"C{i}", "a", f"10000000{i % 40:02d}", "West", "c.csv", i) for i in range(50)]
    orders = [(f"O{i // 2}", f"10000000{i % 60:02d}", "2025-10-01 10:00:00", "S", "1", "5", "o.xml", i) for i in range(200)]
    spark.createDataFrame(customers, CUSTOMER_SCHEMA).write.parquet(f"{scratch_dir}/customer_rows.parquet")
    spark.createDataFrame(orders + orders[:9], ORDER_SCHEMA).write.parquet(f"{scratch_dir}/order_records.parquet")
    return scratch_dir


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned where customers are too many to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [jobs.enrich_orders, jobs.join_orders_customers, jobs.orders_customers_blank_as_null, jobs.monthly_trends, jobs.sql_monthly_trends],
)
def test_lines_are_not_sorted_for_the_customer_join(spark, data_dir, no_broadcast, job):
    plan = final_plan(job(spark, data_dir))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_lines_are_shuffled_for_the_customer_join_before_labels_are_added(spark, data_dir, no_broadcast):
    above, join, below = jobs.enrich_orders(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftOuter")
    assert join and "order_week" in above and "order_week" not in below and "time_of_day" not in below


def test_repeated_lines_are_dealt_by_position_before_they_are_dropped(spark, data_dir):
    df = jobs.calendar_features(spark, data_dir)
    assert df.count() == 200
    assert "SortAggregate" not in final_plan(df)


def test_customer_fields_that_nobody_reads_are_not_cleaned(spark, data_dir):
    plan = jobs.clean_customers(spark, data_dir).select("mobile_number")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan and "upper(" not in plan
