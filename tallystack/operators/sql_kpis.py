"""The four KPIs written in Spark SQL over the silver tables.

These are different queries from the DataFrame KPIs, on purpose: they join
customers to silver order lines again (so a line whose phone k customers hold
counts k*k times in regional revenue), group by customer id, and end the
30-day window at the run's reference time rather than at the latest order.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SILVER_CUSTOMERS = "silver_customers"
SILVER_ORDERS = "silver_orders"

# Lines are summed per phone before customers come in, so that a phone with very many lines is never joined.
SQL_REPEAT_CUSTOMERS = """
WITH per_phone AS (
  SELECT mobile_number, count(DISTINCT order_id) AS orders FROM silver_orders GROUP BY mobile_number)
SELECT customer_name, orders AS number_of_orders
FROM silver_customers JOIN per_phone USING (mobile_number)
WHERE orders > 1
ORDER BY orders DESC, customer_id
"""

SQL_MONTHLY_TRENDS = """
WITH dated AS (
  SELECT date_format(order_date_time, 'yyyy-MM') AS month, order_id, total_amount FROM silver_orders)
SELECT month, count(DISTINCT order_id) AS total_orders, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM dated GROUP BY month ORDER BY month
"""

SQL_REGIONAL_REVENUE = """
WITH per_phone AS (
  SELECT mobile_number, sum(total_amount) AS spend FROM silver_orders GROUP BY mobile_number)
SELECT region, CAST(sum(spend) AS DECIMAL(28,4)) AS regional_revenue
FROM silver_customers JOIN per_phone USING (mobile_number)
GROUP BY region
ORDER BY 2 DESC, region
"""

SQL_TOP_CUSTOMERS_30D = """
WITH per_phone AS (
  SELECT mobile_number, sum(total_amount) AS recent_spend FROM silver_orders
  WHERE order_date_time >= to_timestamp(concat(:as_of, '+00:00'), 'yyyy-MM-dd HH:mm:ssXXX') - INTERVAL 30 DAYS
  GROUP BY mobile_number),
best AS (
  SELECT customer_id, customer_name, recent_spend
  FROM silver_customers JOIN per_phone USING (mobile_number)
  ORDER BY recent_spend DESC, customer_id LIMIT 10)
SELECT customer_name, recent_spend FROM best ORDER BY recent_spend DESC, customer_id
"""

SQL_KPIS = {
    "sql_repeat_customers": SQL_REPEAT_CUSTOMERS,
    "sql_monthly_trends": SQL_MONTHLY_TRENDS,
    "sql_regional_revenue": SQL_REGIONAL_REVENUE,
    "sql_top_customers_30d": SQL_TOP_CUSTOMERS_30D,
}


def parameterized_sql(
    spark: SparkSession, query: str, params: Mapping[str, object] | None = None, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run SQL with ``:name`` parameter bindings and return the result as a DataFrame.

    Values are bound as literals by the analyzer, never pasted into the text. ``tables`` gives DataFrames for table names
    of this query alone; other names are looked up in the catalog.
    """
    if tables:
        query = query.replace("{", "{{").replace("}", "}}")
        query = re.sub(rf"\b({'|'.join(map(re.escape, tables))})\b", r"{\1}", query)
    return spark.sql(query, args=dict(params or {}), **(tables or {}))


def sql_kpis(spark: SparkSession, as_of: str, tables: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The four SQL KPIs over the silver tables of the catalog, or those in ``tables``."""
    return {
        name: parameterized_sql(spark, text, {"as_of": as_of} if ":as_of" in text else None, tables)
        for name, text in SQL_KPIS.items()
    }


def reconcile_kpis(sql_results: Mapping[str, DataFrame], frame_results: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the row counts of each SQL KPI with its DataFrame twin."""
    parts = []
    for kpi, frame_df in frame_results.items():
        sql_df = sql_results[f"sql_{kpi}"]
        s = sql_df.agg(F.count(F.lit(1)).alias("sql_records"))
        m = frame_df.agg(F.count(F.lit(1)).alias("memory_records"))
        parts.append(s.crossJoin(m).select(F.lit(kpi).alias("kpi"), "sql_records", "memory_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("sql_records") == F.col("memory_records"), "CONSISTENT").otherwise("INCONSISTENT")
    return out.withColumn("status", status)
