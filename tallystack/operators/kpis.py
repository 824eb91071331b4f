"""The four business KPIs over the silver tables.

Every revenue figure sums ``total_amount`` over order lines. The amount is
the total of the whole order and repeats on each of its lines, and a line
repeated by the phone join is summed again, so these sums over-count orders
with several lines; ``revenue_order_grain`` gives the once-per-order figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_K = 10
WINDOW_DAYS = 30

KPI_NAMES = ["repeat_customers", "monthly_trends", "regional_revenue", "top_customers_30d"]


def _names_by_phone(per_phone: DataFrame, customers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Left join of a per-phone aggregate to every customer holding the phone."""
    cols = ["mobile_number", "customer_name"] + (extra or [])
    if "customer_id" in customers.columns:
        cols.append("customer_id")
    return per_phone.join(customers.select(*cols), "mobile_number", "left")


def repeat_customers(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Phones with more than one distinct order, one row per customer holding the phone.

    A phone that no customer holds gives one row with a null name.
    """
    per_phone = (
        silver_orders.groupBy("mobile_number")
        .agg(F.count_distinct("order_id").alias("number_of_orders"))
        .where(F.col("number_of_orders") > 1)
    )
    named = _names_by_phone(per_phone, customers)
    return named.orderBy(F.desc("number_of_orders"), "mobile_number", "customer_name").select(
        "customer_name", "number_of_orders"
    )


def month_label(ts_col: str = "order_date_time"):
    return F.date_format(F.col(ts_col), "yyyy-MM")


def monthly_trends(silver_orders: DataFrame) -> DataFrame:
    """Distinct orders and line-summed revenue per UTC ``yyyy-MM``, ascending."""
    return (
        silver_orders.groupBy(month_label().alias("month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("total_amount").cast("decimal(28,4)").alias("total_revenue"),
        )
        .orderBy("month")
    )


def with_region(lines: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Order lines with the customer region: kept when already there, else joined by phone."""
    if "region" in lines.columns or customers is None:
        return lines
    return lines.join(customers.select("mobile_number", "region"), "mobile_number", "left")


def regional_revenue(silver_orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Line-summed revenue per customer region, descending.

    Lines without a customer have a null region and are left out; ``Unknown``
    is a region. Silver lines already carry the region; lines without it are
    joined to ``customers`` first.
    """
    return (
        with_region(silver_orders, customers).where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("total_amount").alias("regional_revenue"))
        .orderBy(F.desc("regional_revenue"), "region")
    )


def trailing_window(df: DataFrame, ts_col: str = "order_date_time", days: int = WINDOW_DAYS) -> DataFrame:
    """Rows at or after the column's maximum minus ``days`` days, to the instant.

    The maximum is a one-row aggregate joined to every row; its size is
    one row whatever the input, so broadcasting it is safe.
    """
    latest = df.agg(F.max(ts_col).alias("_latest"))
    return (
        df.crossJoin(F.broadcast(latest))
        .where(F.col(ts_col) >= F.col("_latest") - F.expr(f"INTERVAL {int(days)} DAYS"))
        .drop("_latest")
    )


def for_each_holder(per_phone: DataFrame, customers: DataFrame, sums: list[str]) -> DataFrame:
    """Per-phone sums over cleaned lines, as if each line stood once for every customer who holds the phone.

    Multiplying the finished sums gives what joining lines to customers first would, but a phone with very many
    lines is summed before any shuffle.
    """
    holders = customers.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("_holders"))
    times = F.coalesce("_holders", F.lit(1)).cast("decimal(10,0)")
    counted = per_phone.join(holders, "mobile_number", "left")
    return counted.withColumns({c: (F.col(c) * times).cast(per_phone.schema[c].dataType) for c in sums}).drop("_holders")


def top_phones(
    silver_orders: DataFrame, k: int = TOP_K, days: int = WINDOW_DAYS, holders: DataFrame | None = None
) -> DataFrame:
    """The ``k`` phones with the highest spend in the trailing window.

    Ties at the cut go to the smaller phone. Planned as a partial top-k per
    partition and one final merge of at most ``k`` rows per partition.
    With ``holders`` (the customers) the lines are cleaned ones that were not
    repeated for each customer yet.
    """
    recent = trailing_window(silver_orders, days=days)
    spend = recent.groupBy("mobile_number").agg(F.sum("total_amount").alias("recent_spend"))
    if holders is not None:
        spend = for_each_holder(spend, holders, ["recent_spend"])
    return spend.orderBy(F.desc("recent_spend"), F.asc("mobile_number")).limit(k)


def top_customers_30d(
    silver_orders: DataFrame, customers: DataFrame, k: int = TOP_K, days: int = WINDOW_DAYS, keep_keys: bool = False,
    joined: bool = True,
) -> DataFrame:
    """The top spenders of the last 30 days up to the latest order, named by their customers.

    Each taken phone gives one row per customer holding it, so there can be
    more than ``k`` rows. ``joined`` says whether the lines are repeated for
    each customer already, as silver lines are.
    """
    named = _names_by_phone(top_phones(silver_orders, k, days, None if joined else customers), customers, extra=["region"])
    ordered = named.orderBy(F.desc("recent_spend"), "mobile_number", "customer_id")
    if keep_keys:
        return ordered
    return ordered.select("customer_name", "recent_spend")


def kpi_summary(kpis: dict[str, DataFrame]) -> DataFrame:
    """Row count of each KPI result and whether it has data."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("records_count")).select(F.lit(name).alias("kpi"), "records_count")
        for name, df in kpis.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("data_available", F.col("records_count") > 0)


def all_kpis(silver_orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The four KPIs, by name, as lazy DataFrames."""
    return {
        "repeat_customers": repeat_customers(silver_orders, customers),
        "monthly_trends": monthly_trends(silver_orders),
        "regional_revenue": regional_revenue(silver_orders),
        "top_customers_30d": top_customers_30d(silver_orders, customers),
    }


def revenue_order_grain(clean_orders: DataFrame) -> DataFrame:
    """Monthly orders and revenue counting each order's total once.

    An order's time is its earliest line time and its total the largest line
    total, so repeated lines and re-deliveries do not change it.
    """
    orders = clean_orders.groupBy("order_id").agg(
        F.min("order_date_time").alias("order_date_time"), F.max("total_amount").alias("order_total")
    )
    return (
        orders.groupBy(month_label().alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("total_revenue"))
        .orderBy("month")
    )


def monthly_distinct_orders_approx(silver_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per month (HyperLogLog++), exact revenue.

    ``rsd`` is the relative standard error of the estimate; the sketch per
    month has a fixed size, so no order ids are gathered.
    """
    return (
        silver_orders.groupBy(month_label().alias("month"))
        .agg(
            F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .orderBy("month")
    )
