"""Extra business metrics: customer lifetime, spend segments, products, seasonality.

Several "order counts" here count order lines, and every revenue sums the
order total once per line, as the KPIs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystack.functions.quantiles import exact_quantiles
from tallystack.operators.kpis import for_each_holder

SEGMENT_FRACTIONS = [0.2, 0.5, 0.8]
# Segment names from the highest spend band to the lowest.
SEGMENT_LABELS = ["VIP", "Regular", "Occasional", "New"]

LIFETIME_COLUMNS = [
    "mobile_number",
    "total_spent",
    "avg_order_value",
    "order_count",
    "first_order",
    "last_order",
    "customer_lifetime_days",
]


def customer_lifetime(silver_orders: DataFrame, holders: DataFrame | None = None) -> DataFrame:
    """Per phone: spend, mean line amount, line count, first and last order, lifetime days.

    Lifetime counts whole 24-hour periods, so 23:00 to 01:00 the next day is 0.
    With ``holders`` (the customers) the lines are cleaned ones that were not
    repeated for each customer yet.
    """
    agg = silver_orders.groupBy("mobile_number").agg(
        F.sum("total_amount").alias("total_spent"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date_time").alias("first_order"),
        F.max("order_date_time").alias("last_order"),
    )
    if holders is not None:
        agg = for_each_holder(agg, holders, ["total_spent", "order_count"])
    days = F.timestamp_diff("DAY", F.col("first_order"), F.col("last_order")).cast("int")
    return agg.withColumn("customer_lifetime_days", days).select(*LIFETIME_COLUMNS)


def _segment(spend, cuts) -> F.Column:
    p20, p50, p80 = cuts
    return (
        F.when(spend >= p80, F.lit("VIP"))
        .when(spend >= p50, F.lit("Regular"))
        .when(spend >= p20, F.lit("Occasional"))
        .otherwise(F.lit("New"))
    )


def customer_segmentation(lifetime: DataFrame, customers: DataFrame) -> DataFrame:
    """Segment every phone by exact spend quantiles, then attach customers.

    The cut-offs p20, p50 and p80 are exact linear-interpolated quantiles over
    one value per phone, taken before the name lookup. They are computed
    without gathering the phones in one task (see ``exact_quantiles``) and
    come back as three numbers.
    """
    # Stored once: the cut-offs take a few passes, and the result reads it again.
    lifetime = lifetime.checkpoint()
    cuts = exact_quantiles(lifetime, "total_spent", SEGMENT_FRACTIONS)
    spend = F.col("total_spent").cast("double")
    if cuts[0] is None:
        seg = F.lit(None).cast("string")
    else:
        seg = _segment(spend, [F.lit(c) for c in cuts])
    seg_df = lifetime.withColumn("segment", seg)
    named = seg_df.join(customers.select("mobile_number", "customer_name", "region"), "mobile_number", "left")
    return named.select(*LIFETIME_COLUMNS, "segment", "customer_name", "region")


def customer_segmentation_approx(lifetime: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Spend segments with approximate cut-offs, for very many phones.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most n/A
    (0.1% of n by default). The three cut-offs are one aggregate row joined to
    every phone, so nothing returns to the driver.
    """
    cuts = lifetime.agg(
        F.percentile_approx("total_spent", SEGMENT_FRACTIONS, accuracy).alias("_cuts")
    )
    joined = lifetime.crossJoin(F.broadcast(cuts))
    spend = F.col("total_spent")
    seg = _segment(spend, [F.col("_cuts")[i] for i in range(3)])
    return joined.select("mobile_number", "total_spent", seg.alias("segment"))


def product_analysis(silver_orders: DataFrame) -> DataFrame:
    """Per product: line count, units, line-summed revenue and revenue per unit, by revenue descending."""
    agg = silver_orders.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sku_count").alias("total_units_sold"),
        F.sum("total_amount").alias("total_revenue"),
    )
    per_unit = F.try_divide(F.col("total_revenue").cast("double"), F.col("total_units_sold").cast("double"))
    return agg.withColumn("avg_revenue_per_unit", per_unit).orderBy(F.desc("total_revenue"), "sku_id")


def seasonal_month(silver_orders: DataFrame) -> DataFrame:
    """Line count and revenue per month number 1-12, all years together."""
    return (
        silver_orders.groupBy(F.month("order_date_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").alias("total_revenue"))
        .orderBy("month")
    )


def seasonal_weekday(silver_orders: DataFrame) -> DataFrame:
    """Line count and revenue per English day name, alphabetically."""
    return (
        silver_orders.groupBy(F.date_format("order_date_time", "EEEE").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").alias("total_revenue"))
        .orderBy("day_of_week")
    )


def seasonal_hour(silver_orders: DataFrame) -> DataFrame:
    """Line count and revenue per UTC hour 0-23."""
    return (
        silver_orders.groupBy(F.hour("order_date_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").alias("total_revenue"))
        .orderBy("hour_of_day")
    )


def seasonal_bundle(silver_orders: DataFrame) -> DataFrame:
    """The three seasonal breakdowns from one scan, as (dimension, bucket) rows.

    One grouping-sets aggregate over month, day name and hour: each line is
    expanded three times inside the stage, then partially aggregated before
    the shuffle.
    """
    base = silver_orders.select(
        F.month("order_date_time").cast("string").alias("m"),
        F.date_format("order_date_time", "EEEE").alias("d"),
        F.hour("order_date_time").cast("string").alias("h"),
        "total_amount",
    )
    agg = base.groupingSets([["m"], ["d"], ["h"]], "m", "d", "h").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").alias("total_revenue"),
    )
    # grouping_id bits are (m, d, h): 3 = grouped by m only, 5 = d only, 6 = h only.
    dimension = F.when(F.col("_gid") == 3, "month").when(F.col("_gid") == 5, "day_of_week").otherwise("hour")
    bucket = F.coalesce(F.col("m"), F.col("d"), F.col("h"))
    return agg.select(dimension.alias("dimension"), bucket.alias("bucket"), "line_count", "total_revenue")


def all_metrics(silver_orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The extra metrics by name."""
    return {
        "customer_segmentation": customer_segmentation(customer_lifetime(silver_orders), customers),
        "product_analysis": product_analysis(silver_orders),
        "seasonal_month": seasonal_month(silver_orders),
        "seasonal_weekday": seasonal_weekday(silver_orders),
        "seasonal_hour": seasonal_hour(silver_orders),
    }
