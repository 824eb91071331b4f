"""Report datasets built from the KPI results.

The text and JSON reports are tables, not files assembled on one machine:
each KPI row becomes one record, and a sort key orders the text lines, so a
report grows with its KPIs without passing through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Currency sign of the report amounts.
CURRENCY = "₹"

# Title and the line for a section without rows.
REPORT_SECTIONS = {
    "summary": ("Overview", ""),
    "repeat_customers": ("Customers who came back", "nobody yet"),
    "monthly_trends": ("Month by month", "no orders"),
    "regional_revenue": ("By region", "no orders with a known customer"),
    "top_customers_30d": ("Highest spend in the last 30 days", "no orders"),
}


def executive_summary(monthly: DataFrame, repeat: DataFrame, regional: DataFrame) -> DataFrame:
    """One row: revenue and orders summed over months, repeat customers and regions covered.

    An order id seen in two months counts twice. Empty inputs give zeros.
    """
    m = monthly.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(38,4)").alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
    )
    r = repeat.agg(F.count(F.lit(1)).alias("repeat_customers"))
    g = regional.agg(F.count(F.lit(1)).alias("regions_covered"))
    return m.crossJoin(r).crossJoin(g)


def money(c) -> F.Column:
    """``₹1,234``: thousands separators, no decimals, half-even rounding."""
    return F.concat(F.lit(CURRENCY), F.format_number(c.cast("double"), 0))


def report_lines(summary: DataFrame, kpis: dict[str, DataFrame]) -> DataFrame:
    """The business report as ``(section, section_order, line_order, sort_value, sort_text, line)``.

    Ordering by the columns after ``section`` gives the report top to bottom: each section has its title (line
    order 0), then its rows in the KPI's own order (1), or one line saying that there are none.
    """
    name = F.coalesce(F.col("customer_name"), F.lit("(unknown customer)"))
    facts = summary.select(F.posexplode(F.array(
        F.concat(money(F.col("total_revenue")), F.lit(" revenue")),
        F.format_string("%d orders", "total_orders"),
        F.format_string("%d customers came back", "repeat_customers"),
        F.format_string("%d regions", "regions_covered"),
    )).alias("at", "line"))
    rows = {
        "summary": (facts, F.col("at"), F.lit(None), F.col("line")),
        "repeat_customers": (
            kpis["repeat_customers"], -F.col("number_of_orders"), F.col("customer_name"),
            F.concat_ws("  ", F.format_string("%d orders", "number_of_orders"), name)),
        "monthly_trends": (
            kpis["monthly_trends"], F.lit(0), F.col("month"),
            F.concat_ws("  ", "month", money(F.col("total_revenue")), F.format_string("%d orders", "total_orders"))),
        "regional_revenue": (
            kpis["regional_revenue"], -F.col("regional_revenue"), F.col("region"),
            F.concat_ws("  ", money(F.col("regional_revenue")), "region")),
        "top_customers_30d": (
            kpis["top_customers_30d"], -F.col("recent_spend"), F.col("customer_name"),
            F.concat_ws("  ", money(F.col("recent_spend")), name)),
    }
    parts = []
    for order, (section, (title, nothing)) in enumerate(REPORT_SECTIONS.items()):
        df, value, text, line = rows[section]

        def lines(df: DataFrame, at: int, value: F.Column, text: F.Column, line: F.Column) -> DataFrame:
            return df.select(
                F.lit(section).alias("section"), F.lit(order).alias("section_order"), F.lit(at).alias("line_order"),
                value.cast("double").alias("sort_value"), text.cast("string").alias("sort_text"), line.alias("line"))

        count = df.agg(F.count(F.lit(1)).alias("n"))
        heading = F.explode(F.when(F.col("n") > 0, F.array(F.lit(title))).otherwise(F.array(F.lit(title), F.lit(nothing))))
        parts += [lines(count.select(heading.alias("line")), 0, F.when(F.col("line") == title, 0).otherwise(1), F.lit(None), F.col("line")),
                  lines(df, 1, value, text, line)]
    return reduce(DataFrame.unionByName, parts)


def ordered_report(lines: DataFrame) -> DataFrame:
    """The report lines in reading order (a distributed sort)."""
    return lines.orderBy("section_order", "line_order", F.asc_nulls_first("sort_value"), "sort_text")


def report_json(summary: DataFrame, kpis: dict[str, DataFrame]) -> DataFrame:
    """The machine-readable report: one JSON object per summary and KPI row.

    Null fields are written as JSON null, never omitted.
    """
    opts = {"ignoreNullFields": "false"}
    parts = [summary.select(F.lit("summary").alias("section"), F.to_json(F.struct(*summary.columns), opts).alias("payload"))]
    for name, df in kpis.items():
        parts.append(df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), opts).alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_customer_region_share(top_named: DataFrame) -> DataFrame:
    """Count and percentage (one decimal, half up) of top customers per region.

    ``top_named`` is the top-customer result with ``region`` kept; pairs
    without a customer are left out. Its size is bounded by the top-k cut and
    the customers sharing those phones.
    """
    pairs = top_named.where(F.col("customer_id").isNotNull())
    per = pairs.groupBy("region").agg(F.count(F.lit(1)).alias("customers"))
    total = pairs.agg(F.count(F.lit(1)).alias("_n"))
    pct = F.round(F.col("customers").cast("decimal(20,0)") * 100 / F.col("_n"), 1).cast("double")
    return per.crossJoin(F.broadcast(total)).select("region", "customers", pct.alias("share_pct")).orderBy(
        F.desc("customers"), "region"
    )


def dashboard_series(monthly: DataFrame, regional: DataFrame, top_named: DataFrame, top_n: int = 5) -> DataFrame:
    """``(panel, position, label, value)`` rows behind the dashboard charts.

    Months and regions are few (calendar months of the data, five regions)
    and the top panel has ``top_n`` rows, so the ranking windows here run
    over small, bounded inputs.
    """
    m = monthly.select(
        F.lit("monthly_revenue").alias("panel"),
        F.row_number().over(Window.orderBy("month")).cast("int").alias("position"),
        F.col("month").alias("label"),
        F.col("total_revenue").cast("decimal(28,4)").alias("value"),
    )
    r = regional.select(
        F.lit("regional_revenue").alias("panel"),
        F.row_number().over(Window.orderBy(F.desc("regional_revenue"), "region")).cast("int").alias("position"),
        F.col("region").alias("label"),
        F.col("regional_revenue").cast("decimal(28,4)").alias("value"),
    )
    t = (
        top_named.orderBy(F.desc("recent_spend"), "mobile_number", "customer_id")
        .limit(top_n)
        .select(
            F.lit("top_customers").alias("panel"),
            F.row_number().over(Window.orderBy(F.desc("recent_spend"), "mobile_number", "customer_id")).cast("int").alias("position"),
            F.col("customer_name").alias("label"),
            F.col("recent_spend").cast("decimal(28,4)").alias("value"),
        )
    )
    return m.unionByName(r).unionByName(t)
