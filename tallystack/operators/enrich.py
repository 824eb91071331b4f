"""Enrichment of cleaned customers and order lines, and the phone join.

The only key between customers and order lines is the cleaned phone, and
nothing makes it unique on either side: a line whose phone k customers hold
appears k times in the silver order table, and a line whose phone no
customer holds keeps null customer fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystack.functions.labels import (
    DAYPART_EDGES,
    DAYPART_LABELS,
    ORDER_SIZE_EDGES,
    ORDER_SIZE_LABELS,
    REGION_GROUPS,
    interval_label,
    lookup,
)
from tallystack.functions.text import blank_to_null, char_length, word_count
from tallystack.settings import ensure_hashed_joins
from tallystack.sources.tables import extra_fields

ENRICHMENT_VERSION = "1.0"

SILVER_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "mobile_number",
    "region",
    "name_length",
    "word_count",
    "region_group",
    "_enriched_at",
    "_enrichment_version",
]

CALENDAR_COLUMNS = [
    "order_date",
    "order_year",
    "order_month",
    "order_quarter",
    "order_day",
    "order_day_of_week",
    "order_hour",
    "order_week",
]

SILVER_ORDER_COLUMNS = (
    ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]
    + CALENDAR_COLUMNS
    + ["avg_item_price", "order_size_category", "time_of_day", "customer_name", "region", "region_group"]
    + ["_enriched_at", "_enrichment_version"]
)


def name_features(customers: DataFrame) -> DataFrame:
    """Adds ``name_length`` (code points) and ``word_count`` (runs of non-space)."""
    name = F.col("customer_name")
    return customers.withColumns({"name_length": char_length(name), "word_count": word_count(name)})


def region_group(customers: DataFrame) -> DataFrame:
    """Adds ``region_group``: North to Northern, ..., Unknown to Other; else null."""
    return customers.withColumn("region_group", lookup(F.col("region"), REGION_GROUPS))


def enrichment_stamp(df: DataFrame) -> DataFrame:
    """Adds ``_enriched_at`` (one value per query) and ``_enrichment_version``."""
    return df.withColumns(
        {"_enriched_at": F.current_timestamp(), "_enrichment_version": F.lit(ENRICHMENT_VERSION)}
    )


def enrich_customers(customers: DataFrame) -> DataFrame:
    """The silver customer table: nine columns, and the extra source columns if there are any."""
    return customers.transform(name_features).transform(region_group).transform(enrichment_stamp).select(
        *SILVER_CUSTOMER_COLUMNS, *extra_fields(customers)
    )


def calendar_features(orders: DataFrame) -> DataFrame:
    """Adds the calendar parts of ``order_date_time``, read in the session zone (UTC).

    ``order_year`` is the calendar year and ``order_week`` the ISO week, so
    2024-12-30 is year 2024, week 1.
    """
    ts = F.col("order_date_time")
    return orders.withColumns(
        {
            "order_date": F.to_date(ts),
            "order_year": F.year(ts),
            "order_month": F.month(ts),
            "order_quarter": F.quarter(ts),
            "order_day": F.dayofmonth(ts),
            "order_day_of_week": F.date_format(ts, "EEEE"),
            "order_hour": F.hour(ts),
            "order_week": F.weekofyear(ts),
        }
    )


def order_size_category(orders: DataFrame) -> DataFrame:
    """Adds ``order_size_category`` from the order total and ``avg_item_price``."""
    return orders.withColumns(
        {
            "avg_item_price": F.try_divide(
                F.col("total_amount").cast("double"), F.col("sku_count").cast("double")
            ),
            "order_size_category": interval_label(F.col("total_amount"), ORDER_SIZE_EDGES, ORDER_SIZE_LABELS),
        }
    )


def time_of_day(orders: DataFrame) -> DataFrame:
    """Adds ``time_of_day`` from the UTC hour: Night, Morning, Afternoon, Evening."""
    return orders.withColumn(
        "time_of_day", interval_label(F.hour(F.col("order_date_time")), DAYPART_EDGES, DAYPART_LABELS)
    )


def customer_lookup(customers: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """The customer attributes the order lines take, keyed by phone.

    With ``blank_as_null`` customers whose phone is '' are left out, so they
    match nothing.
    """
    cols = ["mobile_number", "customer_name", "region"]
    if "region_group" in customers.columns:
        cols.append("region_group")
    if "customer_id" in customers.columns:
        cols.insert(1, "customer_id")
    dim = customers.select(*cols)
    if blank_as_null:
        dim = dim.where(F.col("mobile_number") != "")
    return dim


def join_orders_customers(orders: DataFrame, customers: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Left join of order lines to every customer holding the line's phone.

    A line gives max(1, k) rows where k customers hold its phone. Adaptive
    execution broadcasts the customers when their measured size is under the
    threshold, and else hashes them part by part, so that no task sorts the
    lines of a hot phone.
    With ``blank_as_null`` a '' phone matches nothing.
    """
    ensure_hashed_joins(orders.sparkSession)
    dim = customer_lookup(customers, blank_as_null)
    clash = [c for c in dim.columns if c != "mobile_number" and c in orders.columns]
    dim = dim.select(*[F.col(c).alias(f"{c}_customer") if c in clash else F.col(c) for c in dim.columns])
    key = F.col("mobile_number")
    if blank_as_null:
        orders = orders.withColumn("_join_phone", blank_to_null(key))
        dim = dim.withColumnRenamed("mobile_number", "_join_phone")
        return orders.join(dim, "_join_phone", "left").drop("_join_phone")
    return orders.join(dim, "mobile_number", "left")


def shared_phones(customers: DataFrame) -> DataFrame:
    """Phones that several customers hold, and how many do.

    They are dealt once more after the filter, so that adaptive execution
    joins them by their measured size; mostly they are few enough to broadcast.
    """
    holders = customers.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("holders"))
    return holders.where(F.col("holders") > 1).repartition("mobile_number")


def amounts_for_holders(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Cleaned lines whose amount counts once for every customer who holds the phone, and once when nobody does.

    Sums over them equal sums over the lines joined to all customers. Only
    phones with several holders change an amount, so only those are joined.
    """
    ensure_hashed_joins(lines.sparkSession)
    times = F.coalesce("holders", F.lit(1)).cast("decimal(10,0)")
    amount = (F.col("total_amount") * times).cast("decimal(28,4)")
    return lines.join(shared, "mobile_number", "left").withColumn("total_amount", amount).drop("holders")


def enrich_orders(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """The silver order-line table: 22 columns.

    Calendar parts, size and time-of-day labels, the customer's name, region
    and region group by phone, and the enrichment stamp. Lineage columns are
    not carried; extra source columns are. Customers are joined first, so that
    only the source columns are shuffled for a large customer table, not the
    parts and labels made from them.
    """
    lines = orders.select("order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount", *extra_fields(orders))
    if customers is not None:
        lines = join_orders_customers(lines, customers)
    for c in ["customer_name", "region", "region_group"]:
        if c not in lines.columns:
            lines = lines.withColumn(c, F.lit(None).cast("string"))
    lines = lines.transform(calendar_features).transform(order_size_category).transform(time_of_day)
    return lines.transform(enrichment_stamp).select(*SILVER_ORDER_COLUMNS, *extra_fields(lines))


def phone_join(orders: DataFrame, customers: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Order-line positions with the customers that hold their phone."""
    lines = orders.select("source_file", "record_index", "mobile_number")
    dim = customers.select("mobile_number", "customer_id", "customer_name", "region")
    joined = join_orders_customers(lines, dim, blank_as_null)
    return joined.select("source_file", "record_index", "mobile_number", "customer_id", "customer_name", "region")


def enrichment_stats(raw_customer_columns: int, raw_order_columns: int) -> dict[str, tuple[int, int]]:
    """Column counts before and after enrichment, per dataset."""
    return {
        "customers": (raw_customer_columns, len(SILVER_CUSTOMER_COLUMNS)),
        "orders": (raw_order_columns, len(SILVER_ORDER_COLUMNS)),
    }
