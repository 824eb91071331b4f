"""Customer ids linked through shared phones, as connected components.

Ids and phones form a bipartite graph: an id is joined to every phone its
rows carry, and the clusters are its connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystack.functions.text import digits_only, strip_ws
from tallystack.operators.components import connected_components


def phone_edges(raw_customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, phone) pairs; rows whose phone has no digits are ignored."""
    rows = raw_customers.where(F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull())
    edges = rows.select(
        strip_ws(F.col("customer_id")).alias("customer_id"), digits_only(F.col("mobile_number")).alias("phone")
    )
    return edges.where(F.col("phone") != "").distinct()


def clusters_of(edges: DataFrame) -> DataFrame:
    """(customer_id, cluster_id): the smallest id reachable through shared phones."""
    # Ids and phones are both text; the prefixes keep them apart and put ids first.
    linked = edges.select(F.concat(F.lit("i"), "customer_id").alias("id"), F.concat(F.lit("p"), "phone").alias("phone"))
    found = connected_components(linked, "id", "phone").where(F.col("node").startswith("i"))
    return found.select(F.substr("node", F.lit(2)).alias("customer_id"), F.substr("component", F.lit(2)).alias("cluster_id"))


def phone_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """One row per id: its cluster (smallest id), cluster size and distinct phone count."""
    edges = phone_edges(raw_customers)
    clusters = clusters_of(edges)
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    phones = edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("phone_count"))
    return clusters.join(sizes, "cluster_id").join(phones, "customer_id").select(
        "customer_id", "cluster_id", "cluster_size", "phone_count"
    )


def customer_360(raw_customers: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per person: all customer ids and phones linked to one another, with the orders placed from these phones.

    ``customers`` are the cleaned ones, which give the name and region of the smallest id; ``lines`` the cleaned order
    lines. Rows without an id link nobody. A phone belongs to one person only, so no line counts twice. Lines are summed
    per phone and order before people come in, which spreads a phone with very many lines over the tasks.
    """
    edges = phone_edges(raw_customers).where("customer_id != ''").checkpoint()
    people = clusters_of(edges).checkpoint()
    phones = edges.join(people, "customer_id").select(F.col("phone").alias("mobile_number"), F.col("cluster_id").alias("person_id")).distinct()
    orders = lines.where("mobile_number != ''").groupBy("mobile_number", "order_id").agg(
        F.sum("total_amount").alias("spent"), F.min("order_date_time").alias("first"), F.max("order_date_time").alias("last")
    )
    by_order = orders.join(phones, "mobile_number").groupBy("person_id", "order_id").agg(
        F.sum("spent").alias("spent"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    spend = by_order.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("spent").cast("decimal(28,4)").alias("total_spent"),
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
    )
    ids = people.groupBy(F.col("cluster_id").alias("person_id")).agg(F.count(F.lit(1)).alias("id_count"))
    held = phones.groupBy("person_id").agg(F.count(F.lit(1)).alias("phone_count"))
    named = customers.select(F.col("customer_id").alias("person_id"), "customer_name", "region")
    none = {"order_count": F.lit(0).cast("bigint"), "total_spent": F.lit(0).cast("decimal(28,4)")}
    return ids.join(held, "person_id").join(named, "person_id", "left").join(spend, "person_id", "left").select(
        "person_id", "customer_name", "region", "id_count", "phone_count",
        *[F.coalesce(name, zero).alias(name) for name, zero in none.items()], "first_order", "last_order",
    )
