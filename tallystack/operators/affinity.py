"""Products bought together in one order, and how much more often than by chance.

All pairs of an order's products are counted, however large the order. Its products are dealt into blocks of at most
``BLOCK_PRODUCTS`` on average, and each pair of blocks is a group of its own, so the pairs of one very large order are made
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 100


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, sku_id); lines whose order or product is '' or null are left out."""
    named = lines.where("order_id != '' and sku_id != ''")
    return named.select("order_id", "sku_id").distinct()


def _pairs(contents: DataFrame, block_products: int) -> DataFrame:
    """(sku_a, sku_b) once for every order that holds both, sku_a before sku_b."""
    sizes = contents.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("sku_id"), F.col("blocks")).cast("int")
    dealt = contents.join(sizes.where("blocks > 0"), "order_id").withColumn("block", block)
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "block").alias("low"), F.greatest(b, "block").alias("high")))
    met = dealt.select("order_id", "sku_id", "block", F.inline(others))
    # A fixed number of partitions, since adaptive execution would merge them by the size of the groups, not of their pairs.
    tasks = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = met.repartition(tasks, "order_id", "low", "high").groupBy("order_id", "low", "high").agg(F.collect_list(F.struct("sku_id", "block")).alias("products"))
    groups = groups.where(F.size("products") > 1)
    firsts = groups.select("low", "high", "products", F.inline("products"))
    later = F.filter(
        "products",
        lambda p: (p["sku_id"] > F.col("sku_id")) & ((F.col("low") == F.col("high")) | (p["block"] != F.col("block"))),
    )
    return firsts.select(F.col("sku_id").alias("sku_a"), F.explode(later["sku_id"]).alias("sku_b"))


def product_affinity(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(sku_a, sku_b, orders_together, lift) for every pair of different products that share an order.

    ``lift`` is how often the two meet, divided by how often they would if orders took products independently. Repeated
    lines of an order change nothing. Products are compared exactly.
    """
    contents = baskets(lines).checkpoint()
    together = _pairs(contents, block_products).groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = contents.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = contents.agg(F.count_distinct("order_id").alias("all_orders"))
    a = sold.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("orders_a"))
    b = sold.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("orders_b"))
    lift = F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders_a") * F.col("orders_b").cast("double"))
    joined = together.join(a, "sku_a").join(b, "sku_b").crossJoin(F.broadcast(orders))  # orders is one row
    return joined.select("sku_a", "sku_b", "orders_together", lift.alias("lift"))
