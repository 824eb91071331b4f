"""The star schema that a warehouse or BI tool loads: order lines, customer versions, products and days.

An order line points to the customer version known when the order was placed. It is found by phone: the last customer row with
that phone from an extract no later than the order, or else the first one. A phone's rows are condensed to the spans of time in
which one version held it, and spans of one phone never overlap, so the join keeps every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystack.operators.history import customer_versions, row_versions
from tallystack.plans.store import RunStore, new_attempt_id

LAYER = "warehouse"
# The key columns of each table that order lines point to, by their names there and in the order lines.
KEYS = {
    "customers": {"customer_id": "customer_id", "version": "version"},
    "products": {"sku_id": "sku_id"},
    "calendar": {"day": "order_date"},
}


def phone_holders(raw_customers: DataFrame) -> DataFrame:
    """(mobile_number, since, until, customer_id, version): who held each phone when; ``since`` is null for the first span."""
    holder = F.struct("customer_id", "version")
    rows = row_versions(raw_customers).where("mobile_number != ''")
    first = rows.groupBy("mobile_number").agg(F.min_by(holder, F.struct("file_modified_at", "source_file", "line_number")).alias("holder"))
    later = rows.groupBy("mobile_number", F.col("file_modified_at").alias("since")).agg(
        F.max_by(holder, F.struct("source_file", "line_number")).alias("holder")
    )
    by_time = Window.partitionBy("mobile_number").orderBy(F.col("since").asc_nulls_first())
    spans = later.unionByName(first, allowMissingColumns=True).withColumn("before", F.lag("holder").over(by_time))
    changes = spans.where(~F.col("holder").eqNullSafe(F.col("before")))
    return changes.select("mobile_number", "since", F.lead("since").over(by_time).alias("until"), "holder.*")


def order_facts(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """Every cleaned order line once, with its UTC date and the customer version it points to, null if none ever held its phone."""
    placed = F.col("order_date_time")
    held = (F.col("since").isNull() | (F.col("since") <= placed)) & (F.col("until").isNull() | (placed < F.col("until")))
    held = held & (lines["mobile_number"] == holders["mobile_number"])
    return lines.join(holders, held, "left").select(
        "source_file", "record_index", "order_id", F.to_date(placed).alias("order_date"), "sku_id", "customer_id", "version", "sku_count", "total_amount"
    )


def calendar(facts: DataFrame) -> DataFrame:
    """One row per day from the first to the last order date."""
    span = facts.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    day = F.col("day")
    return span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"), F.date_format(day, "EEEE").alias("weekday"),
    )


def broken_keys(facts: DataFrame, table: DataFrame, keys: dict[str, str]) -> int:
    """How many different keys of the order lines don't occur exactly once in ``table``."""
    used = facts.select(*[F.col(there).alias(here) for here, there in keys.items()]).dropna().distinct()
    return used.join(table.groupBy(*keys).count().where("count = 1"), list(keys), "left_anti").count()


def build_star(store: RunStore, raw_customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Write the four tables, check the keys between them as stored, commit them, and return the order lines.

    Broken keys raise an error, and the tables are then not committed.
    """
    attempt = new_attempt_id()

    def stored(name: str) -> DataFrame:
        return store.spark.read.parquet(store.dataset_path(LAYER, name, attempt))

    counts = {"order_lines": store.write(order_facts(lines, phone_holders(raw_customers)), LAYER, "order_lines", attempt)}
    facts = stored("order_lines")
    counts |= store.write_many(
        {
            "customers": customer_versions(raw_customers),
            "products": facts.select("sku_id").where("sku_id is not null").distinct(),
            "calendar": calendar(facts),
        },
        LAYER,
        attempt,
    )
    broken = {name: n for name, keys in KEYS.items() if (n := broken_keys(facts, stored(name), keys))}
    if broken:
        raise ValueError(f"order lines hold keys that do not occur exactly once in: {broken}")
    store.commit(LAYER, attempt, counts)
    return store.read(LAYER, "order_lines")
