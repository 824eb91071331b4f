"""Streams over extract files written by the test, stopped and resumed."""

from __future__ import annotations

import os
import time
from collections import Counter

from helpers import CUSTOMER_SCHEMA, ORDER_SCHEMA
from pyspark.sql import functions as F

from tallystack.operators import clean, enrich
from tallystack.streaming import customers as cstream

AS_OF = "2025-11-07 00:00:00"


def land(spark, landing, name, rows, schema, when):
    df = spark.createDataFrame(rows, schema).withColumn("file_modified_at", F.lit(None).cast("timestamp"))
    path = f"{landing}/{name}"
    df.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (when, when))


def same(a, b) -> bool:
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def extract(day, n, phone_base="10000000"):
    return [
        (f"O{day}-{i}", f"{phone_base}{i % 3:02d}", f"2025-10-{day:02d} 1{i % 10}:00:00", "S", "1", str(10 + i),
         f"orders_202510{day:02d}.xml", i)
        for i in range(n)
    ]


def test_customer_upsert_equals_rebuild(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    now = time.time()
    first = [(" C1 ", "ann", "111", "west", "customers_20250101.csv", 1), ("C2", "bo", "222", "x", "customers_20250101.csv", 2)]
    second = [("C1", "later", "999", "East", "customers_20250108.csv", 1), ("C3", "cy", "333", "North", "customers_20250108.csv", 2)]
    land(spark, landing, "w1", first, CUSTOMER_SCHEMA, now - 20)
    land(spark, landing, "w2", second, CUSTOMER_SCHEMA, now - 10)
    got = cstream.upsert_customers(spark, landing, f"{scratch_dir}/out", files_per_batch=1)
    again = cstream.upsert_customers(spark, landing, f"{scratch_dir}/out", files_per_batch=1)
    want = clean.clean_customers(spark.createDataFrame(first + second, CUSTOMER_SCHEMA))
    assert same(got, want)
    assert same(again, want)


def two_holders(spark):
    """Customers of whom two share a phone, and a count of how often their rows are read."""
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    rows = [("C1", "a", "1000000000", "West"), ("C2", "b", "1000000000", "East"), ("C3", "c", "1000000001", "West")]
    seen = spark.sparkContext.parallelize(rows, 1).map(read)
    return spark.createDataFrame(seen, "customer_id string, customer_name string, mobile_number string, region string"), reads


def check_stream(spark, scratch_dir, stream, batch_result):
    landing, now = f"{scratch_dir}/landing", time.time()
    for day in [1, 2, 3]:
        land(spark, landing, f"d{day}", extract(day, 5), ORDER_SCHEMA, now - 100 + day)
    customers, reads = two_holders(spark)
    result = stream(spark, landing, customers, f"{scratch_dir}/out", AS_OF, files_per_batch=1)
    assert reads.value == 3, "customers are read once, not once per micro-batch"
    raw = spark.createDataFrame([r for day in [1, 2, 3] for r in extract(day, 5)], ORDER_SCHEMA)
    expected = batch_result(enrich.enrich_orders(clean.clean_orders(raw, AS_OF), customers), customers)
    assert result.schema.simpleString() == expected.schema.simpleString()
    assert same(result, expected)
