"""Readers for the raw record tables.

``customer_rows`` holds one row per data line of a customer extract and
``order_records`` one row per ``<order>`` element of an order extract, every
business field as received text, with the extract's path and the record's
position in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_FIELDS = ["customer_id", "customer_name", "mobile_number", "region"]
FEW_SPLITS = 16
ORDER_FIELDS = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]
# Source columns beyond these, where records were read from files: their cleaned names and, in the same order, values.
EXTRA_FIELDS = ["extra_names", "extra_values"]


def extra_fields(df: DataFrame) -> list[str]:
    """The columns that hold extra source columns, where ``df`` was read from files."""
    return [c for c in EXTRA_FIELDS if c in df.columns]


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing raw text costs microseconds per value, so a table stored as one
    large row group would otherwise be parsed by one task. The rows are
    hash-partitioned on their position columns, which needs no sort (unlike
    a round-robin split) and keeps identical re-delivered rows together. A
    scan with ``FEW_SPLITS`` or more is returned unchanged, so that no more
    than a few splits of data are ever shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS) else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "customer_rows"), ["source_file", "line_number"])


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "order_records"), ["source_file", "record_index"])


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")
