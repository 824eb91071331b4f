"""Counts of customers and order lines by the month in which something first happened to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3600 * 1_000_000


def repeat_rate_by_cohort(lines: DataFrame) -> DataFrame:
    """Per UTC month of a phone's first order: the phones, those with more than one order ever, and their share.

    Every phone counts, known customer or not. Two different order ids show as different smallest and largest ones, so a
    phone with very many lines needs no distinct count.
    """
    phones = lines.groupBy("mobile_number").agg(
        F.date_format(F.min("order_date_time"), "yyyy-MM").alias("cohort_month"),
        (F.min("order_id") != F.max("order_id")).alias("repeated"),
    )
    counts = phones.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("repeated").alias("repeat_customers")
    )
    return counts.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")).orderBy("cohort_month")


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Per UTC month of arrival and whole days between order and arrival: the lines, and the month's share up to there.

    ``lines`` needs order_date_time and file_modified_at. An order dated after its arrival has a negative lag. The running
    share is taken over the counted lags of a month, of which there are at most as many as days in the data.
    """
    micros = F.unix_micros(F.col("file_modified_at").cast("timestamp")) - F.unix_micros("order_date_time")
    counted = lines.groupBy(
        F.date_format("file_modified_at", "yyyy-MM").alias("arrival_month"), F.floor(micros / DAY_MICROS).alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("lines"))
    month = Window.partitionBy("arrival_month")
    share = F.sum("lines").over(month.orderBy("lag_days")) / F.sum("lines").over(month)
    return counted.withColumn("share_within", share).orderBy("arrival_month", "lag_days")
