"""Data-quality checks on the cleaned tables.

Checks report and never gate: their results do not change any row. Each
suite is one aggregate pass over its table, unpivoted into one row per check
``(dataset, check, status, violation_count, total_records)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystack.functions.labels import SALES_REGIONS, UNKNOWN_REGION
from tallystack.operators.clean import TEN_DIGITS
from tallystack.settings import DEFAULT_AS_OF, utc_instant

CHECK_COLUMNS = ["dataset", "check", "status", "violation_count", "total_records"]

CUSTOMER_REQUIRED = ["customer_id", "customer_name", "mobile_number", "region"]
ORDER_REQUIRED = ["order_id", "mobile_number", "order_date_time", "total_amount"]
ALLOWED_REGIONS = SALES_REGIONS + [UNKNOWN_REGION]

# Plausible amount per unit: a ratio outside [0.01, 10000] is a warning.
PRICE_LOW = 0.01
PRICE_HIGH = 10000

PASS, FAIL, WARN = "PASS", "FAIL", "WARN"


def completeness(field: str) -> tuple[str, Column, str]:
    return f"{field}_completeness", F.count_if(F.col(field).isNull()), FAIL


def uniqueness(key: str) -> tuple[str, Column, str]:
    # count_distinct skips nulls, so the key is wrapped in a struct to count null as a value.
    return f"{key}_uniqueness", F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key))), FAIL


def pattern(field: str, name: str, regex: str) -> tuple[str, Column, str]:
    return name, F.count_if(~F.coalesce(F.col(field).rlike(regex), F.lit(False))), FAIL


def domain(field: str, name: str, allowed: list[str]) -> tuple[str, Column, str]:
    return name, F.count_if(~F.coalesce(F.col(field).isin(allowed), F.lit(False))), FAIL


def positive(field: str, name: str) -> tuple[str, Column, str]:
    return name, F.count_if(F.col(field) <= 0), FAIL


def not_after(field: str, name: str, as_of: str) -> tuple[str, Column, str]:
    return name, F.count_if(F.col(field) > utc_instant(as_of)), FAIL


def ratio_range(num: str, den: str, name: str, low=PRICE_LOW, high=PRICE_HIGH) -> tuple[str, Column, str]:
    """Rows whose num/den lies outside [low, high], compared exactly in decimals.

    For a positive denominator, num/den < low is num < low*den; a non-zero
    numerator over a zero denominator is also outside.
    """
    n, d = F.col(num), F.col(den)
    lo, hi = F.lit(low).cast("decimal(10,4)"), F.lit(high).cast("decimal(10,4)")
    outside = (
        F.when(d > 0, (n < lo * d) | (n > hi * d))
        .when(d < 0, (n > lo * d) | (n < hi * d))
        .when(d == 0, n != 0)
    )
    return name, F.count_if(F.coalesce(outside, F.lit(False))), WARN


def run_checks(df: DataFrame, dataset: str, checks: list[tuple[str, Column, str]]) -> DataFrame:
    """Evaluate all checks in one aggregate and unpivot to one row per check.

    A check with violations gets its failing status (FAIL, or WARN for the
    warning-only checks); otherwise PASS.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [expr.alias(f"_c{i}") for i, (_, expr, _) in enumerate(checks)]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.col(f"_c{i}").cast("bigint").alias("n"), F.lit(bad).alias("bad"))
            for i, (name, _, bad) in enumerate(checks)
        ]
    )
    out = one.select(F.col("_total").alias("total_records"), F.inline(rows))
    return out.select(
        F.lit(dataset).alias("dataset"),
        "check",
        F.when(F.col("n") > 0, F.col("bad")).otherwise(F.lit(PASS)).alias("status"),
        F.col("n").alias("violation_count"),
        "total_records",
    )


def customer_checks() -> list[tuple[str, Column, str]]:
    return [completeness(f) for f in CUSTOMER_REQUIRED] + [
        uniqueness("customer_id"),
        pattern("mobile_number", "mobile_format", TEN_DIGITS),
        domain("region", "region_validation", ALLOWED_REGIONS),
    ]


def order_checks(as_of: str = DEFAULT_AS_OF) -> list[tuple[str, Column, str]]:
    return [completeness(f) for f in ORDER_REQUIRED] + [
        positive("total_amount", "positive_amounts"),
        positive("sku_count", "positive_counts"),
        not_after("order_date_time", "date_validation", as_of),
        ratio_range("total_amount", "sku_count", "price_consistency"),
    ]


def validate_customers(customers: DataFrame) -> DataFrame:
    """Seven customer checks: four completeness, id uniqueness, phone format, region domain."""
    return run_checks(customers, "customers", customer_checks())


def validate_orders(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Eight order-line checks: four completeness, two positivity, not-future, price consistency."""
    return run_checks(orders, "orders", order_checks(as_of))


def validation_summary(checks: DataFrame) -> DataFrame:
    """Per dataset and overall: status, records, checks passed, checks run, issues.

    WARN does not fail a dataset and is not counted as passed. Issues are the
    failed completeness checks plus a failed id-uniqueness check.
    """
    issue = (F.col("status") == FAIL) & (
        F.col("check").endswith("_completeness") | (F.col("check") == "customer_id_uniqueness")
    )
    per = checks.groupBy("dataset").agg(
        F.when(F.count_if(F.col("status") == FAIL) > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        F.max("total_records").alias("total_records"),
        F.count_if(F.col("status") == PASS).alias("checks_passed"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(issue).alias("issues_count"),
    )
    overall = per.agg(
        F.when(F.count_if(F.col("status") == FAIL) > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        F.sum("total_records").alias("total_records"),
        F.sum("checks_passed").alias("checks_passed"),
        F.sum("total_checks").alias("total_checks"),
        F.sum("issues_count").alias("issues_count"),
    ).select(F.lit("overall").alias("dataset"), "*")
    cols = ["dataset", "status", "total_records", "checks_passed", "total_checks", "issues_count"]
    return per.select(*cols).unionByName(overall.select(*cols)).select(
        "dataset", "status", *[F.col(c).cast("bigint").alias(c) for c in cols[2:]]
    )
