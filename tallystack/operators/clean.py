"""Cleaning of raw customer rows and order lines.

Customers: drop rows without id or phone, strip white space, title-case
name and region, keep the first row per id in file order, reduce phones to
digits and map regions outside the four sales regions to ``Unknown``.

Orders: drop lines without id, phone or time, strip ids, reduce phones to
digits, parse counts and amounts to exact decimals and times to UTC, and keep
lines with a positive count and amount and a time no later than ``as_of``.
Order lines are never deduplicated: a repeated line is summed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystack.functions.labels import SALES_REGIONS, UNKNOWN_REGION
from tallystack.functions.parse import parse_decimal, parse_utc_timestamp
from tallystack.functions.text import digits_only, strip_ws, title_case
from tallystack.settings import DEFAULT_AS_OF, utc_instant
from tallystack.sources.tables import EXTRA_FIELDS, extra_fields

CLEAN_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "mobile_number", "region"]
CLEAN_ORDER_COLUMNS = [
    "order_id",
    "mobile_number",
    "order_date_time",
    "sku_id",
    "sku_count",
    "total_amount",
    "source_file",
    "record_index",
]

# Reasons a raw order line is dropped, in the order they are tested.
# Exactly ten digit characters.
TEN_DIGITS = r"(?U)^\d{10}$"

REJECT_REASONS = ["missing_key", "bad_count", "bad_amount", "bad_time", "future"]


def standardize_region(region: Column) -> Column:
    """Strip, title-case, and keep only North, South, East or West; else Unknown."""
    titled = title_case(strip_ws(region))
    return F.when(titled.isin(SALES_REGIONS), titled).otherwise(F.lit(UNKNOWN_REGION))


def first_in_file_order(df: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``key``: the row that comes first by ``order``.

    Written as a grouped ``min`` over a struct led by the ordering columns,
    which is deterministic (rows at the same position are identical copies)
    and aggregates partially before the shuffle, so a hot key does not pile
    up in one task.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_first.{c}").alias(c) for c in order + carry])


def customer_positions(raw: DataFrame) -> DataFrame:
    """For each stripped customer id, the file position of its first row."""
    rows = raw.where(F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull())
    rows = rows.select(strip_ws(F.col("customer_id")).alias("customer_id"), "source_file", "line_number")
    return first_in_file_order(rows, "customer_id", ["source_file", "line_number"], [])


def cleaned_customer_rows(raw: DataFrame) -> DataFrame:
    """Every raw customer row that has an id and a phone, cleaned, with its file position."""
    rows = raw.where(F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull())
    return rows.select(
        strip_ws(F.col("customer_id")).alias("customer_id"),
        title_case(strip_ws(F.col("customer_name"))).alias("customer_name"),
        digits_only(strip_ws(F.col("mobile_number"))).alias("mobile_number"),
        standardize_region(F.col("region")).alias("region"),
        "source_file",
        "line_number",
        *[c for c in ("file_modified_at",) if c in raw.columns],
        *extra_fields(raw),
    )


def clean_customers(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Clean raw customer rows into one standardised row per customer id.

    Extra source columns go with the row that is kept. ``raw`` needs the four customer fields plus ``source_file`` and
    ``line_number``, which define file order. ``''`` is an id and a phone
    like any other; ``NA`` and ``null`` are ordinary names. The kept rows are
    cleaned after they are picked, so a field that the caller does not read is
    not cleaned at all.
    """
    rows = raw.where(F.col("customer_id").isNotNull() & F.col("mobile_number").isNotNull())
    rows = rows.withColumn("customer_id", strip_ws(F.col("customer_id")))
    carried = ["customer_name", "mobile_number", "region", *extra_fields(raw)]
    first = cleaned_customer_rows(first_in_file_order(rows, "customer_id", ["source_file", "line_number"], carried))
    cols = CLEAN_CUSTOMER_COLUMNS + (["source_file", "line_number"] if keep_position else []) + extra_fields(raw)
    return first.select(*cols)


def typed_order_lines(raw: DataFrame) -> DataFrame:
    """Every raw order line with its fields stripped, parsed and typed.

    Keeps ``_missing_key``, true when id, phone or time is null in the raw
    text, so the reason for a rejection can be given.
    """
    missing = F.col("order_id").isNull() | F.col("mobile_number").isNull() | F.col("order_date_time").isNull()
    return raw.select(
        strip_ws(F.col("order_id")).alias("order_id"),
        digits_only(F.col("mobile_number")).alias("mobile_number"),
        parse_utc_timestamp(F.col("order_date_time")).alias("order_date_time"),
        *[strip_ws(F.col(c)).alias(c) for c in ("sku_id",) if c in raw.columns],
        parse_decimal(F.col("sku_count")).alias("sku_count"),
        parse_decimal(F.col("total_amount")).alias("total_amount"),
        *[c for c in ("source_file", "record_index", "file_modified_at", *EXTRA_FIELDS) if c in raw.columns],
        missing.alias("_missing_key"),
    )


def reject_reason(as_of: str = DEFAULT_AS_OF) -> Column:
    """The first reason a typed order line fails cleaning, or null when it is kept."""
    ts = F.col("order_date_time")
    return (
        F.when(F.col("_missing_key"), F.lit("missing_key"))
        .when(F.coalesce(F.col("sku_count") <= 0, F.lit(True)), F.lit("bad_count"))
        .when(F.coalesce(F.col("total_amount") <= 0, F.lit(True)), F.lit("bad_amount"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(ts > utc_instant(as_of), F.lit("future"))
    )


def clean_orders(raw: DataFrame, as_of: str = DEFAULT_AS_OF, columns: list[str] | None = None) -> DataFrame:
    """Clean and type raw order lines; repeated lines stay repeated.

    ``raw`` needs the six order fields plus ``source_file`` and
    ``record_index``, or only what the wanted ``columns`` and the cleaning
    rules read. Extra source columns stay with their line. No shuffle: every
    step is per row.
    """
    wanted = columns or [*CLEAN_ORDER_COLUMNS, *extra_fields(raw)]
    return keep_rows(typed_order_lines(raw), reject_reason(as_of).isNull(), wanted)


def keep_rows(df: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """Rows where ``keep`` holds, projected to ``columns``, parsing each value once.

    A plain filter on parsed values would be pushed below the projection
    (and below any repartition of the scan) by inlining the parse into the
    condition, so every value would be parsed twice and the condition would
    run before the work is spread. Emitting zero or one row per input row
    from a generator keeps the condition and the values in one evaluation.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(keep, F.array(row)).otherwise(F.array())))


def order_line_rejects(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every raw order line that cleaning drops, with the first reason it fails."""
    typed = typed_order_lines(raw).withColumn("reason", reject_reason(as_of))
    return keep_rows(typed, F.col("reason").isNotNull(), ["source_file", "record_index", "reason"])


def cleaning_stats(raw_customers: DataFrame, raw_orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows in, rows kept and rows removed, per dataset.

    The order figures come from one pass over the typed lines (a conditional
    count), not from counting two plans.
    """
    cust = raw_customers.agg(F.count(F.lit(1)).alias("initial_records")).crossJoin(
        clean_customers(raw_customers).agg(F.count(F.lit(1)).alias("final_records"))
    )
    orders = typed_order_lines(raw_orders).agg(
        F.count(F.lit(1)).alias("initial_records"),
        F.count_if(reject_reason(as_of).isNull()).alias("final_records"),
    )
    out = cust.select(F.lit("customers").alias("dataset"), "*").unionByName(
        orders.select(F.lit("orders").alias("dataset"), "*")
    )
    return out.select(
        "dataset",
        "initial_records",
        "final_records",
        (F.col("initial_records") - F.col("final_records")).alias("records_removed"),
        F.current_timestamp().alias("cleaning_timestamp"),
    )


def extract_quality(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per order extract: lines received, lines kept, and lines dropped by each reason.

    One pass over the typed lines, grouped by source file; a re-delivered
    extract counts its repeated lines again, as cleaning does.
    """
    typed = typed_order_lines(raw).withColumn("reason", reject_reason(as_of))
    aggs = [
        F.count(F.lit(1)).alias("lines_in"),
        F.count_if(F.col("reason").isNull()).alias("lines_kept"),
    ] + [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return typed.groupBy("source_file").agg(*aggs).orderBy("source_file")


def cleaning_stats_from(raw_customers: DataFrame, raw_orders: DataFrame, checks: DataFrame) -> DataFrame:
    """Cleaning statistics from the raw tables and the stored checks, which counted the cleaned rows already."""
    parts = [
        raw.agg(F.count(F.lit(1)).alias("initial_records"))
        .crossJoin(checks.where(F.col("dataset") == name).agg(F.max("total_records").alias("final_records")))
        .select(F.lit(name).alias("dataset"), "*")
        for name, raw in (("customers", raw_customers), ("orders", raw_orders))
    ]
    out = parts[0].unionByName(parts[1])
    return out.select(
        "dataset",
        "initial_records",
        "final_records",
        (F.col("initial_records") - F.col("final_records")).alias("records_removed"),
        F.current_timestamp().alias("cleaning_timestamp"),
    )


def with_extra_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn the carried extra source columns into columns of their own, null where a row's file lacks them.

    A name that ``df`` has already gets the ending ``_source``.
    """
    taken = set(df.columns)

    def value(name: str) -> Column:
        return F.get("extra_values", F.array_position("extra_names", F.lit(name)).cast("int") - 1)

    added = {f"{name}_source" if name in taken else name: value(name) for name in names}
    return df.withColumns(added).drop(*EXTRA_FIELDS)


def extra_column_names(raw: DataFrame) -> list[str]:
    """The different extra source columns of a table, as many as its files' headers name."""
    if "extra_names" not in raw.columns:
        return []
    return sorted(r[0] for r in raw.select(F.explode("extra_names")).distinct().collect())


def title_case_names(raw: DataFrame) -> DataFrame:
    """Stripped, title-cased customer names, one row per file position."""
    return raw.select(
        "source_file", "line_number", title_case(strip_ws(F.col("customer_name"))).alias("customer_name")
    ).dropDuplicates(["source_file", "line_number"])


def region_standardize(raw: DataFrame) -> DataFrame:
    """Sales region of every raw customer row, one row per file position."""
    return raw.select("source_file", "line_number", standardize_region(F.col("region")).alias("region")).dropDuplicates(
        ["source_file", "line_number"]
    )


def normalize_phone(raw: DataFrame) -> DataFrame:
    """Digits-only phones of raw order lines and whether they have exactly ten digits."""
    phone = digits_only(F.col("mobile_number"))
    return raw.select(
        "source_file",
        "record_index",
        phone.alias("mobile_number"),
        phone.rlike(TEN_DIGITS).alias("ten_digits"),
    ).dropDuplicates(["source_file", "record_index"])


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Exact decimals parsed from raw unit counts and order totals."""
    return raw.select(
        "source_file",
        "record_index",
        parse_decimal(F.col("sku_count")).alias("sku_count"),
        parse_decimal(F.col("total_amount")).alias("total_amount"),
    ).dropDuplicates(["source_file", "record_index"])


def coerce_timestamp(raw: DataFrame) -> DataFrame:
    """UTC instants parsed from raw order times."""
    return raw.select(
        "source_file", "record_index", parse_utc_timestamp(F.col("order_date_time")).alias("order_date_time")
    ).dropDuplicates(["source_file", "record_index"])
