"""One job per result: read the raw tables of a data folder and return a DataFrame.

Every job takes ``(spark, data_dir)`` and optional parameters, and returns a
lazy DataFrame over the whole tables; the caller decides whether to show,
count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.operators import affinity, clean, cohorts, enrich, forecast, history, identity, kpis, lifetime_value, metrics, phone_matches, quality, recommendations, reports, sql_kpis
from tallystack.plans import layers, warehouse
from tallystack.plans.inputs import Inputs
from tallystack.plans.store import RunStore
from tallystack.settings import DEFAULT_AS_OF, new_run_id, shared_dir, utc_instant
from tallystack.sources import landed
from tallystack.sources.tables import extra_fields

POSITION = ["source_file", "record_index"]
# Parts that the lines of one input split are dealt to where each position is looked up.
PARTS_PER_SPLIT = 8
# What the order-line checks look at.
CHECKED = ["order_id", "order_date_time", "sku_count", "total_amount"]

# --- cleaning -------------------------------------------------------------


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).clean_customers


def clean_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Inputs(spark, data_dir, as_of).clean_orders


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.customer_positions(Inputs(spark, data_dir).raw_customers)


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.title_case_names(Inputs(spark, data_dir).raw_customers)


def region_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.region_standardize(Inputs(spark, data_dir).raw_customers)


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_phone(Inputs(spark, data_dir).raw_orders)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.coerce_numeric(Inputs(spark, data_dir).raw_orders)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.coerce_timestamp(Inputs(spark, data_dir).raw_orders)


def order_line_rejects(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return clean.order_line_rejects(Inputs(spark, data_dir).raw_orders, as_of)


def cleaning_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return clean.cleaning_stats(i.raw_customers, i.raw_orders, as_of)


# --- enrichment and joins -------------------------------------------------


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.name_features(Inputs(spark, data_dir).clean_customers).select(
        "customer_id", "name_length", "word_count"
    )


def region_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.region_group(Inputs(spark, data_dir).clean_customers).select(
        "customer_id", "region", "region_group"
    )


def _distinct_lines(i: Inputs, *columns: str) -> DataFrame:
    """Cleaned order lines, one for each position in a file.

    The lines are dealt by position first: collecting the positions of a whole input split would take as much memory as
    its unpacked text.
    """
    lines = i.order_lines(*POSITION, *columns).select(*POSITION, *columns)
    return lines.repartition(PARTS_PER_SPLIT * lines.rdd.getNumPartitions(), *POSITION).dropDuplicates(POSITION)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _distinct_lines(Inputs(spark, data_dir), "order_date_time")
    return enrich.calendar_features(lines).select(*POSITION, *enrich.CALENDAR_COLUMNS)


def order_size_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _distinct_lines(Inputs(spark, data_dir), "sku_count", "total_amount")
    return enrich.order_size_category(lines).select(*POSITION, "order_size_category", "avg_item_price")


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _distinct_lines(Inputs(spark, data_dir), "order_date_time")
    return enrich.time_of_day(lines).select(*POSITION, "time_of_day")


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).silver_customers


def enrich_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Inputs(spark, data_dir, as_of).silver_orders


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return enrich.phone_join(i.order_lines(*POSITION), i.clean_customers)


def orders_customers_blank_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return enrich.phone_join(i.order_lines(*POSITION), i.clean_customers, blank_as_null=True)


# --- KPIs -----------------------------------------------------------------


def repeat_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return kpis.repeat_customers(i.order_lines("order_id"), i.clean_customers)


def monthly_trends(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return kpis.monthly_trends(Inputs(spark, data_dir, as_of).counted_lines("order_id", "order_date_time"))


def regional_revenue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return kpis.regional_revenue(Inputs(spark, data_dir, as_of).silver_lines("total_amount"))


def top_customers_30d(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return kpis.top_customers_30d(i.order_lines("order_date_time", "total_amount"), i.clean_customers, joined=False)


def _frame_kpis(i: Inputs) -> dict[str, DataFrame]:
    return kpis.all_kpis(i.kpi_lines, i.clean_customers)


def kpi_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return kpis.kpi_summary(_frame_kpis(Inputs(spark, data_dir, as_of, materialize=True)))


def revenue_order_grain(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return kpis.revenue_order_grain(Inputs(spark, data_dir, as_of).order_lines("order_id", "order_date_time", "total_amount"))


def monthly_distinct_orders_approx(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return kpis.monthly_distinct_orders_approx(Inputs(spark, data_dir, as_of).silver_lines("order_id", "order_date_time", "total_amount"))


def _sql(i: Inputs, name: str) -> DataFrame:
    """One SQL KPI over stored silver lines, so that sums per phone start before any shuffle, whatever join made the lines."""
    text = sql_kpis.SQL_KPIS[f"sql_{name}"]
    tables = {sql_kpis.SILVER_CUSTOMERS: i.clean_customers, sql_kpis.SILVER_ORDERS: i.kpi_lines}
    return sql_kpis.parameterized_sql(i.spark, text, {"as_of": i.as_of} if ":as_of" in text else None, tables)


def sql_repeat_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _sql(Inputs(spark, data_dir, as_of, materialize=True), "repeat_customers")


def sql_monthly_trends(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lines = Inputs(spark, data_dir, as_of).counted_lines("order_id", "order_date_time")
    return sql_kpis.parameterized_sql(spark, sql_kpis.SQL_KPIS["sql_monthly_trends"], None, {sql_kpis.SILVER_ORDERS: lines})


def sql_regional_revenue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _sql(Inputs(spark, data_dir, as_of, materialize=True), "regional_revenue")


def sql_top_customers_30d(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _sql(Inputs(spark, data_dir, as_of, materialize=True), "top_customers_30d")


# Revenue per region since a start date, with both bound as parameters.
REGION_REVENUE_SINCE_SQL = """
SELECT region, COUNT(DISTINCT order_id) AS orders, SUM(total_amount) AS revenue
FROM silver_orders
WHERE region IS NOT NULL AND order_date_time >= to_timestamp(:since)
  AND order_size_category = :size
GROUP BY region
ORDER BY revenue DESC, region
"""


def parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = REGION_REVENUE_SINCE_SQL,
    params: dict | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Caller SQL over the silver tables ``silver_customers`` and ``silver_orders``."""
    i = Inputs(spark, data_dir, as_of)
    tables = {sql_kpis.SILVER_CUSTOMERS: i.silver_customers, sql_kpis.SILVER_ORDERS: i.silver_orders}
    bound = params if params is not None else {"since": "2025-01-01 00:00:00", "size": "VIP"}
    return sql_kpis.parameterized_sql(spark, query, bound, tables)


# --- metrics --------------------------------------------------------------


def _lifetime(i: Inputs) -> DataFrame:
    return metrics.customer_lifetime(i.order_lines("order_date_time", "total_amount"), i.clean_customers)


def customer_lifetime(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _lifetime(Inputs(spark, data_dir, as_of))


def customer_segmentation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return metrics.customer_segmentation(_lifetime(i), i.clean_customers)


def customer_segmentation_approx(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return metrics.customer_segmentation_approx(_lifetime(i))


def product_analysis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.product_analysis(Inputs(spark, data_dir, as_of).silver_lines("sku_id", "sku_count", "total_amount"))


def seasonal_month(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.seasonal_month(Inputs(spark, data_dir, as_of).silver_lines("order_date_time", "total_amount"))


def seasonal_weekday(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.seasonal_weekday(Inputs(spark, data_dir, as_of).silver_lines("order_date_time", "total_amount"))


def seasonal_hour(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.seasonal_hour(Inputs(spark, data_dir, as_of).silver_lines("order_date_time", "total_amount"))


def seasonal_bundle(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return metrics.seasonal_bundle(Inputs(spark, data_dir, as_of).silver_lines("order_date_time", "total_amount"))


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, cutoff: str | None = None, horizon: int = lifetime_value.HORIZON_DAYS
) -> DataFrame:
    """Spend to expect of each phone in the ``horizon`` days after ``cutoff``, beside what it did spend.

    ``cutoff`` is a UTC text like ``as_of``, by default ``horizon`` days before it. With ``cutoff`` set to ``as_of`` the
    job predicts the coming days.
    """
    lines = Inputs(spark, data_dir, as_of).order_lines("order_id", "order_date_time", "total_amount")
    start = utc_instant(cutoff) if cutoff else utc_instant(as_of) - F.make_interval(days=F.lit(horizon))
    return lifetime_value.lifetime_value(lines, start, horizon)


def product_affinity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How often every two products were bought in one order, against chance."""
    return affinity.product_affinity(Inputs(spark, data_dir, as_of).order_lines("order_id", "sku_id"))


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, cutoff: str | None = None, offers: int = recommendations.OFFERS
) -> DataFrame:
    """New products to offer each phone, from what was bought before ``cutoff``, by default 90 days before ``as_of``."""
    start = utc_instant(cutoff) if cutoff else utc_instant(as_of) - F.make_interval(days=F.lit(90))
    return recommendations.recommendations(Inputs(spark, data_dir, as_of).order_lines("order_date_time", "sku_id"), start, offers)


def repeat_rate_by_cohort(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month of first order: how many phones started then, and the share that ordered again."""
    return cohorts.repeat_rate_by_cohort(Inputs(spark, data_dir, as_of).order_lines("order_id", "order_date_time"))


def late_arrival_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per arrival month: how many order lines arrived how many days after their order time."""
    return cohorts.late_arrival_profile(Inputs(spark, data_dir, as_of).order_lines("order_date_time", "file_modified_at"))


# --- quality --------------------------------------------------------------


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_customers(Inputs(spark, data_dir).clean_customers)


def validate_orders(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.validate_orders(Inputs(spark, data_dir, as_of).order_lines(*CHECKED), as_of)


def check_completeness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    c = quality.run_checks(i.clean_customers, "customers", [quality.completeness(f) for f in quality.CUSTOMER_REQUIRED])
    o = quality.run_checks(i.order_lines(*CHECKED), "orders", [quality.completeness(f) for f in quality.ORDER_REQUIRED])
    return c.unionByName(o)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_checks(Inputs(spark, data_dir).clean_customers, "customers", [quality.uniqueness("customer_id")])


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    check = quality.pattern("mobile_number", "mobile_format", clean.TEN_DIGITS)
    return quality.run_checks(Inputs(spark, data_dir).clean_customers, "customers", [check])


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    check = quality.domain("region", "region_validation", quality.ALLOWED_REGIONS)
    return quality.run_checks(Inputs(spark, data_dir).clean_customers, "customers", [check])


def check_positive(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    checks = [quality.positive("total_amount", "positive_amounts"), quality.positive("sku_count", "positive_counts")]
    return quality.run_checks(Inputs(spark, data_dir, as_of).order_lines("total_amount", "sku_count"), "orders", checks)


def check_not_future(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    check = quality.not_after("order_date_time", "date_validation", as_of)
    return quality.run_checks(Inputs(spark, data_dir, as_of).order_lines("order_date_time"), "orders", [check])


def check_ratio_range(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    check = quality.ratio_range("total_amount", "sku_count", "price_consistency")
    return quality.run_checks(Inputs(spark, data_dir, as_of).order_lines("total_amount", "sku_count"), "orders", [check])


def validation_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    checks = quality.validate_customers(i.clean_customers).unionByName(quality.validate_orders(i.order_lines(*CHECKED), as_of))
    return quality.validation_summary(checks)


# --- reports --------------------------------------------------------------


def _summary(k: dict[str, DataFrame]) -> DataFrame:
    return reports.executive_summary(k["monthly_trends"], k["repeat_customers"], k["regional_revenue"])


def executive_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _summary(_frame_kpis(Inputs(spark, data_dir, as_of, materialize=True)))


def report_lines(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    k = _frame_kpis(Inputs(spark, data_dir, as_of, materialize=True))
    return reports.ordered_report(reports.report_lines(_summary(k), k))


def report_json(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    k = _frame_kpis(Inputs(spark, data_dir, as_of, materialize=True))
    return reports.report_json(_summary(k), k)


def top_customer_region_share(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of)
    return reports.top_customer_region_share(
        kpis.top_customers_30d(i.order_lines("order_date_time", "total_amount"), i.clean_customers, keep_keys=True, joined=False)
    )


def dashboard_series(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir, as_of, materialize=True)
    top = kpis.top_customers_30d(i.kpi_lines, i.clean_customers, keep_keys=True)
    return reports.dashboard_series(kpis.monthly_trends(i.kpi_lines), kpis.regional_revenue(i.kpi_lines), top)



# --- stored runs ------------------------------------------------------------


def run_store(spark: SparkSession, root: str | None = None, run_id: str | None = None) -> RunStore:
    """A run store under ``root``, by default the ``runs`` folder of the shared checkpoint folder."""
    return RunStore(spark, root or f"{shared_dir(spark)}/runs", run_id or new_run_id())


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Parse the landed files into bronze tables; one outcome row per file."""
    run = layers.LayerRun(run_store(spark, root, run_id))
    _, report = layers.bronze_from_landed(run, Inputs(spark, data_dir).landed)
    return report.select("file_name", "file_kind", "status", "records")


def silver_build(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Store bronze from the raw tables, then build and store the silver layer."""
    i = Inputs(spark, data_dir, as_of)
    run = layers.LayerRun(run_store(spark, root, run_id), as_of)
    layers.run_layers(run, i.raw_customers, i.raw_orders, stop_after="silver")
    return layers.silver_report(run.store)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    with_metrics: bool = True,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Bronze and silver, then the gold layer; one row per gold dataset."""
    i = Inputs(spark, data_dir, as_of)
    run = layers.LayerRun(run_store(spark, root, run_id), as_of, with_metrics)
    layers.run_layers(run, i.raw_customers, i.raw_orders)
    return layers.gold_report(run.store)


def end_to_end_run(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """All three layers, each from the stored previous one, with SQL KPIs; one row per main dataset."""
    i = Inputs(spark, data_dir, as_of)
    run = layers.LayerRun(run_store(spark, root, run_id), as_of)
    layers.run_layers(run, i.raw_customers, i.raw_orders)
    return layers.run_report(run.store)


def landed_files_run(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """From landed CSV and XML files to the four KPIs, through stored bronze, silver and gold layers; one row per KPI row."""
    run = layers.LayerRun(run_store(spark, root, run_id), as_of, with_metrics=False)
    layers.run_landed_layers(run, Inputs(spark, data_dir, as_of).landed)
    return layers.kpi_rows(run.store)


def silver_extra_columns(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The source columns beyond the required ones of each record that cleaning keeps, with their values.

    ``landed_files_run`` stores the same values as columns of the silver tables.
    """
    files = Inputs(spark, data_dir, as_of).landed
    customers = clean.clean_customers(landed.csv_records(files).withColumnRenamed("file_name", "source_file"), keep_position=True)
    records = landed.xml_records(files).where("complete").withColumnRenamed("file_name", "source_file")
    orders = clean.clean_orders(records, as_of, ["source_file", "record_index", *extra_fields(records)])
    parts = [
        rows.select(F.lit(name).alias("dataset"), F.col("source_file").alias("file_name"), F.col(position).alias("position"), *extra_fields(rows))
        for name, rows, position in (("customers", customers, "line_number"), ("orders", orders, "record_index"))
    ]
    return parts[0].unionByName(parts[1])


def layer_restart(
    spark: SparkSession, data_dir: str, run_id: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Resume run ``run_id`` from its last committed layer; same rows as an uninterrupted run."""
    return end_to_end_run(spark, data_dir, as_of, root, run_id)


def sql_kpi_run(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Silver tables as SQL tables, the SQL KPIs, and their row-count reconciliation."""
    i = Inputs(spark, data_dir, as_of)
    run = layers.LayerRun(run_store(spark, root, run_id), as_of, with_metrics=False)
    layers.run_layers(run, i.raw_customers, i.raw_orders)
    return layers.sql_kpi_report(run.store)


# --- identity and forecasting ------------------------------------------------


def phone_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked directly or through chains of shared phones."""
    return identity.phone_identity_clusters(Inputs(spark, data_dir).raw_customers)


def customer_360(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per person behind the customer ids, with all their phones, orders and spend."""
    i = Inputs(spark, data_dir, as_of)
    return identity.customer_360(i.raw_customers, i.clean_customers, i.order_lines("order_id", "order_date_time", "total_amount"))


def customer_scd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer, with the extracts from and to which it was valid."""
    return history.customer_versions(Inputs(spark, data_dir).raw_customers)


def unmatched_phone_matches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Likely customer phones behind the order phones that no customer holds, with the spend at stake."""
    i = Inputs(spark, data_dir, as_of)
    return phone_matches.unmatched_phone_matches(i.order_lines("total_amount"), i.clean_customers)


def warehouse_star_build(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Store order lines, customer versions, products and days as a star schema; returns the order lines."""
    i = Inputs(spark, data_dir, as_of)
    return warehouse.build_star(run_store(spark, root, run_id), i.raw_customers, i.clean_orders)


def monthly_revenue_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Linear-trend revenue forecast for the months after the last complete one."""
    return forecast.monthly_revenue_forecast(
        kpis.monthly_trends(Inputs(spark, data_dir, as_of).silver_lines("order_id", "order_date_time", "total_amount")), horizon, as_of
    )


# --- landed files ------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the landed customer CSV files, values as written."""
    return landed.csv_scan(Inputs(spark, data_dir).landed)


def xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order element of the well-formed landed order XML files."""
    return landed.xml_scan(Inputs(spark, data_dir).landed)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required columns per landed file."""
    return landed.required_columns(Inputs(spark, data_dir).landed)


def forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Held-out error of the revenue forecast: fit without the last complete months, score on them."""
    return forecast.backtest(kpis.monthly_trends(Inputs(spark, data_dir, as_of).silver_lines("order_id", "order_date_time", "total_amount")), holdout, as_of)


def extract_quality(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per order extract: lines in, lines kept and lines dropped by each reason."""
    return clean.extract_quality(Inputs(spark, data_dir, as_of).raw_orders, as_of)
