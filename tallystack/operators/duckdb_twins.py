"""DuckDB SQL that states what the queries return, for cross-engine tests.

Each constant is one SQL statement over the raw tables registered as views
under their own names (``customer_rows``, ``order_records``). The cleaning
rules are written once as common table expressions and shared. The SQL
follows the same rules as the Spark code but through a different engine's
functions, so agreement checks both.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-11-07 00:00:00'"

# White space as Unicode defines it (tab to carriage return, NEL, separators).
_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    pieces = f"regexp_extract_all({x}, '[{_CASED}]*[^{_CASED}]|[{_CASED}]+')"
    return f"array_to_string(list_transform({pieces}, lambda p: upper(left(p, 1)) || lower(substr(p, 2))), '')"


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^\\p{{Nd}}]', '', 'g')"


def number(x: str) -> str:
    s = strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END"
    )


def instant(x: str) -> str:
    s = strip(x)
    layout = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)? ?(Z|[+-][0-9]{2}:?[0-9]{2})?"
    return (
        f"CASE WHEN regexp_full_match({s}, '{layout}') "
        f"THEN timezone('UTC', TRY_CAST(regexp_replace({s}, ' ([Z+-])', '\\1') AS TIMESTAMPTZ)) END"
    )


def region(x: str) -> str:
    t = title(strip(x))
    return f"CASE WHEN {t} IN ('North', 'South', 'East', 'West') THEN {t} ELSE 'Unknown' END"


CLEAN_CUSTOMERS_CTE = f"""
clean_customers AS (
  SELECT customer_id, customer_name, mobile_number, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_number) AS rn FROM (
      SELECT {strip('customer_id')} AS customer_id,
             {title(strip('customer_name'))} AS customer_name,
             {digits('mobile_number')} AS mobile_number,
             {region('region')} AS region,
             source_file, line_number
      FROM customer_rows
      WHERE customer_id IS NOT NULL AND mobile_number IS NOT NULL))
  WHERE rn = 1)"""

TYPED_ORDERS_CTE = f"""
typed_orders AS (
  SELECT {strip('order_id')} AS order_id,
         {digits('mobile_number')} AS mobile_number,
         {instant('order_date_time')} AS order_date_time,
         {strip('sku_id')} AS sku_id,
         {number('sku_count')} AS sku_count,
         {number('total_amount')} AS total_amount,
         source_file, record_index,
         (order_id IS NULL OR mobile_number IS NULL OR order_date_time IS NULL) AS missing_key
  FROM order_records)"""

CLEAN_ORDERS_CTE = f"""
clean_orders AS (
  SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, source_file, record_index
  FROM typed_orders
  WHERE NOT missing_key AND sku_count > 0 AND total_amount > 0
    AND order_date_time IS NOT NULL AND order_date_time <= {AS_OF})"""

SILVER_CUSTOMERS_CTE = """
silver_customers AS (
  SELECT customer_id, customer_name, mobile_number, region,
         CAST(length(customer_name) AS INTEGER) AS name_length,
         CAST(len(regexp_extract_all(customer_name, '[^\\t\\n\\x0b\\f\\r\\x{85}\\p{Z}]+')) AS INTEGER) AS word_count,
         CASE region WHEN 'North' THEN 'Northern' WHEN 'South' THEN 'Southern' WHEN 'East' THEN 'Eastern'
                     WHEN 'West' THEN 'Western' WHEN 'Unknown' THEN 'Other' END AS region_group
  FROM clean_customers)"""

SILVER_ORDERS_CTE = """
silver_orders AS (
  SELECT o.order_id, o.mobile_number, o.order_date_time, o.sku_id, o.sku_count, o.total_amount,
         CAST(o.order_date_time AS DATE) AS order_date,
         CAST(year(o.order_date_time) AS INTEGER) AS order_year,
         CAST(month(o.order_date_time) AS INTEGER) AS order_month,
         CAST(quarter(o.order_date_time) AS INTEGER) AS order_quarter,
         CAST(day(o.order_date_time) AS INTEGER) AS order_day,
         dayname(o.order_date_time) AS order_day_of_week,
         CAST(hour(o.order_date_time) AS INTEGER) AS order_hour,
         CAST(weekofyear(o.order_date_time) AS INTEGER) AS order_week,
         CAST(o.total_amount AS DOUBLE) / CAST(o.sku_count AS DOUBLE) AS avg_item_price,
         CASE WHEN o.total_amount >= 1000 THEN 'VIP' WHEN o.total_amount >= 500 THEN 'Large'
              WHEN o.total_amount >= 100 THEN 'Medium' WHEN o.total_amount >= 0 THEN 'Small' END AS order_size_category,
         CASE WHEN hour(o.order_date_time) >= 18 THEN 'Evening' WHEN hour(o.order_date_time) >= 12 THEN 'Afternoon'
              WHEN hour(o.order_date_time) >= 6 THEN 'Morning' ELSE 'Night' END AS time_of_day,
         c.customer_id, c.customer_name, c.region, c.region_group
  FROM clean_orders o LEFT JOIN silver_customers c ON o.mobile_number = c.mobile_number)"""

_BASE = [CLEAN_CUSTOMERS_CTE, TYPED_ORDERS_CTE, CLEAN_ORDERS_CTE, SILVER_CUSTOMERS_CTE, SILVER_ORDERS_CTE]


def with_base(body: str, *extra: str) -> str:
    ctes = ",".join(_BASE + list(extra))
    return f"WITH {ctes}\n{body}"


CLEAN_CUSTOMERS_SQL = with_base("SELECT * FROM clean_customers")
CLEAN_ORDERS_SQL = with_base("SELECT * FROM clean_orders")

DEDUP_KEEP_FIRST_SQL = f"""
SELECT customer_id, arg_min(source_file, (source_file, line_number)) AS source_file,
       arg_min(line_number, (source_file, line_number)) AS line_number
FROM (SELECT {strip('customer_id')} AS customer_id, source_file, line_number FROM customer_rows
      WHERE customer_id IS NOT NULL AND mobile_number IS NOT NULL)
GROUP BY customer_id"""

TITLE_CASE_NAMES_SQL = f"""
SELECT DISTINCT source_file, line_number, {title(strip('customer_name'))} AS customer_name FROM customer_rows"""

REGION_STANDARDIZE_SQL = f"""
SELECT DISTINCT source_file, line_number, {region('region')} AS region FROM customer_rows"""

NORMALIZE_PHONE_SQL = f"""
SELECT DISTINCT source_file, record_index, {digits('mobile_number')} AS mobile_number,
       regexp_full_match({digits('mobile_number')}, '\\p{{Nd}}{{10}}') AS ten_digits
FROM order_records"""

COERCE_NUMERIC_SQL = f"""
SELECT DISTINCT source_file, record_index, {number('sku_count')} AS sku_count, {number('total_amount')} AS total_amount
FROM order_records"""

COERCE_TIMESTAMP_SQL = f"""
SELECT DISTINCT source_file, record_index, {instant('order_date_time')} AS order_date_time FROM order_records"""

ORDER_LINE_REJECTS_SQL = with_base(f"""
SELECT source_file, record_index, reason FROM (
  SELECT source_file, record_index,
         CASE WHEN missing_key THEN 'missing_key'
              WHEN sku_count IS NULL OR sku_count <= 0 THEN 'bad_count'
              WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_amount'
              WHEN order_date_time IS NULL THEN 'bad_time'
              WHEN order_date_time > {AS_OF} THEN 'future' END AS reason
  FROM typed_orders) WHERE reason IS NOT NULL""")

NAME_FEATURES_SQL = with_base("SELECT customer_id, name_length, word_count FROM silver_customers")
REGION_GROUP_SQL = with_base("SELECT customer_id, region, region_group FROM silver_customers")

CALENDAR_FEATURES_SQL = with_base("""
SELECT DISTINCT o.source_file, o.record_index, s.order_date, s.order_year, s.order_month, s.order_quarter, s.order_day,
       s.order_day_of_week, s.order_hour, s.order_week
FROM clean_orders o, LATERAL (SELECT CAST(o.order_date_time AS DATE) AS order_date,
       CAST(year(o.order_date_time) AS INTEGER) AS order_year, CAST(month(o.order_date_time) AS INTEGER) AS order_month,
       CAST(quarter(o.order_date_time) AS INTEGER) AS order_quarter, CAST(day(o.order_date_time) AS INTEGER) AS order_day,
       dayname(o.order_date_time) AS order_day_of_week, CAST(hour(o.order_date_time) AS INTEGER) AS order_hour,
       CAST(weekofyear(o.order_date_time) AS INTEGER) AS order_week) s""")

ORDER_SIZE_CATEGORY_SQL = with_base("""
SELECT DISTINCT source_file, record_index,
       CASE WHEN total_amount >= 1000 THEN 'VIP' WHEN total_amount >= 500 THEN 'Large'
            WHEN total_amount >= 100 THEN 'Medium' WHEN total_amount >= 0 THEN 'Small' END AS order_size_category,
       CAST(total_amount AS DOUBLE) / CAST(sku_count AS DOUBLE) AS avg_item_price
FROM clean_orders""")

TIME_OF_DAY_SQL = with_base("""
SELECT DISTINCT source_file, record_index,
       CASE WHEN hour(order_date_time) >= 18 THEN 'Evening' WHEN hour(order_date_time) >= 12 THEN 'Afternoon'
            WHEN hour(order_date_time) >= 6 THEN 'Morning' ELSE 'Night' END AS time_of_day
FROM clean_orders""")

JOIN_ORDERS_CUSTOMERS_SQL = with_base("""
SELECT o.source_file, o.record_index, o.mobile_number, c.customer_id, c.customer_name, c.region
FROM clean_orders o LEFT JOIN clean_customers c ON o.mobile_number = c.mobile_number""")

ORDERS_CUSTOMERS_BLANK_AS_NULL_SQL = with_base("""
SELECT o.source_file, o.record_index, o.mobile_number, c.customer_id, c.customer_name, c.region
FROM clean_orders o LEFT JOIN clean_customers c ON o.mobile_number = c.mobile_number AND o.mobile_number <> ''""")

REPEAT_CUSTOMERS_SQL = with_base("""
SELECT c.customer_name, p.number_of_orders
FROM (SELECT mobile_number, COUNT(DISTINCT order_id) AS number_of_orders FROM silver_orders
      GROUP BY mobile_number HAVING COUNT(DISTINCT order_id) > 1) p
LEFT JOIN clean_customers c ON p.mobile_number = c.mobile_number
ORDER BY p.number_of_orders DESC""")

MONTHLY_TRENDS_SQL = with_base("""
SELECT strftime(order_date_time, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS total_orders,
       SUM(total_amount) AS total_revenue
FROM silver_orders GROUP BY 1 ORDER BY 1""")

REGIONAL_REVENUE_SQL = with_base("""
SELECT region, SUM(total_amount) AS regional_revenue FROM silver_orders
WHERE region IS NOT NULL GROUP BY region ORDER BY regional_revenue DESC""")

TOP_PHONES_CTE = """
top_phones AS (
  SELECT mobile_number, SUM(total_amount) AS recent_spend FROM silver_orders
  WHERE order_date_time >= (SELECT max(order_date_time) FROM silver_orders) - INTERVAL 30 DAY
  GROUP BY mobile_number ORDER BY recent_spend DESC, mobile_number LIMIT 10)"""

TOP_CUSTOMERS_30D_SQL = with_base("""
SELECT c.customer_name, t.recent_spend FROM top_phones t
LEFT JOIN clean_customers c ON t.mobile_number = c.mobile_number
ORDER BY t.recent_spend DESC""", TOP_PHONES_CTE)

KPI_SUMMARY_SQL = with_base("""
SELECT kpi, records_count, records_count > 0 AS data_available FROM (
  SELECT 'repeat_customers' AS kpi, COUNT(*) AS records_count FROM (
     SELECT c.customer_name FROM (SELECT mobile_number FROM silver_orders GROUP BY mobile_number
                                  HAVING COUNT(DISTINCT order_id) > 1) p
     LEFT JOIN clean_customers c ON p.mobile_number = c.mobile_number)
  UNION ALL SELECT 'monthly_trends', COUNT(DISTINCT strftime(order_date_time, '%Y-%m')) FROM silver_orders
  UNION ALL SELECT 'regional_revenue', COUNT(DISTINCT region) FROM silver_orders
  UNION ALL SELECT 'top_customers_30d', COUNT(*) FROM top_phones t LEFT JOIN clean_customers c
            ON t.mobile_number = c.mobile_number)""", TOP_PHONES_CTE)

REVENUE_ORDER_GRAIN_SQL = with_base("""
SELECT strftime(t, '%Y-%m') AS month, COUNT(*) AS total_orders, SUM(total) AS total_revenue FROM (
  SELECT order_id, min(order_date_time) AS t, max(total_amount) AS total FROM clean_orders GROUP BY order_id)
GROUP BY 1 ORDER BY 1""")

SQL_REPEAT_CUSTOMERS_SQL = with_base("""
SELECT customer_name, placed AS number_of_orders
FROM clean_customers NATURAL JOIN (
  SELECT mobile_number, len(list_distinct(list(order_id))) AS placed FROM clean_orders GROUP BY ALL)
WHERE placed > 1""")

SQL_MONTHLY_TRENDS_SQL = MONTHLY_TRENDS_SQL

# A phone that k customers hold has each of its lines k times in the silver table, so each of them is credited k times its sum.
HELD_SPEND_CTE = """
spend AS (SELECT mobile_number, SUM(total_amount) AS spent, SUM(total_amount) FILTER (order_date_time >= {since}) AS recent
          FROM clean_orders GROUP BY ALL),
held AS (SELECT *, COUNT(*) OVER (PARTITION BY mobile_number) AS holders FROM clean_customers NATURAL JOIN spend)""".format(since=f"{AS_OF} - INTERVAL 30 DAY")

SQL_REGIONAL_REVENUE_SQL = with_base("""
SELECT region, SUM(spent * holders) AS regional_revenue FROM held GROUP BY ALL""", HELD_SPEND_CTE)

SQL_TOP_CUSTOMERS_30D_SQL = with_base("""
SELECT customer_name, recent * holders AS recent_spend FROM held
WHERE recent IS NOT NULL
QUALIFY row_number() OVER (ORDER BY recent * holders DESC, customer_id) <= 10""", HELD_SPEND_CTE)

LIFETIME_CTE = """
lifetime AS (
  SELECT mobile_number, SUM(total_amount) AS total_spent, avg(CAST(total_amount AS DOUBLE)) AS avg_order_value,
         COUNT(*) AS order_count, min(order_date_time) AS first_order, max(order_date_time) AS last_order,
         CAST(date_sub('day', min(order_date_time), max(order_date_time)) AS INTEGER) AS customer_lifetime_days
  FROM silver_orders GROUP BY mobile_number)"""

CUSTOMER_LIFETIME_SQL = with_base("SELECT * FROM lifetime", LIFETIME_CTE)

CUSTOMER_SEGMENTATION_SQL = with_base("""
SELECT l.*, CASE WHEN CAST(l.total_spent AS DOUBLE) >= q.p80 THEN 'VIP'
                 WHEN CAST(l.total_spent AS DOUBLE) >= q.p50 THEN 'Regular'
                 WHEN CAST(l.total_spent AS DOUBLE) >= q.p20 THEN 'Occasional' ELSE 'New' END AS segment,
       c.customer_name, c.region
FROM lifetime l
CROSS JOIN (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.2) AS p20,
                   quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS p50,
                   quantile_cont(CAST(total_spent AS DOUBLE), 0.8) AS p80 FROM lifetime) q
LEFT JOIN clean_customers c ON l.mobile_number = c.mobile_number""", LIFETIME_CTE)

PRODUCT_ANALYSIS_SQL = with_base("""
SELECT sku_id, COUNT(*) AS orders_count, SUM(sku_count) AS total_units_sold, SUM(total_amount) AS total_revenue,
       CAST(SUM(total_amount) AS DOUBLE) / CAST(SUM(sku_count) AS DOUBLE) AS avg_revenue_per_unit
FROM silver_orders GROUP BY sku_id ORDER BY total_revenue DESC""")

SEASONAL_MONTH_SQL = with_base("""
SELECT CAST(month(order_date_time) AS INTEGER) AS month, COUNT(*) AS line_count, SUM(total_amount) AS total_revenue
FROM silver_orders GROUP BY 1 ORDER BY 1""")

SEASONAL_WEEKDAY_SQL = with_base("""
SELECT dayname(order_date_time) AS day_of_week, COUNT(*) AS line_count, SUM(total_amount) AS total_revenue
FROM silver_orders GROUP BY 1 ORDER BY 1""")

SEASONAL_HOUR_SQL = with_base("""
SELECT CAST(hour(order_date_time) AS INTEGER) AS hour_of_day, COUNT(*) AS line_count, SUM(total_amount) AS total_revenue
FROM silver_orders GROUP BY 1 ORDER BY 1""")

SEASONAL_BUNDLE_SQL = with_base("""
SELECT 'month' AS dimension, CAST(month(order_date_time) AS VARCHAR) AS bucket, COUNT(*) AS line_count,
       SUM(total_amount) AS total_revenue FROM silver_orders GROUP BY 2
UNION ALL
SELECT 'day_of_week', dayname(order_date_time), COUNT(*), SUM(total_amount) FROM silver_orders GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(order_date_time) AS VARCHAR), COUNT(*), SUM(total_amount) FROM silver_orders GROUP BY 2""")


def _check(dataset: str, name: str, count_expr: str, table: str, bad: str = "FAIL") -> str:
    return (
        f"SELECT '{dataset}' AS dataset, '{name}' AS \"check\", "
        f"CASE WHEN {count_expr} > 0 THEN '{bad}' ELSE 'PASS' END AS status, "
        f"CAST({count_expr} AS BIGINT) AS violation_count, COUNT(*) AS total_records FROM {table}"
    )


_C = "clean_customers"
_O = "clean_orders"
CUSTOMER_CHECKS = [
    _check("customers", "customer_id_completeness", "count_if(customer_id IS NULL)", _C),
    _check("customers", "customer_name_completeness", "count_if(customer_name IS NULL)", _C),
    _check("customers", "mobile_number_completeness", "count_if(mobile_number IS NULL)", _C),
    _check("customers", "region_completeness", "count_if(region IS NULL)", _C),
    _check("customers", "customer_id_uniqueness", "(COUNT(*) - COUNT(DISTINCT customer_id) - "
           "CASE WHEN count_if(customer_id IS NULL) > 0 THEN 1 ELSE 0 END)", _C),
    _check("customers", "mobile_format", "count_if(NOT coalesce(regexp_full_match(mobile_number, '\\p{Nd}{10}'), false))", _C),
    _check("customers", "region_validation",
           "count_if(NOT coalesce(region IN ('North', 'South', 'East', 'West', 'Unknown'), false))", _C),
]
ORDER_CHECKS = [
    _check("orders", "order_id_completeness", "count_if(order_id IS NULL)", _O),
    _check("orders", "mobile_number_completeness", "count_if(mobile_number IS NULL)", _O),
    _check("orders", "order_date_time_completeness", "count_if(order_date_time IS NULL)", _O),
    _check("orders", "total_amount_completeness", "count_if(total_amount IS NULL)", _O),
    _check("orders", "positive_amounts", "count_if(total_amount <= 0)", _O),
    _check("orders", "positive_counts", "count_if(sku_count <= 0)", _O),
    _check("orders", "date_validation", f"count_if(order_date_time > {AS_OF})", _O),
    _check("orders", "price_consistency",
           "count_if((sku_count > 0 AND (total_amount < 0.01 * sku_count OR total_amount > 10000 * sku_count)) "
           "OR (sku_count = 0 AND total_amount <> 0))", _O, bad="WARN"),
]

VALIDATE_CUSTOMERS_SQL = with_base("\nUNION ALL\n".join(CUSTOMER_CHECKS))
VALIDATE_ORDERS_SQL = with_base("\nUNION ALL\n".join(ORDER_CHECKS))
CHECK_COMPLETENESS_SQL = with_base("\nUNION ALL\n".join(CUSTOMER_CHECKS[:4] + ORDER_CHECKS[:4]))
CHECK_UNIQUE_SQL = with_base(CUSTOMER_CHECKS[4])
CHECK_PATTERN_SQL = with_base(CUSTOMER_CHECKS[5])
CHECK_DOMAIN_SQL = with_base(CUSTOMER_CHECKS[6])
CHECK_POSITIVE_SQL = with_base("\nUNION ALL\n".join(ORDER_CHECKS[4:6]))
CHECK_NOT_FUTURE_SQL = with_base(ORDER_CHECKS[6])
CHECK_RATIO_RANGE_SQL = with_base(ORDER_CHECKS[7])

CHECKS_CTE = "checks AS (" + "\nUNION ALL\n".join(CUSTOMER_CHECKS + ORDER_CHECKS) + ")"
PER_DATASET_CTE = """
per_dataset AS (
  SELECT dataset, CASE WHEN count_if(status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
         max(total_records) AS total_records, count_if(status = 'PASS') AS checks_passed, COUNT(*) AS total_checks,
         count_if(status = 'FAIL' AND ("check" LIKE '%_completeness' OR "check" = 'customer_id_uniqueness')) AS issues_count
  FROM checks GROUP BY dataset)"""

VALIDATION_SUMMARY_SQL = with_base("""
SELECT dataset, status, CAST(total_records AS BIGINT) AS total_records, CAST(checks_passed AS BIGINT) AS checks_passed,
       CAST(total_checks AS BIGINT) AS total_checks, CAST(issues_count AS BIGINT) AS issues_count FROM per_dataset
UNION ALL
SELECT 'overall', CASE WHEN count_if(status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END,
       CAST(SUM(total_records) AS BIGINT), CAST(SUM(checks_passed) AS BIGINT), CAST(SUM(total_checks) AS BIGINT),
       CAST(SUM(issues_count) AS BIGINT) FROM per_dataset""", CHECKS_CTE, PER_DATASET_CTE)

EXECUTIVE_SUMMARY_SQL = with_base("""
SELECT CAST(coalesce((SELECT SUM(total_revenue) FROM monthly), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(coalesce((SELECT SUM(total_orders) FROM monthly), 0) AS BIGINT) AS total_orders,
       (SELECT COUNT(*) FROM (SELECT c.customer_name FROM (SELECT mobile_number FROM silver_orders GROUP BY mobile_number
                               HAVING COUNT(DISTINCT order_id) > 1) p
                              LEFT JOIN clean_customers c ON p.mobile_number = c.mobile_number)) AS repeat_customers,
       (SELECT COUNT(DISTINCT region) FROM silver_orders) AS regions_covered""",
    """
monthly AS (SELECT strftime(order_date_time, '%Y-%m') AS month, COUNT(DISTINCT order_id) AS total_orders,
                   SUM(total_amount) AS total_revenue FROM silver_orders GROUP BY 1)""")

TOP_CUSTOMER_REGION_SHARE_SQL = with_base("""
SELECT region, COUNT(*) AS customers,
       CAST(round(CAST(COUNT(*) AS DECIMAL(20,0)) * 100 / (SUM(COUNT(*)) OVER ()), 1) AS DOUBLE) AS share_pct
FROM top_phones t JOIN clean_customers c ON t.mobile_number = c.mobile_number
GROUP BY region""", TOP_PHONES_CTE)

DASHBOARD_SERIES_SQL = with_base("""
SELECT 'monthly_revenue' AS panel, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position,
       month AS label, CAST(total_revenue AS DECIMAL(28,4)) AS value
FROM (SELECT strftime(order_date_time, '%Y-%m') AS month, SUM(total_amount) AS total_revenue FROM silver_orders GROUP BY 1)
UNION ALL
SELECT 'regional_revenue', CAST(row_number() OVER (ORDER BY regional_revenue DESC, region) AS INTEGER), region,
       CAST(regional_revenue AS DECIMAL(28,4))
FROM (SELECT region, SUM(total_amount) AS regional_revenue FROM silver_orders WHERE region IS NOT NULL GROUP BY region)
UNION ALL
SELECT 'top_customers', CAST(position AS INTEGER), customer_name, CAST(recent_spend AS DECIMAL(28,4)) FROM (
  SELECT c.customer_name, t.recent_spend,
         row_number() OVER (ORDER BY t.recent_spend DESC, t.mobile_number, c.customer_id) AS position
  FROM top_phones t LEFT JOIN clean_customers c ON t.mobile_number = c.mobile_number)
WHERE position <= 5""", TOP_PHONES_CTE)

EXTRACT_QUALITY_SQL = with_base(f"""
SELECT source_file, COUNT(*) AS lines_in, count_if(reason IS NULL) AS lines_kept,
       count_if(coalesce(reason = 'missing_key', false)) AS missing_key, count_if(coalesce(reason = 'bad_count', false)) AS bad_count,
       count_if(coalesce(reason = 'bad_amount', false)) AS bad_amount, count_if(coalesce(reason = 'bad_time', false)) AS bad_time,
       count_if(coalesce(reason = 'future', false)) AS future
FROM (SELECT source_file,
             CASE WHEN missing_key THEN 'missing_key'
                  WHEN sku_count IS NULL OR sku_count <= 0 THEN 'bad_count'
                  WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_amount'
                  WHEN order_date_time IS NULL THEN 'bad_time'
                  WHEN order_date_time > {AS_OF} THEN 'future' END AS reason
      FROM typed_orders)
GROUP BY source_file ORDER BY source_file""")
