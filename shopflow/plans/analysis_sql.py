"""Reference SQL (DuckDB) for the profiling and training-set jobs."""

from shopflow.plans.sales_sql import (SALES_BY_CATEGORY_SQL, SALES_BY_CUSTOMER_SQL,
                                      SALES_BY_PRODUCT_SQL)
from shopflow.plans.sql_common import SILVER_CATEGORIES, SILVER_PRODUCTS, exact_mean_sql

_BP = f"({SALES_BY_PRODUCT_SQL})"
_BC = f"({SALES_BY_CUSTOMER_SQL})"
_BK = f"({SALES_BY_CATEGORY_SQL})"

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count"
    for t in ["bronze_categories", "bronze_customers", "bronze_employees", "bronze_order_details",
              "bronze_orders", "bronze_products", "bronze_shippers", "bronze_suppliers",
              "app_requests", "run_log", "service_map", "spans"])

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM {_BP}"
    for c in ["total_sales", "total_quantity", "order_count"])

PERIOD_COVERAGE_SQL = f"""
SELECT min(make_date(order_year, order_month, 1)) AS min_date, max(make_date(order_year, order_month, 1)) AS max_date,
       count(DISTINCT product_name) AS product_count,
       count(DISTINCT CASE WHEN order_year IS NOT NULL AND order_month IS NOT NULL THEN (order_year, order_month) END) AS month_count
FROM {_BP}"""

PRODUCT_COVERAGE_SQL = f"""
SELECT product_name, count(*) AS month_count, CAST(sum(total_sales) AS DECIMAL(30,2)) AS lifetime_sales
FROM {_BP} GROUP BY product_name"""

NULL_ZERO_PROFILE_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE total_sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE total_sales = 0) AS zero_sales, count(*) FILTER (WHERE total_quantity IS NULL) AS null_qty,
       count(*) FILTER (WHERE order_count IS NULL) AS null_orders
FROM {_BP}"""

MONTHLY_TREND_SQL = f"""
SELECT order_year, order_month, make_date(order_year, order_month, 1) AS order_date,
       CAST(sum(total_sales) AS DECIMAL(30,2)) AS monthly_sales, CAST(sum(total_quantity) AS BIGINT) AS monthly_quantity,
       CAST(sum(order_count) AS BIGINT) AS monthly_orders
FROM {_BP} GROUP BY order_year, order_month"""

CATEGORY_TREND_SQL = f"""
SELECT category_id, category_name, order_year, order_month, make_date(order_year, order_month, 1) AS order_date,
       total_sales, total_quantity, order_count FROM {_BK}"""

PRODUCT_TOTALS_SQL = f"""
SELECT product_id, product_name, CAST(sum(total_sales) AS DECIMAL(30,2)) AS total_sales,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       {exact_mean_sql("sum(total_sales)", "count(*)", precision=24)} AS avg_monthly_sales
FROM {_BP} GROUP BY product_id, product_name"""

TOP_PRODUCT_TREND_SQL = f"""
SELECT product_id, product_name, order_year, order_month, make_date(order_year, order_month, 1) AS order_date,
       total_sales, total_quantity, order_count
FROM {_BP} WHERE product_name IN (
  SELECT product_name FROM ({PRODUCT_TOTALS_SQL}) ORDER BY total_sales DESC, product_id ASC LIMIT 10)"""

_M = ["total_sales", "total_quantity", "order_count"]
SALES_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN stddev_samp({a}::DOUBLE) = 0 OR stddev_samp({b}::DOUBLE) = 0 THEN NULL "
    f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) END AS corr "
    f"FROM {_BP} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in _M for b in _M)

SEASONALITY_SQL = f"""
SELECT order_month, avg(total_sales::DOUBLE) AS avg_sales, CAST(sum(total_sales) AS DECIMAL(30,2)) AS total_sales,
       count(*) AS data_points
FROM {_BP} GROUP BY order_month"""

CUSTOMER_TOTALS_SQL = f"""
SELECT company_name, country, CAST(sum(total_sales) AS DECIMAL(30,2)) AS total_sales,
       CAST(sum(order_count) AS BIGINT) AS total_orders, avg(avg_order_value::DOUBLE) AS avg_order_value
FROM {_BC} GROUP BY company_name, country"""

COUNTRY_SALES_SQL = f"""
SELECT country, CAST(sum(total_sales) AS DECIMAL(30,2)) AS total_sales, count(DISTINCT company_name) AS customer_count
FROM {_BC} GROUP BY country"""

ML_TRAINING_SET_SQL = f"""
SELECT make_date(b.order_year, b.order_month, 1) AS order_date, b.order_year, b.order_month, b.product_id,
       b.product_name, c.category_name, p.unit_price, b.total_quantity, b.order_count, b.total_sales
FROM {_BP} b LEFT JOIN {SILVER_PRODUCTS} p ON b.product_id = p.product_id
LEFT JOIN {SILVER_CATEGORIES} c ON p.category_id = c.category_id"""
