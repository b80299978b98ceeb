"""Reference SQL (DuckDB) for the silver and gold jobs of the default load date."""

from shopflow.plans.sql_common import (SILVER_CATEGORIES, SILVER_CUSTOMERS, SILVER_DETAILS,
                                       SILVER_ORDERS, SILVER_PRODUCTS, exact_mean_sql)

_MEAN_LINE = exact_mean_sql("sum(d.line_total)", "count(*)")

CLEAN_CUSTOMERS_SQL = f"SELECT * FROM {SILVER_CUSTOMERS}"
CLEAN_ORDERS_SQL = f"SELECT * FROM {SILVER_ORDERS}"
CLEAN_ORDER_DETAILS_SQL = f"SELECT * FROM {SILVER_DETAILS}"
CLEAN_PRODUCTS_SQL = f"SELECT * FROM {SILVER_PRODUCTS}"
CLEAN_CATEGORIES_SQL = f"SELECT * FROM {SILVER_CATEGORIES}"

SALES_BY_PRODUCT_SQL = f"""
SELECT d.product_id, p.product_name, year(o.order_date) AS order_year, month(o.order_date) AS order_month,
       CAST(sum(d.line_total) AS DECIMAL(20,2)) AS total_sales, CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       count(*) AS order_count
FROM {SILVER_DETAILS} d JOIN {SILVER_PRODUCTS} p ON d.product_id = p.product_id
JOIN {SILVER_ORDERS} o ON d.order_id = o.order_id
GROUP BY ALL"""

SALES_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, c.company_name, c.country, year(o.order_date) AS order_year,
       month(o.order_date) AS order_month, CAST(sum(d.line_total) AS DECIMAL(20,2)) AS total_sales,
       count(*) AS order_count,
       {_MEAN_LINE} AS avg_order_value
FROM {SILVER_DETAILS} d JOIN {SILVER_ORDERS} o ON d.order_id = o.order_id
JOIN {SILVER_CUSTOMERS} c ON o.customer_id = c.customer_id
GROUP BY ALL"""

SALES_BY_CATEGORY_SQL = f"""
SELECT c.category_id, c.category_name, year(o.order_date) AS order_year, month(o.order_date) AS order_month,
       CAST(sum(d.line_total) AS DECIMAL(20,2)) AS total_sales, CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       count(*) AS order_count
FROM {SILVER_DETAILS} d JOIN {SILVER_PRODUCTS} p ON d.product_id = p.product_id
JOIN {SILVER_ORDERS} o ON d.order_id = o.order_id
JOIN {SILVER_CATEGORIES} c ON p.category_id = c.category_id
GROUP BY ALL"""

ORDER_SUMMARY_SQL = f"""
SELECT o.order_date, count(*) AS line_count, CAST(sum(d.line_total) AS DECIMAL(20,2)) AS total_sales,
       {_MEAN_LINE} AS avg_line_value
FROM {SILVER_ORDERS} o JOIN {SILVER_DETAILS} d ON o.order_id = d.order_id
GROUP BY ALL"""
