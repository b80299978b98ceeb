"""Reference SQL (DuckDB) for the store and admin queries of the default load date."""

from shopflow.plans.sql_common import (CUR_CATEGORIES, CUR_CUSTOMERS, CUR_DETAILS, CUR_EMPLOYEES,
                                       CUR_ORDERS, CUR_PRODUCTS, CUR_SHIPPERS, CUR_SUPPLIERS,
                                       SILVER_CATEGORIES, SILVER_CUSTOMERS, SILVER_DETAILS,
                                       SILVER_ORDERS, SILVER_PRODUCTS)

COUNTRY_RANKING_SQL = f"""
SELECT c.country, CAST(round(sum(d.unit_price * d.quantity * (1 - d.discount)), 2) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT o.order_id) AS order_count
FROM {SILVER_ORDERS} o JOIN {SILVER_CUSTOMERS} c ON o.customer_id = c.customer_id
JOIN {SILVER_DETAILS} d ON o.order_id = d.order_id
GROUP BY c.country"""

CATEGORY_RANKING_SQL = f"""
SELECT c.category_name, CAST(round(sum(d.unit_price * d.quantity * (1 - d.discount)), 2) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(d.quantity) AS BIGINT) AS total_quantity
FROM {SILVER_DETAILS} d JOIN {SILVER_PRODUCTS} p ON d.product_id = p.product_id
JOIN {SILVER_CATEGORIES} c ON p.category_id = c.category_id
GROUP BY c.category_name"""

TOP_CUSTOMERS_SQL = f"""
SELECT c.company_name, c.country, CAST(round(sum(d.unit_price * d.quantity * (1 - d.discount)), 2) AS DECIMAL(38,2)) AS total_sales
FROM {SILVER_ORDERS} o JOIN {SILVER_CUSTOMERS} c ON o.customer_id = c.customer_id
JOIN {SILVER_DETAILS} d ON o.order_id = d.order_id
GROUP BY c.company_name, c.country
ORDER BY total_sales DESC, c.company_name ASC NULLS LAST, c.country ASC NULLS LAST LIMIT 10"""

OUT_OF_STOCK_SQL = f"""
SELECT p.product_id, p.product_name, c.category_name, s.company_name AS supplier_name
FROM {SILVER_PRODUCTS} p JOIN {SILVER_CATEGORIES} c ON p.category_id = c.category_id
JOIN {CUR_SUPPLIERS} s ON p.supplier_id = s.supplier_id
WHERE p.units_in_stock = 0 AND p.discontinued = 0"""

SEARCH_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, CAST(p.unit_price AS DOUBLE) AS unit_price, p.units_in_stock,
       p.units_on_order, p.reorder_level, p.quantity_per_unit, p.discontinued, p.category_id,
       p.supplier_id, c.category_name, s.company_name AS supplier_name
FROM {CUR_PRODUCTS} p LEFT JOIN {CUR_CATEGORIES} c ON p.category_id = c.category_id
LEFT JOIN {CUR_SUPPLIERS} s ON p.supplier_id = s.supplier_id"""

STOREFRONT_SQL = f"""
SELECT *, coalesce(units_in_stock > 0, false) AS orderable FROM ({SEARCH_PRODUCTS_SQL})
WHERE discontinued = 0"""

# White space removed around typed ids: ASCII white space and separators,
# then the Unicode space characters (RE2 has no Unicode \\s).
_SPACE_CLASS = "[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

LOOKUP_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.company_name, c.contact_name, c.address, c.city, c.region, c.postal_code, c.country
FROM {CUR_CUSTOMERS} c
WHERE c.customer_id IN (
  SELECT upper(regexp_replace(customer_id, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g'))
  FROM {CUR_ORDERS} WHERE customer_id IS NOT NULL)"""

_ORDER_TOTALS = f"""(SELECT order_id, sum(CAST(unit_price AS DOUBLE) * quantity * (1 - CAST(discount AS DOUBLE))) AS total
  FROM {CUR_DETAILS} GROUP BY order_id)"""

ORDER_HISTORY_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.shipped_date, o.ship_name, s.company_name AS shipper_name,
       coalesce(t.total, 0.0) AS total, CASE WHEN o.shipped_date IS NOT NULL THEN 'shipped' ELSE 'processing' END AS status
FROM {CUR_ORDERS} o LEFT JOIN {_ORDER_TOTALS} t ON o.order_id = t.order_id
LEFT JOIN {CUR_SHIPPERS} s ON o.ship_via = s.shipper_id"""

ORDER_LINES_SQL = f"""
SELECT d.order_id, d.product_id, p.product_name, CAST(d.unit_price AS DOUBLE) AS unit_price, d.quantity,
       CAST(d.discount AS DOUBLE) AS discount,
       CAST(d.unit_price AS DOUBLE) * d.quantity * (1 - CAST(d.discount AS DOUBLE)) AS subtotal
FROM {CUR_DETAILS} d LEFT JOIN {CUR_PRODUCTS} p ON d.product_id = p.product_id"""

DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM {CUR_PRODUCTS} WHERE discontinued = 0) AS product_count,
       (SELECT count(*) FROM {CUR_ORDERS}) AS order_count,
       (SELECT count(*) FROM {CUR_PRODUCTS} WHERE discontinued = 0 AND units_in_stock <= reorder_level) AS alert_count"""

RECENT_ORDERS_SQL = f"""
SELECT o.order_id, c.company_name, o.order_date, coalesce(t.total, 0.0) AS total
FROM (SELECT * FROM {CUR_ORDERS} ORDER BY order_id DESC LIMIT 10) o
LEFT JOIN {CUR_CUSTOMERS} c ON o.customer_id = c.customer_id
LEFT JOIN {_ORDER_TOTALS} t ON o.order_id = t.order_id"""

REORDER_ALERTS_SQL = f"""
SELECT p.product_id, p.product_name, p.units_in_stock, p.reorder_level, c.category_name,
       CASE WHEN p.units_in_stock = 0 THEN 'danger' ELSE 'warning' END AS severity
FROM {CUR_PRODUCTS} p LEFT JOIN {CUR_CATEGORIES} c ON p.category_id = c.category_id
WHERE p.discontinued = 0 AND p.units_in_stock <= p.reorder_level"""

INVENTORY_STATUS_SQL = f"""
SELECT p.product_id, p.product_name, c.category_name, p.units_in_stock, p.units_on_order, p.reorder_level,
       CASE WHEN p.discontinued <> 0 THEN 'discontinued'
            WHEN coalesce(p.units_in_stock, 0) <= coalesce(p.reorder_level, 0) THEN 'reorder'
            ELSE 'normal' END AS status
FROM {CUR_PRODUCTS} p LEFT JOIN {CUR_CATEGORIES} c ON p.category_id = c.category_id"""

EMPLOYEE_DETAILS_SQL = f"""
SELECT employee_id, last_name, first_name, title, title_of_courtesy, '****-**-**' AS birth_date, hire_date,
       address, city, region, postal_code, country, '****' AS home_phone, extension, notes
FROM {CUR_EMPLOYEES}"""

EMPLOYEE_DIRECTORY_SQL = f"""
SELECT employee_id, last_name, first_name, title, title_of_courtesy, hire_date, city, country FROM {CUR_EMPLOYEES}"""

CATEGORY_LIST_SQL = f"SELECT category_id, category_name FROM {CUR_CATEGORIES}"
SUPPLIER_LIST_SQL = f"SELECT supplier_id, company_name FROM {CUR_SUPPLIERS}"
SHIPPER_LIST_SQL = f"SELECT shipper_id, company_name FROM {CUR_SHIPPERS}"
