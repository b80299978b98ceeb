"""Building blocks of the reference SQL (DuckDB dialect) that tests run
over the source tables, registered as views under their table names."""

from __future__ import annotations

DEFAULT_LOAD_DATE_SQL = "'2026-01-12'"


def current_sql(table: str, keys: str, extra_order: str = "",
                load_date: str = DEFAULT_LOAD_DATE_SQL) -> str:
    """Current rows of one landed table: latest stamp per key, stamps dropped."""
    order = "_ingest_ts DESC, _run_id DESC" + (f", {extra_order}" if extra_order else "")
    return (
        f"(SELECT * EXCLUDE (_rn, _run_id, _load_date, _ingest_ts, _source_system) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _rn "
        f"FROM {table} WHERE _load_date = {load_date}) WHERE _rn = 1)")


CUR_CATEGORIES = current_sql("bronze_categories", "category_id")
CUR_SUPPLIERS = current_sql("bronze_suppliers", "supplier_id")
CUR_SHIPPERS = current_sql("bronze_shippers", "shipper_id")
CUR_EMPLOYEES = current_sql("bronze_employees", "employee_id")
CUR_PRODUCTS = current_sql("bronze_products", "product_id")
CUR_CUSTOMERS = current_sql("bronze_customers", "customer_id")
CUR_ORDERS = current_sql("bronze_orders", "order_id")
CUR_DETAILS = current_sql("bronze_order_details", "order_id, product_id",
                          "unit_price ASC, quantity ASC, discount ASC")

SILVER_CUSTOMERS = f"""(SELECT customer_id, trim(company_name, ' ') AS company_name,
  trim(contact_name, ' ') AS contact_name, contact_title, address, trim(city, ' ') AS city,
  coalesce(trim(region, ' '), 'N/A') AS region, coalesce(trim(postal_code, ' '), '') AS postal_code,
  trim(upper(country), ' ') AS country, phone, fax FROM {CUR_CUSTOMERS})"""

SILVER_ORDERS = f"""(SELECT order_id, customer_id, employee_id, order_date, required_date, shipped_date,
  ship_via, coalesce(CAST(freight AS DOUBLE), 0.0) AS freight, ship_name, ship_address, ship_city,
  ship_region, ship_postal_code, trim(upper(ship_country), ' ') AS ship_country FROM {CUR_ORDERS})"""

SILVER_DETAILS = f"""(SELECT order_id, product_id, unit_price, quantity, discount,
  CAST(unit_price * quantity * (1 - discount) AS DECIMAL(10,2)) AS line_total FROM (
  SELECT order_id, product_id, CAST(CAST(unit_price AS DOUBLE) AS DECIMAL(10,2)) AS unit_price, quantity,
         CAST(CAST(discount AS DOUBLE) AS DECIMAL(4,2)) AS discount FROM {CUR_DETAILS}))"""

SILVER_PRODUCTS = f"""(SELECT product_id, trim(product_name, ' ') AS product_name, supplier_id, category_id,
  quantity_per_unit, CAST(CAST(unit_price AS DOUBLE) AS DECIMAL(10,2)) AS unit_price,
  coalesce(units_in_stock, 0) AS units_in_stock, coalesce(units_on_order, 0) AS units_on_order,
  coalesce(reorder_level, 0) AS reorder_level, discontinued FROM {CUR_PRODUCTS})"""

SILVER_CATEGORIES = f"""(SELECT category_id, trim(category_name, ' ') AS category_name, description, picture
  FROM {CUR_CATEGORIES})"""


def exact_mean_sql(total: str, count: str, total_scale: int = 2, scale: int = 6,
                   precision: int = 14) -> str:
    """total / count rounded half away from zero, in integer arithmetic
    (DuckDB divides decimals in floating point)."""
    n = f"(CAST(({total}) * {10 ** total_scale} AS HUGEINT) * {10 ** (scale - total_scale)})"
    q = f"(sign({n}) * ((2 * abs({n}) + ({count})) // (2 * ({count}))))"
    return (f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{scale})) "
            f"/ {10 ** scale} AS DECIMAL({precision},{scale}))")
