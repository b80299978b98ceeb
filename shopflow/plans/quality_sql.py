"""Reference SQL (DuckDB) for the quality audits and run monitoring."""

from shopflow.plans.sql_common import (CUR_CATEGORIES, CUR_CUSTOMERS, CUR_DETAILS, CUR_EMPLOYEES,
                                       CUR_ORDERS, CUR_PRODUCTS, CUR_SHIPPERS, CUR_SUPPLIERS,
                                       SILVER_CUSTOMERS, SILVER_DETAILS, SILVER_ORDERS,
                                       SILVER_PRODUCTS)

_SOURCES = ["categories", "suppliers", "shippers", "employees", "products", "customers",
            "orders", "order_details"]
_KEYS = {"categories": "category_id", "suppliers": "supplier_id", "shippers": "shipper_id",
         "employees": "employee_id", "products": "product_id", "customers": "customer_id",
         "orders": "order_id", "order_details": "order_id, product_id"}

SILVER_QUALITY_CHECKS_SQL = f"""
SELECT 'null_check_company_name' AS rule_name, 'silver.customers' AS table_name,
       count(*) FILTER (WHERE company_name IS NULL) AS fail_count, 0::BIGINT AS threshold FROM {SILVER_CUSTOMERS}
UNION ALL SELECT 'dup_check_order_id', 'silver.orders', count(*) - count(DISTINCT order_id), 0 FROM {SILVER_ORDERS}
UNION ALL SELECT 'positive_unit_price', 'silver.order_details', count(*) FILTER (WHERE unit_price < 0), 0 FROM {SILVER_DETAILS}"""
SILVER_QUALITY_CHECKS_SQL = (f"SELECT *, CASE WHEN fail_count <= threshold THEN 'PASS' ELSE 'FAIL' END AS result "
                             f"FROM ({SILVER_QUALITY_CHECKS_SQL})")

LOAD_DATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS table_name, _load_date AS load_date, count(*) AS row_count FROM bronze_{s} GROUP BY _load_date"
    for s in _SOURCES)

_KEY_AUDITS = [
    f"SELECT 'bronze' AS layer, '{s}' AS table_name, count(*) AS total_rows, "
    f"count(DISTINCT ({_KEYS[s]})) AS unique_keys FROM bronze_{s} WHERE _load_date = '2026-01-12'"
    for s in _SOURCES] + [
    f"SELECT 'silver', '{s}', count(*), count(DISTINCT ({_KEYS[s]})) FROM {sql}"
    for s, sql in [("customers", SILVER_CUSTOMERS), ("orders", SILVER_ORDERS),
                   ("order_details", SILVER_DETAILS), ("products", SILVER_PRODUCTS)]]
PRIMARY_KEY_AUDIT_SQL = (
    "SELECT layer, table_name, total_rows, unique_keys, total_rows - unique_keys AS duplicate_rows, "
    "CASE WHEN total_rows - unique_keys > 0 THEN 'DUP' ELSE 'OK' END AS status FROM ("
    + " UNION ALL ".join(_KEY_AUDITS) + ")")

_CUR = {"categories": CUR_CATEGORIES, "suppliers": CUR_SUPPLIERS, "shippers": CUR_SHIPPERS,
        "employees": CUR_EMPLOYEES, "products": CUR_PRODUCTS, "customers": CUR_CUSTOMERS,
        "orders": CUR_ORDERS, "order_details": CUR_DETAILS}
_FKS = [("orders", "customer_id", "customers", "customer_id"),
        ("orders", "employee_id", "employees", "employee_id"),
        ("orders", "ship_via", "shippers", "shipper_id"),
        ("order_details", "order_id", "orders", "order_id"),
        ("order_details", "product_id", "products", "product_id"),
        ("products", "category_id", "categories", "category_id"),
        ("products", "supplier_id", "suppliers", "supplier_id"),
        ("employees", "reports_to", "employees", "employee_id")]
FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT x.{col}) AS orphan_values "
    f"FROM {_CUR[c]} x WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {k} FROM {_CUR[p]} WHERE {k} IS NOT NULL)"
    for c, col, p, k in _FKS)

_JOBS = "(SELECT * FROM run_log WHERE entry_type = 'job')"
_WINDOW = f"(SELECT * FROM {_JOBS} WHERE start_time >= TIMESTAMPTZ '2026-01-05 00:00:00+00')"

RECENT_RUNS_SQL = f"""
SELECT job_name, status, start_time, end_time, run_id FROM {_JOBS}
ORDER BY start_time DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 10"""

INGESTION_STATUS_SQL = """
SELECT table_name, row_count, epoch(end_time) - epoch(start_time) AS duration_sec, load_date, status
FROM run_log WHERE entry_type = 'ingest' AND load_date = '2026-01-12'"""

DAILY_RUN_SUMMARY_SQL = f"""
SELECT CAST(start_time AS DATE) AS run_date, job_name, status, count(*) AS run_count
FROM {_WINDOW} GROUP BY ALL"""

JOB_SUCCESS_RATE_SQL = f"""
SELECT total_runs, success_runs, rate AS success_rate, CASE WHEN rate >= 80 THEN 'PASS' ELSE 'WARN' END AS "check"
FROM (SELECT count(*) AS total_runs, count(*) FILTER (WHERE status = 'SUCCESS') AS success_runs,
             CASE WHEN count(*) > 0 THEN
               CAST(round(CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(38,6)) * 100 / count(*), 1) AS DOUBLE)
             END AS rate
      FROM {_WINDOW})"""
