"""Declared schemas of every input table. No input schema is inferred."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Load stamp that every landed extract carries.
STAMP_COLUMNS = ["_run_id", "_load_date", "_ingest_ts", "_source_system"]
_STAMP_DDL = "_run_id string, _load_date string, _ingest_ts timestamp, _source_system string"

SOURCE_DDL = {
    "categories": "category_id bigint, category_name string, description string, picture binary",
    "suppliers": (
        "supplier_id bigint, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string, homepage string"),
    "shippers": "shipper_id bigint, company_name string, phone string",
    "employees": (
        "employee_id bigint, last_name string, first_name string, title string, "
        "title_of_courtesy string, birth_date date, hire_date date, address string, city string, "
        "region string, postal_code string, country string, home_phone string, extension string, "
        "notes string, reports_to bigint, photo_path string"),
    "products": (
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, "
        "quantity_per_unit string, unit_price float, units_in_stock int, units_on_order int, "
        "reorder_level int, discontinued int"),
    "customers": (
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string"),
    "orders": (
        "order_id bigint, customer_id string, employee_id bigint, order_date date, "
        "required_date date, shipped_date date, ship_via bigint, freight float, ship_name string, "
        "ship_address string, ship_city string, ship_region string, ship_postal_code string, "
        "ship_country string"),
    "order_details": (
        "order_id bigint, product_id bigint, unit_price float, quantity int, discount float"),
}

# Source tables in landing order, and the primary key of each.
SOURCE_TABLES = ["categories", "suppliers", "shippers", "employees", "products",
                 "customers", "orders", "order_details"]
PRIMARY_KEYS = {
    "categories": ["category_id"],
    "suppliers": ["supplier_id"],
    "shippers": ["shipper_id"],
    "employees": ["employee_id"],
    "products": ["product_id"],
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_details": ["order_id", "product_id"],
}

SPANS_DDL = (
    "seq bigint, day string, trace_id string, span_id string, parent_span_id string, ts string, "
    "layer string, node string, kind string, detail string, tables array<string>, dur_ms double, "
    "status string, page string, method string")

SERVICE_MAP_DDL = "entry_type string, position int, entry_key string, entry_value string"

RUN_LOG_DDL = (
    "run_id string, entry_type string, job_name string, table_name string, "
    "start_time timestamp, end_time timestamp, status string, row_count bigint, "
    "load_date string, executed_by string, notebook_path string")

APP_REQUESTS_DDL = (
    "seq bigint, received_at timestamp, session_id string, request_type string, "
    "product struct<product_id:bigint, product_name:string, category_id:bigint, "
    "supplier_id:bigint, unit_price:double, quantity_per_unit:string, discontinued:int>, "
    "stock struct<product_id:bigint, adjustment:int>, "
    "employee struct<employee_id:bigint, first_name:string, last_name:string, title:string, "
    "title_of_courtesy:string, address:string, city:string, country:string, postal_code:string>, "
    "cart struct<action:string, product_id:bigint, unit_price:double, quantity:int>, "
    "checkout struct<customer_id:string, ship_name:string, ship_address:string, ship_city:string, "
    "ship_region:string, ship_postal_code:string, ship_country:string, ship_via:bigint, "
    "items:array<struct<product_id:bigint, unit_price:double, quantity:int>>>")

TABLE_DDL = {f"bronze_{name}": f"{ddl}, {_STAMP_DDL}" for name, ddl in SOURCE_DDL.items()}
TABLE_DDL.update({
    "spans": SPANS_DDL,
    "service_map": SERVICE_MAP_DDL,
    "run_log": RUN_LOG_DDL,
    "app_requests": APP_REQUESTS_DDL,
    "request_log": ("request_id bigint, finished_at timestamp, method string, path string, referer string, "
                    "trace_header string, status_code int, dur_ms double"),
    "statement_log": ("statement_id bigint, request_id bigint, finished_at timestamp, statement string, "
                      "dur_ms double, failed boolean"),
    "browser_events": "event_id bigint, client_id string, occurred_at timestamp, event_type string, path string",
    "screen_paths": "path_id bigint, nodes array<string>, tables array<string>",
})

# The tables of this project, in the order reports list them.
PROJECT_TABLES = [f"bronze_{name}" for name in sorted(SOURCE_TABLES)] + [
    "app_requests", "run_log", "service_map", "spans"]


def schema_of(table: str) -> StructType:
    """Declared schema of an input table."""
    return StructType.fromDDL(TABLE_DDL[table])


def source_schema(source: str) -> StructType:
    """Declared schema of a source extract without the load stamp."""
    return StructType.fromDDL(SOURCE_DDL[source])
