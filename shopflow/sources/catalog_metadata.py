"""Descriptive metadata of the layered tables: comments and tags.

Tags are string key/value pairs: every table carries domain, layer, pii,
update_frequency and data_type; personal-data columns carry pii and
pii_type. The values are this platform's own classification.
"""

LAYER_DESCRIPTIONS = {
    "bronze": "Raw daily extract of the shop database",
    "silver": "Cleaned current rows, one per key",
    "gold": "Monthly sales mart for reporting",
    "ops": "Operations log of the daily load",
}

TABLE_COMMENTS = {
    ("bronze", "categories"): "Raw product categories as extracted",
    ("bronze", "suppliers"): "Raw suppliers as extracted",
    ("bronze", "shippers"): "Raw shipping companies as extracted",
    ("bronze", "employees"): "Raw staff records as extracted; contains personal data",
    ("bronze", "products"): "Raw product catalogue with stock figures",
    ("bronze", "customers"): "Raw customer master; contains personal data",
    ("bronze", "orders"): "Raw sales order headers",
    ("bronze", "order_details"): "Raw sales order lines",
    ("silver", "customers"): "Cleaned customer master, one row per customer",
    ("silver", "orders"): "Cleaned sales order headers, one row per order",
    ("silver", "order_details"): "Cleaned sales order lines with exact line totals",
    ("silver", "products"): "Cleaned product catalogue with decimal prices",
    ("silver", "categories"): "Cleaned product categories, one row per category",
    ("gold", "sales_by_product"): "Monthly sales, quantity and lines per product",
    ("gold", "sales_by_customer"): "Monthly sales, lines and mean line value per customer",
    ("gold", "sales_by_category"): "Monthly sales, quantity and lines per category",
    ("gold", "order_summary"): "Daily sales, lines and mean line value",
    ("ops", "ingestion_log"): "Rows landed per table and load",
    ("ops", "dq_results"): "Data quality rule results per run",
    ("ops", "job_runs"): "Start, end and status of each pipeline stage",
    ("ops", "table_lineage"): "Source and target tables of each pipeline write",
}

SALES_TABLES = {"orders", "order_details", "sales_by_product", "sales_by_customer",
                "sales_by_category", "order_summary"}
PERSONAL_TABLES = {("bronze", "customers"), ("silver", "customers"), ("bronze", "employees")}
LAYER_DATA_TYPE = {"bronze": "raw", "silver": "cleansed", "gold": "aggregate", "ops": "log"}

# Personal-data columns and their kind.
PII_COLUMNS = {
    ("bronze", "customers"): {"contact_name": "name", "address": "address", "phone": "phone",
                              "fax": "phone"},
    ("silver", "customers"): {"contact_name": "name", "address": "address", "phone": "phone",
                              "fax": "phone"},
    ("bronze", "employees"): {"birth_date": "date_of_birth", "address": "address",
                              "home_phone": "phone", "notes": "free_text"},
}


def table_tags(layer: str, table: str) -> dict[str, str]:
    domain = ("sales" if table in SALES_TABLES else "operations" if layer == "ops"
              else "customer" if table == "customers" else "staff" if table == "employees"
              else "catalog")
    return {
        "domain": domain,
        "layer": layer,
        "pii": "true" if (layer, table) in PERSONAL_TABLES else "false",
        "update_frequency": "per_run" if layer == "ops" else "daily",
        "data_type": LAYER_DATA_TYPE[layer],
    }
