"""Store and admin query jobs over one load date's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import business as biz
from shopflow.plans.inputs import LoadInputs


def country_ranking(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Customer countries by sales (rounded after summing) and distinct orders."""
    i = LoadInputs(spark, root, load_date)
    return biz.country_ranking(i.orders("customer_id"), i.customers("country"),
                               i.details("unit_price", "quantity", "discount"))


def category_ranking(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Product categories by sales and quantity."""
    i = LoadInputs(spark, root, load_date)
    return biz.category_ranking(i.details("unit_price", "quantity", "discount"),
                                i.products("category_id"), i.categories("category_name"))


def top_customers(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                  n: int = 10) -> DataFrame:
    """The n (company name, country) groups with the highest sales."""
    i = LoadInputs(spark, root, load_date)
    return biz.top_customers(i.orders("customer_id"), i.customers("company_name", "country"),
                             i.details("unit_price", "quantity", "discount"), n)


def out_of_stock(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Active products with no stock, with category and supplier names."""
    i = LoadInputs(spark, root, load_date)
    return biz.out_of_stock(
        i.products("product_name", "category_id", "supplier_id", "units_in_stock", "discontinued"),
        i.categories("category_name"), i.suppliers("company_name"))


def search_products(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    category: str | None = None, search: str | None = None) -> DataFrame:
    """Catalogue search by exact category name and case-insensitive name fragment."""
    i = LoadInputs(spark, root, load_date)
    return biz.search_products(i.current("products"), i.current("categories", "category_name"),
                               i.current("suppliers", "company_name"), category, search)


def storefront(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
               category: str | None = None, search: str | None = None) -> DataFrame:
    """Active catalogue with an orderable flag."""
    i = LoadInputs(spark, root, load_date)
    return biz.storefront(i.current("products"), i.current("categories", "category_name"),
                          i.current("suppliers", "company_name"), category, search)


def lookup_customers(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     ids: Iterable[str] | None = None) -> DataFrame:
    """Customer profiles for ids as typed; by default the ids on current orders.

    Customer rows are restricted to the wanted ids before each customer's
    current row is picked (a filter on the key commutes with that choice).
    """
    from shopflow.operators.current import current_rows
    from shopflow.sources.schemas import STAMP_COLUMNS
    i = LoadInputs(spark, root, load_date)
    if ids is None:
        typed = i.current("orders", "customer_id").select(F.col("customer_id").alias("id"))
    else:
        typed = spark.createDataFrame([(x,) for x in ids], "id string")
    wanted = biz.normalised_ids(typed)
    rows = (i.bronze("customers").select(*biz.CUSTOMER_PROFILE, *STAMP_COLUMNS)
            .join(wanted, "customer_id", "left_semi"))
    return biz.lookup_customers(typed, current_rows(rows, "customers", load_date))


def order_history(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                  customer_id: str | None = None) -> DataFrame:
    """Orders with shipper, total and shipping status, newest id first."""
    i = LoadInputs(spark, root, load_date)
    return biz.order_history(
        i.current("orders", "customer_id", "order_date", "shipped_date", "ship_name", "ship_via"),
        i.current("order_details", "unit_price", "quantity", "discount"),
        i.current("shippers", "company_name"), customer_id)


def order_lines(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                order_id: int | None = None) -> DataFrame:
    """Line detail with product names and subtotals."""
    i = LoadInputs(spark, root, load_date)
    return biz.order_lines(i.current("order_details", "unit_price", "quantity", "discount"),
                           i.current("products", "product_name"), order_id)


def dashboard_kpis(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Active products, orders and reorder alerts in one row."""
    i = LoadInputs(spark, root, load_date)
    return biz.dashboard_kpis(
        i.current("products", "discontinued", "units_in_stock", "reorder_level"),
        i.current("orders", "order_id"))


def recent_orders(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                  n: int = 10) -> DataFrame:
    """The most recent orders by id with customer, date and total.

    The top n orders are found first; only their lines and customers are
    then de-duplicated (filtering on a key commutes with picking each key's
    current row), so the large tables are scanned once and never shuffled.
    """
    from shopflow.operators.current import current_rows
    from shopflow.sources.schemas import STAMP_COLUMNS
    i = LoadInputs(spark, root, load_date)
    top = (i.current("orders", "customer_id", "order_date")
           .orderBy(F.desc("order_id")).limit(n))
    ids = F.broadcast(top.select("order_id"))
    custs = F.broadcast(top.select("customer_id").where(F.col("customer_id").isNotNull()))
    lines = i.bronze("order_details").select(
        "order_id", "product_id", "unit_price", "quantity", "discount", *STAMP_COLUMNS)
    customers = i.bronze("customers").select("customer_id", "company_name", *STAMP_COLUMNS)
    return biz.recent_orders(
        top,
        current_rows(customers.join(custs, "customer_id", "left_semi"), "customers", load_date),
        current_rows(lines.join(ids, "order_id", "left_semi"), "order_details", load_date), n)


def reorder_alerts(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Active products at or below their reorder level, with a severity."""
    i = LoadInputs(spark, root, load_date)
    return biz.reorder_alerts(
        i.current("products", "product_name", "category_id", "units_in_stock", "reorder_level",
                  "discontinued"),
        i.current("categories", "category_name"))


def inventory_status(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Every product labelled discontinued, reorder or normal."""
    i = LoadInputs(spark, root, load_date)
    return biz.inventory_status(
        i.current("products", "product_name", "category_id", "units_in_stock", "units_on_order",
                  "reorder_level", "discontinued"),
        i.current("categories", "category_name"))


def employee_details(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     role: str = "staff") -> DataFrame:
    """Employee detail view, masked unless the viewer is an admin."""
    i = LoadInputs(spark, root, load_date)
    return biz.employee_details(i.current("employees", *biz.EMPLOYEE_DETAIL[1:]), role)


def employee_directory(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Staff directory by employee id."""
    i = LoadInputs(spark, root, load_date)
    return biz.employee_directory(i.current("employees", *biz.EMPLOYEE_DIRECTORY[1:]))


def category_list(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Category pick list by name (names as stored)."""
    i = LoadInputs(spark, root, load_date)
    return biz.pick_list(i.current("categories", "category_name"),
                         ["category_id", "category_name"], ["category_name", "category_id"])


def supplier_list(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Supplier pick list by company name."""
    i = LoadInputs(spark, root, load_date)
    return biz.pick_list(i.current("suppliers", "company_name"),
                         ["supplier_id", "company_name"], ["company_name", "supplier_id"])


def shipper_list(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Shipper pick list by id."""
    i = LoadInputs(spark, root, load_date)
    return biz.pick_list(i.current("shippers", "company_name"),
                         ["shipper_id", "company_name"], ["shipper_id"])
