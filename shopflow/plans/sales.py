"""Silver cleansing and gold mart jobs for one load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import cleanse, marts
from shopflow.plans.inputs import LoadInputs
from shopflow.session import finely_divided, written
from shopflow.sources.store import LayerStore


def _persist(spark: SparkSession, df: DataFrame, layer: str, name: str,
             store: LayerStore | None) -> DataFrame:
    return (store or LayerStore(spark)).write_snapshot(df, layer, name)


def clean_customers(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    store: LayerStore | None = None) -> DataFrame:
    """Silver customers: trimmed names, upper-case country, filled region."""
    return _persist(spark, LoadInputs(spark, root, load_date).customers(), "silver", "customers", store)


def clean_orders(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                 store: LayerStore | None = None) -> DataFrame:
    """Silver orders: freight as double (0 when missing), upper-case ship country."""
    return _persist(spark, LoadInputs(spark, root, load_date).orders(), "silver", "orders", store)


def clean_order_details(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                        store: LayerStore | None = None) -> DataFrame:
    """Silver order lines with exact decimal prices, discounts and line totals."""
    return _persist(spark, LoadInputs(spark, root, load_date).details(), "silver",
                    "order_details", store)


def quarantine_order_lines(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                           store: LayerStore | None = None) -> DataFrame:
    """Landed order lines that are kept out of the sales figures, with the reasons.

    Accepted lines go to the silver table order_lines_accepted, the others to
    order_lines_quarantined; together they are the landed rows.
    """
    store = store or LayerStore(spark)
    landed = LoadInputs(finely_divided(spark), root, load_date).bronze("order_details")
    lines = written(cleanse.split_order_details(landed, load_date), "split-order-lines", spark)
    store.write_snapshot(lines.where(F.size("reasons") == 0).drop("reasons"), "silver", "order_lines_accepted")
    kept_out = store.write_snapshot(lines.where(F.size("reasons") > 0), "silver", "order_lines_quarantined")
    return kept_out.select("order_id", "product_id", F.col("unit_price").cast("double").alias("unit_price"), "quantity",
                           F.col("discount").cast("double").alias("discount"), F.col("_run_id").alias("run_id"), "reasons")


def clean_products(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                   store: LayerStore | None = None) -> DataFrame:
    """Silver products: decimal price, zero-filled stock figures."""
    return _persist(spark, LoadInputs(spark, root, load_date).products(), "silver", "products", store)


def clean_categories(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     store: LayerStore | None = None) -> DataFrame:
    """Silver categories: one row per category id."""
    return _persist(spark, LoadInputs(spark, root, load_date).categories(), "silver",
                    "categories", store)


def sales_by_product_frame(inputs: LoadInputs) -> DataFrame:
    return marts.sales_by_product(inputs.details("quantity", "line_total"),
                                  inputs.products("product_name"),
                                  inputs.orders("order_date"))


def sales_by_customer_frame(inputs: LoadInputs) -> DataFrame:
    return marts.sales_by_customer(inputs.details("line_total"),
                                   inputs.orders("order_date", "customer_id"),
                                   inputs.customers("company_name", "country"))


def sales_by_category_frame(inputs: LoadInputs) -> DataFrame:
    return marts.sales_by_category(inputs.details("quantity", "line_total"),
                                   inputs.products("category_id"),
                                   inputs.orders("order_date"),
                                   inputs.categories("category_name"))


def order_summary_frame(inputs: LoadInputs) -> DataFrame:
    return marts.order_summary(inputs.orders("order_date"), inputs.details("line_total"))


def sales_by_product(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     store: LayerStore | None = None) -> DataFrame:
    """Monthly sales, quantity and line count per product."""
    df = sales_by_product_frame(LoadInputs(spark, root, load_date))
    return _persist(spark, df, "gold", "sales_by_product", store)


def sales_by_customer(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                      store: LayerStore | None = None) -> DataFrame:
    """Monthly sales, line count and mean line value per customer."""
    df = sales_by_customer_frame(LoadInputs(spark, root, load_date))
    return _persist(spark, df, "gold", "sales_by_customer", store)


def sales_by_category(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                      store: LayerStore | None = None) -> DataFrame:
    """Monthly sales, quantity and line count per category."""
    df = sales_by_category_frame(LoadInputs(spark, root, load_date))
    return _persist(spark, df, "gold", "sales_by_category", store)


def order_summary(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                  store: LayerStore | None = None) -> DataFrame:
    """Daily line count, sales and mean line value."""
    df = order_summary_frame(LoadInputs(spark, root, load_date))
    return _persist(spark, df, "gold", "order_summary", store)
