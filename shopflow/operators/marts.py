"""Gold sales marts.

Each mart joins the order lines to their order on order id, aggregates to
the mart's grain or finer, and only then joins the dimension tables. The
hot product or customer is therefore combined map-side before any shuffle
on its key, and the dimension joins see one row per key and month. ``order_count`` counts lines and ``avg_*`` is a mean per line.

Orders are always joined by sorting. They compress so well that Spark takes a
few columns of millions of orders for a small table, and would gather them in
the driver to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def dated_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's dates and customer, as far as the inputs have these columns.

    Every mart starts from this frame, so a caller that builds several can persist it.
    """
    lines = details.select(*[c for c in ("order_id", "product_id", "quantity", "line_total") if c in details.columns])
    o = orders.select(*[c for c in ("order_id", "order_date", "customer_id") if c in orders.columns])
    return lines.join(o.hint("merge"), "order_id")


def _by_month(lines: DataFrame, key: str) -> GroupedData:
    return lines.groupBy(key, F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))


def product_months(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly sales per product id, from which the product and the category mart start."""
    return (_by_month(dated_lines(details, orders), "product_id")
            .agg(F.sum("line_total").alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("order_count")))


def sales_by_product(details: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    agg = product_months(details, orders)
    return (agg.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "order_year", "order_month",
                    "total_sales", "total_quantity", "order_count"))


def sales_by_customer(details: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    agg = (_by_month(dated_lines(details, orders), "customer_id")
           .agg(F.sum("line_total").alias("total_sales"),
                F.count(F.lit(1)).alias("order_count")))
    return (agg.join(customers.select("customer_id", "company_name", "country"), "customer_id")
            .select("customer_id", "company_name", "country", "order_year", "order_month",
                    "total_sales", "order_count",
                    (F.col("total_sales") / F.col("order_count"))
                    .cast("decimal(14,6)").alias("avg_order_value")))


def sales_by_category(details: DataFrame, products: DataFrame, orders: DataFrame,
                      categories: DataFrame) -> DataFrame:
    agg = product_months(details, orders)
    cats = categories.select("category_id", "category_name")
    return (agg.join(products.select("product_id", "category_id"), "product_id")
            .join(cats, "category_id")
            .groupBy("category_id", "category_name", "order_year", "order_month")
            .agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"),
                 F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                 F.sum("order_count").cast("bigint").alias("order_count")))


def order_summary(orders: DataFrame, details: DataFrame) -> DataFrame:
    return (dated_lines(details, orders).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("line_total").cast("decimal(20,2)").alias("total_sales"))
            .withColumn("avg_line_value",
                        (F.col("total_sales") / F.col("line_count")).cast("decimal(14,6)")))
