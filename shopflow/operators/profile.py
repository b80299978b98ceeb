"""Profiling and exploratory summaries of the sales marts.

Inputs are the marts: ``by_product`` (sales_by_product), ``by_customer``
(sales_by_customer) and ``by_category`` (sales_by_category). Every summary
is one aggregate over the mart; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start

MEASURES = ["total_sales", "total_quantity", "order_count"]


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """count, mean, sample stddev, min and max (doubles) per column, one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def with_month_date(df: DataFrame) -> DataFrame:
    return df.withColumn("order_date", month_start("order_year", "order_month"))


def period_coverage(by_product: DataFrame) -> DataFrame:
    d = with_month_date(by_product)
    return d.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"),
                 F.countDistinct("product_name").alias("product_count"),
                 F.countDistinct("order_year", "order_month").alias("month_count"))


def product_coverage(by_product: DataFrame) -> DataFrame:
    return (by_product.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("month_count"),
                 F.sum("total_sales").cast("decimal(30,2)").alias("lifetime_sales"))
            .orderBy(F.desc("lifetime_sales"), F.asc_nulls_last("product_name")))


def null_zero_profile(by_product: DataFrame) -> DataFrame:
    return by_product.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("total_sales").isNull()).alias("null_sales"),
        F.count_if(F.col("total_sales") == 0).alias("zero_sales"),
        F.count_if(F.col("total_quantity").isNull()).alias("null_qty"),
        F.count_if(F.col("order_count").isNull()).alias("null_orders"))


def monthly_trend(by_product: DataFrame) -> DataFrame:
    return (by_product.groupBy("order_year", "order_month")
            .agg(F.sum("total_sales").cast("decimal(30,2)").alias("monthly_sales"),
                 F.sum("total_quantity").cast("bigint").alias("monthly_quantity"),
                 F.sum("order_count").cast("bigint").alias("monthly_orders"))
            .withColumn("order_date", month_start("order_year", "order_month"))
            .select("order_year", "order_month", "order_date", "monthly_sales",
                    "monthly_quantity", "monthly_orders")
            .orderBy(F.asc_nulls_last("order_date")))


def category_trend(by_category: DataFrame) -> DataFrame:
    return (with_month_date(by_category)
            .select("category_id", "category_name", "order_year", "order_month", "order_date",
                    "total_sales", "total_quantity", "order_count")
            .orderBy(F.asc_nulls_last("order_date"), F.asc_nulls_last("category_name"),
                     "category_id"))


def product_totals(by_product: DataFrame) -> DataFrame:
    return (by_product.groupBy("product_id", "product_name")
            .agg(F.sum("total_sales").cast("decimal(30,2)").alias("total_sales"),
                 F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                 F.avg("total_sales").cast("decimal(24,6)").alias("avg_monthly_sales"))
            .orderBy(F.desc("total_sales"), "product_id"))


def top_product_trend(by_product: DataFrame, n: int = 10) -> DataFrame:
    """Mart rows of every product whose name is among the top n sellers.

    The top n names form a table of at most n rows that is broadcast into a
    semi join, in place of collecting a name list to the driver.
    """
    top_names = (product_totals(by_product).orderBy(F.desc("total_sales"), "product_id")
                 .limit(n).select("product_name"))
    rows = by_product.join(F.broadcast(top_names), by_product["product_name"].eqNullSafe(
        top_names["product_name"]), "left_semi")
    return (with_month_date(rows)
            .select("product_id", "product_name", "order_year", "order_month", "order_date",
                    "total_sales", "total_quantity", "order_count")
            .orderBy(F.asc_nulls_last("order_date"), F.asc_nulls_last("product_name"),
                     "product_id"))


def correlation_matrix(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Sample Pearson correlation of every ordered pair, in one aggregate.

    Each pair uses the rows where both values are present; a constant
    column or fewer than two rows gives null rather than an error.
    """
    aggs = []
    pairs = [(a, b) for a in columns for b in columns]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs.append(F.try_divide(F.covar_samp(x, y),
                                 F.stddev_samp(x) * F.stddev_samp(y)).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                     F.when(F.isnan(F.col(f"c{i}")), None).otherwise(F.col(f"c{i}"))
                     .alias("corr")) for i, (a, b) in enumerate(pairs)]
    return wide.select(F.inline(F.array(*rows)))


def seasonality(by_product: DataFrame) -> DataFrame:
    return (by_product.groupBy("order_month")
            .agg(F.avg(F.col("total_sales").cast("double")).alias("avg_sales"),
                 F.sum("total_sales").cast("decimal(30,2)").alias("total_sales"),
                 F.count(F.lit(1)).alias("data_points"))
            .orderBy(F.asc_nulls_last("order_month")))


def customer_totals(by_customer: DataFrame) -> DataFrame:
    return (by_customer.groupBy("company_name", "country")
            .agg(F.sum("total_sales").cast("decimal(30,2)").alias("total_sales"),
                 F.sum("order_count").cast("bigint").alias("total_orders"),
                 F.avg(F.col("avg_order_value").cast("double")).alias("avg_order_value"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("company_name")))


def country_sales(by_customer: DataFrame) -> DataFrame:
    return (by_customer.groupBy("country")
            .agg(F.sum("total_sales").cast("decimal(30,2)").alias("total_sales"),
                 F.countDistinct("company_name").alias("customer_count"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("country")))


def training_set(by_product: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly product sales with category and list price, one row per mart row."""
    p = products.select("product_id", "category_id", "unit_price")
    c = categories.select("category_id", "category_name")
    return (by_product.join(p, "product_id", "left").join(c, "category_id", "left")
            .select(month_start("order_year", "order_month").alias("order_date"),
                    "order_year", "order_month", "product_id", "product_name", "category_name",
                    "unit_price", "total_quantity", "order_count", "total_sales"))
