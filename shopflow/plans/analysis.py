"""Profiling, exploratory and training-set jobs over the sales marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import profile
from shopflow.plans.inputs import LoadInputs
from shopflow.plans.sales import (sales_by_category_frame, sales_by_customer_frame,
                                  sales_by_product_frame)
from shopflow.sources.schemas import PROJECT_TABLES
from shopflow.sources.store import LayerStore
from shopflow.sources.tables import read_table


def _by_product(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    return sales_by_product_frame(LoadInputs(spark, root, load_date))


def _by_customer(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    return sales_by_customer_frame(LoadInputs(spark, root, load_date))


def table_overview(spark: SparkSession, root: str,
                   tables: list[str] | None = None) -> DataFrame:
    """Row and column count of every given table (default: the project's tables)."""
    names = tables or PROJECT_TABLES
    return profile.table_overview({n: read_table(spark, root, n) for n in names})


def column_profile(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Summary statistics of the product mart's measures."""
    return profile.column_profile(_by_product(spark, root, load_date))


def period_coverage(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Time span and breadth of the product mart."""
    return profile.period_coverage(_by_product(spark, root, load_date))


def product_coverage(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Months with sales and lifetime sales per product name."""
    return profile.product_coverage(_by_product(spark, root, load_date))


def null_zero_profile(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Null and zero measures in the product mart."""
    return profile.null_zero_profile(_by_product(spark, root, load_date))


def monthly_trend(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Sales, quantity and lines per month across products."""
    return profile.monthly_trend(_by_product(spark, root, load_date))


def category_trend(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Category mart rows with a month date."""
    return profile.category_trend(sales_by_category_frame(LoadInputs(spark, root, load_date)))


def product_totals(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Lifetime sales, quantity and mean monthly sales per product."""
    return profile.product_totals(_by_product(spark, root, load_date))


def top_product_trend(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                      n: int = 10) -> DataFrame:
    """Monthly rows of the best-selling products' names."""
    return profile.top_product_trend(_by_product(spark, root, load_date), n)


def sales_correlation(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Correlation matrix of sales, quantity and line count."""
    return profile.correlation_matrix(_by_product(spark, root, load_date))


def seasonality(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Sales by calendar month."""
    return profile.seasonality(_by_product(spark, root, load_date))


def customer_totals(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Lifetime sales per customer name and country."""
    return profile.customer_totals(_by_customer(spark, root, load_date))


def country_sales(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Sales and distinct customer names per country."""
    return profile.country_sales(_by_customer(spark, root, load_date))


def ml_training_set_frame(spark: SparkSession, root: str,
                          load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    i = LoadInputs(spark, root, load_date)
    return profile.training_set(sales_by_product_frame(i), i.products("category_id", "unit_price"),
                                i.categories("category_name"))


def ml_training_set(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    store: LayerStore | None = None) -> DataFrame:
    """Monthly product sales training table, saved to gold."""
    df = ml_training_set_frame(spark, root, load_date)
    return (store or LayerStore(spark)).write_snapshot(df, "gold", "ml_training_sales")
