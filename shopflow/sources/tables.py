"""Readers for the source tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.schemas import schema_of


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema.

    Filters and projections applied later reach the Parquet scan.
    """
    return spark.read.schema(schema_of(table)).parquet(table_path(root, table))


def read_bronze(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Scan the landed extracts of one source table (all load dates)."""
    return read_table(spark, root, f"bronze_{source}")
