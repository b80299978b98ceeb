"""Data-quality audits and batch-run monitoring jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_AS_OF, DEFAULT_LOAD_DATE
from shopflow.operators import monitor, quality
from shopflow.operators.current import select_load
from shopflow.plans.inputs import LoadInputs
from shopflow.session import finely_divided, run_dir
from shopflow.sources.schemas import PRIMARY_KEYS, SOURCE_TABLES
from shopflow.sources.source_rules import FOREIGN_KEYS, MAX_LENGTH, NOT_NULL
from shopflow.sources.store import LayerStore
from shopflow.sources.tables import read_bronze, read_table

SILVER_AUDITED = ["customers", "orders", "order_details", "products"]


def silver_quality_checks(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                          run_id: str | None = None, store: LayerStore | None = None) -> DataFrame:
    """The three silver rules; results are appended to ops.dq_results."""
    i = LoadInputs(spark, root, load_date)
    results = quality.silver_checks(i.customers("company_name"), i.orders("order_id"),
                                    i.details("unit_price"))
    store = store or LayerStore(spark)
    rid = run_id or run_dir(spark, "runs").rsplit("/", 1)[-1]
    logged = store.append(results.select(F.lit(rid).alias("run_id"), *results.columns),
                          "ops", "dq_results")
    return logged.filter(F.col("run_id") == rid).select(*quality.RESULT_COLUMNS)


def load_date_counts(spark: SparkSession, root: str, load_date: str | None = None) -> DataFrame:
    """Landed rows per bronze table and load date."""
    return quality.load_date_counts(
        {s: read_bronze(spark, root, s) for s in SOURCE_TABLES}, load_date)


def primary_key_audit(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Duplicate keys in each bronze load and each silver table."""
    i = LoadInputs(spark, root, load_date)
    parts = [quality.key_audit(select_load(i.bronze(s), load_date).select(*PRIMARY_KEYS[s]),
                               PRIMARY_KEYS[s], "bronze", s) for s in SOURCE_TABLES]
    silver = {"customers": i.customers("customer_id"), "orders": i.orders("order_id"),
              "order_details": i.details("order_id"), "products": i.products("product_id")}
    parts += [quality.key_audit(silver[s], PRIMARY_KEYS[s], "silver", s) for s in SILVER_AUDITED]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Orphan rows and values for every foreign key of the order model."""
    i = LoadInputs(finely_divided(spark), root, load_date)
    columns: dict[str, list[str]] = {}
    for child, col, parent, key in FOREIGN_KEYS:
        columns.setdefault(child, []).append(col)
        columns.setdefault(parent, []).append(key)
    return quality.orphan_audit({t: i.current(t, *used) for t, used in columns.items()}, FOREIGN_KEYS)


def column_contract_audit(spark: SparkSession, root: str,
                          load_date: str | None = None) -> DataFrame:
    """Rows breaking the source schema's not-null and length rules, per column.

    Audits every landed row, or one load date's rows when given.
    """
    parts = []
    for s in SOURCE_TABLES:
        rows = read_bronze(spark, root, s)
        if load_date is not None:
            rows = select_load(rows, load_date)
        parts.append(quality.contract_audit(rows, s, NOT_NULL[s], MAX_LENGTH[s]))
    return reduce(DataFrame.unionByName, parts)


def recent_runs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most recently started batch jobs."""
    return monitor.recent_runs(read_table(spark, root, "run_log"), n)


def ingestion_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One day's per-table ingestion results."""
    return monitor.ingestion_status(read_table(spark, root, "run_log"), as_of)


def daily_run_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    """Job runs per day, job and status over the trailing window."""
    return monitor.daily_run_summary(read_table(spark, root, "run_log"), as_of, days)


def job_success_rate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7,
                     min_pct: float = 80) -> DataFrame:
    """Share of successful runs in the window against the target."""
    return monitor.success_rate(read_table(spark, root, "run_log"), as_of, days, min_pct)
