import pytest
from pyspark.sql import functions as F

from shopflow.operators import monitor
from shopflow.plans import quality as jobs
from shopflow.plans import quality_sql
from tests.compare import assert_same, duck_connection

CASES = [
    ("silver_quality_checks", quality_sql.SILVER_QUALITY_CHECKS_SQL),
    ("load_date_counts", quality_sql.LOAD_DATE_COUNTS_SQL),
    ("primary_key_audit", quality_sql.PRIMARY_KEY_AUDIT_SQL),
    ("foreign_key_audit", quality_sql.FOREIGN_KEY_AUDIT_SQL),
    ("recent_runs", quality_sql.RECENT_RUNS_SQL),
    ("ingestion_status", quality_sql.INGESTION_STATUS_SQL),
    ("daily_run_summary", quality_sql.DAILY_RUN_SUMMARY_SQL),
    ("job_success_rate", quality_sql.JOB_SUCCESS_RATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    con = duck_connection(root)
    assert_same(getattr(jobs, name)(spark, root), con, sql)


def test_contract_audit_counts(spark, root):
    audit = jobs.column_contract_audit(spark, root)
    assert set(audit.columns) == {"table_name", "column_name", "rule", "max_length",
                                  "checked_rows", "violations"}
    long_names = audit.filter((F.col("table_name") == "customers")
                              & (F.col("column_name") == "company_name")
                              & (F.col("rule") == "max_length")).first()
    assert long_names.violations > 0


def test_success_rate_without_runs_warns(spark):
    empty = spark.createDataFrame([], "entry_type string, status string, start_time timestamp")
    row = monitor.success_rate(empty, "2026-01-12").first()
    assert row.total_runs == 0 and row.success_rate is None and row.check == "WARN"


def test_key_audit_runs_in_small_partitions(spark, small_root):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    audit = jobs.foreign_key_audit(spark, small_root)
    assert audit.sparkSession.conf.get(size) == "4m" and spark.conf.get(size) == before
    assert audit.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC" and audit.count() == 8
