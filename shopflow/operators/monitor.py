"""Batch run monitoring over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _jobs(run_log: DataFrame) -> DataFrame:
    return run_log.filter(F.col("entry_type") == "job")


def _window_start(as_of: str, days: int) -> F.Column:
    return F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of)), days))


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    return (_jobs(run_log)
            .orderBy(F.desc_nulls_last("start_time"), F.desc_nulls_last("run_id"))
            .limit(n)
            .select("job_name", "status", "start_time", "end_time", "run_id"))


def ingestion_status(run_log: DataFrame, as_of: str) -> DataFrame:
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return (run_log.filter((F.col("entry_type") == "ingest") & (F.col("load_date") == as_of))
            .select("table_name", "row_count", duration.alias("duration_sec"), "load_date",
                    "status")
            .orderBy(F.asc_nulls_last("table_name")))


def _recent_jobs(run_log: DataFrame, as_of: str, days: int) -> DataFrame:
    return _jobs(run_log).filter(F.col("start_time") >= _window_start(as_of, days))


def daily_run_summary(run_log: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    return (_recent_jobs(run_log, as_of, days)
            .groupBy(F.to_date("start_time").alias("run_date"), "job_name", "status")
            .agg(F.count(F.lit(1)).alias("run_count"))
            .orderBy(F.desc("run_date"), F.asc_nulls_last("job_name"), F.asc_nulls_last("status")))


def success_rate(run_log: DataFrame, as_of: str, days: int = 7, min_pct: float = 80) -> DataFrame:
    agg = _recent_jobs(run_log, as_of, days).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_runs"))
    pct = F.try_divide(F.col("success_runs").cast("decimal(38,0)") * 100,
                       F.col("total_runs").cast("decimal(38,0)"))
    rate = F.round(pct, 1).cast("double")
    return (agg.withColumn("success_rate", F.when(F.col("total_runs") > 0, rate))
            .withColumn("check", F.when(F.col("success_rate") >= F.lit(min_pct), "PASS")
                        .otherwise("WARN")))
