import os
import shutil

import pytest
from pyspark.sql import functions as F

from shopflow.plans import catalog, sales
from shopflow.sources.store import LayerStore


def test_missing_tables(spark, root):
    rows = catalog.missing_tables(spark, root, db_prefix="presence_").collect()
    assert len(rows) == 25
    missing = {(r.table_schema, r.table_name) for r in rows if r.status == "MISSING"}
    assert missing == {("bronze", t) for t in ["customer_customer_demo", "customer_demographics",
                                               "employee_territories", "region", "territories",
                                               "us_states"]}


def test_lineage_marks_missing_edges(spark):
    from shopflow.operators.metadata import verify_lineage
    expected = spark.createDataFrame([("a", "b"), ("b", "c")], "source string, target string")
    seen = spark.createDataFrame([("a", "b")], "source_table string, target_table string")
    rows = {(r.source, r.target): r for r in verify_lineage(expected, seen).collect()}
    assert rows[("a", "b")].status == "PASS" and rows[("b", "c")].status == "MISS"
    assert rows[("a", "b")].passed_total == 1 and rows[("a", "b")].expected_total == 2


def _edges(df):
    return {(r.source_table, r.target_table): r.direct for r in df.collect()}


def test_expected_lineage_is_recorded(spark, small_root):
    rows = catalog.lineage_verification(spark, small_root, db_prefix="verify_").collect()
    assert len(rows) == 16 and {r.status for r in rows} == {"PASS"}


def test_snapshot_reports_comments_as_users_left_them(spark, small_root):
    catalog.missing_tables(spark, small_root, db_prefix="comments_")
    spark.sql("ALTER TABLE comments_gold.order_summary SET TBLPROPERTIES ('comment' = 'ask Kim')")
    spark.sql("ALTER TABLE comments_silver.orders ALTER COLUMN freight COMMENT 'in euros'")
    rows = {(r.schema_name, r.table_name, r.column_name): (r.table_comment, r.column_comment)
            for r in catalog.metadata_snapshot(spark, small_root, db_prefix="comments_").collect()}
    assert rows[("gold", "order_summary", "order_date")] == ("ask Kim", "")
    assert rows[("silver", "orders", "freight")] == ("", "in euros")
    assert ("bronze", "orders", "_load_date") in rows
    assert LayerStore(spark, db_prefix="comments_").read("ops", "metadata_snapshot").count() == len(rows)


@pytest.mark.parametrize("search,count", [("domain=sales", 8), ("data_type=aggregate", 4),
                                          ("layer=gold&domain=sales", 4)])
def test_catalog_searches(spark, root, search, count):
    # A catalog of its own, so tables written by other jobs in the session do not count.
    hits = catalog.catalog_tagging_search(spark, root, db_prefix="search_").filter(
        F.col("search") == search)
    assert hits.count() == count


def test_stamp_ingest_adds_load_stamp(spark):
    import datetime as dt
    from shopflow.sources.jdbc import stamp_ingest
    df = spark.createDataFrame([(1, "a")], "category_id long, category_name string")
    row = stamp_ingest(df, "r1", "2026-01-12", dt.datetime(2026, 1, 12, 3, 0), "shop-db").first()
    assert (row._run_id, row._load_date, row._source_system) == ("r1", "2026-01-12", "shop-db")
    assert row._ingest_ts == dt.datetime(2026, 1, 12, 3, 0)
