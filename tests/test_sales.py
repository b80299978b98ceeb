import datetime as dt

import pytest

from shopflow.operators import cleanse, marts
from shopflow.operators.current import current_rows
from shopflow.plans import sales, sales_sql
from shopflow.sources.schemas import schema_of
from shopflow.sources.store import LayerStore
from tests.compare import assert_same, duck_connection

CASES = [
    ("clean_customers", sales_sql.CLEAN_CUSTOMERS_SQL),
    ("clean_orders", sales_sql.CLEAN_ORDERS_SQL),
    ("clean_order_details", sales_sql.CLEAN_ORDER_DETAILS_SQL),
    ("clean_products", sales_sql.CLEAN_PRODUCTS_SQL),
    ("clean_categories", sales_sql.CLEAN_CATEGORIES_SQL),
    ("sales_by_product", sales_sql.SALES_BY_PRODUCT_SQL),
    ("sales_by_customer", sales_sql.SALES_BY_CUSTOMER_SQL),
    ("sales_by_category", sales_sql.SALES_BY_CATEGORY_SQL),
    ("order_summary", sales_sql.ORDER_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    con = duck_connection(root)
    assert_same(getattr(sales, name)(spark, root), con, sql)


def test_quarantine_splits_landed_lines_exactly(spark, tmp_path):
    # Order lines made up for the test: copies, an older run, a negative price and a zero price.
    at = dt.datetime(2026, 1, 12, 3)
    lines = [(1, 1, 5.0, 2, 0.0, "r1"), (1, 1, 5.0, 2, 0.0, "r1"), (1, 1, 4.0, 2, 0.0, "r0"),
             (2, 1, -1.0, 1, 0.1, "r1"), (2, 1, 3.0, 1, 0.1, "r1"), (3, 1, 0.0, 1, 0.0, "r1")]
    schema = schema_of("bronze_order_details")
    rows = [{"order_id": o, "product_id": p, "unit_price": price, "quantity": n, "discount": d, "_run_id": run,
             "_load_date": "2026-01-12", "_ingest_ts": at, "_source_system": "shop"} for o, p, price, n, d, run in lines]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "bronze_order_details.parquet"))
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="quarantine_")
    got = sorted((r.order_id, r.unit_price, r.run_id, r.reasons)
                 for r in sales.quarantine_order_lines(spark, str(tmp_path), store=store).collect())
    assert got == [(1, 4.0, "r0", ["duplicate_key"]), (1, 5.0, "r1", ["duplicate_key"]),
                   (2, -1.0, "r1", ["negative_price"]), (2, 3.0, "r1", ["duplicate_key"])]
    accepted = store.read("silver", "order_lines_accepted")
    assert sorted((r.order_id, r.unit_price) for r in accepted.collect()) == [(1, 5.0), (3, 0.0)]


def test_landed_lines_are_split_in_small_tasks(spark, small_root, tmp_path, monkeypatch):
    split, read = cleanse.split_order_details, []
    monkeypatch.setattr(cleanse, "split_order_details", lambda rows, date: read.append(rows) or split(rows, date))
    sales.quarantine_order_lines(spark, small_root, store=LayerStore(spark, str(tmp_path), db_prefix="fine_"))
    assert [rows.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") for rows in read] == ["4m"]


def test_product_and_category_mart_share_product_months(spark):
    details = spark.range(1, 9).selectExpr("id % 3 AS order_id", "id AS product_id", "2 AS quantity", "3.0 AS line_total")
    orders = spark.range(1, 3).selectExpr("id AS order_id", "DATE'2025-10-01' AS order_date")
    names = spark.range(9).selectExpr("id AS product_id", "'Tea' AS product_name", "1L AS category_id", "'Drinks' AS category_name")
    months = marts.product_months(details, orders).persist()
    try:
        for mart in (marts.sales_by_product(details, names, orders), marts.sales_by_category(details, names, orders, names)):
            assert "InMemoryTableScan" in mart._jdf.queryExecution().executedPlan().toString()
    finally:
        months.unpersist()


def test_current_lines_shuffle_their_values_once(spark, small_root):
    lines = current_rows(spark.read.parquet(f"{small_root}/bronze_order_details.parquet"), "order_details", "2026-01-12")
    assert "max_by" not in lines._jdf.queryExecution().executedPlan().toString()


def test_orders_are_joined_by_sorting_however_small_they_look(spark):
    details = spark.range(1, 2).selectExpr("id AS order_id", "id + 6 AS product_id", "2 AS quantity", "3.0 AS line_total")
    orders = spark.range(1, 2).selectExpr("id AS order_id", "'A' AS customer_id", "DATE'2025-10-01' AS order_date")
    products = spark.sql("SELECT 7L AS product_id, 'Tea' AS product_name, 1L AS category_id")
    customers = spark.sql("SELECT 'A' AS customer_id, 'Alder' AS company_name, 'FRANCE' AS country")
    categories = spark.sql("SELECT 1L AS category_id, 'Drinks' AS category_name")
    for mart in (marts.sales_by_product(details, products, orders), marts.sales_by_customer(details, orders, customers),
                 marts.sales_by_category(details, products, orders, categories), marts.order_summary(orders, details)):
        assert "SortMergeJoin [order_id" in mart._jdf.queryExecution().executedPlan().toString()
        assert mart.count() == 1


def test_every_mart_reads_lines_and_orders_that_were_kept(spark):
    details = spark.range(1, 9).selectExpr("id % 3 AS order_id", "id AS product_id", "2 AS quantity", "3.0 AS line_total")
    orders = spark.range(1, 3).selectExpr("id AS order_id", "'A' AS customer_id", "DATE'2025-10-01' AS order_date")
    names = spark.range(9).selectExpr("id AS product_id", "'Tea' AS product_name", "1L AS category_id", "'A' AS customer_id",
                                      "'Alder' AS company_name", "'FRANCE' AS country", "'Drinks' AS category_name")
    lines = marts.dated_lines(details, orders).persist()
    try:
        for mart in (marts.sales_by_product(details, names, orders), marts.sales_by_customer(details, orders, names),
                     marts.sales_by_category(details, names, orders, names), marts.order_summary(orders, details)):
            assert "InMemoryTableScan" in mart._jdf.queryExecution().executedPlan().toString()
        assert [(r.line_count, r.total_sales) for r in marts.order_summary(orders, details).collect()] == [(6, 18)]
    finally:
        lines.unpersist()
