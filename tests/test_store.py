import pytest
from pyspark.sql import functions as F

from shopflow.plans import store, store_sql
from tests.compare import assert_same, duck_connection

CASES = [
    ("country_ranking", store_sql.COUNTRY_RANKING_SQL),
    ("category_ranking", store_sql.CATEGORY_RANKING_SQL),
    ("top_customers", store_sql.TOP_CUSTOMERS_SQL),
    ("out_of_stock", store_sql.OUT_OF_STOCK_SQL),
    ("search_products", store_sql.SEARCH_PRODUCTS_SQL),
    ("storefront", store_sql.STOREFRONT_SQL),
    ("lookup_customers", store_sql.LOOKUP_CUSTOMERS_SQL),
    ("order_history", store_sql.ORDER_HISTORY_SQL),
    ("order_lines", store_sql.ORDER_LINES_SQL),
    ("dashboard_kpis", store_sql.DASHBOARD_KPIS_SQL),
    ("recent_orders", store_sql.RECENT_ORDERS_SQL),
    ("reorder_alerts", store_sql.REORDER_ALERTS_SQL),
    ("inventory_status", store_sql.INVENTORY_STATUS_SQL),
    ("employee_details", store_sql.EMPLOYEE_DETAILS_SQL),
    ("employee_directory", store_sql.EMPLOYEE_DIRECTORY_SQL),
    ("category_list", store_sql.CATEGORY_LIST_SQL),
    ("supplier_list", store_sql.SUPPLIER_LIST_SQL),
    ("shipper_list", store_sql.SHIPPER_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    con = duck_connection(root)
    assert_same(getattr(store, name)(spark, root), con, sql)


def test_search_filters(spark, root):
    all_rows = store.search_products(spark, root)
    first = all_rows.filter(F.col("category_name").isNotNull()).first()
    cat = first["category_name"]
    only_cat = store.search_products(spark, root, category=cat)
    assert only_cat.count() == all_rows.filter(F.col("category_name") == cat).count()
    frag = first["product_name"][1:4].swapcase()
    found = store.search_products(spark, root, search=frag).collect()
    assert found and all(frag.lower() in r["product_name"].lower() for r in found)
    assert store.search_products(spark, root, category="", search="").count() == all_rows.count()


def test_admin_sees_unmasked(spark, root):
    staff = store.employee_details(spark, root).collect()
    admin = store.employee_details(spark, root, role="admin").collect()
    assert {r["birth_date"] for r in staff} == {"****-**-**"}
    assert {r["home_phone"] for r in staff} == {"****"}
    assert any(r["birth_date"] not in (None, "****-**-**") for r in admin)


def test_lookup_normalises_typed_ids(spark, root):
    some = store.lookup_customers(spark, root).first()["customer_id"]
    # Typed ids are made up for the test: padded with tabs and lower-cased.
    rows = store.lookup_customers(spark, root, ids=[f"\t {some.lower()} ", "nobody"]).collect()
    assert [r["customer_id"] for r in rows] == [some]
