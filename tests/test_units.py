"""Hand-made cases for single operators."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.numbering import number_rows
from shopflow.operators import business, changes, cleanse
from shopflow.operators.current import current_rows


def test_number_rows_is_gap_free_across_partitions(spark):
    df = spark.range(5000, 0, -1).select((F.col("id") * 7 + 3).alias("seq"))
    got = number_rows(df, "seq").orderBy("seq").collect()
    assert [r.row_no for r in got] == list(range(1, 5001))


def _stamp(rows, ddl):
    return spark_rows(rows, ddl + ", _run_id string, _load_date string, _ingest_ts timestamp, "
                                  "_source_system string")


def spark_rows(rows, ddl):
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession().createDataFrame(rows, ddl)


def test_current_row_rules(spark):
    t1, t2 = dt.datetime(2026, 1, 12, 1), dt.datetime(2026, 1, 12, 2)
    rows = [(1, "old", "r1", "2026-01-12", t1, "s"), (1, "new", "r2", "2026-01-12", t2, "s"),
            (1, "other day", "r9", "2026-01-11", dt.datetime(2026, 1, 13), "s"),
            (2, "a", "r1", "2026-01-12", t1, "s"), (2, "b", "r3", "2026-01-12", t1, "s"),
            (3, "copy", "r1", "2026-01-12", t1, "s"), (3, "copy", "r1", "2026-01-12", t1, "s")]
    df = _stamp(rows, "category_id long, category_name string")
    got = {r.category_id: r.category_name
           for r in current_rows(df, "categories", "2026-01-12").collect()}
    assert got == {1: "new", 2: "b", 3: "copy"}


def test_order_line_ties_take_lowest_price(spark):
    t = dt.datetime(2026, 1, 12, 1)
    rows = [(7, 1, 5.0, 2, 0.1, "r1", "2026-01-12", t, "s"),
            (7, 1, 4.0, 9, 0.0, "r1", "2026-01-12", t, "s"),
            (7, 1, 4.0, 3, 0.2, "r1", "2026-01-12", t, "s")]
    df = _stamp(rows, "order_id long, product_id long, unit_price float, quantity int, discount float")
    row = cleanse.clean_order_details(df, "2026-01-12").first()
    assert (float(row.unit_price), row.quantity, float(row.discount)) == (4.0, 3, 0.2)
    assert float(row.line_total) == 9.6


def test_cleaning_trims_spaces_but_keeps_tabs(spark):
    t = dt.datetime(2026, 1, 12, 1)
    # Made-up customer row with padded and tabbed text for the test.
    rows = [("ABCDE", "  Shop\t ", None, None, None, " City ", None, None, " germany\t", None, None,
             "r1", "2026-01-12", t, "s")]
    ddl = ("customer_id string, company_name string, contact_name string, contact_title string, "
           "address string, city string, region string, postal_code string, country string, "
           "phone string, fax string")
    row = cleanse.clean_customers(_stamp(rows, ddl), "2026-01-12").first()
    assert (row.company_name, row.city, row.country, row.region, row.postal_code) == (
        "Shop\t", "City", "GERMANY\t", "N/A", "")


def test_search_wildcards(spark):
    products = spark.createDataFrame(
        [(1, "Blue Cheese", 1.0, 1, 0, 0, None, 0, 1, 1), (2, "Blu_Ale", 1.0, 1, 0, 0, None, 0, 1, 1),
         (3, "Bread", 1.0, 1, 0, 0, None, 1, 2, 1)],
        "product_id long, product_name string, unit_price float, units_in_stock int, "
        "units_on_order int, reorder_level int, quantity_per_unit string, discontinued int, "
        "category_id long, supplier_id long")
    cats = spark.createDataFrame([(1, "Dairy"), (2, "Bakery")], "category_id long, category_name string")
    sups = spark.createDataFrame([(1, "Sup")], "supplier_id long, company_name string")

    def names(**kw):
        return sorted(r.product_name for r in
                      business.search_products(products, cats, sups, **kw).collect())

    assert names(search="blu_") == ["Blu_Ale", "Blue Cheese"]
    assert names(search="b%d") == ["Bread"]
    assert names(category="Dairy", search="") == ["Blu_Ale", "Blue Cheese"]
    front = business.storefront(products, cats, sups).collect()
    assert sorted(r.product_id for r in front) == [1, 2] and all(r.orderable for r in front)


def test_checkouts_apply_whole_or_not_at_all(spark):
    orders = spark.createDataFrame([(500,)], "order_id long")
    customers = spark.createDataFrame([("ALFKI",)], "customer_id string")
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    item = "struct<product_id:bigint, unit_price:double, quantity:int>"
    # Made-up checkout requests: good, duplicate product, unknown product,
    # unknown customer, and one without items.
    reqs = spark.createDataFrame([
        (1, dt.datetime(2026, 1, 10, 9), "ALFKI", [(1, 2.0, 1), (2, 3.0, 2)]),
        (2, dt.datetime(2026, 1, 10, 9), "ALFKI", [(1, 2.0, 1), (1, 2.0, 5)]),
        (3, dt.datetime(2026, 1, 10, 9), "ALFKI", [(9, 2.0, 1)]),
        (4, dt.datetime(2026, 1, 10, 9), "NOONE", [(1, 2.0, 1)]),
        (5, dt.datetime(2026, 1, 11, 9), "ALFKI", [])],
        f"seq long, received_at timestamp, customer_id string, items array<{item}>"
    ).withColumns({c: F.lit(None).cast("string") for c in
                   ["ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code",
                    "ship_country"]}).withColumn("ship_via", F.lit(2).cast("bigint"))
    outcomes, new_orders, lines = changes.place_orders(orders, customers, products, reqs)
    got = sorted(tuple(r) for r in outcomes.collect())
    assert got == [(1, True, 501, 2), (2, False, None, 0), (3, False, None, 0),
                   (4, False, None, 0), (5, True, 502, 0)]
    o = {r.order_id: r for r in new_orders.collect()}
    assert o[501].required_date == dt.date(2026, 1, 24) and o[501].employee_id == 1
    assert sorted((r.order_id, r.product_id, r.quantity) for r in lines.collect()) == [
        (501, 1, 1), (501, 2, 2)]
