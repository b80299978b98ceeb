"""The shop's request log against a replay of one request after the other."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators.changes import EMPLOYEE_EDITABLE, PRODUCT_EDITABLE
from shopflow.plans import shop_log
from shopflow.plans.inputs import LoadInputs
from shopflow.sources.store import LayerStore
from tests.compare import normalized


def _one_by_one(spark, root):
    """Outcomes and alerts, and the products and number of orders in the end."""
    inputs = LoadInputs(spark, root)
    products = {r.product_id: r.asDict() for r in inputs.current("products").collect()}
    staff = {r.employee_id for r in inputs.current("employees", "employee_id").collect()}
    customers = {r.customer_id for r in inputs.current("customers", "customer_id").collect()}
    order = max((r.order_id for r in inputs.current("orders", "order_id").collect()), default=10000)
    outcomes, alerts = [], []

    def move(seq, product, amount):
        before, level = product["units_in_stock"], product["reorder_level"]
        if before is not None:
            product["units_in_stock"] = before + amount
            if level is not None and before > level >= before + amount and product["discontinued"] == 0:
                alerts.append((seq, product["product_id"], before, before + amount, level))

    for r in spark.read.parquet(f"{root}/app_requests.parquet").orderBy("seq").collect():
        kind, record, after = r.request_type, None, None
        if kind.startswith("cart_"):
            continue
        if kind == "product_insert":
            record = max(products) + 1
            products[record] = {**r.product.asDict(), "product_id": record, "units_in_stock": 0, "reorder_level": 0,
                                "discontinued": r.product.discontinued or 0}
        elif kind == "product_update" and r.product.product_id in products:
            record = r.product.product_id
            products[record].update({c: r.product[c] for c in PRODUCT_EDITABLE})
        elif kind == "employee_update" and r.employee.employee_id in staff:
            record = r.employee.employee_id
        elif kind == "stock_adjust" and r.stock.product_id in products:
            product, amount = products[r.stock.product_id], r.stock.adjustment or 0
            if product["units_in_stock"] is not None and product["units_in_stock"] + amount >= 0:
                move(r.seq, product, amount)
                record, after = r.stock.product_id, product["units_in_stock"]
        elif kind == "checkout" and r.checkout.customer_id in customers:
            items = r.checkout["items"] or []
            ids = [i.product_id for i in items]
            if set(ids) <= set(products) and len(set(ids)) == len(ids):
                order += 1
                record = order
                for item in items:
                    move(r.seq, products[item.product_id], -(item.quantity or 0))
        outcomes.append((r.seq, kind, record is not None, record, after))
    return outcomes, alerts, {k: (p["product_name"], p["units_in_stock"], p["discontinued"]) for k, p in products.items()}


@pytest.fixture(scope="module")
def expected(spark, root):
    return _one_by_one(spark, root)


def _in_parts(spark, root, folder, cut):
    """The data folder with its requests up to ``cut``, and with the later ones as a second file."""
    for name in os.listdir(root):
        if name.startswith("bronze_"):
            os.symlink(os.path.join(root, name), folder / name)
    log = spark.read.parquet(f"{root}/app_requests.parquet")
    log.where(F.col("seq") <= cut).coalesce(1).write.parquet(str(folder / "app_requests.parquet"))
    return log.where(F.col("seq") > cut)


def test_log_in_one_and_in_two_parts(spark, root, expected, tmp_path):
    outcomes, alerts, products = expected
    whole = LayerStore(spark, str(tmp_path / "whole"), db_prefix="log_whole_")
    assert normalized(map(tuple, shop_log.replay_requests(spark, root, store=whole).collect())) == normalized(outcomes)
    got = whole.read("shop", "stock_alerts").drop("batch").collect()
    assert normalized(map(tuple, got)) == normalized(alerts) and alerts

    data = tmp_path / "data"
    data.mkdir()
    rest = _in_parts(spark, root, data, cut=outcomes[len(outcomes) // 2][0])
    parts = LayerStore(spark, str(tmp_path / "parts"), db_prefix="log_parts_")
    shop_log.replay_requests(spark, str(data), store=parts)
    rest.write.mode("append").parquet(str(data / "app_requests.parquet"))
    for _ in range(2):  # the second call finds nothing new
        got = shop_log.replay_requests(spark, str(data), store=parts)
        assert normalized(map(tuple, got.collect())) == normalized(outcomes)
    shops = [shop_log.shop_tables(s, LoadInputs(spark, root)) for s in (whole, parts)]
    found = {r.product_id: (r.product_name, r.units_in_stock, r.discontinued) for r in shops[1].products.collect()}
    assert found == products
    for one, other in zip(*shops):
        assert normalized(map(tuple, one.collect())) == normalized(map(tuple, other.collect()))


def test_alerts_from_the_stream(spark, small_root, tmp_path):
    _, alerts, _ = _one_by_one(spark, small_root)
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="watch_test_")
    for _ in range(2):
        got = shop_log.stream_stock_alerts(spark, small_root, store=store)
        assert normalized(map(tuple, got.collect())) == normalized(alerts)
