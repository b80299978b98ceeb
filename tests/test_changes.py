"""Change jobs against a sequential replay of the same requests in Python."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import changes as ch
from shopflow.plans import changes
from shopflow.plans.sql_common import CUR_CUSTOMERS, CUR_EMPLOYEES, CUR_ORDERS, CUR_PRODUCTS
from tests.compare import assert_rows_equal, duck_connection, normalized


def _dicts(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def replay(root):
    con = duck_connection(root)
    products = {r["product_id"]: r for r in _dicts(con, f"SELECT * FROM {CUR_PRODUCTS}")}
    for p in products.values():
        p["unit_price"] = None if p["unit_price"] is None else float(p["unit_price"])
    requests = _dicts(con, "SELECT * FROM app_requests ORDER BY seq")
    return con, products, requests


def _rows(df, cols):
    return normalized([tuple(r[c] for c in cols) for r in df.collect()])


def test_insert_products(spark, root, replay):
    _, products, requests = replay
    table = {k: dict(v) for k, v in products.items()}
    top = max(table)
    k = 0
    for r in requests:
        if r["request_type"] == "product_insert":
            k += 1
            p = r["product"]
            table[top + k] = dict(product_id=top + k, product_name=p["product_name"],
                                  supplier_id=p["supplier_id"], category_id=p["category_id"],
                                  quantity_per_unit=p["quantity_per_unit"], unit_price=p["unit_price"],
                                  units_in_stock=0, units_on_order=0, reorder_level=0,
                                  discontinued=0 if p["discontinued"] is None else p["discontinued"])
    cols = ch.PRODUCT_COLUMNS
    want = normalized([tuple(v[c] for c in cols) for v in table.values()])
    assert _rows(changes.insert_products(spark, root), cols) == want


def test_update_products(spark, root, replay):
    _, products, requests = replay
    table = {k: dict(v) for k, v in products.items()}
    for r in requests:
        if r["request_type"] == "product_update" and r["product"]["product_id"] in table:
            for c in ch.PRODUCT_EDITABLE:
                table[r["product"]["product_id"]][c] = r["product"][c]
    cols = ch.PRODUCT_COLUMNS
    want = normalized([tuple(v[c] for c in cols) for v in table.values()])
    assert _rows(changes.update_products(spark, root), cols) == want


def test_update_employees(spark, root, replay):
    con, _, requests = replay
    table = {r["employee_id"]: r for r in _dicts(con, f"SELECT * FROM {CUR_EMPLOYEES}")}
    for r in requests:
        if r["request_type"] == "employee_update" and r["employee"]["employee_id"] in table:
            for c in ch.EMPLOYEE_EDITABLE:
                table[r["employee"]["employee_id"]][c] = r["employee"][c]
    cols = ch.EMPLOYEE_COLUMNS
    want = normalized([tuple(v[c] for c in cols) for v in table.values()])
    assert _rows(changes.update_employees(spark, root), cols) == want


def _adjust(table, pid, adj):
    if pid not in table or table[pid]["units_in_stock"] is None:
        return False, None
    new = table[pid]["units_in_stock"] + adj
    if new < 0:
        return False, table[pid]["units_in_stock"]
    table[pid]["units_in_stock"] = new
    return True, new


def test_adjust_stock(spark, root, replay):
    _, products, requests = replay
    table = {k: dict(v) for k, v in products.items()}
    want = []
    for r in requests:
        if r["request_type"] == "stock_adjust":
            ok, after = _adjust(table, r["stock"]["product_id"], r["stock"]["adjustment"])
            want.append((r["seq"], r["stock"]["product_id"], ok, after))
    got = _rows(changes.adjust_stock(spark, root), ["seq", "product_id", "accepted", "stock_after"])
    assert got == normalized(want)


def test_adjust_stock_worked_case(spark):
    products = spark.createDataFrame([(7, 5)], "product_id long, units_in_stock int")
    reqs = spark.createDataFrame([(1, 7, -3), (2, 7, -4), (3, 7, 1), (4, 7, -3), (5, 99, 1)],
                                 "seq long, product_id long, adjustment int")
    rows = sorted(ch.adjust_stock(products, reqs).collect(), key=lambda r: r.seq)
    assert [(r.accepted, r.stock_after) for r in rows] == [
        (True, 2), (False, 2), (True, 3), (True, 0), (False, None)]
    assert rows[1].reason == "negative_stock" and rows[4].reason == "unknown_product"


def test_apply_product_requests(spark, root, replay):
    _, products, requests = replay
    table = {k: dict(v) for k, v in products.items()}
    top = max(table)
    k = 0
    for r in requests:
        kind = r["request_type"]
        if kind == "product_insert":
            k += 1
            p = r["product"]
            table[top + k] = dict(product_id=top + k, product_name=p["product_name"],
                                  supplier_id=p["supplier_id"], category_id=p["category_id"],
                                  quantity_per_unit=p["quantity_per_unit"], unit_price=p["unit_price"],
                                  units_in_stock=0, units_on_order=0, reorder_level=0,
                                  discontinued=0 if p["discontinued"] is None else p["discontinued"])
        elif kind == "product_update" and r["product"]["product_id"] in table:
            for c in ch.PRODUCT_EDITABLE:
                table[r["product"]["product_id"]][c] = r["product"][c]
        elif kind == "stock_adjust":
            _adjust(table, r["stock"]["product_id"], r["stock"]["adjustment"])
    cols = ch.PRODUCT_COLUMNS
    want = normalized([tuple(v[c] for c in cols) for v in table.values()])
    assert _rows(changes.apply_product_requests(spark, root), cols) == want


def _checkout_replay(con, products, requests):
    customers = {r["customer_id"] for r in _dicts(con, f"SELECT customer_id FROM {CUR_CUSTOMERS}")}
    top = _dicts(con, f"SELECT coalesce(max(order_id), 10000) AS m FROM {CUR_ORDERS}")[0]["m"]
    outcomes, lines, k = [], [], 0
    for r in requests:
        if r["request_type"] != "checkout":
            continue
        c = r["checkout"]
        items = c["items"] or []
        pids = [i["product_id"] for i in items]
        ok = (c["customer_id"] in customers and all(p in products for p in pids)
              and len(set(pids)) == len(pids))
        if ok:
            k += 1
            outcomes.append((r["seq"], True, top + k, len(items)))
            lines += [(top + k, i["product_id"], i["quantity"]) for i in items]
        else:
            outcomes.append((r["seq"], False, None, 0))
    return outcomes, lines


def test_place_orders(spark, root, replay):
    con, products, requests = replay
    want, _ = _checkout_replay(con, products, requests)
    got = _rows(changes.place_orders(spark, root), ch.CHECKOUT_OUTCOME)
    assert got == normalized(want)


def test_deplete_stock(spark, root, replay):
    con, products, requests = replay
    _, lines = _checkout_replay(con, products, requests)
    stock = {k: v["units_in_stock"] for k, v in products.items()}
    for _, pid, qty in lines:
        if stock[pid] is not None:
            stock[pid] -= qty
    got = _rows(changes.deplete_stock(spark, root), ["product_id", "units_in_stock"])
    assert got == normalized(list(stock.items()))


def _cart_replay(events):
    carts = {}
    for e in events:
        cart = carts.setdefault(e["session_id"], {})
        a = e["cart"]
        if a is None:
            continue
        act, pid = a["action"], a["product_id"]
        if act == "add":
            if pid in cart:
                cart[pid][1] += a["quantity"]
            else:
                cart[pid] = [a["unit_price"], a["quantity"]]
        elif act == "set" and pid in cart:
            cart[pid][1] = a["quantity"]
        elif act == "remove":
            cart.pop(pid, None)
        elif act == "clear":
            cart.clear()
    return [(s, len(c), sum(q for _, q in c.values()), float(sum(p * q for p, q in c.values())))
            for s, c in carts.items()]


def test_cart_state(spark, root, replay):
    _, _, requests = replay
    events = [r for r in requests if r["request_type"].startswith("cart_")]
    got = _rows(changes.cart_state(spark, root), ["session_id", "lines", "item_count", "total"])
    assert_rows_equal(got, _cart_replay(events))


def test_cart_state_odd_sequences(spark):
    # Made-up cart actions covering set-before-add, remove, clear and re-add.
    rows = [("s1", 1, "set", 1, None, 5), ("s1", 2, "add", 1, 2.0, 1), ("s1", 3, "add", 1, 9.0, 2),
            ("s1", 4, "set", 1, None, 0), ("s1", 5, "add", 1, 3.0, 4), ("s1", 6, "add", 2, 1.5, 2),
            ("s1", 7, "remove", 2, None, None), ("s2", 1, "add", 3, 1.0, 1),
            ("s2", 2, "clear", None, None, None), ("s2", 3, "add", 3, 5.0, -2),
            ("s3", 1, "remove", 4, None, None)]
    df = spark.createDataFrame(rows, "session_id string, seq long, action string, product_id long, "
                                     "unit_price double, quantity int")
    events = [dict(session_id=r[0], cart=dict(action=r[2], product_id=r[3], unit_price=r[4],
                                                quantity=r[5])) for r in rows]
    assert_rows_equal([tuple(r) for r in ch.cart_state(df).collect()], _cart_replay(events))


def test_fold_carries_balances_across_arrow_batches(spark, root, replay):
    _, products, requests = replay
    table = {k: dict(v) for k, v in products.items()}
    want = []
    for r in requests:
        if r["request_type"] == "stock_adjust":
            ok, after = _adjust(table, r["stock"]["product_id"], r["stock"]["adjustment"])
            want.append((r["seq"], r["stock"]["product_id"], ok, after))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = _rows(changes.adjust_stock(spark, root),
                    ["seq", "product_id", "accepted", "stock_after"])
    finally:
        spark.conf.set(key, old)
    assert got == normalized(want)


@pytest.fixture(scope="module")
def odd_replay():
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck_connection(odd)
    products = {r["product_id"]: r for r in _dicts(con, f"SELECT * FROM {CUR_PRODUCTS}")}
    for p in products.values():
        p["unit_price"] = None if p["unit_price"] is None else float(p["unit_price"])
    return odd, products, _dicts(con, "SELECT * FROM app_requests ORDER BY seq")


def test_odd_rows_carts_and_stock(spark, odd_replay):
    odd, products, requests = odd_replay
    events = [r for r in requests if r["request_type"].startswith("cart_")]
    got = _rows(changes.cart_state(spark, odd), ["session_id", "lines", "item_count", "total"])
    assert_rows_equal(got, _cart_replay(events))
    table = {k: dict(v) for k, v in products.items()}
    want = []
    for r in requests:
        if r["request_type"] == "stock_adjust":
            stock = r["stock"] or {"product_id": None, "adjustment": None}
            ok, after = _adjust(table, stock["product_id"], stock["adjustment"])
            want.append((r["seq"], stock["product_id"], ok, after))
    got = _rows(changes.adjust_stock(spark, odd), ["seq", "product_id", "accepted", "stock_after"])
    assert got == normalized(want)


def test_placed_orders_append_idempotently_per_batch(spark, root, tmp_path):
    from shopflow.sources.store import LayerStore
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="append_")
    first = changes.place_orders(spark, root, store=store, batch_id="b1").where("accepted").count()
    changes.place_orders(spark, root, store=store, batch_id="b1")
    assert store.read("changes", "orders_placed").count() == first
    changes.place_orders(spark, root, store=store, batch_id="b2")
    assert store.read("changes", "orders_placed").count() == 2 * first


def test_other_requests_add_orders_without_naming_a_batch(spark, small_root, tmp_path):
    from shopflow.sources.store import LayerStore
    later = tmp_path / "later"
    later.mkdir()
    for name in os.listdir(small_root):
        if name.startswith("bronze_"):
            os.symlink(os.path.join(small_root, name), later / name)
    requests = spark.read.parquet(f"{small_root}/app_requests.parquet")
    requests.withColumn("seq", F.col("seq") + 1_000_000).write.parquet(str(later / "app_requests.parquet"))
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="default_batch_")
    placed = [changes.place_orders(spark, str(root), store=store).where("accepted").select("order_id").collect()
              for root in (small_root, small_root, later)]
    assert placed[0] == placed[1] and not set(placed[0]) & set(placed[2])
    assert store.read("changes", "orders_placed").count() == len(placed[0]) + len(placed[2]) > 0
