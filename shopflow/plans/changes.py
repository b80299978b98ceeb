"""Jobs that apply one batch of app requests to the load date's tables.

Results go to new locations in the layered store (layer ``changes``);
inputs are never overwritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import changes as ch
from shopflow.plans.inputs import LoadInputs
from shopflow.sources.store import LayerStore
from shopflow.sources.tables import read_table

LAYER = "changes"


def _requests(spark: SparkSession, root: str, request_type: str, payload: str) -> DataFrame:
    return ch.requests_of(read_table(spark, root, "app_requests"), request_type, payload)


def insert_products(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    store: LayerStore | None = None) -> DataFrame:
    """Products plus new rows with allocated ids and zero stock."""
    products = LoadInputs(spark, root, load_date).current("products")
    out = ch.insert_products(products, _requests(spark, root, "product_insert", "product"))
    return (store or LayerStore(spark)).write_snapshot(out, LAYER, "products_inserted")


def update_products(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                    store: LayerStore | None = None) -> DataFrame:
    """Products with each one's last edit applied; stock untouched."""
    products = LoadInputs(spark, root, load_date).current("products")
    out = ch.update_products(products, _requests(spark, root, "product_update", "product"))
    return (store or LayerStore(spark)).write_snapshot(out, LAYER, "products_updated")


def update_employees(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     store: LayerStore | None = None) -> DataFrame:
    """Employees with each one's last edit applied."""
    employees = LoadInputs(spark, root, load_date).current("employees")
    out = ch.update_employees(employees, _requests(spark, root, "employee_update", "employee"))
    return (store or LayerStore(spark)).write_snapshot(out, LAYER, "employees_updated")


def adjust_stock(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                 store: LayerStore | None = None) -> DataFrame:
    """Per-request outcome of signed stock adjustments applied in order.

    Writes the outcomes (rejections keep their reason) and the products
    table with each product's final balance.
    """
    store = store or LayerStore(spark)
    products = ch.products_as_requested(LoadInputs(spark, root, load_date).current("products"))
    outcomes = store.write_snapshot(
        ch.adjust_stock(products, _requests(spark, root, "stock_adjust", "stock")),
        LAYER, "stock_adjustments")
    store.write_snapshot(outcomes.where(~F.col("accepted")), LAYER, "stock_rejected")
    store.write_snapshot(ch.final_stock(products, outcomes), LAYER, "products_restocked")
    return outcomes.select("seq", "product_id", "accepted", "stock_after")


def _shop(spark: SparkSession, root: str) -> LayerStore:
    """The store of one shop: orders placed on another shop's data don't move its order ids."""
    return LayerStore(spark, db_prefix=f"shop_{hashlib.sha1(root.encode()).hexdigest()[:8]}_")


def _placed(spark: SparkSession, root: str, load_date: str, store: LayerStore, batch_id: str | None):
    """Place a batch of checkouts; its orders and lines are added to those of earlier batches.

    By default the requests themselves name the batch, so other requests add
    orders, while a retried batch replaces only its own rows.
    """
    i = LoadInputs(spark, root, load_date)
    requests = _requests(spark, root, "checkout", "checkout")
    if batch_id is None:
        mark = requests.agg(F.count("seq"), F.min("seq"), F.max("seq"), F.expr("bit_xor(xxhash64(seq))")).first()
        batch_id = "-".join(str(m) for m in mark)
    orders = i.current("orders", "order_id")
    if store.exists(LAYER, "orders_placed"):
        # Ids go on after those of other batches.
        others = store.read(LAYER, "orders_placed").where(F.col("batch_id") != batch_id)
        highest = others.agg(F.max("order_id").alias("order_id")).first()["order_id"]
        if highest is not None:
            orders = orders.unionByName(spark.range(highest, highest + 1).toDF("order_id"),
                                        allowMissingColumns=True)
    made = ch.place_orders(orders, i.current("customers", "customer_id"), i.current("products", "product_id"), requests)

    def add(df: DataFrame, name: str) -> DataFrame:
        table = store.write_partition(df, LAYER, name, "batch_id", batch_id)
        return table.where(F.col("batch_id") == batch_id).drop("batch_id")

    return tuple(add(df, name) for df, name in zip(made, ("checkout_outcomes", "orders_placed", "order_lines_placed"),
                                                   strict=True))


def place_orders(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                 store: LayerStore | None = None, batch_id: str | None = None) -> DataFrame:
    """Checkout requests turned into orders and lines, all or nothing per request."""
    store = store or _shop(spark, root)
    outcomes, _, _ = _placed(spark, root, load_date, store, batch_id)
    store.write_snapshot(outcomes.where(~F.col("accepted")), LAYER, "checkouts_rejected")
    return outcomes.select(*ch.CHECKOUT_OUTCOME)


def deplete_stock(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                  store: LayerStore | None = None, batch_id: str | None = None) -> DataFrame:
    """Stock after subtracting the quantities of newly placed lines."""
    store = store or _shop(spark, root)
    _, _, lines = _placed(spark, root, load_date, store, batch_id)
    products = LoadInputs(spark, root, load_date).current("products", "units_in_stock")
    return store.write_snapshot(ch.deplete_stock(products, lines), LAYER, "products_depleted")


def cart_state(spark: SparkSession, root: str) -> DataFrame:
    """Final cart of every shopping session."""
    app = read_table(spark, root, "app_requests")
    events = (app.filter(F.col("request_type").startswith("cart_"))
              .select("session_id", "seq", "cart.*"))
    return ch.cart_state(events)


def apply_product_requests(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                           store: LayerStore | None = None) -> DataFrame:
    """Final products after a batch of inserts, edits and stock adjustments in order."""
    store = store or LayerStore(spark)
    products = LoadInputs(spark, root, load_date).current("products")
    app = read_table(spark, root, "app_requests")
    final, outcomes = ch.apply_product_requests(
        products, ch.requests_of(app, "product_insert", "product"),
        ch.requests_of(app, "product_update", "product"),
        ch.requests_of(app, "stock_adjust", "stock"))
    outcomes = store.write_snapshot(outcomes, LAYER, "product_batch_adjustments")
    store.write_snapshot(outcomes.where(~F.col("accepted")), LAYER, "product_batch_rejected")
    return store.write_snapshot(final, LAYER, "products_applied")
