"""The shop's whole log of write requests, applied to its tables at once.

Requests of different kinds meet in two things only: whether a product exists
yet, which its ``created_seq`` tells, and its stock, which the ledger replays in
request order. All else are joins and aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators import changes as ch
from shopflow.operators.stock_ledger import ADJUSTED, FORCED, replay_stock


class Shop(NamedTuple):
    """The tables that requests change."""
    products: DataFrame
    employees: DataFrame
    orders: DataFrame
    order_details: DataFrame


class Applied(NamedTuple):
    """The tables after a log (of orders and their lines only the new rows), and what the log did."""
    shop: Shop
    outcomes: DataFrame
    alerts: DataFrame


def _like(new: DataFrame, table: DataFrame) -> DataFrame:
    return new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def apply_requests(shop: Shop, customers: DataFrame, log: DataFrame) -> Applied:
    """Apply a log, in the order of its ``seq``, to the tables that earlier requests left.

    Outcomes hold one row per request other than cart actions. Null quantities
    and adjustments count as 0, and a null stock stays null.
    """
    edits, inserts, adjustments, staff, checkouts = (ch.requests_of(log, kind, payload) for kind, payload in (
        ("product_update", "product"), ("product_insert", "product"), ("stock_adjust", "stock"),
        ("employee_update", "employee"), ("checkout", "checkout")))
    current = ch.products_as_requested(shop.products)
    created = ch.new_products(inserts, current)
    catalog = current.withColumn("created_seq", F.lit(None).cast("bigint")) \
        .unionByName(created.withColumnRenamed("seq", "created_seq"))
    present = F.col("_there").isNotNull() & F.coalesce(F.col("created_seq") < F.col("seq"), F.lit(True))
    existing = catalog.select("product_id", "created_seq", F.col("units_in_stock").alias("start_balance"),
                              F.lit(True).alias("_there"))
    edits = edits.join(existing, "product_id", "left").withColumn("applied", present)
    checked, orders, lines = ch.place_orders(shop.orders, customers, catalog, checkouts)

    sold = lines.join(checked.where("accepted").select("seq", "order_id"), "order_id") \
        .select("seq", "product_id", (-F.coalesce("quantity", F.lit(0))).alias("amount"), F.lit(FORCED).alias("rule"))
    asked = adjustments.select("seq", "product_id", F.coalesce("adjustment", F.lit(0)).alias("amount"),
                               F.lit(ADJUSTED).alias("rule"))
    moves = replay_stock(sold.unionByName(asked).join(existing, "product_id")
                         .where(present & F.col("start_balance").isNotNull()))

    def outcome(rows: DataFrame, applied: F.Column, record: str, after: F.Column = F.lit(None)) -> DataFrame:
        return rows.select("seq", applied.alias("applied"), F.when(applied, F.col(record)).alias("record_id"),
                           F.when(applied, after).cast("int").alias("stock_after"))

    known_staff = shop.employees.select("employee_id", F.lit(True).alias("_there"))
    adjusted = moves.where(F.col("rule") == ADJUSTED).select("seq", "accepted", F.col("stock_after").alias("after"))
    results = outcome(created, F.lit(True), "product_id") \
        .unionByName(outcome(edits, F.col("applied"), "product_id")) \
        .unionByName(outcome(adjustments.join(adjusted, "seq", "left"), F.coalesce("accepted", F.lit(False)),
                             "product_id", F.col("after"))) \
        .unionByName(outcome(staff.join(known_staff, "employee_id", "left"), F.col("_there").isNotNull(), "employee_id")) \
        .unionByName(outcome(checked, F.col("accepted"), "order_id"))
    outcomes = log.select("seq", "request_type").join(results, "seq")

    edited = ch.overwrite_from_requests(
        catalog, ch.last_request_per_key(edits.where("applied"), "product_id", ch.PRODUCT_EDITABLE),
        "product_id", ch.PRODUCT_EDITABLE, ch.PRODUCT_COLUMNS)
    after = Shop(_like(ch.final_stock(edited, moves), current), ch.update_employees(shop.employees, staff),
                 _like(orders, shop.orders), _like(lines, shop.order_details))
    return Applied(after, outcomes, stock_alerts(catalog, edits.where("applied"), moves))


def stock_alerts(catalog: DataFrame, edits: DataFrame, moves: DataFrame) -> DataFrame:
    """Movements that take an active product's stock from above its reorder level to it or below.

    Edits can discontinue a product or take it up again, so each fall is set
    beside the last edit before it. Only falls and edits are sorted by product.
    """
    levels = catalog.select("product_id", "reorder_level", "discontinued")
    falls = moves.join(levels, "product_id") \
        .where("stock_before > reorder_level AND stock_after <= reorder_level") \
        .select("seq", "product_id", "stock_before", "stock_after", "reorder_level", "discontinued",
                F.lit(None).cast("struct<now:int>").alias("edit"))
    changes = edits.select("seq", "product_id", F.struct(F.col("discontinued").cast("int").alias("now")).alias("edit"))
    so_far = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("edit", ignorenulls=True).over(so_far)
    return falls.unionByName(changes, allowMissingColumns=True).withColumn("last", last) \
        .where("stock_after IS NOT NULL AND if(last IS NULL, discontinued, last.now) = 0") \
        .select("seq", "product_id", "stock_before", "stock_after", "reorder_level")
