"""Batch application of the app's change requests.

Each operator takes the current table and a table of requests ordered by
``seq`` and returns the new table (or per-request outcomes). Nothing is
updated in place: results are new DataFrames that callers write to a new
location.

Stock adjustments depend on their order; ``stock_ledger`` replays them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.numbering import number_rows
from shopflow.operators.stock_ledger import ADJUSTED, REFUSED, replay_stock

PRODUCT_COLUMNS = ["product_id", "product_name", "supplier_id", "category_id",
                   "quantity_per_unit", "unit_price", "units_in_stock", "units_on_order",
                   "reorder_level", "discontinued"]
PRODUCT_EDITABLE = ["product_name", "category_id", "supplier_id", "unit_price",
                    "quantity_per_unit", "discontinued"]
EMPLOYEE_COLUMNS = ["employee_id", "last_name", "first_name", "title", "title_of_courtesy",
                    "birth_date", "hire_date", "address", "city", "region", "postal_code",
                    "country", "home_phone", "extension", "notes", "reports_to", "photo_path"]
EMPLOYEE_EDITABLE = ["first_name", "last_name", "title", "title_of_courtesy", "address", "city",
                     "country", "postal_code"]


def requests_of(app_requests: DataFrame, request_type: str, payload: str) -> DataFrame:
    """Requests of one type with their payload fields flattened."""
    return (app_requests.filter(F.col("request_type") == request_type)
            .select("seq", "received_at", "session_id", f"{payload}.*"))


def products_as_requested(products: DataFrame) -> DataFrame:
    """Current products with the price as double, as the app reads them."""
    return products.select(*[F.col(c).cast("double").alias(c) if c == "unit_price" else F.col(c)
                             for c in PRODUCT_COLUMNS])


def new_products(inserts: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate ids max + 1, max + 2, ... to insert requests in seq order."""
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("_top"))
    numbered = number_rows(inserts, "seq", "_k")
    # ``top`` holds exactly one row.
    return (numbered.crossJoin(top)
            .select((F.col("_top") + F.col("_k")).alias("product_id"), "seq",
                    "product_name", "supplier_id", "category_id", "quantity_per_unit",
                    F.col("unit_price").cast("double").alias("unit_price"),
                    F.lit(0).alias("units_in_stock"), F.lit(0).alias("units_on_order"),
                    F.lit(0).alias("reorder_level"),
                    F.coalesce("discontinued", F.lit(0)).alias("discontinued")))


def insert_products(products: DataFrame, inserts: DataFrame) -> DataFrame:
    """Every current product plus one new row per insert request."""
    current = products_as_requested(products)
    return current.unionByName(new_products(inserts, current).select(*PRODUCT_COLUMNS))


def last_request_per_key(requests: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """The latest request (greatest seq) per key, as a map-side-combinable aggregate."""
    return (requests.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("_req")))


def overwrite_from_requests(current: DataFrame, last: DataFrame, key: str, fields: list[str],
               columns: list[str]) -> DataFrame:
    joined = current.join(last, key, "left")
    matched = F.col("_req").isNotNull()
    return joined.select(*[F.when(matched, F.col(f"_req.{c}")).otherwise(F.col(c)).alias(c)
                           if c in fields else F.col(c) for c in columns])


def update_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite six attributes (nulls included) from each product's last edit."""
    current = products_as_requested(products)
    last = last_request_per_key(updates, "product_id", PRODUCT_EDITABLE)
    out = overwrite_from_requests(current, last, "product_id", PRODUCT_EDITABLE, PRODUCT_COLUMNS)
    return out.withColumn("unit_price", F.col("unit_price").cast("double"))


def update_employees(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite eight attributes from each employee's last edit; omitted values become null."""
    last = last_request_per_key(updates, "employee_id", EMPLOYEE_EDITABLE)
    return overwrite_from_requests(employees.select(*EMPLOYEE_COLUMNS), last, "employee_id",
                      EMPLOYEE_EDITABLE, EMPLOYEE_COLUMNS)


def fold_adjustments(requests: DataFrame) -> DataFrame:
    """Apply signed adjustments in seq order per product with a floor at zero.

    ``requests``: seq, product_id, adjustment, known (the product exists at
    that point), start_balance (the product's stock before the batch).
    """
    missing = F.col("adjustment").isNull()
    moves = requests.withColumns({"rule": F.when(missing, REFUSED).otherwise(ADJUSTED),
                                  "amount": F.coalesce("adjustment", F.lit(0))})
    walked = replay_stock(moves.where("known AND start_balance IS NOT NULL"))
    reason = F.when(~F.col("accepted"), F.when(F.col("rule") == REFUSED, "no_adjustment").otherwise("negative_stock"))
    rest = requests.where("NOT known OR start_balance IS NULL").select(
        "seq", "product_id", F.lit(False).alias("accepted"), F.lit(None).cast("int").alias("stock_after"),
        F.when(F.col("known"), "no_balance").otherwise("unknown_product").alias("reason"))
    return walked.select("seq", "product_id", "accepted", "stock_after", reason.alias("reason")).unionByName(rest)


def adjust_stock(products: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per-request outcome of stock adjustments against current products."""
    stock = products.select("product_id", F.col("units_in_stock").alias("start_balance"),
                            F.lit(True).alias("known"))
    staged = (adjustments.select("seq", "product_id", "adjustment")
              .join(stock, "product_id", "left")
              .withColumn("known", F.coalesce("known", F.lit(False))))
    return fold_adjustments(staged)


def final_stock(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Products with the balance after their last known request."""
    last = (outcomes.where(F.col("stock_after").isNotNull()).groupBy("product_id")
            .agg(F.max_by("stock_after", "seq").alias("_final")))
    return (products.join(last, "product_id", "left")
            .withColumn("units_in_stock", F.coalesce("_final", "units_in_stock"))
            .drop("_final"))


CHECKOUT_OUTCOME = ["seq", "accepted", "order_id", "line_count"]


def place_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                 checkouts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests -> (outcomes, new orders, new order lines).

    A request applies whole or not at all. It is rejected when its customer
    is unknown, an item names an unknown product, or two items name one
    product. The k-th accepted request gets order id max + k (10000 + k
    when there are no orders). Products with a ``created_seq`` exist for later
    requests only.
    """
    items = checkouts.select("seq", F.posexplode_outer("items").alias("pos", "item"))
    since = F.col("created_seq") if "created_seq" in products.columns else F.lit(None)
    known = products.select("product_id", since.cast("bigint").alias("_since"), F.lit(True).alias("_product"))
    exists = F.when(F.coalesce(F.col("_since") < F.col("seq"), F.lit(True)), F.col("_product"))
    item_rows = (items.where(F.col("item").isNotNull())
                 .select("seq", "pos", "item.*")
                 .join(known, "product_id", "left").withColumn("_known", exists))
    per_request = item_rows.groupBy("seq").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.col("_known").isNull()).alias("unknown_items"),
        F.countDistinct("product_id").alias("distinct_products"))
    cust = customers.select("customer_id", F.lit(True).alias("_customer"))
    judged = (checkouts.join(cust, "customer_id", "left")
              .join(per_request, "seq", "left")
              .withColumn("item_count", F.coalesce("item_count", F.lit(0)))
              .withColumn("accepted",
                          F.coalesce("_customer", F.lit(False))
                          & (F.coalesce("unknown_items", F.lit(0)) == 0)
                          & (F.col("item_count") == F.coalesce("distinct_products", F.lit(0)))))
    top = orders.agg(F.coalesce(F.max("order_id"), F.lit(10000)).alias("_top"))
    accepted = number_rows(judged.where("accepted"), "seq", "_k")
    # ``top`` holds exactly one row.
    new_orders = accepted.crossJoin(top).select(
        (F.col("_top") + F.col("_k")).alias("order_id"), "customer_id",
        F.lit(1).cast("bigint").alias("employee_id"),
        F.to_date("received_at").alias("order_date"),
        F.date_add(F.to_date("received_at"), 14).alias("required_date"),
        F.lit(None).cast("date").alias("shipped_date"), "ship_via",
        F.lit(0.0).alias("freight"), "ship_name", "ship_address", "ship_city", "ship_region",
        "ship_postal_code", "ship_country", "seq", F.col("item_count").cast("int").alias("line_count"))
    new_lines = (item_rows.join(new_orders.select("seq", "order_id"), "seq")
                 .select("order_id", "product_id", "unit_price", "quantity",
                         F.lit(0.0).alias("discount")))
    outcomes = (judged.select("seq", "accepted")
                .join(new_orders.select("seq", "order_id", "line_count"), "seq", "left")
                .select("seq", "accepted", "order_id",
                        F.coalesce("line_count", F.lit(0)).alias("line_count")))
    return outcomes, new_orders.drop("seq", "line_count"), new_lines


def deplete_stock(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Subtract ordered quantities from stock, with no floor at zero."""
    ordered = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_ordered"))
    return (products.select("product_id", "units_in_stock").join(ordered, "product_id", "left")
            .select("product_id",
                    (F.col("units_in_stock") - F.coalesce("_ordered", F.lit(0)))
                    .cast("int").alias("units_in_stock")))


def _join_on_cart_line(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (session_id, product_id), where a null product is a key too."""
    r = right.withColumnsRenamed({"session_id": "_rs", "product_id": "_rp"})
    cond = (left["session_id"].eqNullSafe(r["_rs"])) & (left["product_id"].eqNullSafe(r["_rp"]))
    return left.join(r, cond, how).drop("_rs", "_rp")


def cart_state(cart_events: DataFrame) -> DataFrame:
    """Final cart per session from add / set / remove / clear actions.

    A line's state after the session's last clear and the product's last
    remove is decided by the first add after that point (which fixes the
    price), the last set after that add, and the adds after that set. Every
    step is a grouped aggregate or an equi-join on (session, product), so a
    busy session is combined map-side instead of being replayed in one task.
    """
    ev = cart_events.select("session_id", "seq", "action", "product_id", "unit_price", "quantity")
    key = ["session_id", "product_id"]
    on_key = _join_on_cart_line
    sessions = ev.groupBy("session_id").agg(
        F.max(F.when(F.col("action") == "clear", F.col("seq"))).alias("clear_seq"))
    removes = (ev.filter(F.col("action") == "remove").groupBy(*key)
               .agg(F.max("seq").alias("remove_seq")))
    live = (ev.filter(F.col("action").isin("add", "set"))
            .join(sessions, "session_id")
            .transform(lambda d: on_key(d, removes, "left"))
            .withColumn("cutoff", F.greatest("clear_seq", "remove_seq"))
            .where(F.col("cutoff").isNull() | (F.col("seq") > F.col("cutoff"))))
    first_add = (live.filter(F.col("action") == "add").groupBy(*key)
                 .agg(F.min_by(F.struct("seq", "unit_price"), F.col("seq")).alias("_first")))
    after_add = (on_key(live, first_add)
                 .where(F.col("seq") >= F.col("_first.seq")))
    last_set = (after_add.filter(F.col("action") == "set").groupBy(*key)
                .agg(F.max_by(F.struct("seq", "quantity"), F.col("seq")).alias("_set")))
    tail = (on_key(after_add, last_set, "left")
            .where((F.col("action") == "add")
                   & (F.col("_set").isNull() | (F.col("seq") > F.col("_set.seq")))))
    adds = tail.groupBy(*key).agg(F.sum("quantity").alias("_added"))
    lines = (on_key(on_key(first_add, last_set, "left"), adds, "left")
             .select(*key, F.col("_first.unit_price").alias("unit_price"),
                     (F.coalesce(F.col("_set.quantity"), F.lit(0))
                      + F.coalesce("_added", F.lit(0))).alias("quantity")))
    per_session = lines.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("item_count"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("total"))
    return (sessions.select("session_id").join(per_session, "session_id", "left")
            .select("session_id", F.coalesce("lines", F.lit(0)).cast("int").alias("lines"),
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce("total", F.lit(0.0)).cast("double").alias("total")))


def apply_product_requests(products: DataFrame, inserts: DataFrame, updates: DataFrame,
                           adjustments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inserts, edits and stock adjustments of one batch in seq order.

    A product exists from the start (current products) or from its insert
    request's seq; edits and adjustments only see products that exist at
    their seq. Edits never touch stock and adjustments nothing else, so the
    three kinds interact only through existence. Returns (final products,
    per-adjustment outcomes).
    """
    current = products_as_requested(products)
    created = new_products(inserts, current)
    catalog = (current.withColumn("created_seq", F.lit(None).cast("bigint"))
               .unionByName(created.withColumnRenamed("seq", "created_seq")))
    existence = catalog.select("product_id", "created_seq", F.lit(True).alias("_present"))

    def exists_at(reqs: DataFrame) -> DataFrame:
        return (reqs.join(existence, "product_id", "left")
                .withColumn("known", F.coalesce("_present", F.lit(False))
                            & (F.col("created_seq").isNull()
                               | (F.col("created_seq") < F.col("seq")))))

    edits = exists_at(updates).where("known")
    edited = overwrite_from_requests(
        catalog.select(*PRODUCT_COLUMNS),
        last_request_per_key(edits, "product_id", PRODUCT_EDITABLE),
        "product_id", PRODUCT_EDITABLE, PRODUCT_COLUMNS)
    staged = (exists_at(adjustments)
              .join(catalog.select("product_id", F.col("units_in_stock").alias("start_balance")),
                    "product_id", "left"))
    outcomes = fold_adjustments(staged)
    return final_stock(edited, outcomes).select(*PRODUCT_COLUMNS), outcomes
