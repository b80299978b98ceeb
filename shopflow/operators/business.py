"""Store and admin queries over current or cleaned tables.

Sales rankings aggregate order lines per order and per customer or product
before joining the dimension tables, so a hot customer or product is
combined map-side.
Revenue here is summed exactly and rounded once, after summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import revenue, strip_all_space


def _order_revenue(details: DataFrame) -> DataFrame:
    """Exact revenue per order from decimal lines."""
    return details.groupBy("order_id").agg(F.sum(revenue()).alias("revenue"))


def _customer_revenue(details: DataFrame, orders: DataFrame) -> DataFrame:
    per_order = _order_revenue(details).join(orders.select("order_id", "customer_id"), "order_id")
    return (per_order.groupBy("customer_id")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def _rounded_sales(col: str = "revenue") -> F.Column:
    return F.round(F.sum(col), 2).cast("decimal(38,2)").alias("total_sales")


def country_ranking(orders: DataFrame, customers: DataFrame, details: DataFrame) -> DataFrame:
    per_customer = _customer_revenue(details, orders)
    return (per_customer.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country")
            .agg(_rounded_sales(), F.sum("orders").cast("bigint").alias("order_count"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("country")))


def category_ranking(details: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    per_product = (details.groupBy("product_id")
                   .agg(F.sum(revenue()).alias("revenue"), F.sum("quantity").alias("quantity")))
    return (per_product.join(products.select("product_id", "category_id"), "product_id")
            .join(categories.select("category_id", "category_name"), "category_id")
            .groupBy("category_name")
            .agg(_rounded_sales(), F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("category_name")))


def top_customers(orders: DataFrame, customers: DataFrame, details: DataFrame,
                  n: int = 10) -> DataFrame:
    per_customer = _customer_revenue(details, orders)
    return (per_customer
            .join(customers.select("customer_id", "company_name", "country"), "customer_id")
            .groupBy("company_name", "country").agg(_rounded_sales())
            .orderBy(F.desc("total_sales"), F.asc_nulls_last("company_name"),
                     F.asc_nulls_last("country"))
            .limit(n))


def out_of_stock(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    active = products.filter((F.col("units_in_stock") == 0) & (F.col("discontinued") == 0))
    return (active.select("product_id", "product_name", "category_id", "supplier_id")
            .join(categories.select("category_id", "category_name"), "category_id")
            .join(suppliers.select("supplier_id", F.col("company_name").alias("supplier_name")),
                  "supplier_id")
            .select("product_id", "product_name", "category_name", "supplier_name"))


PRODUCT_COLUMNS = ["product_id", "product_name", "unit_price", "units_in_stock",
                   "units_on_order", "reorder_level", "quantity_per_unit", "discontinued",
                   "category_id", "supplier_id"]


def search_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                    category: str | None = None, search: str | None = None) -> DataFrame:
    """Catalogue search; an empty or missing parameter means no filter.

    ``%`` and ``_`` in ``search`` act as wildcards, as in SQL ILIKE; a backslash
    stands for itself.
    """
    p = products.select(*[F.col(c).cast("double").alias(c) if c == "unit_price" else F.col(c)
                          for c in PRODUCT_COLUMNS])
    if search:
        pattern = search.replace("\\", "\\\\")
        p = p.filter(F.col("product_name").ilike(f"%{pattern}%"))
    joined = (p.join(categories.select("category_id", "category_name"), "category_id", "left")
              .join(suppliers.select("supplier_id",
                                     F.col("company_name").alias("supplier_name")),
                    "supplier_id", "left"))
    if category:
        joined = joined.filter(F.col("category_name") == F.lit(category))
    return (joined.select(*PRODUCT_COLUMNS, "category_name", "supplier_name")
            .orderBy(F.asc_nulls_last("category_name"), F.asc_nulls_last("product_name"),
                     "product_id"))


def storefront(products: DataFrame, categories: DataFrame, suppliers: DataFrame,
               category: str | None = None, search: str | None = None) -> DataFrame:
    """Active products only, with whether they can be ordered now."""
    found = search_products(products.filter(F.col("discontinued") == 0), categories, suppliers,
                            category, search)
    return found.withColumn("orderable",
                            F.coalesce(F.col("units_in_stock") > 0, F.lit(False)))


CUSTOMER_PROFILE = ["customer_id", "company_name", "contact_name", "address", "city", "region",
                    "postal_code", "country"]


def normalised_ids(typed_ids: DataFrame) -> DataFrame:
    """Distinct ids as typed (column ``id``): white space stripped, upper-cased."""
    return (typed_ids.select(F.upper(strip_all_space("id")).alias("customer_id"))
            .where(F.col("customer_id").isNotNull()).distinct())


def lookup_customers(typed_ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve ids as typed (column ``id``): strip white space, upper-case."""
    return customers.select(*CUSTOMER_PROFILE).join(normalised_ids(typed_ids), "customer_id",
                                                    "left_semi")


def _float_revenue(details: DataFrame) -> DataFrame:
    line = (F.col("unit_price").cast("double") * F.col("quantity")
            * (F.lit(1.0) - F.col("discount").cast("double")))
    return details.groupBy("order_id").agg(F.sum(line).alias("total"))


def order_history(orders: DataFrame, details: DataFrame, shippers: DataFrame,
                  customer_id: str | None = None) -> DataFrame:
    o = orders
    d = details
    if customer_id is not None:
        o = o.filter(F.col("customer_id") == F.lit(customer_id))
        d = d.join(o.select("order_id"), "order_id", "left_semi")
    totals = _float_revenue(d)
    ship = shippers.select(F.col("shipper_id").alias("ship_via"),
                           F.col("company_name").alias("shipper_name"))
    return (o.select("order_id", "customer_id", "order_date", "shipped_date", "ship_name",
                     "ship_via")
            .join(totals, "order_id", "left")
            .join(ship, "ship_via", "left")
            .select("order_id", "customer_id", "order_date", "shipped_date", "ship_name",
                    "shipper_name", F.coalesce("total", F.lit(0.0)).alias("total"),
                    F.when(F.col("shipped_date").isNotNull(), "shipped")
                    .otherwise("processing").alias("status"))
            .orderBy(F.desc("order_id")))


def order_lines(details: DataFrame, products: DataFrame, order_id: int | None = None) -> DataFrame:
    d = details if order_id is None else details.filter(F.col("order_id") == F.lit(order_id))
    price = F.col("unit_price").cast("double")
    disc = F.col("discount").cast("double")
    return (d.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("order_id", "product_id", "product_name", price.alias("unit_price"),
                    "quantity", disc.alias("discount"),
                    (price * F.col("quantity") * (F.lit(1.0) - disc)).alias("subtotal")))


def _active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("discontinued") == 0)


def _due_for_reorder(products: DataFrame) -> F.Column:
    return F.col("units_in_stock") <= F.col("reorder_level")


def dashboard_kpis(products: DataFrame, orders: DataFrame) -> DataFrame:
    prod = products.agg(
        F.count_if(F.col("discontinued") == 0).alias("product_count"),
        F.count_if((F.col("discontinued") == 0) & F.coalesce(_due_for_reorder(products),
                                                             F.lit(False))).alias("alert_count"))
    ords = orders.agg(F.count(F.lit(1)).alias("order_count"))
    # Both sides hold exactly one row.
    return prod.crossJoin(ords).select("product_count", "order_count", "alert_count")


def recent_orders(orders: DataFrame, customers: DataFrame, details: DataFrame,
                  n: int = 10) -> DataFrame:
    """The n highest order ids; top-k first, then only their lines are read."""
    top = orders.select("order_id", "customer_id", "order_date").orderBy(F.desc("order_id")).limit(n)
    lines = details.join(F.broadcast(top.select("order_id")), "order_id", "left_semi")
    return (top.join(customers.select("customer_id", "company_name"), "customer_id", "left")
            .join(_float_revenue(lines), "order_id", "left")
            .select("order_id", "company_name", "order_date",
                    F.coalesce("total", F.lit(0.0)).alias("total"))
            .orderBy(F.desc("order_id")))


def reorder_alerts(products: DataFrame, categories: DataFrame) -> DataFrame:
    due = _active(products).filter(_due_for_reorder(products))
    return (due.join(categories.select("category_id", "category_name"), "category_id", "left")
            .select("product_id", "product_name", "units_in_stock", "reorder_level",
                    "category_name",
                    F.when(F.col("units_in_stock") == 0, "danger").otherwise("warning")
                    .alias("severity"))
            .orderBy("units_in_stock", "product_id"))


def inventory_status(products: DataFrame, categories: DataFrame) -> DataFrame:
    stock = F.coalesce("units_in_stock", F.lit(0))
    level = F.coalesce("reorder_level", F.lit(0))
    status = (F.when(F.col("discontinued") != 0, "discontinued")
              .when(stock <= level, "reorder").otherwise("normal"))
    return (products.join(categories.select("category_id", "category_name"), "category_id", "left")
            .select("product_id", "product_name", "category_name", "units_in_stock",
                    "units_on_order", "reorder_level", status.alias("status")))


EMPLOYEE_DETAIL = ["employee_id", "last_name", "first_name", "title", "title_of_courtesy",
                   "birth_date", "hire_date", "address", "city", "region", "postal_code",
                   "country", "home_phone", "extension", "notes"]
EMPLOYEE_DIRECTORY = ["employee_id", "last_name", "first_name", "title", "title_of_courtesy",
                      "hire_date", "city", "country"]


def employee_details(employees: DataFrame, role: str = "staff",
                     masked: tuple[str, ...] = ("birth_date", "home_phone")) -> DataFrame:
    """Detail view; unless the viewer is an admin the masked columns are hidden.

    Masks: birth date '****-**-**', any other column '****'. Address is
    personal data too but stays visible, as in the store's own screens.
    """
    admin = role == "admin"
    cols = []
    for c in EMPLOYEE_DETAIL:
        if c == "birth_date":
            value = (F.date_format("birth_date", "yyyy-MM-dd") if admin or c not in masked
                     else F.lit("****-**-**"))
        elif c in masked and not admin:
            value = F.lit("****")
        else:
            value = F.col(c)
        cols.append(value.alias(c))
    return employees.select(*cols)


def employee_directory(employees: DataFrame) -> DataFrame:
    return employees.select(*EMPLOYEE_DIRECTORY).orderBy("employee_id")


def pick_list(df: DataFrame, columns: list[str], order_by: list[str]) -> DataFrame:
    return df.select(*columns).orderBy(*[F.asc_nulls_last(c) for c in order_by])
