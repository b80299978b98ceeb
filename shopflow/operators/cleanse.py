"""Silver cleansing: one cleaned row per key from a load date's extract.

Every cleaned column derives from the source column of the same name, so
a caller that needs only some columns passes ``columns`` and the scan,
the de-duplication and the shuffle carry only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import trim_spaces
from shopflow.operators.current import current_rows, current_ties, negated, select_load
from shopflow.sources.schemas import PRIMARY_KEYS, STAMP_COLUMNS, source_schema

def _cleaned(bronze: DataFrame, source: str, load_date: str,
             rules: dict[str, Column], columns: list[str] | None) -> DataFrame:
    all_cols = [f.name for f in source_schema(source).fields]
    wanted = columns or all_cols
    keys = PRIMARY_KEYS[source]
    ties = ["unit_price", "quantity", "discount"] if source == "order_details" else []
    needed = [c for c in all_cols if c in keys or c in wanted or c in ties]
    rows = bronze.select(*needed, *STAMP_COLUMNS)
    # No repartition before de-duplication: the aggregate combines copies
    # map-side first, so a key (or a row copied many times) holding a large
    # share of the rows never lands whole in one task.
    cur = current_rows(rows, source, load_date)
    return cur.select(*[rules.get(c, F.col(c)).alias(c) for c in all_cols if c in wanted or c in keys])


def clean_customers(bronze: DataFrame, load_date: str, columns: list[str] | None = None) -> DataFrame:
    rules = {
        "company_name": trim_spaces("company_name"),
        "contact_name": trim_spaces("contact_name"),
        "city": trim_spaces("city"),
        "region": F.coalesce(trim_spaces("region"), F.lit("N/A")),
        "postal_code": F.coalesce(trim_spaces("postal_code"), F.lit("")),
        "country": trim_spaces(F.upper("country")),
    }
    return _cleaned(bronze, "customers", load_date, rules, columns)


def clean_orders(bronze: DataFrame, load_date: str, columns: list[str] | None = None) -> DataFrame:
    rules = {
        "freight": F.coalesce(F.col("freight").cast("double"), F.lit(0.0)),
        "ship_country": trim_spaces(F.upper("ship_country")),
    }
    return _cleaned(bronze, "orders", load_date, rules, columns)


def clean_order_details(bronze: DataFrame, load_date: str,
                        columns: list[str] | None = None) -> DataFrame:
    """Exact decimal prices and line totals.

    Price and discount are rounded half away from zero from the stored
    float; the line total is computed from those decimals and rounded once.
    """
    price = F.col("unit_price").cast("decimal(10,2)")
    discount = F.col("discount").cast("decimal(4,2)")
    rules = {"unit_price": price, "discount": discount}
    cols = None if columns is None else [c for c in columns if c != "line_total"]
    base = _cleaned(bronze, "order_details", load_date, rules,
                    None if cols is None else cols + ["unit_price", "quantity", "discount"])
    line_total = (F.col("unit_price") * F.col("quantity")
                  * (F.lit(1) - F.col("discount"))).cast("decimal(10,2)")
    out = base.withColumn("line_total", line_total)
    if columns is None:
        return out
    return out.select(*PRIMARY_KEYS["order_details"],
                      *[c for c in columns if c not in PRIMARY_KEYS["order_details"]])


def split_order_details(bronze: DataFrame, load_date: str) -> DataFrame:
    """Every landed order line of the date, with the ``reasons`` that speak against it; none if it is accepted.

    Of the lines of one order and product, the current one is the original and all
    others are duplicates. Exact copies are first counted together, so that many of
    them don't gather in one task, and one of them can be the original.
    """
    rows = select_load(bronze, load_date)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    rank = F.struct("_ingest_ts", "_run_id", *negated(current_ties("order_details")), "_source_system")
    keys = PRIMARY_KEYS["order_details"]
    first = counted.groupBy(*keys).agg(F.max(rank).alias("first"))
    original = F.when(rank == F.col("first"), 1).otherwise(0)
    lines = counted.join(first, keys).withColumn("original", original).select(
        *rows.columns, "original", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"))
    reasons = F.array_compact(F.array(F.when((F.col("original") == 0) | (F.col("copy") > 1), "duplicate_key"),
                                      F.when(F.col("unit_price") < 0, "negative_price")))
    return lines.select(*rows.columns, reasons.alias("reasons"))


def clean_products(bronze: DataFrame, load_date: str, columns: list[str] | None = None) -> DataFrame:
    rules = {
        "product_name": trim_spaces("product_name"),
        "unit_price": F.col("unit_price").cast("decimal(10,2)"),
        "units_in_stock": F.coalesce("units_in_stock", F.lit(0)),
        "units_on_order": F.coalesce("units_on_order", F.lit(0)),
        "reorder_level": F.coalesce("reorder_level", F.lit(0)),
    }
    return _cleaned(bronze, "products", load_date, rules, columns)


def clean_categories(bronze: DataFrame, load_date: str,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per category, so joins to categories never multiply sales."""
    rules = {"category_name": trim_spaces("category_name")}
    return _cleaned(bronze, "categories", load_date, rules, columns)


def current_suppliers(bronze: DataFrame, load_date: str,
                      columns: list[str] | None = None) -> DataFrame:
    return _cleaned(bronze, "suppliers", load_date, {}, columns)


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "order_details": clean_order_details,
    "products": clean_products,
    "categories": clean_categories,
}
