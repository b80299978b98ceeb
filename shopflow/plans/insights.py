"""Reports for marketing, purchasing and delivery, from the cleaned tables of one load date."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.functions.numbering import count_below
from shopflow.operators import suggest
from shopflow.plans.inputs import LoadInputs
from shopflow.session import run_dir, written
from shopflow.sources.store import LayerStore


def bought_together(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Pairs of products on the same orders, and their lift over chance."""
    inputs = LoadInputs(spark, root, load_date)
    known = inputs.products("product_name").select("product_id")
    lines = inputs.details("quantity").select("order_id", "product_id").join(known, "product_id", "left_semi")
    totals = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    orders = lines.agg(F.countDistinct("order_id").alias("n"))  # one row
    pairs = lines.withColumnRenamed("product_id", "product_a") \
        .join(lines.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders"))
    lift = F.col("pair_orders").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(totals.toDF("product_a", "orders_a"), "product_a")
            .join(totals.toDF("product_b", "orders_b"), "product_b").crossJoin(F.broadcast(orders))
            .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")))


def customer_segments(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                      as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value of each buying customer, each scored from 1 to 5."""
    inputs = LoadInputs(spark, root, load_date)
    day = F.lit(as_of or load_date).cast("date")
    values = inputs.details("line_total").groupBy("order_id").agg(F.sum("line_total").alias("value"))
    orders = inputs.orders("order_date", "customer_id").where(F.col("order_date") <= day)
    buyers = (orders.join(inputs.customers("company_name").select("customer_id"), "customer_id", "left_semi")
              .join(values, "order_id", "left").groupBy("customer_id")
              .agg(F.datediff(day, F.max("order_date")).alias("recency_days"), F.count("*").alias("frequency"),
                   F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("monetary")))
    scored = written(buyers.withColumn("nearness", -F.col("recency_days")), "customer-segments")
    n = scored.count()
    for measure, score in (("nearness", "recency_score"), ("frequency", "frequency_score"),
                           ("monetary", "monetary_score")):
        scored = count_below(scored, measure, "_worse") \
            .withColumn(score, F.expr(f"cast(1 + 5 * _worse div {max(n, 1)} as int)")).drop("_worse")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "recency_score",
                         "frequency_score", "monetary_score")


def order_fulfilment_latency(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Days from order to shipment per shipper and order month."""
    inputs = LoadInputs(spark, root, load_date)
    shippers = inputs.current("shippers", "company_name").toDF("shipper_id", "shipper_name")
    days = F.datediff("shipped_date", "order_date")
    months = (inputs.orders("order_date", "shipped_date", "ship_via")
              .groupBy("ship_via", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
              .agg(F.count("*").alias("order_count"), F.count(days).alias("shipped_count"),
                   F.avg(days).alias("avg_days"), F.max(days).alias("max_days")))
    return months.join(shippers, F.col("ship_via") == F.col("shipper_id"), "left").select(
        "ship_via", "shipper_name", "order_year", "order_month", "order_count", "shipped_count", "avg_days", "max_days")


def stock_cover_days(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                     as_of: str | None = None) -> DataFrame:
    """Days that each active product's stock lasts at its sales of the last 28 days, by urgency."""
    inputs = LoadInputs(spark, root, load_date)
    day = F.lit(as_of or load_date).cast("date")
    recent = inputs.orders("order_date").where(F.col("order_date").between(F.date_sub(day, 27), day)).select("order_id")
    sold = inputs.details("quantity").join(recent, "order_id", "left_semi") \
        .groupBy("product_id").agg(F.sum("quantity").alias("quantity_28d"))
    products = inputs.products("product_name", "units_in_stock", "discontinued").where("discontinued = 0") \
        .join(sold, "product_id", "left") \
        .withColumn("quantity_28d", F.coalesce("quantity_28d", F.lit(0)).cast("bigint"))
    # Hundredths of a day in whole numbers, so that halves round away from zero exactly.
    hundredths = F.expr("(2 * abs(units_in_stock * 2800L) + quantity_28d) div (2 * quantity_28d)"
                        " * cast(sign(units_in_stock) as bigint)")
    cover = (F.when(F.col("quantity_28d") > 0, hundredths).cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    no_end = F.lit(10 ** 15).cast("decimal(20,2)")  # no sales: lasts longer than any other
    rows = products.withColumn("cover_days", cover).withColumn("lasts", F.coalesce("cover_days", no_end))
    return count_below(written(rows, "stock-cover"), "lasts", "sooner").select(
        "product_id", "product_name", "units_in_stock", "quantity_28d", "cover_days",
        (F.col("sooner") + 1).alias("urgency_rank"))


def dated_purchases(inputs: LoadInputs) -> DataFrame:
    """Customer, product and date of every line of a known customer's dated order."""
    orders = inputs.orders("order_date", "customer_id").where("order_date IS NOT NULL") \
        .join(inputs.customers("company_name").select("customer_id"), "customer_id", "left_semi")
    return inputs.details("quantity").select("order_id", "product_id").join(orders, "order_id") \
        .select("customer_id", "product_id", "order_date")


def suggest_products(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE, cut: str = "2025-10-01",
                     k: int = 10, model_dir: str | None = None, store: LayerStore | None = None) -> DataFrame:
    """Active products that each customer hasn't bought before ``cut`` and is likeliest to buy next.

    Only purchases before ``cut`` are learned from. The model is kept under
    ``model_dir`` (a new folder in the work area by default), and the suggestions
    are written to the gold table product_suggestions.
    """
    inputs = LoadInputs(spark, root, load_date)
    early = written(dated_purchases(inputs).where(F.col("order_date") < F.lit(cut).cast("date")), "purchases")
    places = written(suggest.popularity(early, inputs.products("discontinued").where("discontinued = 0")), "places")
    counts = suggest.counted(early, places)
    if counts.where("place IS NOT NULL").isEmpty():
        made = counts.select("customer_id", F.lit(1).alias("rank"), F.lit(None).cast("bigint").alias("product_id")).limit(0)
    else:
        path = f"{model_dir or run_dir(spark, 'suggestions')}/model"
        suggest.fit(counts).write().overwrite().save(path)
        made = suggest.suggest(counts, places, ALSModel.load(path), k)
    return (store or LayerStore(spark)).write_snapshot(made, "gold", "product_suggestions")
