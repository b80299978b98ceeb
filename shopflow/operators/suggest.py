"""Products that a customer is likely to buy next, learned from everyone's purchases.

Purchase counts are factorised with implicit feedback, which takes time in
proportion to the purchases, not to customers times products. Only a pool of
products per customer is scored: the most bought ones that the customer lacks.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.numbering import number_rows
from shopflow.session import written


def popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``products`` with their number of purchases and ``place``, 1 for the most bought one; ties by id."""
    bought = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("bought"))
    listed = products.select("product_id").join(bought, "product_id", "left") \
        .withColumn("bought", F.coalesce("bought", F.lit(0)))
    placed = number_rows(listed.withColumn("order", F.struct(-F.col("bought"), "product_id")), "order", "place")
    return placed.select("product_id", "bought", F.col("place").cast("int"))


def counted(purchases: DataFrame, places: DataFrame) -> DataFrame:
    """Purchases per customer and product, with whole numbers for both, as the model needs them."""
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("times"))
    buyers = number_rows(purchases.select("customer_id").distinct(), "customer_id", "buyer")
    return written(counts.join(buyers, "customer_id").join(places, "product_id", "left")
                   .select("customer_id", F.col("buyer").cast("int"), "place", "times"), "purchase-counts")


def fit(counts: DataFrame, seed: int = 42) -> ALSModel:
    als = ALS(userCol="buyer", itemCol="place", ratingCol="times", implicitPrefs=True, rank=8, regParam=0.1,
              alpha=1.0, maxIter=8, seed=seed)
    return als.fit(counts.where("place IS NOT NULL"))


def suggest(counts: DataFrame, places: DataFrame, model: ALSModel, k: int = 10, pool: int = 30) -> DataFrame:
    """The ``k`` likeliest of the ``pool`` most bought products that each customer hasn't bought, or all if fewer.

    A product's chance is its share of all purchases, raised or lowered by the
    customer's taste; among equals the more popular one comes first.
    """
    buyers = counts.groupBy("customer_id", "buyer").agg(F.count("place").alias("known"))
    # So many places hold the pool, whichever products the customer knows.
    reach = buyers.select("customer_id", "buyer", F.explode(F.sequence(F.lit(1), (F.col("known") + pool).cast("int")))
                          .alias("place"))
    lacking = reach.join(counts.select("buyer", "place"), ["buyer", "place"], "left_anti").join(places, "place")
    taste = F.nanvl(F.coalesce("prediction", F.lit(0.0)).cast("double"), F.lit(0.0))
    chance = F.log1p("bought") + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), taste))
    best = Window.partitionBy("customer_id").orderBy(F.desc("chance"), "place")
    return model.transform(lacking).withColumn("chance", chance).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("customer_id", "rank", "product_id")
