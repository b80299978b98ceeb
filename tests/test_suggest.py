from pyspark.sql import functions as F

from shopflow.operators import suggest
from shopflow.plans import insights
from shopflow.plans.inputs import LoadInputs
from shopflow.sources.store import LayerStore


def test_suggestions_follow_taste_and_leave_out_known_products(spark):
    # Made-up customers: even ones buy only products below 10, odd ones only those from 10 on.
    rows = [(f"c{c}", p) for c in range(40) for p in range(c % 2 * 10, c % 2 * 10 + 10) if (c // 2 + p) % 4]
    purchases = spark.createDataFrame(rows, "customer_id string, product_id long")
    products = spark.range(25).withColumnRenamed("id", "product_id")
    places = suggest.popularity(purchases, products)
    counts = suggest.counted(purchases, places)
    got = suggest.suggest(counts, places, suggest.fit(counts), k=2).collect()
    assert len(got) == 80 and not {(r.customer_id, r.product_id) for r in got} & set(rows)
    assert all(r.product_id // 10 == int(r.customer_id[1:]) % 2 for r in got)
    everything = suggest.suggest(counts, places, suggest.fit(counts), k=99)
    assert everything.count() == 40 * 25 - len(rows)


def test_suggestions_hit_about_as_often_as_the_best_sellers(spark, root, tmp_path):
    store = LayerStore(spark, str(tmp_path / "wh"), db_prefix="suggest_test_")
    got = insights.suggest_products(spark, root, store=store)
    inputs = LoadInputs(spark, root)
    cut = F.lit("2025-10-01").cast("date")
    bought = insights.dated_purchases(inputs).withColumn("early", F.col("order_date") < cut).toPandas()
    early, late = bought[bought.early], set(map(tuple, bought[~bought.early][["customer_id", "product_id"]].values))
    active = {r.product_id for r in inputs.products("discontinued").where("discontinued = 0").collect()}
    sales = early.product_id.value_counts()
    ranked = sorted(active, key=lambda p: (-sales.get(p, 0), p))
    plain = 0
    for customer, known in early.groupby("customer_id").product_id.agg(set).items():
        plain += sum((customer, p) in late for p in [p for p in ranked if p not in known][:10])
    assert sum((r.customer_id, r.product_id) in late for r in got.collect()) >= 0.9 * plain > 0
