import datetime as dt
import os

from pyspark.sql import functions as F

from shopflow.operators import forecast, ml
from shopflow.plans import ml as ml_jobs
from shopflow.plans.analysis import ml_training_set_frame
from shopflow.plans.inputs import LoadInputs
from shopflow.plans.sales import sales_by_product_frame


def test_sales_model_split_and_baseline(spark, root, tmp_path):
    out = {r.split: r for r in ml_jobs.sales_model(spark, root, model_dir=str(tmp_path)).collect()}
    assert set(out) == {"train", "validation", "test"}
    data = ml.time_split(ml.prepare(ml_training_set_frame(spark, root), ml.DEFAULT_FEATURES))
    months = sorted(r.order_date for r in data.select("order_date").distinct().collect())
    n = len(months)
    cut1, cut2 = months[int(n * 0.6) - 1], months[int(n * 0.8) - 1]
    counts = {s: data.filter(F.col("split") == s).count() for s in ml.SPLITS}
    assert {s: out[s].rows for s in ml.SPLITS} == counts
    assert data.filter((F.col("split") == "train") & (F.col("order_date") > cut1)).count() == 0
    assert data.filter((F.col("split") == "test") & (F.col("order_date") <= cut2)).count() == 0
    mean = data.filter(F.col("split") == "train").agg(F.avg("label")).first()[0]
    base = (data.filter(F.col("split") == "test")
            .agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0])
    assert out["test"].rmse < base
    chosen = spark.read.parquet(str(tmp_path / "candidates")).filter("chosen").count()
    assert chosen == 1


def test_forecast_beats_or_nears_the_past_mean(spark, root):
    rows = ml_jobs.sales_forecast(spark, root).collect()
    months = {r.order_date.isoformat() for r in rows}
    assert months == {"2025-10-01", "2025-11-01", "2025-12-01"}
    sales = sales_by_product_frame(LoadInputs(spark, root)).where("order_year is not null").collect()
    number = {(r.order_year * 12 + r.order_month) for r in sales}
    before, total = 2025 * 12 + 10 - min(number), {}
    for r in sales:
        if r.order_year * 12 + r.order_month < 2025 * 12 + 10:
            total[r.product_id] = total.get(r.product_id, 0.0) + float(r.total_sales)
    assert len(rows) == 3 * len(total) and {r.product_id for r in rows} == set(total)
    sold = {(r.product_id, r.order_year, r.order_month): r.total_sales for r in sales}
    assert all(r.actual_sales == sold.get((r.product_id, r.order_date.year, r.order_date.month), 0) for r in rows)
    own = sum((float(r.actual_sales) - r.predicted_sales) ** 2 for r in rows)
    plain = sum((float(r.actual_sales) - total[r.product_id] / before) ** 2 for r in rows)
    assert own ** 0.5 <= 1.1 * plain ** 0.5


def test_later_sales_change_no_prediction(spark, small_root, tmp_path):
    for name in ("orders", "products", "order_details"):
        os.symlink(f"{small_root}/bronze_{name}.parquet", tmp_path / f"bronze_{name}.parquet")
    os.remove(tmp_path / "bronze_order_details.parquet")
    late = spark.read.parquet(f"{small_root}/bronze_orders.parquet").where("order_date >= '2025-10-01'").select("order_id")
    lines = spark.read.parquet(f"{small_root}/bronze_order_details.parquet")
    changed = lines.join(late.distinct().withColumn("late", F.lit(True)), "order_id", "left").withColumn(
        "quantity", F.when(F.col("late"), 9999).otherwise(F.col("quantity"))).select(lines.columns)
    changed.write.parquet(str(tmp_path / "bronze_order_details.parquet"))

    def predictions(folder):
        return {(r.product_id, r.order_date): r.predicted_sales for r in ml_jobs.sales_forecast(spark, str(folder)).collect()}

    one, other = predictions(small_root), predictions(tmp_path)
    assert one.keys() == other.keys() and all(abs(one[k] - other[k]) < 1e-6 * max(1, abs(one[k])) for k in one)


def test_a_single_month_is_repeated(spark):
    sales = spark.createDataFrame([(1, dt.date(2025, 9, 1), 12.0)], "product_id long, order_date date, total_sales double")
    past = forecast.histories(sales, "2025-10-01")
    rows = forecast.predict(past, forecast.fit(past, 2), "2025-10-01", 2).collect()
    assert [round(r.predicted_sales, 6) for r in rows] == [12.0, 12.0]


def test_forecast_works_out_monthly_sales_once(spark, small_root):
    read = ml_jobs.sales_forecast(spark, small_root).inputFiles()
    assert read and not [f for f in read if "bronze_" in f]
