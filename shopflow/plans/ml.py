"""Sales model job: train, choose by validation RMSE, report, keep the model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_LOAD_DATE
from shopflow.functions.columns import month_start
from shopflow.operators import forecast, ml
from shopflow.plans.analysis import ml_training_set_frame
from shopflow.plans.inputs import LoadInputs
from shopflow.plans.sales import sales_by_product_frame
from shopflow.session import run_dir, written
from shopflow.sources.store import LayerStore


def sales_model(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                features: list[str] | None = None, seed: int = 42,
                model_dir: str | None = None) -> DataFrame:
    """Metrics of the chosen regressor of monthly product sales per split.

    The chosen model is saved under ``model_dir`` (a new folder in the work
    area by default) with a table naming every candidate's validation RMSE
    and the winner.
    """
    features = features or ml.DEFAULT_FEATURES
    data = ml.time_split(ml.prepare(ml_training_set_frame(spark, root, load_date), features))
    data = data.persist()
    try:
        winner, model, scores = ml.select_regressor(data, features, seed)
        out = model_dir or run_dir(spark, "sales-model")
        model.write().overwrite().save(f"{out}/model")
        spark.createDataFrame([(k, v, k == winner) for k, v in scores.items()],
                              "candidate string, validation_rmse double, chosen boolean") \
            .coalesce(1).write.mode("overwrite").parquet(f"{out}/candidates")
        metrics = ml.regression_metrics(model.transform(data)).collect()
    finally:
        data.unpersist()
    # One row per split.
    return spark.createDataFrame(
        [(r.split, r.rows, r.rmse, r.r2, r.mae) for r in metrics],
        "split string, rows bigint, rmse double, r2 double, mae double") \
        .withColumn("_o", F.array_position(F.array(*[F.lit(s) for s in ml.SPLITS]), F.col("split"))) \
        .orderBy("_o").drop("_o")


def sales_forecast(spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE,
                   first_month: str = "2025-10-01", months: int = 3, model_dir: str | None = None,
                   store: LayerStore | None = None) -> DataFrame:
    """Predicted and actual sales per product for ``months`` from ``first_month`` on.

    The model learns from earlier months alone and is kept under ``model_dir`` (a new
    folder in the work area by default), from where it is read again to predict. The
    predictions are written to the gold table sales_forecast.
    """
    sales = sales_by_product_frame(LoadInputs(spark, root, load_date)).select(
        "product_id", month_start("order_year", "order_month").alias("order_date"), "total_sales") \
        .where(F.col("order_date").isNotNull())
    sales = written(sales, "monthly-sales")
    past = forecast.histories(sales, first_month)
    path = f"{model_dir or run_dir(spark, 'sales-forecast')}/model"
    forecast.fit(past, months).write().overwrite().save(path)
    predicted = forecast.predict(past, PipelineModel.load(path), first_month, months)
    (store or LayerStore(spark)).write_snapshot(predicted, "gold", "sales_forecast")
    return (store or LayerStore(spark)).read("gold", "sales_forecast") \
        .join(sales, ["product_id", "order_date"], "left") \
        .select("product_id", "order_date",
                F.coalesce("total_sales", F.lit(0)).cast("decimal(20,2)").alias("actual_sales"), "predicted_sales")
