"""Monthly sales per product, forecast from earlier months only.

Each product's past is one array with a value per calendar month. Every past
month serves as a starting point from which the months after it are predicted
with what was known then: the mean of all months so far, of the last half year,
and the same month of the year before. A linear model learns how far sales
stray from the mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["recent", "year_ago"]
RECENT_MONTHS = 6


def month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date)


def histories(sales: DataFrame, first_month: str) -> DataFrame:
    """``product_id`` and ``past``: sales of every month from the first one of all up to ``first_month``.

    ``sales`` has product_id, order_date (a month's first day) and total_sales. An
    array has as many values as the calendar has months, however many rows there are.
    """
    earlier = sales.where(F.col("order_date") < F.lit(first_month).cast("date")) \
        .select("product_id", month_number("order_date").alias("month"), F.col("total_sales").cast("double").alias("sold"))
    start = earlier.agg(F.min("month").alias("start"))
    by_month = earlier.groupBy("product_id", "month").agg(F.sum("sold").alias("sold")).groupBy("product_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "sold"))).alias("sold"))
    months = F.sequence("start", month_number(F.lit(first_month).cast("date")) - 1)
    # ``start`` holds exactly one row.
    return by_month.crossJoin(start).select("product_id", F.transform(
        months, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))).alias("past"))


def _known(past: Column, ahead: Column) -> list[Column]:
    """What ``past`` says about the month that lies ``ahead`` months after it (0: the next one)."""
    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)

    recent = F.slice(past, F.greatest(F.size(past) - RECENT_MONTHS + 1, F.lit(1)), F.lit(RECENT_MONTHS))
    year_ago = F.get(past, F.size(past) + ahead - 12)
    return [mean(past).alias("mean"), (mean(recent) - mean(past)).alias("recent"),
            (F.coalesce(year_ago, mean(past)) - mean(past)).alias("year_ago")]


def fit(past: DataFrame, months: int) -> PipelineModel:
    """Learn from every starting point in the past, up to ``months`` ahead."""
    starts = past.select("past", F.explode(F.sequence(F.lit(0), F.size("past") - 1)).alias("start")).where("start > 0")
    ahead = starts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))) \
        .where(F.col("start") + F.col("ahead") < F.size("past"))
    examples = ahead.select(F.get("past", F.col("start") + F.col("ahead")).alias("sold"),
                            *_known(F.slice("past", F.lit(1), F.col("start")), F.col("ahead"))) \
        .select(*FEATURES, (F.col("sold") - F.col("mean")).alias("label"))
    # One example of no deviation, so that a single month of sales has a model as well.
    none = past.sparkSession.createDataFrame([(0.0, 0.0, 0.0)], examples.schema)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(regParam=0.1, fitIntercept=False)]).fit(examples.unionByName(none))


def predict(past: DataFrame, model: PipelineModel, first_month: str, months: int) -> DataFrame:
    """``product_id``, ``order_date`` and ``predicted_sales`` for each product and forecast month."""
    ahead = past.select("product_id", "past", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    known = ahead.select("product_id", F.add_months(F.lit(first_month).cast("date"), F.col("ahead")).alias("order_date"),
                         *_known(F.col("past"), F.col("ahead")))
    return model.transform(known).select("product_id", "order_date",
                                         (F.col("mean") + F.col("prediction")).alias("predicted_sales"))
