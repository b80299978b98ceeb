"""Monthly product sales regression with a time-ordered split.

Months are split chronologically: the earliest 60% of distinct months
train, the next 20% validate, the last 20% test. Candidates (linear
regression, random forest, gradient-boosted trees) are fitted on the
training months and chosen by validation RMSE. Everything runs on
``pyspark.ml``; the month table used for the split has one row per month.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.concurrency import run_concurrently

DEFAULT_FEATURES = ["order_year", "order_month", "unit_price", "category_name",
                    "total_quantity", "order_count"]
CATEGORICAL = {"category_name"}
SPLITS = ("train", "validation", "test")


def time_split(df: DataFrame, time_col: str = "order_date",
               fractions: tuple[float, float] = (0.6, 0.8)) -> DataFrame:
    """Add ``split`` by the rank of each row's month among distinct months."""
    months = df.select(time_col).distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    # One row per distinct month.
    ranked = months.select(time_col, F.row_number().over(Window.orderBy(time_col)).alias("_r"),
                           n.alias("_n"))
    split = (F.when(F.col("_r") <= F.floor(F.col("_n") * fractions[0]), "train")
             .when(F.col("_r") <= F.floor(F.col("_n") * fractions[1]), "validation")
             .otherwise("test"))
    return df.join(F.broadcast(ranked.select(time_col, split.alias("split"))), time_col)


def prepare(training: DataFrame, features: list[str], target: str = "total_sales") -> DataFrame:
    numeric = [c for c in features if c not in CATEGORICAL]
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    cols += [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in features if c in CATEGORICAL]
    return (training.where(F.col("order_date").isNotNull())
            .select("order_date", F.col(target).cast("double").alias("label"), *cols))


def candidates(features: list[str], seed: int = 42) -> dict[str, Pipeline]:
    cats = [c for c in features if c in CATEGORICAL]
    numeric = [c for c in features if c not in CATEGORICAL]
    stages = []
    for c in cats:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep")]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in cats],
                                outputCol="features")
    models = {
        "linear_regression": LinearRegression(featuresCol="features", labelCol="label",
                                              solver="normal"),
        "random_forest": RandomForestRegressor(featuresCol="features", labelCol="label",
                                               numTrees=20, maxDepth=8, seed=seed),
        "gradient_boosted_trees": GBTRegressor(featuresCol="features", labelCol="label",
                                               maxIter=10, maxDepth=5, seed=seed),
    }
    return {name: Pipeline(stages=stages + [assembler, model]) for name, model in models.items()}


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """rows, RMSE, R² and MAE per split, in one aggregate."""
    err = F.col("prediction") - F.col("label")
    stats = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))
    return stats.select("split", "rows", "rmse", r2.alias("r2"), "mae")


def select_regressor(data: DataFrame, features: list[str], seed: int = 42
                     ) -> tuple[str, PipelineModel, dict[str, float]]:
    """Fit every candidate on the training rows; keep the best validation RMSE."""
    train = data.where(F.col("split") == "train")
    valid = data.where(F.col("split") == "validation")
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                                    metricName="rmse")

    def fit(pipe: Pipeline) -> tuple[PipelineModel, float]:
        model = pipe.fit(train)
        return model, evaluator.evaluate(model.transform(valid))

    # Candidates are independent: fit them as concurrent Spark jobs.
    results = run_concurrently({name: (lambda p=pipe: fit(p))
                                for name, pipe in candidates(features, seed).items()})
    fitted = {name: model for name, (model, _) in results.items()}
    scores = {name: score for name, (_, score) in results.items()}
    best = min(scores, key=scores.get)
    return best, fitted[best], scores
