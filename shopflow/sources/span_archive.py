"""A standing span store: JSON lines by day, added to by every load and cleared by retention.

Beside the spans, the store records the keys of those it holds. A load therefore
adds only spans that are new, whichever loads came before and wherever they
stopped. Reading skips lines that are not span records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from shopflow.functions.concurrency import run_concurrently
from shopflow.session import path_exists
from shopflow.sources.schemas import SPANS_DDL


class SpanStore:
    """The spans under ``path``; ``key`` names the columns that tell them apart, besides ``day``."""

    def __init__(self, spark: SparkSession, path: str, ddl: str = SPANS_DDL, key: tuple[str, ...] = ("seq",)):
        self.spark = spark
        self.lines, self.held = f"{path}/spans", f"{path}/held"
        self.schema: StructType = _parse_datatype_string(ddl)
        self.key = list(key)

    def _keys(self) -> DataFrame:
        """Day and key of every span in the store."""
        schema = StructType([self.schema[c] for c in (*self.key, "day")])
        if not path_exists(self.spark, self.held):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.held)

    def add(self, spans: DataFrame) -> None:
        """Append the spans that the store doesn't hold; adding them again writes no file.

        Only the days of ``spans`` are looked up. Lines are written before their keys: after a
        stop in between, the next load writes them once more, and reading keeps one of each.
        """
        spans = spans.select(*self.schema.names)
        days = [r.day for r in spans.select("day").distinct().collect()]  # one row per day
        held = self._keys().where(F.col("day").isin(days)).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in ("day", *self.key)]
        new = spans.alias("new").join(held, same, "left_anti")
        new.write.mode("append").partitionBy("day").json(self.lines)
        new.select(*self.key, "day").write.mode("append").partitionBy("day").parquet(self.held)

    def read(self) -> DataFrame:
        """Every span once, with its columns as they were stored."""
        if not path_exists(self.spark, self.lines):
            return self.spark.createDataFrame([], self.schema)
        lines = self.spark.read.schema("value string, day string").option("basePath", self.lines).text(self.lines)
        fields = StructType([f for f in self.schema.fields if f.name != "day"])
        spans = lines.select(F.from_json("value", fields).alias("span"), "day").select("span.*", "day")
        known = F.coalesce(*[F.col(c).cast("string") for c in self.key])
        return spans.where(F.col("trace_id").isNotNull() & known.isNotNull()) \
            .dropDuplicates(["day", *self.key]).select(*self.schema.names)

    def drop_days_before(self, first_kept: str) -> list[str]:
        """Delete the spans of earlier days from the store; return these days.

        A day is cleared by overwriting it with no rows.
        """
        days = sorted(r.day for r in self._keys().where(F.col("day") < first_kept).select("day").distinct().collect())
        nothing = self.spark.createDataFrame([], StructType([self.schema[c] for c in self.key]))

        def clear(day: str) -> None:
            nothing.write.mode("overwrite").json(f"{self.lines}/day={day}")
            nothing.write.mode("overwrite").parquet(f"{self.held}/day={day}")

        run_concurrently({day: (lambda day=day: clear(day)) for day in days})
        return days
