"""Cleaned and current inputs of one load date, built lazily per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import DEFAULT_LOAD_DATE
from shopflow.operators import cleanse
from shopflow.operators.current import current_rows
from shopflow.sources.schemas import PRIMARY_KEYS, STAMP_COLUMNS
from shopflow.sources.tables import read_bronze, read_table


class LoadInputs:
    """Silver-equivalent and current inputs computed from the bronze tables.

    Each accessor takes the columns the caller needs so that scans and
    shuffles carry nothing else.
    """

    def __init__(self, spark: SparkSession, root: str, load_date: str = DEFAULT_LOAD_DATE):
        self.spark = spark
        self.root = root
        self.load_date = load_date

    def bronze(self, source: str) -> DataFrame:
        return read_bronze(self.spark, self.root, source)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def current(self, source: str, *columns: str) -> DataFrame:
        """Current rows with values as stored (all columns when none named)."""
        rows = self.bronze(source)
        out = list(dict.fromkeys(PRIMARY_KEYS[source] + list(columns)))
        if columns:
            keep = list(dict.fromkeys(PRIMARY_KEYS[source] + list(columns)))
            if source == "order_details":
                keep = list(dict.fromkeys(keep + ["unit_price", "quantity", "discount"]))
            rows = rows.select(*keep, *STAMP_COLUMNS)
        cur = current_rows(rows, source, self.load_date)
        return cur.select(*out) if columns else cur

    def _clean(self, source: str, columns: tuple[str, ...]) -> DataFrame:
        return cleanse.CLEANERS[source](self.bronze(source), self.load_date,
                                        list(columns) or None)

    def customers(self, *columns: str) -> DataFrame:
        return self._clean("customers", columns)

    def orders(self, *columns: str) -> DataFrame:
        return self._clean("orders", columns)

    def details(self, *columns: str) -> DataFrame:
        return self._clean("order_details", columns)

    def products(self, *columns: str) -> DataFrame:
        return self._clean("products", columns)

    def categories(self, *columns: str) -> DataFrame:
        return self._clean("categories", columns)

    def suppliers(self, *columns: str) -> DataFrame:
        return cleanse.current_suppliers(self.bronze("suppliers"), self.load_date,
                                         list(columns) or None)
