"""The history of every landed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.history import record_versions
from shopflow.sources.schemas import PRIMARY_KEYS, SOURCE_TABLES
from shopflow.sources.store import LayerStore
from shopflow.sources.tables import read_bronze

LAYER = "history"


def record_history(spark: SparkSession, root: str, store: LayerStore | None = None) -> DataFrame:
    """When each version of every record was valid, and what changed.

    One table per source with all its columns is written to the history layer;
    the result lists the versions of all of them.
    """
    store = store or LayerStore(spark)
    parts = []
    for source in SOURCE_TABLES:
        versions = store.write_snapshot(record_versions(read_bronze(spark, root, source), source), LAYER, source)
        key = F.concat_ws("/", *[F.col(c).cast("string") for c in PRIMARY_KEYS[source]])
        parts.append(versions.select(F.lit(source).alias("table_name"), key.alias("record_key"), "version",
                                     "valid_from", "valid_to", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)
