"""Landing source tables straight from the shop database over JDBC.

``read_jdbc`` scans one table, in parallel when a numeric partition column
and its bounds are given; ``stamp_ingest`` adds the four load-stamp columns
that every bronze row carries; ``land_from_jdbc`` does both for each table
and replaces the load date's bronze partition, like ``ingest_bronze`` does
for extracted files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.schemas import source_schema
from shopflow.sources.store import LayerStore


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Full scan of one source table (split into ranges of a numeric column
    when ``partition_column`` and its bounds are given)."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions or 8,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def stamp_ingest(df: DataFrame, run_id: str, load_date: str, ingest_ts: dt.datetime,
                 source_system: str) -> DataFrame:
    """Add _run_id, _load_date, _ingest_ts and _source_system."""
    return df.withColumns({
        "_run_id": F.lit(run_id),
        "_load_date": F.lit(load_date),
        "_ingest_ts": F.lit(ingest_ts).cast("timestamp"),
        "_source_system": F.lit(source_system),
    })


def land_from_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                   tables: list[str], run_id: str, load_date: str, store: LayerStore,
                   source_system: str = "shop-db",
                   partitioning: dict[str, tuple[str, int, int, int]] | None = None
                   ) -> dict[str, int]:
    """Read, cast to the declared schema, stamp and land each source table.

    Returns rows landed per table; a table that fails lands 0 rows and the
    others continue.
    """
    landed = {}
    for table in tables:
        try:
            part = (partitioning or {}).get(table)
            raw = read_jdbc(spark, url, table, properties, *(part or ()))
            declared = source_schema(table)
            typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                 for f in declared.fields])
            stamped = stamp_ingest(typed, run_id, load_date, dt.datetime.now(), source_system)
            landed[table] = store.write_counted(stamped, "bronze", table, ("_load_date", load_date)).rows
        except Exception:
            landed[table] = 0
    return landed
