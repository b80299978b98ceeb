"""Current rows of a landed extract for one load date.

Each bronze table is an append of daily extracts: a key repeats across load
dates, a retried append copies a run's rows exactly, and a later run of the
same date can change values. The current row of a key is the one of the
load date with the latest ``_ingest_ts``, then the greatest ``_run_id``.

The survivor is chosen with a grouped ``max_by`` rather than a window:
the aggregate runs partially on the map side, so a key that holds a large
share of the rows is combined before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.schemas import PRIMARY_KEYS, STAMP_COLUMNS


def select_load(bronze: DataFrame, load_date: str) -> DataFrame:
    """Rows of one load date (pushed down to the Parquet scan)."""
    return bronze.filter(F.col("_load_date") == F.lit(load_date))


def latest_per_key(rows: DataFrame, keys: list[str], lowest: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the latest ``_ingest_ts``, then greatest ``_run_id``.

    For tables whose stamp does not identify a row, the lowest values of the
    ``lowest`` columns win, in this order. Stamp columns are dropped. The output
    is hash-partitioned by the key.
    """
    payload = [c for c in rows.columns if c not in keys and c not in STAMP_COLUMNS]
    order = F.struct(F.col("_ingest_ts"), F.col("_run_id"), *negated(lowest))
    if not payload:
        return rows.select(*keys).distinct()
    if set(payload) == set(lowest):  # the ordering holds all values, so they needn't be shuffled twice
        picked = rows.groupBy(*keys).agg(F.max(order).alias("_row"))
        return picked.select(*keys, *[(-F.col(f"_row.{c}")).alias(c) for c in payload])
    picked = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def current_ties(source: str) -> tuple[str, ...]:
    """What decides between rows of one key, time and run; the lower value wins."""
    return ("unit_price", "quantity", "discount") if source == "order_details" else ()


def negated(columns: tuple[str, ...]) -> list[Column]:
    """The columns such that the greatest of them stands for the lowest value."""
    return [(-F.col(c)).alias(c) for c in columns]


def current_rows(bronze: DataFrame, source: str, load_date: str) -> DataFrame:
    """Current rows of one source for ``load_date``, values as stored.

    Order lines have no identifying stamp, so among the latest run's rows
    of one (order, product) the lowest price, then quantity, then discount
    wins.
    """
    return latest_per_key(select_load(bronze, load_date), PRIMARY_KEYS[source], current_ties(source))
