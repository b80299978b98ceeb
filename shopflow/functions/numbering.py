"""Gap-free row numbers over a whole DataFrame without a single-task sort.

A global ``row_number()`` with no partition moves every row into one task.
Here rows are range-partitioned by the ordering column and stored with their
place in their partition. A partition's offset is the running total of the
sizes before it, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import written

#: ``monotonically_increasing_id`` holds the partition above this many bits, and the row's place below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order_col: str, out_col: str = "row_no") -> DataFrame:
    """Add ``out_col`` = 1, 2, ... following ascending ``order_col``.

    ``order_col`` must be non-null and unique (ties are numbered in an
    unspecified order). Numbers are settled by storing the rows once, so a
    recomputed task can't change them.
    """
    placed = written(df.repartitionByRange(order_col).sortWithinPartitions(order_col)
                     .withColumn("_id", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_id", PLACE_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a tiny window.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    place = F.col("_id").bitwiseAND(F.lit(2 ** PLACE_BITS - 1))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_offset") + place + 1).drop("_id", "_part", "_offset"))


def count_below(df: DataFrame, value: str, out_col: str, buckets: int = 200) -> DataFrame:
    """Add how many rows have a smaller ``value`` (non-null); equal values get equal counts.

    Rows are first counted per value, so a frequent value costs one row, and
    values are summed up within ranges of them. ``df`` is read more than once.
    """
    sizes = df.groupBy(value).agg(F.count(F.lit(1)).alias("_size"))
    cuts = sizes.agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 1000)).first()[0]
    part = F.lit(0)
    if cuts:
        part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col(value)))
    sizes = sizes.withColumn("_part", part)
    totals = sizes.groupBy("_part").agg(F.sum("_size").alias("_total"))  # at most one row per bucket
    starts = totals.select("_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_start"))
    within = F.sum("_size").over(Window.partitionBy("_part").orderBy(value)) - F.col("_size")
    below = sizes.withColumn("_within", within).join(F.broadcast(starts), "_part") \
        .select(value, (F.col("_start") + F.col("_within")).alias(out_col))
    return df.join(below, value)
