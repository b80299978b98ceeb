"""Versions of landed records over all load dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.current import current_ties, latest_per_key
from shopflow.sources.schemas import PRIMARY_KEYS, STAMP_COLUMNS


def record_versions(bronze: DataFrame, source: str) -> DataFrame:
    """One row per version of each record: its values, number, validity dates and changed columns.

    A record's state on a load date is that date's current row. A version starts
    with the first state and with each one that differs from the state before;
    nulls are equal, and dates without the record change nothing. Windows hold
    the load dates of one record.
    """
    keys = PRIMARY_KEYS[source]
    values = sorted(c for c in bronze.columns if c not in keys and c not in STAMP_COLUMNS)
    states = latest_per_key(bronze.withColumn("valid_from", F.col("_load_date")), [*keys, "valid_from"],
                            current_ties(source))
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag(F.struct(*values)).over(in_time)
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values])
    starts = states.withColumn("_before", before) \
        .withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                    .otherwise(F.array_compact(changed))) \
        .where(F.col("_before").isNull() | (F.size("changed_columns") > 0)).drop("_before")
    return starts.withColumns({"version": F.row_number().over(in_time),
                               "valid_to": F.lead("valid_from").over(in_time)})
