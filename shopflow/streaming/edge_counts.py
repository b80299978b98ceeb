"""Per-edge, per-minute traversal counts kept current from the span stream.

Within a trace, in seq order, a span more than ``idle`` after the latest time
so far starts a fresh state, and each state counts an edge once. Every
micro-batch recounts the traces it touches from all of their spans and writes
only what that changes, as additions and withdrawals per edge and minute. The
current counts are the sums over all batches, however late a span arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_span_time
from shopflow.operators.traces import ServiceMap, edge_traversals
from shopflow.streaming.history import touched_traces, write_batch

BUCKET_SCHEMA = "edge string, minute timestamp, count bigint, dur_sum double, batch_id bigint"


def idle_states(spans: DataFrame, idle_seconds: int = 120) -> DataFrame:
    """Append ``state``, which numbers the stretches of a trace between idle gaps."""
    so_far = Window.partitionBy("trace_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("trace_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    time = F.unix_millis(parse_span_time("ts"))
    # A fresh state begins later than all before it, so the latest time of the trace is that of its state.
    fresh = F.coalesce(time - F.max(time).over(earlier) > idle_seconds * 1000, F.lit(False))
    return spans.withColumn("_fresh", fresh.cast("int")) \
        .withColumn("state", F.sum("_fresh").over(so_far)).drop("_fresh")


def _traversals(spans: DataFrame, smap: ServiceMap, idle_seconds: int) -> DataFrame:
    # Every span here has a time, so the time for unreadable ones is never used.
    return edge_traversals(idle_states(spans, idle_seconds), smap, "1970-01-01", ["trace_id", "state"])


def count_changes(spans: DataFrame, batch_id: int, smap: ServiceMap, idle_seconds: int = 120) -> DataFrame:
    """What a batch changes: traversals added minus those withdrawn, per edge and minute."""
    now = _traversals(spans, smap, idle_seconds).withColumn("n", F.lit(1))
    if batch_id:
        before = _traversals(spans.where(F.col("batch_id") < batch_id), smap, idle_seconds)
        now = now.unionByName(before.withColumn("n", F.lit(-1)))
    # Traversals that stay as they were cancel out exactly before durations are summed.
    changed = now.groupBy("trace_id", "edge", "seq", "minute", "dur_ms").agg(F.sum("n").alias("n")).where("n <> 0")
    return changed.groupBy("edge", "minute").agg(
        F.sum("n").alias("count"), F.sum(F.col("n") * F.col("dur_ms")).alias("dur_sum"))


def run_edge_counts(spans: DataFrame, smap: ServiceMap, sink_path: str, checkpoint: str,
                    idle_seconds: int = 120) -> None:
    """Process everything available, then stop (resumes from ``checkpoint``)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        known = touched_traces(batch, batch_id, f"{sink_path}/spans")
        write_batch(count_changes(known, batch_id, smap, idle_seconds), batch_id, f"{sink_path}/buckets")

    spans.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def current_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Per (edge, minute): the counts summed over every written batch."""
    return (spark.read.schema(BUCKET_SCHEMA).parquet(f"{sink_path}/buckets").groupBy("edge", "minute")
            .agg(F.sum("count").alias("count"), F.sum("dur_sum").alias("dur_sum")).where("count <> 0"))
