"""Live trace feed: each trace's spans grouped into idle-gap sessions.

Every micro-batch works out the sessions of the traces it touches from all of
their spans, and these replace what earlier batches wrote for the same traces.
So a late span still joins its session. A session counts as closed once the
stream has passed its end by the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_span_time
from shopflow.operators.traces import ServiceMap
from shopflow.streaming.history import touched_traces, write_batch

SESSION_COLUMNS = ["trace_id", "session_start", "session_end", "span_count", "failed", "nodes"]
SESSION_SCHEMA = ("trace_id string, session_start timestamp, session_end timestamp, span_count bigint, "
                  "failed boolean, nodes array<string>")


def _prepared(spans: DataFrame, smap: ServiceMap) -> DataFrame:
    timed = spans.withColumn("time", parse_span_time("ts")).where(F.col("time").isNotNull())
    return smap.with_nodes(timed).select("trace_id", "time", "status", "nodes")


def _window_gap(gap_seconds: float) -> str:
    """Spark merges session windows that touch; a span exactly ``gap`` after the
    previous one must start a new session, so the window is one microsecond
    shorter than the gap (timestamps have microsecond precision)."""
    return f"{int(round(gap_seconds * 1_000_000)) - 1} microseconds"


def _session_aggregate(prepared: DataFrame, gap_seconds: float) -> DataFrame:
    window = F.session_window("time", _window_gap(gap_seconds))
    return (prepared.groupBy("trace_id", window.alias("session"))
            .agg(F.min("time").alias("session_start"), F.max("time").alias("session_end"),
                 F.count(F.lit(1)).alias("span_count"),
                 F.bool_or(F.col("status") == "error").alias("failed"),
                 F.collect_set("nodes").alias("_node_sets"))
            .select("trace_id", "session_start", "session_end", "span_count", "failed",
                    F.array_sort(F.array_distinct(F.flatten("_node_sets"))).alias("nodes")))


def sessionize(spans: DataFrame, smap: ServiceMap, gap_seconds: float = 3,
               bucket_seconds: int = 3600) -> DataFrame:
    """Batch sessions: one row per (trace_id, session_start).

    Spans are first sessionized within (trace, time bucket) groups, so a
    trace with very many spans is spread over many tasks. Sessions then
    merge across bucket boundaries: the last session of one bucket and the
    first of the next belong together when less than ``gap`` apart. One
    pair of boundary rows per active bucket carries a running count that
    numbers the merged sessions, so the only per-trace ordering is over its
    active buckets.
    """
    if bucket_seconds < gap_seconds:
        raise ValueError("buckets must be at least as long as the gap")
    width = bucket_seconds * 1_000_000
    gap_us = int(round(gap_seconds * 1_000_000))
    prepared = _prepared(spans, smap).withColumn("_b", F.floor(F.unix_micros("time") / width))
    window = F.session_window("time", _window_gap(gap_seconds))
    local = (prepared.groupBy("trace_id", "_b", window.alias("session"))
             .agg(F.min("time").alias("start"), F.max("time").alias("end"),
                  F.count(F.lit(1)).alias("span_count"),
                  F.bool_or(F.col("status") == "error").alias("failed"),
                  F.collect_set("nodes").alias("_node_sets"))
             .drop("session"))
    edges = local.groupBy("trace_id", "_b").agg(
        F.min("start").alias("_first_start"), F.max("end").alias("_last_end"),
        F.max("start").alias("_last_start"), F.count(F.lit(1)).alias("_n"))
    by_trace = Window.partitionBy("trace_id").orderBy("_b")
    prev_b = F.lag("_b").over(by_trace)
    prev_end = F.lag("_last_end").over(by_trace)
    linked = ((prev_b == F.col("_b") - 1)
              & ((F.unix_micros("_first_start") - F.unix_micros(prev_end)) < gap_us))
    bounds = edges.withColumn("_linked", F.coalesce(linked, F.lit(False)))
    # Two boundary events per bucket: its first session (new unless linked to
    # the previous bucket) and its last session (new unless it is the first).
    events = bounds.select(
        "trace_id", "_b", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("_first_start").alias("at"),
                     (~F.col("_linked")).cast("int").alias("new")),
            F.struct(F.lit(1).alias("side"), F.col("_last_start").alias("at"),
                     (F.col("_n") > 1).cast("int").alias("new")))).alias("e"))
    numbered = events.select(
        "trace_id", F.col("e.at").alias("start"),
        F.sum("e.new").over(Window.partitionBy("trace_id").orderBy("_b", "e.side")
                            .rowsBetween(Window.unboundedPreceding, 0)).alias("_gid")
    ).dropDuplicates(["trace_id", "start"])
    keyed = (local.join(numbered, ["trace_id", "start"], "left")
             .withColumn("_key", F.when(F.col("_gid").isNotNull(),
                                        F.concat(F.lit("g"), F.col("_gid").cast("string")))
                         .otherwise(F.concat(F.lit("s"), F.unix_micros("start").cast("string")))))
    return (keyed.groupBy("trace_id", "_key")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("span_count").cast("bigint").alias("span_count"),
                 F.bool_or("failed").alias("failed"),
                 F.array_sort(F.array_distinct(F.flatten(F.flatten(
                     F.collect_list("_node_sets"))))).alias("nodes"))
            .select(*SESSION_COLUMNS))


def run_session_feed(spans: DataFrame, smap: ServiceMap, sink_path: str, checkpoint: str,
                     gap_seconds: float = 3) -> None:
    """Write the sessions of every trace a batch touches; process what is available, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        known = touched_traces(batch, batch_id, f"{sink_path}/spans")
        write_batch(sessionize(known, smap, gap_seconds), batch_id, f"{sink_path}/sessions")

    spans.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def current_sessions(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every session, as the last batch that touched its trace left it."""
    written = spark.read.schema(f"{SESSION_SCHEMA}, batch_id bigint").parquet(f"{sink_path}/sessions")
    last = written.groupBy("trace_id").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["trace_id", "batch_id"]).select(*SESSION_COLUMNS)


def closed_sessions(spark: SparkSession, sink_path: str, gap_seconds: float = 3) -> DataFrame:
    """The sessions that the stream's latest span time has left behind by the gap, for a live view."""
    sessions = current_sessions(spark, sink_path)
    latest = sessions.agg(F.max("session_end").alias("latest"))  # one row
    idle = F.unix_micros("latest") - F.unix_micros("session_end")
    return sessions.crossJoin(latest).where(idle >= int(round(gap_seconds * 1_000_000))).drop("latest")
