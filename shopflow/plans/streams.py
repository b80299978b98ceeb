"""Streaming jobs over the span table of a data folder.

Each job keeps its progress under the work folder, by source and parameters, so
that a further call goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.traces import ServiceMap
from shopflow.session import finely_divided, stable_dir
from shopflow.sources.tables import read_table
from shopflow.streaming import edge_counts, trace_sessions
from shopflow.streaming.history import source_key, span_stream


def stream_edge_counts(spark: SparkSession, root: str, idle_seconds: int = 120) -> DataFrame:
    """Run the edge-count stream over the span table and return the current buckets."""
    fine = finely_divided(spark)
    smap = ServiceMap(read_table(fine, root, "service_map"))
    base = stable_dir(spark, "edge-counts", f"{source_key(spark, root)}|{idle_seconds}")
    edge_counts.run_edge_counts(span_stream(fine, root), smap, base, f"{base}/progress", idle_seconds)
    return edge_counts.current_counts(spark, base)


def stream_trace_sessions(spark: SparkSession, root: str, gap_seconds: float = 3) -> DataFrame:
    """Run the live session feed over the span table; return every session."""
    smap = ServiceMap(read_table(spark, root, "service_map"))
    base = stable_dir(spark, "trace-sessions", f"{source_key(spark, root)}|{gap_seconds}")
    trace_sessions.run_session_feed(span_stream(spark, root), smap, base, f"{base}/progress", gap_seconds)
    return trace_sessions.current_sessions(spark, base)
