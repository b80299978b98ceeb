"""Trace analytics jobs over the span log and the service map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import DEFAULT_AS_OF, DEFAULT_AS_OF_TS
from shopflow.functions.columns import parse_span_time
from shopflow.operators import trace_capture as capture
from shopflow.operators import traces as tr
from shopflow.session import stable_dir
from shopflow.sources.span_archive import SpanStore
from shopflow.sources.tables import read_table


def _spans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spans")


def _map(spark: SparkSession, root: str) -> tr.ServiceMap:
    return tr.ServiceMap(read_table(spark, root, "service_map"))


def _archive(spark: SparkSession, root: str) -> SpanStore:
    """The standing store for the spans of this source."""
    return SpanStore(spark, stable_dir(spark, "span-store", root))


def _first_kept(as_of: str, days: int) -> str:
    return (dt.date.fromisoformat(as_of[:10]) - dt.timedelta(days=days)).isoformat()


def _retained(spark: SparkSession, root: str, as_of: str, days: int) -> SpanStore:
    """The standing store with all spans within retention, and no others."""
    store, first_kept = _archive(spark, root), _first_kept(as_of, days)
    store.add(_spans(spark, root).where(F.col("day") >= first_kept))
    store.drop_days_before(first_kept)
    return store


def span_archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Add new spans to the standing store and replay it into typed spans."""
    store = _archive(spark, root)
    store.add(_spans(spark, root))
    return store.read().withColumn("ts", parse_span_time("ts"))


def retain_spans(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 days: int = 7) -> DataFrame:
    """Delete days past retention from the standing store, list what remains."""
    return _retained(spark, root, as_of, days).read().select("seq", "day")


def table_references(spark: SparkSession, root: str) -> DataFrame:
    """Table names of every logged SQL statement."""
    return tr.table_references(_spans(spark, root))


def resolve_routes(spark: SparkSession, root: str) -> DataFrame:
    """Handler of the route each HTTP span hit."""
    return tr.resolve_routes(_spans(spark, root), _map(spark, root))


def span_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Service-map nodes each span lights."""
    return tr.span_nodes(_spans(spark, root), _map(spark, root))


def edge_traversals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS) -> DataFrame:
    """Each map edge once per trace, at the span that completes it."""
    return tr.edge_traversals(_spans(spark, root), _map(spark, root), as_of)


def edge_minute_buckets(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS) -> DataFrame:
    """Traversal count and duration per edge and minute."""
    return tr.edge_minute_buckets(edge_traversals(spark, root, as_of))


def edge_rollup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS,
                window: str = tr.DEFAULT_WINDOW) -> DataFrame:
    """Traffic per edge over a trailing window."""
    return tr.edge_rollup(edge_minute_buckets(spark, root, as_of), as_of, window)


def edge_heat(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS,
              window: str = tr.DEFAULT_WINDOW) -> DataFrame:
    """Log-scaled heat of each edge's traffic."""
    return tr.edge_heat(edge_rollup(spark, root, as_of, window))


def trace_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per trace: lit nodes, failure flag, ordered steps."""
    return tr.trace_summary(_spans(spark, root), _map(spark, root))


def rollup_after_restart(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS,
                         days: int = 7, window: str = tr.DEFAULT_WINDOW) -> DataFrame:
    """Purge span days past retention, then rebuild the rollup from the rest."""
    kept = _retained(spark, root, as_of, days).read()
    buckets = tr.edge_minute_buckets(tr.edge_traversals(kept, _map(spark, root), as_of))
    return tr.edge_rollup(buckets, as_of, window)


def spans_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Trace spans from the logs of the web server and the database client."""
    sent = F.when(F.col("trace_header") != "", F.col("trace_header"))
    requests = read_table(spark, root, "request_log").select(
        "request_id", F.coalesce(sent, F.concat(F.lit("req-"), F.col("request_id").cast("string"))).alias("trace_id"),
        "method", "path", "referer", "status_code", F.col("finished_at").alias("logged_at"),
        F.col("dur_ms").alias("duration_ms"))
    statements = read_table(spark, root, "statement_log").select(
        "request_id", "statement_id", F.col("finished_at").alias("logged_at"),
        "statement", F.col("dur_ms").alias("duration_ms"), "failed")
    return capture.spans_from_logs(requests, statements)


def trace_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS, days: int = 7) -> DataFrame:
    """Daily traffic per service-map edge, from a standing store that the raw logs are loaded into.

    New spans are added, days past retention are deleted, and the traffic is worked
    out again from what the store holds, so parts and repeated runs lead to the same rows.
    """
    ddl = ("request_id bigint, statement_id bigint, day string, trace_id string, span_id string, ts string, "
           "node string, kind string, tables array<string>, dur_ms double, status string, page string, method string")
    store = SpanStore(spark, stable_dir(spark, "log-spans", root), ddl, ("request_id", "statement_id"))
    first_kept = _first_kept(as_of, days)
    store.add(spans_from_logs(spark, root).withColumn("day", F.substring("ts", 1, 10))
              .where(F.col("day") >= first_kept))
    store.drop_days_before(first_kept)
    number = F.expr("cast(substring(span_id, 2) as int)")
    spans = store.read().withColumn("seq", F.struct("ts", "request_id", number.alias("number")))
    done = tr.edge_traversals(spans, _map(spark, root), as_of)
    return done.groupBy("edge", F.substring("seq.ts", 1, 10).alias("day")).agg(
        F.count("*").alias("traversals"), F.avg("dur_ms").alias("avg_ms"))


def attribute_requests(spark: SparkSession, root: str) -> DataFrame:
    """Trace of each browser request: its client's latest click or submit, if recent."""
    events = read_table(spark, root, "browser_events")
    actions = events.where(F.col("event_type").isin("click", "submit")).select(
        "client_id", F.col("occurred_at").alias("action_at"), F.format_string("act-%012d", "event_id").alias("trace_id"))
    requests = events.where(F.col("event_type") == "request").select(
        "client_id", F.col("event_id").cast("string").alias("request_id"), F.col("occurred_at").alias("requested_at"))
    return capture.attribute_requests(actions, requests)


def path_edges(spark: SparkSession, root: str) -> DataFrame:
    """Service-map edges that recorded user actions passed."""
    return capture.path_edges(read_table(spark, root, "screen_paths"))


def edge_error_rate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TS) -> DataFrame:
    """Share of traversals per edge and hour whose completing span failed."""
    errors = _spans(spark, root).where(F.col("status") == "error").select("seq", F.lit(1).alias("error"))
    return (edge_traversals(spark, root, as_of).join(errors, "seq", "left")
            .groupBy("edge", F.date_trunc("hour", "minute").alias("hour"))
            .agg(F.count("*").alias("traversals"), F.count("error").alias("failed"))
            .withColumn("error_rate", F.col("failed") / F.col("traversals")))


def handler_latency(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures and duration percentiles per API handler and day."""
    http = _spans(spark, root).where(F.col("kind") == "http").withColumn("path", F.col("node"))
    spread = F.percentile_approx("dur_ms", [0.5, 0.95, 0.99], 10_000)
    return (tr.with_handler(http, _map(spark, root)).groupBy("handler", "day")
            .agg(F.count("*").alias("requests"), F.count_if(F.col("status") == "error").alias("failed"),
                 spread.alias("p"))
            .select("handler", "day", "requests", "failed", F.col("p")[0].alias("p50_ms"),
                    F.col("p")[1].alias("p95_ms"), F.col("p")[2].alias("p99_ms")))


def costly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Executions, repeats within a request and database time per API handler and statement.

    Statements that differ only in case or white space are one. Executions are first
    summed per request, so that a much-used statement is spread over its requests.
    """
    requests = read_table(spark, root, "request_log").select(F.col("request_id").alias("id"), "method", "path")
    handlers = tr.with_handler(requests, _map(spark, root)).select("id", "handler")
    text = F.trim(F.regexp_replace(F.lower("statement"), r"\s+", " "))
    per_request = read_table(spark, root, "statement_log").groupBy("request_id", text.alias("statement")).agg(
        F.count("*").alias("n"), F.count_if("failed").alias("failed"), F.sum("dur_ms").alias("ms"))
    known = per_request.join(handlers, F.col("request_id") == F.col("id"), "left")
    grouped = known.groupBy("handler", "statement").agg(
        F.sum("n").alias("executions"), F.sum("failed").alias("failed"), F.count("request_id").alias("requests"),
        F.coalesce(F.max(F.when(F.col("request_id").isNotNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("max_per_request"),
        F.sum("ms").alias("total_ms"))
    total = read_table(spark, root, "statement_log").agg(F.sum("dur_ms").alias("all_ms"))  # one row
    return grouped.crossJoin(total).withColumn("time_share", F.col("total_ms") / F.col("all_ms")).drop("all_ms")
