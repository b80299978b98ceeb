"""Turning raw request activity into trace spans and service-map edges.

* ``spans_from_logs``: web-server request logs and database statement logs
  become spans of kind http, img or sql, numbered s001, s002, ... within
  each request (statements first, the request's own span last). A statement
  without a request is a trace of its own.
* ``attribute_requests``: each browser request joins the trace of its
  client's latest click or submit when that is less than ``within_ms`` old,
  otherwise it starts its own trace. An as-of lookup per client, cut into
  time buckets so that no client's whole history lands in one task.
* ``path_edges``: distinct edges from node paths: each consecutive pair,
  plus the last node to each table the path touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.traces import statement_tables

SPAN_OUTPUT = ["request_id", "statement_id", "trace_id", "span_id", "parent_span_id", "ts", "layer", "node",
               "kind", "detail", "tables", "dur_ms", "status", "page", "method"]


def referer_page(referer: Column) -> Column:
    """The referring page: last two path segments, without query or trailing '/'."""
    path = F.regexp_replace(
        F.regexp_extract(referer, r"^(?:[a-zA-Z][\w+.-]*://[^/]*)?([^?#]*)", 1), "/+$", "")
    parts = F.split(F.regexp_replace(path, "^/+", ""), "/")
    two = F.when(F.size(parts) >= 2,
                 F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1))) \
        .otherwise(F.element_at(parts, 1))
    return F.when(referer.isNull(), F.lit(None)).when(path == "", F.lit("")).otherwise(two)


def _ts_text(col: str) -> Column:
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS")


def spans_from_logs(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """Spans of kind http (paths under /api), img (under /static/img) and sql.

    ``requests``: request_id, trace_id, method, path, referer, status_code,
    logged_at, duration_ms. ``statements``: request_id, statement_id (unique),
    logged_at, statement, duration_ms, failed. A request without a status code
    was never answered and counts as an error.
    """
    is_api = F.col("path").startswith("/api")
    is_img = F.col("path").startswith("/static/img")
    kind = F.when(is_api, "http").otherwise("img")
    web = (requests.where(is_api | is_img)
           .select("request_id", "trace_id", F.lit(1).alias("_phase"), F.lit(None).cast("bigint").alias("statement_id"),
                   _ts_text("logged_at").alias("ts"), kind.alias("layer"),
                   F.when(is_api, F.col("path")).otherwise(F.lit("img_static")).alias("node"),
                   kind.alias("kind"), F.concat_ws(" ", F.when(is_api, F.col("method")).otherwise("GET"), "path").alias("detail"),
                   F.array().cast("array<string>").alias("tables"),
                   F.round("duration_ms", 2).alias("dur_ms"),
                   F.when(F.col("status_code") < 400, "ok").otherwise("error").alias("status"),
                   F.coalesce(referer_page(F.col("referer")), F.lit("")).alias("page"),
                   F.when(is_api, F.col("method")).alias("method")))
    owners = requests.select("request_id", "trace_id")
    text = F.trim(F.regexp_replace("statement", r"\s+", " "))
    sql = (statements.join(owners, "request_id", "left")
           .select("request_id",
                   F.coalesce("trace_id", F.concat(F.lit("req-"), F.col("request_id").cast("string")),
                              F.concat(F.lit("sql-"), F.col("statement_id").cast("string")))
                   .alias("trace_id"), F.lit(0).alias("_phase"), "statement_id", _ts_text("logged_at").alias("ts"),
                   F.lit("db").alias("layer"), F.lit("db.py").alias("node"),
                   F.lit("sql").alias("kind"), text.alias("detail"),
                   statement_tables(text).alias("tables"),
                   F.round("duration_ms", 2).alias("dur_ms"),
                   F.when(F.coalesce("failed", F.lit(False)), "error").otherwise("ok")
                   .alias("status"),
                   F.lit(None).cast("string").alias("page"),
                   F.lit(None).cast("string").alias("method")))
    # A request holds a handful of spans; number them in request order.
    order = Window.partitionBy("request_id", "trace_id").orderBy("_phase", "ts", "statement_id")
    return (web.unionByName(sql)
            .withColumn("span_id", F.format_string("s%03d", F.row_number().over(order)))
            .withColumn("parent_span_id", F.lit("root"))
            .select(*SPAN_OUTPUT))


def attribute_requests(actions: DataFrame, requests: DataFrame, within_ms: int = 2000,
                       bucket_ms: int | None = None) -> DataFrame:
    """Trace of each request: its client's latest action if under ``within_ms`` old.

    ``actions``: client_id, action_at, trace_id. ``requests``: client_id,
    request_id, requested_at. Unattributed requests get the trace id
    'req-' + request_id. Rows are cut into (client, time bucket) groups,
    by default as wide as the attribution window: an action can only matter
    to its own or the next bucket, whose requests see it through the
    previous bucket's latest action. A busy client is thus spread over many
    small groups instead of one window over its whole history.
    """
    bucket_ms = bucket_ms or within_ms
    if within_ms > bucket_ms:
        raise ValueError("bucket must be at least as long as the attribution window")
    width = bucket_ms * 1000

    def bucket(col: str) -> Column:
        return F.floor(F.unix_micros(col) / width)

    acts = actions.select("client_id", F.col("action_at").alias("at"), "trace_id",
                          F.lit(None).cast("string").alias("request_id"), F.lit(0).alias("_k"))
    reqs = requests.select("client_id", F.col("requested_at").alias("at"),
                           F.lit(None).cast("string").alias("trace_id"), "request_id",
                           F.lit(1).alias("_k"))
    events = acts.unionByName(reqs).withColumn("_b", bucket("at"))
    w = (Window.partitionBy("client_id", "_b").orderBy("at", "_k", "trace_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    is_action = F.col("_k") == 0
    seen = (events.withColumn("_trace", F.last(F.when(is_action, F.col("trace_id")), True).over(w))
            .withColumn("_at", F.last(F.when(is_action, F.col("at")), True).over(w))
            .where(~is_action))
    previous = (acts.withColumn("_b", bucket("at") + 1).groupBy("client_id", "_b")
                .agg(F.max_by(F.struct("at", "trace_id"), F.struct("at", "trace_id")).alias("_p")))
    joined = seen.join(previous, ["client_id", "_b"], "left")
    at = F.coalesce("_at", "_p.at")
    trace = F.when(F.col("_at").isNotNull(), F.col("_trace")).otherwise(F.col("_p.trace_id"))
    fresh = (F.unix_micros("at") - F.unix_micros(at)) < within_ms * 1000
    attributed = at.isNotNull() & fresh
    return joined.select(
        "request_id", "client_id", F.col("at").alias("requested_at"),
        F.when(attributed, trace).otherwise(F.concat(F.lit("req-"), F.col("request_id")))
        .alias("trace_id"),
        attributed.alias("attributed"))


def path_edges(paths: DataFrame) -> DataFrame:
    """Distinct (source, target) edges of node paths (path_id, nodes, tables)."""
    n = F.greatest(F.size("nodes") - 1, F.lit(0))
    steps = paths.select(F.explode(F.arrays_zip(
        F.slice("nodes", 1, n).alias("source"), F.slice("nodes", 2, n).alias("target"))).alias("e"))
    hops = steps.select(F.col("e.source").alias("source"), F.col("e.target").alias("target"))
    to_tables = paths.where(F.size("nodes") > 0).select(
        F.element_at("nodes", -1).alias("source"), F.explode("tables").alias("target"))
    return (hops.unionByName(to_tables).distinct()
            .withColumn("edge", F.concat_ws(">", "source", "target")))
