"""Trace analytics: spans -> lit service-map nodes -> edge traffic.

What a span lights depends only on its kind, path, method, page and tables.
Spans therefore fall into few different calls. Each call is looked up in the
service map once, by hash joins, and the spans then take their nodes from it;
neither side has to fit anywhere. Routes match by prefix: a path is spread into
its prefixes, and the longest one that is a route wins.

Edge counting needs no iteration: within a trace, a node is first lit at
the smallest seq of the spans that light it, and an edge a>b completes at
the later of its two ends' first sightings. One grouped aggregate per
(trace, node), a join with the edge list and an equi-join back to the
first-lit table give every traversal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import parse_span_time

UNKNOWN_TABLE = "不明"  # "unknown": the table list of a statement that names none

# Trailing rollup windows in seconds: 10 minutes, hour, day, week, 30 days, 365 days.
WINDOW_SECONDS = {"10m": 600, "1h": 3600, "1d": 86400, "1w": 604800, "1m": 2592000,
                  "1y": 31536000}
DEFAULT_WINDOW = "1h"

# Table names in a SQL statement: the word after FROM, JOIN, INTO or UPDATE,
# quoted or a dotted identifier; case-insensitive, Unicode word characters.
TABLE_PATTERN = r'(?iU)\b(?:FROM|JOIN|INTO|UPDATE)\s+("[^"]+"|[A-Za-z_][\w.]*)'

# Nodes that a span of a kind lights whether or not the map lists them.
ALWAYS_LIT = {"http": ["fetch", "cors"], "auth": ["auth"], "sql": ["db", "pg"], "img": []}


class ServiceMap:
    """The service map's entries (entry_type, position, entry_key, entry_value) as lookup tables."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    def _of(self, entry_type: str) -> DataFrame:
        return self.entries.where(F.col("entry_type") == entry_type)

    def edges(self) -> DataFrame:
        """Different edges as a, b and ``a>b``."""
        return self._of("edge").select(F.col("entry_key").alias("a"), F.col("entry_value").alias("b")) \
            .distinct().withColumn("edge", F.concat_ws(">", "a", "b"))

    def handlers(self, calls: DataFrame) -> DataFrame:
        """``method``, ``path`` and ``handler`` for each different (method, path) that a route fits.

        An exact 'METHOD path' route comes first, then the longest prefix, then the
        lowest position. Prefix routes must share the call's method when it has one.
        """
        parts = F.split("entry_key", " ", 2)
        routes = self._of("route").select(parts[0].alias("route_method"), F.coalesce(F.get(parts, 1), F.lit("")).alias("prefix"),
                                          "position", F.col("entry_value").alias("handler"))
        longest = routes.agg(F.max(F.length("prefix")).alias("longest"))  # one row
        starts = calls.select("method", "path").distinct().crossJoin(longest).select(
            "method", "path", F.explode(F.sequence(F.lit(0), F.least(F.length("path"), "longest"))).alias("length"))
        fitting = starts.withColumn("prefix", F.substring("path", F.lit(1), F.col("length"))).join(routes, "prefix") \
            .where((F.coalesce("method", F.lit("")) == "") | (F.col("method") == F.col("route_method")))
        exact = F.col("method").eqNullSafe(F.col("route_method")) & (F.col("path") == F.col("prefix"))
        order = F.struct(~exact, -F.col("length"), F.col("position").isNull(), "position", "handler")
        return fitting.groupBy("method", "path").agg(F.min_by("handler", order).alias("handler"))

    def _lookup(self, calls: DataFrame) -> DataFrame:
        """The node that each page, table name, own node or (method, path) of ``calls`` stands for.

        A table name means the node with that label, the greatest id among several, else
        the node called t_ and the name.
        """
        nodes = self._of("node").select(F.col("entry_key").alias("id"), F.col("entry_value").alias("label"))

        def entry(df: DataFrame, what: str, name, node, second=None) -> DataFrame:
            return df.select(F.lit(what).alias("what"), name.alias("name"), second.alias("second") if second is not None
                             else F.lit("").alias("second"), node.alias("node"))

        labels = nodes.select(F.col("label").alias("name"), F.struct(F.lit(1), "id").alias("rank"), "id").unionByName(
            nodes.where(F.col("id").startswith("t_")).select(F.expr("substring(id, 3)").alias("name"),
                                                             F.struct(F.lit(0), "id").alias("rank"), "id"))
        tables = labels.groupBy("name").agg(F.max_by("id", "rank").alias("id"))
        pages = self._of("page").groupBy("entry_key").agg(F.max("entry_value").alias("screen"))
        http = self.handlers(calls.where(F.col("call.kind") == "http").select("call.method", "call.path"))
        return entry(pages, "page", F.col("entry_key"), F.col("screen")) \
            .unionByName(entry(tables, "table", F.col("name"), F.col("id"))) \
            .unionByName(entry(nodes.select("id").distinct(), "own", F.col("id"), F.col("id"))) \
            .unionByName(entry(http, "route", F.col("path"), F.col("handler"), F.coalesce("method", F.lit(""))))

    def with_nodes(self, spans: DataFrame) -> DataFrame:
        """Append ``nodes``, the different map nodes that each span lights, by its kind."""
        kind, none = F.col("kind"), F.lit(None).cast("string")
        call = F.struct("kind", F.when(kind == "http", F.col("node")).alias("path"),
                        F.when(kind == "http", F.col("method")).alias("method"),
                        F.when(kind.isin("http", "img"), F.col("page")).alias("page"),
                        F.when(kind == "sql", F.array_sort(F.array_distinct("tables"))).alias("tables"))
        spans = spans.withColumn("call", call)
        calls = spans.select("call").distinct()

        def ask(what: str, name, second=F.lit("")):
            return F.struct(F.lit(what).alias("what"), name.alias("name"), second.alias("second"), none.alias("always"))

        def lit_always(of: str):
            return [F.struct(none.alias("what"), none.alias("name"), none.alias("second"), F.lit(n).alias("always"))
                    for n in ALWAYS_LIT[of]]

        page, kind = F.col("call.page"), F.col("call.kind")
        route = ask("route", F.col("call.path"), F.coalesce("call.method", F.lit("")))
        questions = F.when(kind == "http", F.array(ask("page", page), route, *lit_always("http"))) \
            .when(kind == "auth", F.array(*lit_always("auth"))) \
            .when(kind == "sql", F.concat(F.array(*lit_always("sql")), F.transform(
                F.coalesce("call.tables", F.array().cast("array<string>")), lambda t: ask("table", t)))) \
            .when(kind == "img", F.array(ask("page", page), ask("own", F.lit("img_static")), ask("own", F.lit("img_file"))))
        answered = calls.select("call", F.inline(questions)) \
            .join(self._lookup(calls), ["what", "name", "second"], "left") \
            .groupBy("call").agg(F.collect_set(F.coalesce("node", "always")).alias("nodes"))
        return spans.join(answered, "call", "left").drop("call") \
            .withColumn("nodes", F.coalesce("nodes", F.array().cast("array<string>")))


def with_time(spans: DataFrame) -> DataFrame:
    """Add ``time``: the span's ts text as a timestamp, null when unreadable."""
    return spans.withColumn("time", parse_span_time("ts"))


def with_handler(calls: DataFrame, smap: ServiceMap) -> DataFrame:
    """Append ``handler`` to rows with ``method`` and ``path``; null where no route fits."""
    found = smap.handlers(calls).select(F.struct("method", "path").alias("call"), "handler")
    return calls.withColumn("call", F.struct("method", "path")).join(found, "call", "left").drop("call")


def resolve_routes(spans: DataFrame, smap: ServiceMap) -> DataFrame:
    http = spans.where(F.col("kind") == "http").select("seq", "method", F.col("node").alias("path"))
    return with_handler(http, smap).select("seq", "handler")


def span_nodes(spans: DataFrame, smap: ServiceMap) -> DataFrame:
    return smap.with_nodes(spans).select("seq", F.explode("nodes").alias("node"))


def first_lit(spans: DataFrame, smap: ServiceMap, as_of: str, trace_cols: list[str]) -> DataFrame:
    """Per trace and node, the first span (by seq) that lights the node."""
    t = with_time(smap.with_nodes(spans))
    minute_time = F.coalesce("time", F.to_timestamp(F.lit(as_of)))
    lit = t.select(*trace_cols, "seq", minute_time.alias("time"),
                   F.coalesce("dur_ms", F.lit(0.0)).alias("dur_ms"),
                   F.explode("nodes").alias("node"))
    return (lit.groupBy(*trace_cols, "node")
            .agg(F.min(F.struct("seq", "time", "dur_ms")).alias("first")))


def edge_traversals(spans: DataFrame, smap: ServiceMap, as_of: str,
                    trace_cols: list[str] | None = None) -> DataFrame:
    """One row per (trace, edge): the span completing the edge, its minute and duration."""
    trace_cols = trace_cols or ["trace_id"]
    first = first_lit(spans, smap, as_of, trace_cols)
    edges = smap.edges()
    # The later of an edge's two first sightings completes it. Both sides
    # read the same first-lit table; AQE reuses its shuffle at run time.
    fa = first.join(edges, first["node"] == edges["a"]).select(
        *trace_cols, "b", "edge", F.col("first").alias("fa"))
    fb = first.select(*trace_cols, F.col("node").alias("b"), F.col("first").alias("fb"))
    done = fa.join(fb, [*trace_cols, "b"]).select(
        *trace_cols, "edge", F.greatest("fa", "fb").alias("at"))
    return done.select(*trace_cols, "edge", F.col("at.seq").alias("seq"),
                       F.date_trunc("minute", F.col("at.time")).alias("minute"),
                       F.col("at.dur_ms").alias("dur_ms"))


def edge_minute_buckets(traversals: DataFrame) -> DataFrame:
    return (traversals.groupBy("edge", "minute")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("dur_ms").alias("dur_sum")))


def window_seconds(window: str) -> int:
    return WINDOW_SECONDS.get(window, WINDOW_SECONDS[DEFAULT_WINDOW])


def edge_rollup(buckets: DataFrame, as_of: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Traversals and mean duration per edge over the trailing window.

    Buckets count from floor((as_of - window) / 60) epoch minutes on,
    including minutes after as_of.
    """
    cutoff = F.floor((F.unix_seconds(F.to_timestamp(F.lit(as_of))) - window_seconds(window)) / 60)
    minute_no = F.floor(F.unix_seconds("minute") / 60)
    return (buckets.filter(minute_no >= cutoff).groupBy("edge")
            .agg(F.sum("count").cast("bigint").alias("count"), F.sum("dur_sum").alias("_dur"))
            .select("edge", "count", F.round(F.col("_dur") / F.col("count"), 2).alias("avg_ms")))


def edge_heat(rollup: DataFrame) -> DataFrame:
    """Log-scaled 0..1 heat of each edge's count."""
    bounds = rollup.agg(F.greatest(F.lit(1), F.max("count")).alias("mx"),
                        F.min("count").alias("mn"))
    d = F.log(F.col("mx") + 1) - F.log(F.col("mn") + 1)
    heat = (F.log(F.col("count") + 1) - F.log(F.col("mn") + 1)) / F.when(d == 0, 1.0).otherwise(d)
    # ``bounds`` holds exactly one row.
    return rollup.crossJoin(bounds).select("edge", "count", heat.alias("heat"))


def step_label() -> Column:
    kind, node = F.col("kind"), F.col("node")
    method = F.when(F.coalesce(F.col("method"), F.lit("")) != "",
                    F.concat(F.col("method"), F.lit(" "))).otherwise(F.lit(""))
    page = F.when(F.coalesce(F.col("page"), F.lit("")) != "",
                  F.concat(F.lit(" ("), F.col("page"), F.lit(")"))).otherwise(F.lit(""))
    tables = F.coalesce(F.col("tables"), F.array().cast("array<string>"))
    return (F.when(kind == "http", F.concat(F.lit("HTTP "), method, node, page))
            .when(kind == "auth", F.concat(F.lit("AUTH "), node))
            .when(kind == "sql", F.concat(F.lit("SQL "),
                                          F.when(F.size(tables) > 0, F.array_join(tables, ", "))
                                          .otherwise(node)))
            .when(kind == "img", F.concat(F.lit("IMG "), node, page))
            .otherwise(F.concat_ws(" ", kind, node)))


def trace_summary(spans: DataFrame, smap: ServiceMap) -> DataFrame:
    """Per trace: sorted lit nodes, failure flag and the ordered step list.

    Node sets are reduced per (trace, node) first, so they stay as small as
    the map. The step list is the report itself and holds one entry per span.
    """
    nodes = (smap.with_nodes(spans).select("trace_id", F.explode("nodes").alias("node"))
             .groupBy("trace_id").agg(F.array_sort(F.collect_set("node")).alias("nodes")))
    steps = spans.groupBy("trace_id").agg(
        F.bool_or(F.col("status") == "error").alias("failed"),
        F.array_sort(F.collect_list(F.struct(
            "seq", step_label().alias("label"), "status", "dur_ms"))).alias("steps"))
    return (steps.join(nodes, "trace_id", "left")
            .select("trace_id", F.coalesce("nodes", F.array().cast("array<string>")).alias("nodes"),
                    "failed", "steps"))


def statement_tables(detail: Column) -> Column:
    """Tables a statement names, in order, without repeats; ['不明'] if none."""
    found = F.regexp_extract_all(F.coalesce(detail, F.lit("")), F.lit(TABLE_PATTERN), 1)
    names = F.transform(found, lambda x: F.btrim(
        F.substring_index(F.btrim(x, F.lit('"')), ".", -1), F.lit('"')))
    cleaned = F.array_distinct(F.filter(names, lambda x: x != ""))
    return F.when(F.size(cleaned) > 0, cleaned).otherwise(F.array(F.lit(UNKNOWN_TABLE)))


def table_references(spans: DataFrame) -> DataFrame:
    """Tables each logged statement names, in order, without repeats."""
    return (spans.filter(F.col("kind") == "sql")
            .select("seq", statement_tables(F.col("detail")).alias("tables")))


def retain_spans(spans: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Spans whose day is on or after as_of minus ``days``."""
    return spans.filter(F.to_date("day") >= F.date_sub(F.to_date(F.lit(as_of)), days))
