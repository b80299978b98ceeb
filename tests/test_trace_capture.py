"""Request activity turned into spans, traces and service-map edges."""

from pyspark.sql import functions as F

from shopflow.operators import trace_capture as tc
from shopflow.plans import traces


def test_every_statement_and_request_becomes_a_span(spark, root):
    got = traces.spans_from_logs(spark, root)
    kinds = {r.kind: r["count"] for r in got.groupBy("kind").count().collect()}
    requests = spark.read.parquet(f"{root}/request_log.parquet")
    assert kinds["sql"] == spark.read.parquet(f"{root}/statement_log.parquet").count()
    assert kinds["http"] == requests.where("path like '/api%'").count()
    assert kinds["img"] == requests.where("path like '/static/img%'").count()
    ids = got.groupBy("request_id", "trace_id").agg(F.count("*").alias("n"), F.max("span_id").alias("last"),
                                                    F.countDistinct("span_id").alias("different"))
    assert ids.where("n <> different or n < 1000 and last <> format_string('s%03d', n)").count() == 0


def test_referer_page(spark):
    df = spark.createDataFrame([("http://h/store/catalog.html?x=1",), ("http://h/admin/a/b/",),
                                ("http://h/",), (None,), ("/store/login.html",)], "r string")
    got = [r.p for r in df.select(tc.referer_page(F.col("r")).alias("p")).collect()]
    assert got == ["store/catalog.html", "a/b", "", None, "store/login.html"]


def _brute_attribution(actions, requests, within_ms=2000):
    out = {}
    for r in requests:
        best = None
        for a in actions:
            if a.client_id == r.client_id and a.action_at <= r.requested_at:
                if best is None or a.action_at > best.action_at:
                    best = a
        ok = best is not None and (r.requested_at - best.action_at).total_seconds() * 1000 < within_ms
        out[r.request_id] = best.trace_id if ok else f"req-{r.request_id}"
    return out


def test_attribute_requests_matches_brute_force(spark, root):
    events = spark.read.parquet(f"{root}/browser_events.parquet").orderBy("event_id").limit(1500).collect()
    actions = spark.createDataFrame(
        [(e.client_id, e.occurred_at, f"act-{e.event_id:012d}") for e in events if e.event_type in ("click", "submit")],
        "client_id string, action_at timestamp, trace_id string")
    requests = spark.createDataFrame(
        [(e.client_id, str(e.event_id), e.occurred_at) for e in events if e.event_type == "request"],
        "client_id string, request_id string, requested_at timestamp")
    got = {r.request_id: r.trace_id for r in tc.attribute_requests(actions, requests).collect()}
    want = _brute_attribution(sorted(actions.collect(), key=lambda a: a.trace_id, reverse=True), requests.collect())
    assert got == want


def test_attribute_requests_bucket_edges(spark):
    # Made-up clicks and requests around a bucket boundary and the 2 s limit.
    clicks = spark.createDataFrame([
        ("c1", "2026-01-01 00:59:59.500", "T1"), ("c1", "2026-01-01 01:00:05.000", "T2"),
        ("c2", "2026-01-01 00:00:00.000", "T3")], "client_id string, action_at string, trace_id string"
    ).withColumn("action_at", F.to_timestamp("action_at"))
    requests = spark.createDataFrame([
        ("c1", "r1", "2026-01-01 01:00:01.000"), ("c1", "r2", "2026-01-01 01:00:01.500"),
        ("c1", "r3", "2026-01-01 01:00:06.999"), ("c2", "r4", "2026-01-01 00:00:00.000"),
        ("c3", "r5", "2026-01-01 00:00:00.000")],
        "client_id string, request_id string, requested_at string"
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    got = {r.request_id: r.trace_id for r in tc.attribute_requests(clicks, requests).collect()}
    assert got == {"r1": "T1", "r2": "req-r2", "r3": "T2", "r4": "T3", "r5": "req-r5"}


def test_path_edges(spark):
    paths = spark.createDataFrame([(1, ["a", "b", "c"], ["t", "u"]), (2, ["b", "c"], []), (3, [], ["t"]), (4, ["z"], ["t"])],
                                  "path_id long, nodes array<string>, tables array<string>")
    assert {r.edge for r in tc.path_edges(paths).collect()} == {"a>b", "b>c", "c>t", "c>u", "z>t"}
