"""Streams against a sequential replay, across micro-batches and a restart."""

import datetime as dt
import re

from pyspark.sql import functions as F

from shopflow.operators.traces import ServiceMap
from shopflow.plans import streams
from shopflow.streaming import edge_counts, trace_sessions
from shopflow.streaming.history import span_stream, touched_traces


def made_up_map(spark):
    return ServiceMap(spark.createDataFrame(
        [("node", None, "auth", "auth"), ("node", None, "db", "db"), ("edge", 1, "auth", "db")],
        "entry_type string, position int, entry_key string, entry_value string"))


def test_late_spans_count_in_both_streams(spark, tmp_path):
    # Made-up spans: those of the second file lie five days before the first file's last one.
    files = [[(1, "t", "2026-01-01T00:00:00.000", "auth"), (2, "u", "2026-01-06T00:00:00.000", "auth")],
             [(3, "t", "2026-01-01T00:00:02.000", "sql"), (4, "v", "2026-01-01T00:00:00.000", "auth")]]
    whole = [row for rows in files for row in rows]
    results = []
    for name, parts in (("one", [whole]), ("two", files)):
        folder = tmp_path / name / "spans.parquet"
        for i, rows in enumerate(parts):
            spans = spark.createDataFrame(
                [(seq, ts[:10], trace, kind, ts, kind, kind, [], 1.5, "ok") for seq, trace, ts, kind in rows],
                "seq long, day string, trace_id string, kind string, ts string, node string, layer string, "
                "tables array<string>, dur_ms double, status string")
            spans.coalesce(1).write.mode("append").parquet(str(folder))
            sink = str(tmp_path / name / "counts")
            edge_counts.run_edge_counts(span_stream(spark, str(tmp_path / name)), made_up_map(spark), sink, sink + "-at")
            feed = str(tmp_path / name / "sessions")
            trace_sessions.run_session_feed(span_stream(spark, str(tmp_path / name)), made_up_map(spark), feed,
                                            feed + "-at")
        counts = [(r.edge, r.minute, r["count"], r.dur_sum) for r in edge_counts.current_counts(spark, sink).collect()]
        sessions = sorted((r.trace_id, r.span_count) for r in trace_sessions.current_sessions(spark, feed).collect())
        results.append((counts, sessions))
    assert results[0] == results[1]
    assert results[0] == ([("auth>db", dt.datetime(2026, 1, 1), 1, 1.5)], [("t", 2), ("u", 1), ("v", 1)])
    closed = {r.trace_id for r in trace_sessions.closed_sessions(spark, feed).collect()}
    assert closed == {"t", "v"}


def test_a_small_batch_reads_a_small_share_of_the_history(spark, root, tmp_path):
    spans = spark.read.parquet(f"{root}/spans.parquet")
    path = str(tmp_path / "history")
    touched_traces(spans, 0, path)
    one = spans.where(F.col("ts") != "").limit(1)
    found = touched_traces(one.withColumn("seq", F.lit(-1).cast("bigint")), 1, path)
    trace = one.first().trace_id
    expected = spans.where((F.col("trace_id") == trace) & F.col("ts").like("20%")).count() + 1
    assert found.count() == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    (bucket,) = set(re.findall(r"PartitionFilters: \[[^]]*?bucket#\d+ (?:= |IN \()(\d+)", plan))
    folders = list((tmp_path / "history").glob("bucket=*"))
    assert tmp_path / "history" / f"bucket={bucket}" in folders and len(folders) > 32


def test_session_feed_equals_sessions_of_all_spans(spark, root):
    smap = ServiceMap(spark.read.parquet(f"{root}/service_map.parquet"))
    final = trace_sessions.sessionize(spark.read.parquet(f"{root}/spans.parquet"), smap)
    for _ in range(2):  # the second call has nothing left to read
        got = streams.stream_trace_sessions(spark, root)
        assert got.exceptAll(final).count() == 0 and final.exceptAll(got).count() == 0


def test_sessions_split_at_gap(spark):
    entries = spark.createDataFrame([("node", None, "auth", "auth")],
                                    "entry_type string, position int, entry_key string, entry_value string")
    smap = ServiceMap(entries)
    rows = [("t", "2026-01-01T00:00:00.000", "ok"), ("t", "2026-01-01T00:00:02.999", "ok"),
            ("t", "2026-01-01T00:00:05.999", "error"), ("t", "bad", "ok"),
            ("u", "2026-01-01T00:00:01.000", "ok")]
    spans = spark.createDataFrame(
        [(i, tid, ts, "auth", "auth", None, None, [], st) for i, (tid, ts, st) in enumerate(rows)],
        "seq long, trace_id string, ts string, kind string, node string, method string, "
        "page string, tables array<string>, status string")
    got = sorted((r.trace_id, r.span_count, r.failed) for r in
                 trace_sessions.sessionize(spans, smap).collect())
    assert got == [("t", 1, True), ("t", 2, False), ("u", 1, False)]


def test_bucketed_sessions_match_whole_trace_sessions(spark, root):
    smap = ServiceMap(spark.read.parquet(f"{root}/service_map.parquet"))
    spans = spark.read.parquet(f"{root}/spans.parquet")
    whole = trace_sessions._session_aggregate(trace_sessions._prepared(spans, smap), 3)
    for bucket in (3600, 5):
        got = trace_sessions.sessionize(spans, smap, bucket_seconds=bucket)
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_sessions_chain_across_many_buckets(spark):
    entries = spark.createDataFrame([("node", None, "auth", "auth")],
                                    "entry_type string, position int, entry_key string, entry_value string")
    smap = ServiceMap(entries)
    # Made-up spans every 2 s for 20 s (one session over several 5 s buckets),
    # then a 3 s gap, then two more close together.
    times = [f"2026-01-01T00:00:{s:02d}.000" for s in range(0, 21, 2)] + [
        "2026-01-01T00:00:23.000", "2026-01-01T00:00:24.500", "2026-01-01T00:00:30.000"]
    spans = spark.createDataFrame(
        [(i, "t", ts, "auth", "auth", None, None, [], "error" if i == 3 else "ok")
         for i, ts in enumerate(times)],
        "seq long, trace_id string, ts string, kind string, node string, method string, "
        "page string, tables array<string>, status string")
    got = sorted((r.session_start.second, r.session_end.second, r.span_count, r.failed)
                 for r in trace_sessions.sessionize(spans, smap, bucket_seconds=5).collect())
    assert got == [(0, 20, 11, True), (23, 24, 2, False), (30, 30, 1, False)]


def test_edge_counts_run_in_small_partitions(spark, small_root, monkeypatch):
    used, run = [], streams.edge_counts.run_edge_counts

    def noted(spans, *rest):
        used.append(spans.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
        run(spans, *rest)

    monkeypatch.setattr(streams.edge_counts, "run_edge_counts", noted)
    assert streams.stream_edge_counts(spark, small_root).count() > 0 and used == ["4m"]
