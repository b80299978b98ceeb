"""Reports against plain Python over the same cleaned tables."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shopflow.functions.numbering import count_below
from shopflow.plans import insights, traces
from shopflow.plans.inputs import LoadInputs


@pytest.fixture(scope="module")
def shop(spark, small_root):
    inputs = LoadInputs(spark, small_root)
    return {name: getattr(inputs, name)().collect() for name in ("orders", "details", "products", "customers")}


def test_count_below(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 1, 5, 3, 9, 1])], "id long, v long")
    got = {r.id: r.below for r in count_below(df, "v", "below", 3).collect()}
    assert got == {0: 3, 1: 0, 2: 3, 3: 2, 4: 5, 5: 0}


def test_bought_together(spark, small_root, shop):
    known = {p.product_id for p in shop["products"]}
    baskets = defaultdict(set)
    for line in shop["details"]:
        if line.product_id in known:
            baskets[line.order_id].add(line.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {pair: (n, single[pair[0]], single[pair[1]]) for pair, n in pairs.items()}
    rows = insights.bought_together(spark, small_root).collect()
    assert {(r.product_a, r.product_b): (r.pair_orders, r.orders_a, r.orders_b) for r in rows} == want
    assert all(r.lift == pytest.approx(r.pair_orders * len(baskets) / (r.orders_a * r.orders_b)) for r in rows)


def test_customer_segments(spark, small_root, shop):
    as_of, known = dt.date(2026, 1, 12), {c.customer_id for c in shop["customers"]}
    value = defaultdict(int)
    for line in shop["details"]:
        value[line.order_id] += line.line_total
    per = defaultdict(list)
    for o in shop["orders"]:
        if o.order_date and o.order_date <= as_of and o.customer_id in known:
            per[o.customer_id].append(o)
    facts = {c: ((as_of - max(o.order_date for o in os)).days, len(os), sum(value[o.order_id] for o in os))
             for c, os in per.items()}

    def score(i, better):
        return {c: 1 + 5 * sum(better * x[i] < better * f[i] for x in facts.values()) // len(facts)
                for c, f in facts.items()}
    scores = [score(0, -1), score(1, 1), score(2, 1)]
    got = {r.customer_id: tuple(r)[1:] for r in insights.customer_segments(spark, small_root).collect()}
    assert got == {c: (*f, *(s[c] for s in scores)) for c, f in facts.items()}


def test_stock_cover_days(spark, small_root, shop):
    last = dt.date(2026, 1, 12)
    recent = {o.order_id for o in shop["orders"] if o.order_date and last - dt.timedelta(27) <= o.order_date <= last}
    sold = Counter()
    for line in shop["details"]:
        sold[line.product_id] += line.quantity * (line.order_id in recent)
    rows = insights.stock_cover_days(spark, small_root).collect()
    assert {r.product_id: r.quantity_28d for r in rows} == {
        p.product_id: sold[p.product_id] for p in shop["products"] if p.discontinued == 0}
    lasts = [float("inf") if r.cover_days is None else r.cover_days for r in rows]
    for r, mine in zip(rows, lasts):
        assert r.urgency_rank == 1 + sum(x < mine for x in lasts)
        if r.quantity_28d > 0:
            assert abs(float(r.cover_days) - r.units_in_stock * 28 / r.quantity_28d) <= 0.005001
        else:
            assert r.cover_days is None


def test_order_fulfilment_latency(spark, small_root, shop):
    groups = defaultdict(list)
    for o in shop["orders"]:
        day = o.order_date
        groups[o.ship_via, day and day.year, day and day.month].append(
            (o.shipped_date - day).days if day and o.shipped_date else None)
    rows = insights.order_fulfilment_latency(spark, small_root).collect()
    assert len(rows) == len(groups)
    for r in rows:
        days = groups[r.ship_via, r.order_year, r.order_month]
        shipped = [d for d in days if d is not None]
        assert (r.order_count, r.shipped_count, r.max_days) == (len(days), len(shipped), max(shipped, default=None))
        assert r.avg_days == (pytest.approx(sum(shipped) / len(shipped)) if shipped else None)


def test_trace_reports_add_up(spark, small_root):
    rates = traces.edge_error_rate(spark, small_root).collect()
    assert sum(r.traversals for r in rates) == traces.edge_traversals(spark, small_root).count()
    assert all(0 <= r.error_rate == r.failed / r.traversals <= 1 for r in rates)
    spans = spark.read.parquet(f"{small_root}/spans.parquet").where("kind = 'http'")
    handlers = traces.handler_latency(spark, small_root).collect()
    assert sum(r.requests for r in handlers) == spans.count()
    assert sum(r.failed for r in handlers) == spans.where("status = 'error'").count()
    assert all(r.p50_ms <= r.p95_ms <= r.p99_ms for r in handlers)
