import random

import pytest

from shopflow.operators import stock_ledger
from shopflow.operators.stock_ledger import ADJUSTED, FORCED, REFUSED


@pytest.mark.parametrize("largest", [3, 40])
def test_parts_of_a_busy_product_equal_one_walk(spark, largest):
    # Made-up movements, a third of them of one product that keeps running out.
    draw = random.Random(largest)
    start = {p: draw.randint(0, 30) for p in range(20)}
    moves = [(seq, 0 if draw.random() < 0.33 else draw.randrange(20), draw.randint(-largest, largest),
              draw.choice([ADJUSTED] * 8 + [FORCED, REFUSED])) for seq in range(3000)]
    want, stock = [], dict(start)
    for seq, product, amount, rule in moves:
        before = stock[product]
        ok = rule == FORCED or (rule == ADJUSTED and before + amount >= 0)
        stock[product] += amount if ok else 0
        want.append((seq, product, ok, before, stock[product]))
    df = spark.createDataFrame([(s, p, start[p], a, r) for s, p, a, r in moves],
                               "seq long, product_id long, start_balance int, amount int, rule int")
    got = stock_ledger.replay_stock(df, part_span=300)
    assert sorted(map(tuple, got.drop("rule").collect())) == want


def test_no_movements(spark):
    df = spark.createDataFrame([], "seq long, product_id long, start_balance int, amount int, rule int")
    assert stock_ledger.replay_stock(df).count() == 0
