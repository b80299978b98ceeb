"""Replay of stock movements in request order, spread over tasks also within one product.

Whether an adjustment is accepted depends on the balance before it, so a
product's movements form one chain. It is cut into parts by ranges of ``seq``
that are walked side by side, each from an assumed balance. From a balance that
is higher or lower by some shift, a part takes the same decisions as long as no
accepted adjustment would fall below zero and no rejected one would stay above
it. So two aggregates of a part tell for which shifts its result merely moves
along, and a running sum over the parts gives each one's true shift. Parts for
which it is out of bounds are walked again from the better balance. Each such
pass settles at least the first of them for every product; mostly none is left
after one or two, since rejections make different balances meet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import written

# The walk runs in Python workers; ship it by value so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rules for a movement: refused whatever the stock, only down to zero, or always carried out.
REFUSED, ADJUSTED, FORCED = -1, 0, 1

#: Request numbers that a part spans, and so the most rows of one product in a task's chain.
PART_SPAN = 1_000_000

_PART = ["product_id", "part"]
_MOVES = "seq bigint, product_id bigint, part bigint, start bigint, amount bigint, rule int"


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry each part's balance through its sorted movements, also across batches."""
    current, balance = None, 0
    for moves in batches:
        accepted, after = [], []
        columns = (moves[c].tolist() for c in ("product_id", "part", "start", "amount", "rule"))
        for product, part, start, amount, rule in zip(*columns):
            if (product, part) != current:
                current, balance = (product, part), start
            fits = rule == FORCED or (rule == ADJUSTED and balance + amount >= 0)
            balance += amount if fits else 0
            accepted.append(fits)
            after.append(balance)
        yield moves.assign(accepted=accepted, after=after)


def _walked(moves: DataFrame) -> DataFrame:
    in_order = moves.repartition(*_PART).sortWithinPartitions(*_PART, "seq")
    return written(in_order.mapInPandas(_walk, f"{_MOVES}, accepted boolean, after bigint"), "stock-ledger")


def _summaries(walked: DataFrame, turn: int) -> DataFrame:
    """Per part: its assumed and last balance, and the shifts that change no decision."""
    after, tested = F.col("after"), F.col("rule") == ADJUSTED
    return walked.groupBy(*_PART).agg(
        F.first("start").alias("start"), F.max_by("after", "seq").alias("end"),
        (-F.min(F.when(tested & F.col("accepted"), after))).alias("lowest"),
        (-F.max(F.when(tested & ~F.col("accepted"), after + F.col("amount"))) - 1).alias("highest"),
        F.lit(turn).alias("turn"))


def replay_stock(moves: DataFrame, part_span: int = PART_SPAN) -> DataFrame:
    """Whether each movement is accepted, and the stock before and after it.

    ``moves``: seq, product_id, start_balance (the same in all rows of a
    product), amount (signed) and rule; none of them null, and a product has at
    most one movement per seq.
    """
    part = F.floor(F.col("seq") / part_span)
    moves = moves.select(F.col("seq").cast("bigint"), F.col("product_id").cast("bigint"), part.alias("part"),
                         F.col("start_balance").cast("bigint").alias("start"), F.col("amount").cast("bigint"),
                         F.col("rule").cast("int"))
    turns = [_walked(moves)]
    parts = _summaries(turns[0], 0)
    chain = Window.partitionBy("product_id").orderBy("part")
    while True:
        # The first part starts from the true balance; each gap between two parts shifts all later ones.
        gap = F.coalesce(F.lag("end").over(chain) - F.col("start"), F.lit(0))
        shifted = parts.withColumn("gap", gap).withColumn("shift", F.sum("gap").over(chain)).drop("gap")
        parts = written(shifted.withColumn("settled", F.coalesce(F.col("shift") >= F.col("lowest"), F.lit(True))
                                           & F.coalesce(F.col("shift") <= F.col("highest"), F.lit(True))), "stock-parts")
        open_parts = parts.where(~F.col("settled"))
        if open_parts.isEmpty():
            break
        better = open_parts.select(*_PART, "turn", (F.col("start") + F.col("shift")).alias("start"))
        again = reduce(DataFrame.unionByName, [
            rows.drop("start", "accepted", "after").join(better.where(F.col("turn") == turn).drop("turn"), _PART)
            for turn, rows in enumerate(turns)])
        turns.append(_walked(again.select(*moves.columns)))
        parts = parts.where("settled").drop("shift", "settled").unionByName(_summaries(turns[-1], len(turns) - 1))
    rows = reduce(DataFrame.unionByName, [rows.withColumn("turn", F.lit(turn)) for turn, rows in enumerate(turns)])
    after = F.col("after") + F.col("shift")
    return rows.join(parts.select(*_PART, "turn", "shift"), [*_PART, "turn"]).select(
        "seq", "product_id", "rule", "accepted",
        (after - F.when(F.col("accepted"), F.col("amount")).otherwise(0)).cast("int").alias("stock_before"),
        after.cast("int").alias("stock_after"))
