"""Sharding by a hierarchical weighted hash tree of regions, racks and shards.

A row descends the tree. At each level every child draws an exponential number
from the row's key, divided by the child's weight, and the lowest draw wins. A
draw depends on the key and that child alone, so changing the weights of one
subtree moves rows only into or out of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    shard: int
    weight: float = 1.0


def fleet(shards: int, planned: int = 40, per_rack: int = 5, racks: int = 2) -> list[Shard]:
    """The tree for a number of shards: the planned ones by rack and region.

    Each shard beyond the planned ones opens a region of its own. All other
    weights then stay as they are, and a further shard takes rows only into itself.
    """
    def place(i: int) -> Shard:
        if i >= planned:
            return Shard(f"added{i}", f"added{i}", i)
        return Shard(f"region{i // (per_rack * racks)}", f"rack{i // per_rack}", i)
    return [place(i) for i in range(shards)]


def _lowest_draw(key: Column, level: str, children: Column) -> Column:
    """The name of the child with the lowest draw."""
    def draw(child: Column) -> Column:
        # 53 bits of the hash as a number above 0 and up to 1.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["name"]), 11)
        return F.struct((-F.log((bits + 1) / F.lit(2.0 ** 53)) / child["weight"]).alias("draw"),
                        child["name"].alias("name"))
    return F.array_min(F.transform(children, draw))["name"]


def _children(tree: list[Shard], parent: str | None, child: str) -> dict[str, dict[str, float]]:
    found: dict[str, dict[str, float]] = {}
    for s in tree:
        under = found.setdefault(str(getattr(s, parent)) if parent else "", {})
        name = str(getattr(s, child))
        under[name] = under.get(name, 0.0) + s.weight
    return found


def assign(df: DataFrame, tree: list[Shard], key: str, to: str = "shard") -> DataFrame:
    """Append the shard of each row. Equal keys share a shard; null counts as one key.

    Shards of weight 0 take no rows. A column named ``to`` is replaced.
    """
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight above 0")
    at = F.lit("")
    for parent, child in ((None, "region"), ("region", "rack"), ("rack", "shard")):
        levels = F.create_map(*[x for name, under in _children(tree, parent, child).items() for x in (
            F.lit(name), F.array(*[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight"))
                                   for n, w in under.items()]))])
        at = _lowest_draw(F.col(f"`{key}`"), child, levels[at])
    return df.withColumn(to, at.cast("int"))


def number_slots(df: DataFrame, shard: str, key: str, buckets: int, to: str = "slot") -> DataFrame:
    """Append gapless positions from 0 within each shard.

    Rows are numbered within hash buckets of their key, and each bucket starts
    where the ones before it end, so no task sorts a whole shard. ``buckets``
    spreads the work of a shard; the offsets are one row per shard and bucket.
    Rows without a key come first in their bucket, equal keys in any order. Rows need
    a shard. An empty table stays empty, and a column named ``to`` is replaced.
    """
    part = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("slot")), F.lit(buckets))
    # Everything travels in one column, so that no name can clash with the row's own.
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(shard).alias("shard"), F.col(key).alias("key"),
                     part.alias("part"))
    sizes = rows.groupBy("shard", "part").count()
    before = F.expr("sum(count) over (partition by shard order by part) - count")
    offsets = sizes.select("shard", "part", before.alias("before"))
    within = F.expr("row_number() over (partition by shard, part order by key) - 1")
    numbered = rows.withColumn("within", within).join(offsets, ["shard", "part"])
    slot = (F.col("within") + F.col("before")).cast("long")
    return numbered.select(*[F.col(f"row.`{c}`") for c in df.columns if c != to], slot.alias(to))
