"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are turned so that the dimensions of most variance come first. A tile
compares two blocks of vectors: it sums the leading dimensions, bounds what the
others can add by the product of their norms, and goes on only with pairs that
can still reach the threshold. Blocks whose leading coordinates are too far
apart never meet. Tiles return link counts and one link per vector, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns, small_side, stored
from shopflow.llm.graph import connected_components
from shopflow.llm.jaccard import lowest_links

#: Vectors in a block, rows of a tile compared at once, and share of dimensions summed first.
BLOCK_VECTORS = 4096
STRIP = 512
LEADING = 3 / 8


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one, as rows, with zeros up to ``width``."""
    lengths = np.array([len(v) for v in vectors], dtype=np.int64)
    full = np.zeros((len(vectors), width))
    full[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    full /= np.abs(full).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return full / np.linalg.norm(full, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes by falling variance, from all vectors. Only width x width sums reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch.column(0), width)
                total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())],
                                         names=["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, "cell bigint, value double")
    total = np.zeros(width * width)
    for row in sums.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two sets of turned unit vectors have a cosine of at least ``threshold``."""
    head = max(1, math.ceil(left.shape[1] * LEADING))

    def bounded(rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(rows[:, head:], axis=1, keepdims=True)
        return np.hstack((rows[:, :head], rest)).astype(np.float32)

    # With the norm of the rest as one more dimension, the product is the upper bound itself.
    a, b = np.nonzero(bounded(left) @ bounded(right).T >= threshold - 1e-5)
    linked = np.zeros((len(left), len(right)), dtype=bool)
    for at in range(0, len(a), 50_000):
        i, j = a[at:at + 50_000], b[at:at + 50_000]
        linked[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return linked


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of a tile: (a, a, number of vectors linked to a) and (a, b, 0) that keep a connected."""
    side = rows["side"].to_numpy()
    keys, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    vectors = np.frombuffer(b"".join(rows["turned"]), dtype=np.float64).reshape(len(rows), -1)
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    counts = np.zeros(len(rows), dtype=np.int64)
    made = []
    for at in range(0, len(left), STRIP):
        strip = left[at:at + STRIP]
        linked = linked_pairs(vectors[strip], vectors[right], threshold)
        linked &= keys[strip][:, None] != keys[right][None, :]
        if linked.any():
            counts[strip] += linked @ copies[right]
            if right is not left:
                counts[right] += copies[strip] @ linked
            some = linked.any(axis=0)
            made += [(a, b, 0) for a, b in lowest_links(linked[:, some], keys[strip], keys[right][some])]
    made += [(k, k, n) for k, n in zip(keys.tolist(), counts.tolist(), strict=True) if n]
    return pd.DataFrame(made, columns=["a", "b", "links"], dtype="int64")


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """``key``, n_links, component_id and kept for every row.

    Two rows link when the cosine of their vectors, in double precision, is at
    least ``threshold``. n_links counts the other rows linked directly,
    component_id is the smallest key that links lead to, and kept marks the row
    that has it. Vectors that are null, empty or zero, hold null or non-finite
    numbers, or differ in length link with nothing. Equal vectors are compared
    once and counted as often as they come.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists(numbers, lambda x: x != 0)
    rows = df.select(F.col(key).alias("id"), F.when(sound, numbers).alias("vector"))
    rows = stored(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    different = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"), F.first("vector").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width <= 0:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    different = stored(different)
    axes = _principal_axes(different, width)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6  # how far apart linked unit vectors can be

    def turn(batch: pa.RecordBatch) -> list[pa.Array]:
        turned = _unit(batch.column(0), width) @ axes
        lead = np.floor(turned[:, 0] / reach).astype(np.int64)
        return [pa.array([row.tobytes() for row in turned], pa.binary()), pa.array(lead)]

    turned = add_columns(different.withColumn("length", F.size("vector")), ["vector"],
                         "turned binary, lead bigint", turn, drop=("vector",))
    strips = turned.groupBy("length", "lead").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = stored(turned.join(strips, ["length", "lead"])
                    .withColumn("block", F.pmod(F.xxhash64("node", F.lit("block")), "blocks")))

    # A block meets those of its own strip from itself on, and all of the next strip.
    blocks = placed.select("length", "lead", "block").distinct()
    later = blocks.select("length", F.col("lead").alias("lead_b"), F.col("block").alias("block_b"))
    near = blocks.withColumn("lead_b", F.explode(F.array("lead", F.col("lead") + 1)))
    tiles = stored(near.join(later, ["length", "lead_b"]).where("lead < lead_b or block <= block_b")
                   .withColumn("tile", F.monotonically_increasing_id()))
    tiles_small = small_side(tiles)
    columns = ["tile", "node", "copies", "turned"]
    first = placed.join(tiles_small, ["length", "lead", "block"]).select(*columns, F.lit(0).alias("side"))
    second = tiles_small.where("lead < lead_b or block < block_b").select(
        "tile", "length", F.col("lead_b").alias("lead"), F.col("block_b").alias("block"))
    second = placed.join(second, ["length", "lead", "block"]).select(*columns, F.lit(1).alias("side"))
    found = stored(first.unionByName(second).groupBy("tile").applyInPandas(
        lambda tile: _compare(tile, threshold), "a bigint, b bigint, links bigint"))

    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("a", "b"))
    groups = different.drop("vector").join(counts, "node", "left").join(reached, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    groups = stored(groups)
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(lowest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    whole = rows.drop("vector").join(groups, "node", "left")
    component = F.coalesce("component_id", "id")
    return whole.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))
