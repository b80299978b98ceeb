"""Exact n-gram Jaccard join by prefix filters under several token orders.

Two sets whose Jaccard similarity reaches the threshold share a token among the
first few tokens of each, whatever order all tokens are put in. Under every
order used here rare tokens come first, so a text with too many shingles of its
own drops out at once. The first order splits the texts into clusters that no
link can leave, and where a cluster of many unlike texts remains, further orders
split it again. Within a cluster only pairs that pass the other orders as well
are verified, in blocks. No pair of texts ever becomes a row: a block returns
one link per text, enough to keep every text connected to its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns, release_memory, stored
from shopflow.llm.graph import connected_components
from shopflow.llm.shingles import mix, shingle_sets

#: Tokens that a task gathers before it hands them on, and texts in a verified block.
PACK_TOKENS = 500_000
BLOCK_TEXTS = 512
#: Further token orders that split clusters where many texts would be compared with all.
SPLIT_ORDERS = (11, 12, 13)
_LOW = np.uint64(2**48 - 1)
_PACK = "part int, keys binary, sizes binary, counts binary, tokens binary"


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of a set with any set that it links to."""
    return -(-sizes.astype(np.int64) * percent // 100)


def set_keys(df: DataFrame, text: str, width: int) -> DataFrame:
    """Append each text's number of shingles and a 64-bit key of its set, null for an empty set."""
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = [(len(s), _key(s) if len(s) else None) for s in shingle_sets(batch.column(0), width)]
        sizes, keys = zip(*sets, strict=True)
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
    return add_columns(df, [text], "n_shingles bigint, set_key bigint", run, drop=(text,))


def _key(shingles: np.ndarray) -> int:
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _packs(part: np.ndarray, keys: np.ndarray, sizes: np.ndarray,
           *tokens: np.ndarray) -> Iterator[tuple[int, bytes, ...]]:
    """Rows per part: owners with their set sizes and token counts, then their tokens.

    ``tokens`` are arrays of one entry per token, or of several bytes per token.
    """
    order = np.lexsort((keys, part))
    part, keys, sizes = part[order], keys[order], sizes[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own = keys[begin:end]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        yield (int(part[begin]), own[first].tobytes(), sizes[begin:end][first].astype(np.uint32).tobytes(),
               np.diff(first, append=len(own)).astype(np.uint32).tobytes(),
               *(t[order[begin:end]].tobytes() for t in tokens))


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Owner and set size of each token in packed rows."""
    counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.uint32)
    keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.int64)
    sizes = np.frombuffer(b"".join(rows["sizes"]), dtype=np.uint32)
    return np.repeat(keys, counts), np.repeat(sizes, counts)


def _spread_tokens(texts: DataFrame, width: int, parts: int) -> DataFrame:
    """All shingles of all different texts, packed by token part. Copies within a task go once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[int, np.ndarray]] = []
        amount = 0

        def flush() -> Iterator[pa.RecordBatch]:
            lengths = [len(s) for _, s in held]
            keys = np.repeat(np.array([k for k, _ in held], dtype=np.int64), lengths)
            tokens = np.concatenate([s for _, s in held])
            part = ((tokens >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.int32)
            low = (tokens & _LOW).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
            rows = list(zip(*_packs(part, keys, np.repeat(lengths, lengths), low), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int32()), *(pa.array(c, pa.binary()) for c in rows[1:])],
                names=["part", "keys", "sizes", "counts", "tokens"])

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) and (key := _key(shingles)) not in seen:
                    seen.add(key)
                    held.append((key, shingles))
                    amount += len(shingles)
                    if amount >= PACK_TOKENS:
                        yield from flush()
                        held, amount = [], 0
                        release_memory()
        if held:
            yield from flush()

    return texts.mapInArrow(run, _PACK)


def _shared_tokens(packs: DataFrame, parts: int) -> DataFrame:
    """The tokens that more than one text has, with the number of texts, packed by text part."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()  # what the group before has left
        keys, sizes = _unpack(rows)
        low = np.zeros((len(keys), 8), dtype=np.uint8)
        low[:, :6] = np.frombuffer(b"".join(rows["tokens"]), dtype=np.uint8).reshape(-1, 6)
        tokens = low.view("<u8").ravel()
        order = np.argsort(tokens)
        same = tokens[order[1:]] == tokens[order[:-1]]
        order = order[np.append(False, same) | np.append(same, False)]
        tokens, keys, sizes = tokens[order], keys[order], sizes[order]
        order = np.lexsort((keys, tokens))  # copies from other tasks are next to each other
        tokens, keys, sizes = tokens[order], keys[order], sizes[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1]))[:len(tokens)]
        tokens, keys, sizes = tokens[new], keys[new], sizes[new]
        first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
        texts = np.diff(first, append=len(tokens))
        texts = np.repeat(texts, texts)
        keep = texts > 1
        tokens, keys, sizes, texts = tokens[keep], keys[keep], sizes[keep], texts[keep]
        tokens |= np.uint64(int(rows["part"].iloc[0])) << np.uint64(48)
        made = _packs(keys % parts, keys, sizes, tokens, texts.astype(np.uint32))
        return pd.DataFrame(made, columns=["part", "keys", "sizes", "counts", "tokens", "texts"])

    return packs.groupBy("part").applyInPandas(run, f"{_PACK}, texts binary")


def _prefix(tokens: np.ndarray, texts: np.ndarray, length: int, order: int) -> np.ndarray:
    """The first tokens of a set under one of the orders, all of which put rare tokens first."""
    if order == 0:
        rank = np.lexsort((tokens, texts))
    else:
        rank = np.lexsort((mix(tokens + np.uint64(order)), np.frexp(texts)[1] // order))
    return tokens[rank[:length]]


def _possible_texts(packs: DataFrame, percent: int) -> DataFrame:
    """Texts with enough shared tokens to link to any other, and their prefix under the first order."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        keys, sizes = _unpack(rows)
        tokens = np.frombuffer(b"".join(rows["tokens"]), dtype=np.uint64)
        texts = np.frombuffer(b"".join(rows["texts"]), dtype=np.uint32)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
        ends = np.append(cuts[1:], len(keys))
        size = sizes[order[cuts]].astype(np.int64)
        length = (ends - cuts) - needed(size, percent) + 1  # what own tokens leave of the prefix
        made = []
        for at in np.flatnonzero(length > 0).tolist():
            mine = order[cuts[at]:ends[at]]
            token, text = tokens[mine], texts[mine]
            made.append((int(keys[mine[0]]), int(size[at]), int(length[at]), token.tobytes(), text.tobytes(),
                         float(text.sum()), _prefix(token, text, int(length[at]), 0).view(np.int64)))
        return pd.DataFrame(made, columns=["node", "size", "length", "tokens", "texts", "common", "prefix"])

    return packs.groupBy("part").applyInPandas(
        run, "node bigint, size bigint, length bigint, tokens binary, texts binary, common double, "
             "prefix array<bigint>")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set on the left shares with each on the right."""
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    both = left if left is right else left + right
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, column = np.unique(np.concatenate(both), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 4096  # tokens at a time, so that memory does not grow with the sets
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (begin, begin + step))
        has = np.zeros((len(both), min(step, int(column[-1]) + 1 - begin)), dtype=np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        total += has[:len(left)] @ has[len(both) - len(right):].T
    return total


def lowest_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """One link for each text, to the lowest text that it reaches within the block."""
    low_left, low_right = left.copy(), right.copy()
    top = np.iinfo(np.int64).max
    while True:
        was = (low_left.copy(), low_right.copy())
        low_left = np.minimum(low_left, np.where(linked, low_right, top).min(axis=1, initial=top))
        low_right = np.minimum(low_right, np.where(linked.T, low_left, top).min(axis=1, initial=top))
        if (low_left == was[0]).all() and (low_right == was[1]).all():
            break
    found = np.concatenate((left, right)), np.concatenate((low_left, low_right))
    return [(a, b) for a, b in zip(*(x.tolist() for x in found), strict=True) if a != b]


def _verify(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the left and right texts of a block, or among the left if there are no right ones."""
    tokens = [np.frombuffer(t, dtype=np.uint64) for t in rows["tokens"]]
    texts = [np.frombuffer(t, dtype=np.uint32) for t in rows["texts"]]
    side = rows["side"].to_numpy()
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    possible = np.ones((len(left), len(right)), dtype=bool)
    for order in (0, 1, 2):
        prefix = [_prefix(t, n, length, order)
                  for t, n, length in zip(tokens, texts, rows["length"], strict=True)]
        first = [prefix[i] for i in left]
        possible &= _overlaps(first, first if right is left else [prefix[i] for i in right]) > 0
    keys, sizes = rows["node"].to_numpy(), rows["size"].to_numpy()
    possible &= keys[left][:, None] != keys[right][None, :]
    keep_left, keep_right = possible.any(axis=1), possible.any(axis=0)
    left, right = left[keep_left], right[keep_right]
    if not len(left):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    shared = _overlaps([tokens[i] for i in left], [tokens[i] for i in right]).astype(np.int64)
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    linked = possible[np.ix_(keep_left, keep_right)] & (100 * shared >= percent * union)
    return pd.DataFrame(lowest_links(linked, keys[left], keys[right]), columns=["a", "b"], dtype="int64")


def _near_pivots(texts: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """In clusters of more than a block, whether each text links to the most typical text."""
    pivots = texts.join(clusters.where("pivot is not null").select(F.col("pivot").alias("node")), "node") \
        .select("cluster", F.col("node").alias("pivot"), F.col("tokens").alias("other"),
                F.col("size").alias("other_size"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        near = []
        for mine, size, other, other_size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if other is None:
                near.append(False)
                continue
            shared = len(np.intersect1d(np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64), True))
            near.append(100 * shared >= percent * (size + other_size - shared))
        return [pa.array(near, pa.bool_())]

    joined = texts.join(pivots, "cluster", "left")
    return add_columns(joined, ["tokens", "size", "other", "other_size"], "near boolean", run,
                       drop=("other", "other_size"))


def _clusters(tokens: DataFrame) -> DataFrame:
    """Cluster of every text (node) that shares a ``token`` with another one, directly or not."""
    lowest = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    edges = tokens.join(lowest.where("low < high"), "token").selectExpr("node as a", "low as b")
    return connected_components(edges).withColumnRenamed("component", "cluster")


def _with_near(texts: DataFrame, percent: int) -> DataFrame:
    """Clustered texts with the most typical text of each large cluster, and whether they link to it."""
    sizes = texts.groupBy("cluster").agg(F.count("*").alias("n"), F.max_by("node", "common").alias("pivot"))
    sizes = sizes.select("cluster", F.when(F.col("n") > BLOCK_TEXTS, F.col("pivot")).alias("pivot"))
    return stored(_near_pivots(texts, sizes, percent))


def _split(texts: DataFrame, order: int) -> DataFrame:
    """Texts in the smaller clusters that another token order leaves of theirs; lone texts drop out."""
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [mix(_prefix(np.frombuffer(t, np.uint64), np.frombuffer(n, np.uint32), length, order)
                     ^ mix(np.array([cluster]).view(np.uint64))).view(np.int64)
                 for cluster, length, t, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        return [pa.array(found, pa.list_(pa.int64()))]

    prefixes = add_columns(texts.select("node", "cluster", "length", "tokens", "texts"),
                           ["cluster", "length", "tokens", "texts"], "prefix array<bigint>", run,
                           drop=("cluster", "length", "tokens", "texts"))
    clusters = _clusters(stored(prefixes.select("node", F.explode("prefix").alias("token"))))
    return stored(texts.drop("cluster").join(clusters, "node"))


def _split_crowded(texts: DataFrame, percent: int) -> DataFrame:
    """``texts`` with those clusters split in which more than a block of texts don't link to the typical one."""
    crowded = texts.groupBy("cluster").agg(F.count_if(~F.col("near")).alias("far")).where(F.col("far") > BLOCK_TEXTS)
    crowded = stored(crowded.select("cluster"))
    if crowded.isEmpty():
        return texts
    parts = texts.join(crowded, "cluster", "left_semi").drop("pivot", "near")
    for order in SPLIT_ORDERS:
        parts = _split(parts, order)
    return texts.join(crowded, "cluster", "left_anti").unionByName(_with_near(parts, percent))


def link_texts(texts: DataFrame, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Links (a, b) between set keys that connect exactly what pairwise links connect.

    Two different sets link when 100 * intersection >= ``percent`` * union. The
    keys are those of ``set_keys``. Sets are compared by 64-bit hashes.
    """
    parts = min(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2**15)
    packs = _spread_tokens(texts.select(text), width, parts)
    possible = stored(_possible_texts(_shared_tokens(packs, parts), percent))

    clusters = _clusters(possible.select("node", F.explode("prefix").alias("token")))
    texts = _with_near(stored(possible.drop("prefix").join(clusters, "node")), percent)
    texts = _split_crowded(texts, percent)

    # What links to the pivot is connected; the others are compared with the whole cluster.
    def blocks(n):
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.lit(1)).cast("int")

    grid = texts.groupBy("cluster").agg(blocks(F.count_if(~F.col("near"))).alias("across"),
                                        blocks(F.count("*")).alias("down"))
    placed = texts.join(grid, "cluster")
    columns = ["cluster", "node", "size", "length", "tokens", "texts"]

    def spread(rows: DataFrame, side: int, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node", F.lit(side)), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.select(*columns, F.lit(side).alias("side"), mine.alias(own), every.alias(other))

    block = spread(placed.where("not near"), 0, "across", "down").unionByName(
        spread(placed.where("pivot is not null"), 1, "down", "across"))
    verified = block.groupBy("cluster", "across", "down").applyInPandas(
        lambda rows: _verify(rows, percent), "a bigint, b bigint")
    return verified.unionByName(texts.where("near and node <> pivot").selectExpr("node as a", "pivot as b"))


def components(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
               percent: int = 80) -> DataFrame:
    """``key``, n_shingles and component_id, the smallest key that links lead to.

    Equal sets always link. Rows without words (null, empty or blank text) link
    with nothing and are components of their own. Rows that repeat a key are
    returned as often as they come.
    """
    keyed = stored(set_keys(df.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", width))
    groups = keyed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"))
    reached = connected_components(link_texts(df, text, width, percent))
    groups = groups.join(reached.withColumnRenamed("node", "set_key"), "set_key", "left")
    groups = stored(groups.select("set_key", "first", F.coalesce("component", "set_key").alias("component")))
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    found = keyed.join(groups.join(lowest, "component").select("set_key", "component_id"), "set_key", "left")
    return found.select(F.col("id").alias(key), "n_shingles",
                        F.coalesce("component_id", "id").alias("component_id"))
