import itertools
import random

import numpy as np
import pytest

from shopflow.llm import jaccard
from shopflow.llm.graph import connected_components


def plain_components(texts, width=5, percent=80):
    """All pairs, one by one."""
    sets = {}
    for key, text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}
        sets[key] = runs if words else set()
    low = {key: key for key in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {key: (len(sets[key]), low[key]) for key in sets}


def made_up_texts(seed, groups, copies):
    """Groups of texts with a few changed words each, passages that several groups share, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = ["", None, " \n\t", "one", "One", "a b c d", "a b c d e", "x " * 50, "é É"]
    for _ in range(groups):
        base = rng.choices(words, k=rng.randint(8, 150)) + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, copies)):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 7])
def test_same_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)  # small blocks take the path of large clusters
    monkeypatch.setattr(jaccard, "PACK_TOKENS", 3000)
    texts = made_up_texts(5, 25, 20)
    df = spark.createDataFrame([(*t, 0) for t in texts], "doc_id bigint, text string, set_key int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.components(df).collect()}
    assert found == plain_components(texts)


def test_unlike_groups_of_a_crowded_cluster_are_parted(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 4)
    rng = np.random.default_rng(1)
    groups = rng.integers(1, 2**63, (5, 40), dtype=np.uint64)
    groups[:, 0] = 7  # the one token that all share
    rows = [(0, 10 * g + i, 40, 3, bytearray(groups[g].tobytes()), bytearray(np.full(40, 4, np.uint32).tobytes()), 160.0,
             0, False) for g in range(5) for i in range(4)]
    texts = spark.createDataFrame(rows, "cluster bigint, node bigint, size bigint, length bigint, tokens binary, "
                                        "texts binary, common double, pivot bigint, near boolean")
    parted = jaccard._split_crowded(texts, 80).select("node", "cluster").collect()
    assert sorted(map(tuple, parted)) == [(10 * g + i, 10 * g) for g in range(5) for i in range(4)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.components(df).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (200, 100)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 100}


def test_very_long_words_with_swapped_halves_differ(spark):
    rng = random.Random(8)
    one, other = ("".join(rng.choices("abcdefgh", k=4096)) for _ in range(2))
    df = spark.createDataFrame([(1, one + other), (2, other + one), (3, one + other)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.components(df).collect()} == {1: 1, 2: 2, 3: 1}
