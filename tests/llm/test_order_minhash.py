import random

import pytest

from shopflow.llm import order_minhash


def brute_force_tuples(text: str) -> list[tuple]:
    """The lowest numbered runs of each position in text order, one run at a time."""
    length = min(order_minhash.LENGTH, len(text))
    hashes, places = order_minhash.numbered_runs(text)
    value = dict(zip(places.tolist(), hashes.tolist(), strict=True))
    seen, runs = {}, []
    for at in range(len(text) - length + 1):
        run = text[at:at + length]
        seen[run] = seen.get(run, -1) + 1
        runs.append((run, seen[run], value[at], at))
    assert len({(r, n) for r, n, _, _ in runs}) == len({v for _, _, v, _ in runs})
    tuples = []
    for factor in order_minhash._FACTORS.tolist():
        lowest = sorted(runs, key=lambda r: r[2] * factor % 2**32)[:order_minhash.KEPT]
        tuples.append(tuple((r, n) for r, n, _, at in sorted(lowest, key=lambda r: r[3])))
    return tuples


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij é☃", k=rng.randint(2, 9))) for _ in range(count))


def agreement(one: str, other: str) -> float:
    return float((order_minhash.signature(one) == order_minhash.signature(other)).mean())


def test_positions_agree_where_the_tuples_do():
    text = words(1, 120)
    others = [text[:300] + words(2, 40), text[200:] + text[:200], words(3, 100), text + "!", "abcabc" * 30, text[:9]]
    for other in others:
        equal = [a == b for a, b in zip(brute_force_tuples(text), brute_force_tuples(other), strict=True)]
        assert agreement(text, other) == pytest.approx(sum(equal) / len(equal), abs=1 / order_minhash.POSITIONS)


def test_order_of_passages_counts():
    first, second = words(1, 60), words(2, 60)
    text = first + second
    assert agreement(text, text.replace("a", "b", 1)) > 0.8
    assert 0.3 < agreement(text, second + first) < 0.7  # a set of runs would hardly tell these apart
    assert agreement(text, words(99, 96)) < 0.05


def test_odd_texts(spark):
    texts = ["", None, "a", "a", "same text, twice", "same text, twice", "z" * 300_000]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, k0 string")
    marked = order_minhash.add_fingerprints(df, {"text": "fingerprint"})
    rows = sorted(marked.collect())
    prints = [r.fingerprint for r in rows]
    assert {len(p) for p in prints} == {4 * order_minhash.POSITIONS} and all(r.k0 == "kept" for r in rows)
    assert prints[0] == prints[1] != prints[2] == prints[3] and prints[4] == prints[5]
    same = marked.select("doc_id", order_minhash.likeness("fingerprint", "fingerprint").alias("like"))
    assert all(r.like == 1.0 for r in same.collect())
    assert order_minhash.add_fingerprints(df.limit(0), {"text": "fingerprint"}).count() == 0
