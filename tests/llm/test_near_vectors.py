import numpy as np
import pytest

from shopflow.llm import near_vectors


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)  # many tiles from few rows
    monkeypatch.setattr(near_vectors, "STRIP", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[i % 12] + rng.normal(scale=0.12, size=16)).tolist() for i in range(240)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[1]], [-x for x in rows[2]], [1e30] * 16, [1e-30] * 16]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] * 16, rows[3][:8]]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)],
                               "vec_id bigint, embedding array<float>, node int")
    found = {r.vec_id: r for r in near_vectors.near_duplicates(df).collect()}

    unit = np.array(rows, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    low = np.arange(len(rows))
    for _ in rows:
        low = np.minimum(low, np.where(linked, low, len(rows)).min(axis=1))
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), low[i])
        assert found[i].kept == (low[i] == i)
    for i in range(len(rows), len(rows) + len(odd)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.0])]])
def test_nothing_to_compare(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [r.component_id for r in near_vectors.near_duplicates(df).collect()] == [r[0] for r in rows]
