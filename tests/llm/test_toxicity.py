import random

import numpy as np

from shopflow.llm import queries, toxicity
from tests.conftest import data_root


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    examples = [({rng.randrange(40): rng.randint(1, 3) for _ in range(rng.randint(0, 6))}, rng.randint(0, 1))
                for _ in range(900)]
    index = toxicity.ExampleIndex(examples, np.linspace(0.5, 3, 40), 10)
    full = np.zeros((len(index.entries), 40))
    for i, entry in enumerate(index.entries):
        for term, weight in index.weigh(entry):
            full[i, term] = weight
    for entry in index.entries[::37]:
        cosines = full @ full[index.number[entry]]
        found = index.nearest(entry)
        assert np.allclose([c for c, _ in found], np.sort(cosines)[::-1][:10])
        assert np.allclose([c for c, _ in found], cosines[[i for _, i in found]])


def test_held_out_accuracy(spark):
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.9 and np.mean(clean) < 0.05


def test_odd_rows(spark):
    # Made-up texts; the word that marks a toxic one is invented.
    texts = [(i, f"plain words {'zorgle' if i % 3 == 0 else 'about'} {chr(97 + i % 26) * (i + 3)}", "x") for i in range(120)]
    texts += [(200, None, "x"), (201, "", "x"), (None, "zorgle", "x"), (202, "ZORGLE " * 5000, "x")]
    df = spark.createDataFrame(texts, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(None, 1), (5, None)],
                                   "doc_id bigint, label int")
    found = {r.doc_id: r.score for r in toxicity.score_texts(df, labels).collect()}
    assert len(found) == len(texts)
    assert min(found[0], found[None], found[202]) > 0.8 and max(found[1], found[200], found[201]) < 0.2
    assert toxicity.score_texts(df.limit(0), labels).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity.score_texts(df, labels.limit(0)).collect())
