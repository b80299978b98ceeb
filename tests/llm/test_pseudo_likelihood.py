import numpy as np
import pytest

from shopflow.llm import pseudo_likelihood as lm
from shopflow.llm import queries


@pytest.fixture(scope="module")
def words():
    return queries.vocabulary()


def test_scores_are_sums_of_window_probabilities():
    network = lm.Network.new(np.arange(27))
    network.train([np.arange(27, dtype="<u4").tobytes()] * 9, 1, 0.1)
    near = np.tile([3, 1, 4, 1, 5, 9, 2, network.no_token], (27, 1))
    assert np.isclose(np.exp(network.log_likelihood(near, np.arange(27))).sum(), 1, atol=1e-4)
    texts = [np.array(ids, dtype="<u4").tobytes() for ids in ([7, 8], [], [5])]
    gap = network.no_token
    alone = network.log_likelihood(np.array([[gap] * 4 + [8] + [gap] * 3, [gap] * 3 + [7] + [gap] * 4, [gap] * 8]),
                                   np.array([7, 8, 5]))
    sizes, sums = network.scores([*texts, None])
    assert sizes.tolist() == [2, 0, 1, 0]
    assert np.allclose(sums, [alone[0] + alone[1], 0, alone[2], 0], atol=1e-4)


def test_every_window_is_learned_from():
    for n in (10, 5 * lm.BATCH + 1):
        assert lm.Network.new(np.ones(27)).train([np.zeros(n, dtype="<u4").tobytes(), None], 1, 0.1) == n


def test_tokens_take_as_few_bytes_as_the_vocabulary_needs():
    for size, width in ((27, 1), (50_000, 2), (70_000, 4)):
        network = lm.Network.new(np.ones(size))
        tokens, places, _ = network.layout([np.array([0, size - 1], dtype="<u4").tobytes()])
        assert tokens.dtype.itemsize == width and tokens[places].tolist() == [0, size - 1]
        assert network.train([np.arange(size - 9, size, dtype="<u4").tobytes()], 1, 0.1) == 9


def test_trainers_exchange_only_what_they_learn():
    network = lm.Network.new(np.arange(27))
    *trained, usual = network.weights
    assert network.flat().size == sum(w.size for w in trained)
    other = network.with_flat(network.flat() + 1)
    assert np.array_equal(other.weights[-1], usual) and np.allclose(other.weights[0], trained[0] + 1)


def test_text_like_the_corpus_scores_higher(spark, root, words):
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    network = lm.fit(lm.tokenize(documents, words), words.size)
    text = documents.where("length(text) > 500").orderBy("doc_id").first().text[:500]
    rng = np.random.default_rng(0)
    mixed = "".join(rng.permutation(list(text)))
    df = spark.createDataFrame([(0, text, 1), (1, mixed, 1), (2, None, 1), (3, "", 1)],
                               "doc_id int, text string, n_symbols int")
    found = {r.doc_id: r for r in lm.score(lm.tokenize(df, words), network).collect()}
    assert found[0].mean_log_likelihood > found[1].mean_log_likelihood + 0.5
    assert found[0].n_symbols == 500 and found[2].log_likelihood == 0 and found[3].mean_log_likelihood is None


@pytest.mark.parametrize("text", ["今天天气很好，我们一起去公园散步。", "Сегодня хорошая погода, и мы идём гулять в парк."])
def test_order_counts_in_every_script(spark, words, text):
    # Made-up sentences, repeated to have something to learn from.
    corpus = spark.createDataFrame([(text * 20,)] * 200, "text string")
    network = lm.fit(lm.tokenize(corpus, words), words.size)
    mixed = "".join(np.random.default_rng(0).permutation(list(text)))
    df = spark.createDataFrame([(0, text), (1, mixed)], "doc_id int, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in lm.score(lm.tokenize(df, words), network).collect()}
    assert found[0] > found[1] + 0.5


def test_empty_corpus(spark, words):
    tokens = lm.tokenize(spark.createDataFrame([], "text string"), words)
    assert lm.score(tokens, lm.fit(tokens, words.size)).count() == 0
