"""Scoring texts by masked pseudo-likelihood with a bidirectional window network.

A small network predicts every token from the four on either side of it. Tokens
are byte-level BPE ids, so every script keeps its own letters and signs. A token
is told in three digits, each with a probability given the ones before it; their
product is a distribution over the whole vocabulary. All windows of the corpus
are learned from once: each document goes to one trainer in one round, the number
of trainers follows the number of tokens, and weights are averaged after a round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm import bpe
from shopflow.llm.frames import add_columns

REACH = 4  # tokens seen on either side
EMBEDDED, HIDDEN, DIGITS = 8, 32, 3
BATCH, RATE = 2048, 0.1
ROUNDS, LEAST_TRAINERS, TRAINER_TOKENS = 4, 8, 1_000_000
#: Pieces that weights are averaged in, so that no task holds those of all trainers.
PIECES = 64
_OFFSETS = np.array([i for i in range(-REACH, REACH + 1) if i])


def _sum_by(index: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``index`` and the sum of the rows of ``values`` for each."""
    order = np.argsort(index, kind="stable")  # numbers of two bytes are sorted by counting them
    index = index.take(order)
    first = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
    return index[first], np.add.reduceat(values.take(order, axis=0), first, axis=0)


class Network:
    """Embeddings of the neighbours, one hidden layer, and a probability for each digit of a token."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights
        self.base = weights[4].shape[2]
        self.no_token = self.base ** DIGITS

    @classmethod
    def new(cls, counts: np.ndarray, seed: int = 3) -> Network:
        """A network that knows how often each token occurs, and nothing of its neighbours yet."""
        base = int(np.ceil(round(len(counts) ** (1 / DIGITS), 6)))
        rng = np.random.default_rng(seed)
        often = np.zeros(base ** DIGITS)
        often[:len(counts)] = counts + 0.1
        often = often.reshape(base, base, base)
        usual = np.concatenate([often.sum(axis=(1, 2))[None], often.sum(axis=2), often.reshape(-1, base)])
        usual = np.log(np.maximum(usual, 1e-6) / np.maximum(usual.sum(axis=1, keepdims=True), 1e-6))
        shapes = ((base ** DIGITS + 1, EMBEDDED), (2 * REACH * EMBEDDED, HIDDEN), (HIDDEN,), (len(usual), HIDDEN))
        weights = [rng.normal(0, s, shape) for s, shape in zip((0.3, 0.2, 0.1, 0.3), shapes, strict=True)]
        return cls([w.astype(np.float32) for w in (*weights, np.zeros((DIGITS, HIDDEN, base)), usual)])

    def layout(self, packed: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all texts with gaps between them, the places of the tokens, and each text's number of them."""
        ids = [np.frombuffer(p or b"", dtype="<u4") for p in packed]
        sizes = np.array([len(i) for i in ids], dtype=np.int64)
        places = np.arange(sizes.sum()) + REACH * (1 + np.repeat(np.arange(len(ids)), sizes))
        tokens = np.full(sizes.sum() + REACH * (len(ids) + 1), self.no_token, dtype=np.min_scalar_type(self.no_token))
        if ids:
            tokens[places] = np.concatenate(ids)
        return tokens, places, sizes

    def _digits(self, token: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Level, digit, and the row that stands for the digits before it."""
        first, second = token // self.base ** 2, token // self.base
        yield 0, first, np.zeros_like(token)
        yield 1, second % self.base, 1 + first
        yield 2, token % self.base, 1 + self.base + second

    def log_likelihood(self, near: np.ndarray, token: np.ndarray,
                       learn: Callable[[int, np.ndarray, np.ndarray, np.ndarray], None] | None = None) -> np.ndarray:
        """Log-probability of each token between its neighbours; ``learn`` gets what the slopes are made of."""
        embed, inner, bias, prefix, out, usual = self.weights
        rows, logs = np.arange(len(token)), np.zeros(len(token), dtype=np.float32)
        seen = embed.take(near, axis=0).reshape(len(token), -1) @ inner + bias
        ones = np.ones(self.base, dtype=np.float32)
        for level, digit, node in self._digits(token):
            hidden = prefix.take(node, axis=0)
            hidden += seen
            np.maximum(hidden, 0, out=hidden)
            chance = hidden @ out[level]
            chance += usual.take(node, axis=0)
            np.clip(chance, -60, 60, out=chance)  # so that no sum of exponentials leaves the range of floats
            logs += chance[rows, digit]
            np.exp(chance, out=chance)
            total = chance @ ones
            logs -= np.log(total)
            if learn:
                chance *= (1 / total)[:, None]
                chance[rows, digit] -= 1
                learn(level, node, hidden, chance)
        return logs

    def scores(self, packed: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens and sum of their log-probabilities for each text."""
        tokens, places, sizes = self.layout(packed)
        logs = np.zeros(len(places) + 1)
        for at in range(0, len(places), 4 * BATCH):
            here = places[at:at + 4 * BATCH]
            logs[at + 1:at + 1 + len(here)] = self.log_likelihood(tokens[here[:, None] + _OFFSETS], tokens[here])
        ends = np.cumsum(sizes)
        total = np.cumsum(logs)
        return sizes, total[ends] - total[ends - sizes]

    def train(self, packed: list[bytes | None], seed: int, rate: float) -> int:
        """Learn from every window of the texts once, in random order; returns their number."""
        tokens, places, _ = self.layout(packed)
        np.random.default_rng(seed).shuffle(places)
        embed, inner, bias, prefix, out, _ = self.weights
        past = [np.full_like(w, 1e-2) for w in self.weights[:5]]

        def step(which: int, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
            seen = past[which][rows] + slope * slope
            past[which][rows] = seen
            self.weights[which][rows] -= rate * slope / np.sqrt(seen)

        for at in range(0, len(places), BATCH):
            here = places[at:at + BATCH]
            near = tokens.take(here[:, None] + _OFFSETS)
            back = np.zeros((len(here), HIDDEN), dtype=np.float32)
            outer, nodes = np.zeros_like(out), []

            def learn(level: int, node: np.ndarray, hidden: np.ndarray, delta: np.ndarray,
                      back: np.ndarray = back, outer: np.ndarray = outer, nodes: list = nodes) -> None:
                outer[level] = hidden.T @ delta
                slope = delta @ out[level].T
                slope *= hidden > 0
                back += slope
                nodes.append((node, slope))

            self.log_likelihood(near, tokens[here], learn)
            x = embed.take(near, axis=0).reshape(len(here), -1)
            to_embed = (back @ inner.T).reshape(-1, EMBEDDED)
            step(1, x.T @ back)
            step(2, back.sum(axis=0))
            step(4, outer)
            for node, slope in nodes:
                rows, slope = _sum_by(node, slope)
                step(3, slope, rows)
            rows, slope = _sum_by(near.ravel(), to_embed)
            step(0, slope, rows)
        return len(places)

    def flat(self) -> np.ndarray:
        """All weights that training changes; how often tokens occur is counted once and stays."""
        return np.concatenate([w.ravel() for w in self.weights[:5]])

    def with_flat(self, flat: np.ndarray) -> Network:
        """A network of the same shape with other trained weights."""
        cuts = np.cumsum([w.size for w in self.weights[:5]])[:-1]
        return Network([part.reshape(w.shape).copy() for part, w in
                        zip(np.split(flat, cuts), self.weights[:5], strict=True)] + self.weights[5:])


def tokenize(df: DataFrame, vocabulary: bpe.Vocabulary, text: str = "text") -> DataFrame:
    """``df`` with n_symbols (characters) and packed token_ids in place of the text."""
    counted = df.withColumn("n_symbols", F.length(F.coalesce(F.col(text), F.lit(""))).cast("long"))
    return bpe.encode(counted, vocabulary, text, drop=(text,))


def count_tokens(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each of the ``size`` tokens occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                np.add.at(counts, np.frombuffer(ids.as_py() or b"", dtype="<u4"), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["token", "n"])

    counts = np.zeros(size, dtype=np.int64)
    found = tokens.select("token_ids").mapInArrow(run, "token bigint, n bigint")
    for token, n in found.groupBy("token").agg(F.sum("n")).collect():  # at most one row for each id
        counts[token] = n
    return counts


def _lesson(shared: Broadcast[Network], turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """One round of a trainer: from common weights to its own, in pieces, with the windows they stand for."""
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        own = shared.value.with_flat(shared.value.flat())
        n = own.train(sorted(filter(None, rows["token_ids"])), turn, RATE / (1 + turn))
        pieces = [p.tobytes() for p in np.array_split(own.flat(), PIECES)]
        return pd.DataFrame({"trainer": int(rows["share"].iloc[0]), "piece": range(PIECES), "weights": pieces,
                             "n": float(n)})
    return learn


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    """One piece of the weights, averaged over the trainers by the windows they stand for."""
    rows = rows.sort_values("trainer")
    total = sum(np.frombuffer(w, dtype=np.float32) * n for w, n in zip(rows["weights"], rows["n"], strict=True))
    mean = (total / rows["n"].sum()).astype(np.float32)
    return pd.DataFrame({"piece": rows["piece"].iloc[:1], "weights": [mean.tobytes()]})


def fit(tokens: DataFrame, size: int) -> Network:
    """A network trained on all windows of texts in ``tokenize``'s form, with a vocabulary of ``size`` tokens.

    ``tokens`` is read once to count and once a round, so it should be stored.
    """
    counts = count_tokens(tokens, size)
    network = Network.new(counts)
    trainers = max(LEAST_TRAINERS, int(counts.sum()) // (ROUNDS * TRAINER_TOKENS))
    share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(ROUNDS * trainers))
    dealt = tokens.select("token_ids", share.alias("share"))
    for turn in range(ROUNDS):
        shared = tokens.sparkSession.sparkContext.broadcast(network)
        learned = dealt.where(F.col("share") % ROUNDS == turn).groupBy("share").applyInPandas(
            _lesson(shared, turn), "trainer bigint, piece int, weights binary, n double").where("n > 0")
        pieces = learned.groupBy("piece").applyInPandas(_mean, "piece int, weights binary").collect()
        if pieces:  # together as large as one network
            network = network.with_flat(np.concatenate([np.frombuffer(p.weights, dtype=np.float32)
                                                        for p in sorted(pieces, key=lambda p: p.piece)]))
        shared.unpersist()
    return network


def score(tokens: DataFrame, network: Network) -> DataFrame:
    """Append log_likelihood (the sum over all tokens) and its mean for each character.

    Null and empty texts have a sum of 0 and a null mean. Other columns stay, but
    the token ids are left out and columns named like the new ones are replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(network)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        _, sums = shared.value.scores(batch.column(0).to_pylist())
        means = [s / n if n else None for s, n in zip(sums.tolist(), batch.column(1).to_pylist(), strict=True)]
        return [pa.array(sums, pa.float64()), pa.array(means, pa.float64())]

    return add_columns(tokens, ["token_ids", "n_symbols"], "log_likelihood double, mean_log_likelihood double", run,
                       drop=("token_ids",))
