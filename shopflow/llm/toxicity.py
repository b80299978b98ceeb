"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings. Those whose presence depends on the label
among the examples span the vectors, so a text's nearest examples are those that
share its telling terms. The examples lie in an inverted index cut into blocks;
the highest weight of each term in a block bounds the cosines there, and blocks
are read from the highest bound down until none can hold a nearer example. The
examples found vote by closeness, and held-out votes on the examples themselves
turn the share of votes into a calibrated score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns, small_side, stored

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms; words themselves count too.
BEGINNINGS = (4, 5, 6)
BLOCK = 64


def terms_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


@dataclass(frozen=True)
class Settings:
    """What is learned from, and what makes a term telling.

    ``examples`` bounds the labelled rows, and thereby the terms. A term must come
    in ``least_texts`` examples, depend on the label beyond chance (``least_chi2``) and
    explain at least the share ``least_effect`` of it, so that more examples don't let
    in ever weaker terms.
    """
    examples: int = 20_000
    least_texts: int = 4
    least_chi2: float = 20.0
    least_effect: float = 0.005
    neighbours: int = 25


def telling_terms(examples: DataFrame, settings: Settings) -> list[str]:
    """The terms whose presence depends most on the label (chi-squared test), in a stable order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(_WORD.findall((text or "").lower()))
                counts[label].update({t for w in words for t in terms_of(w)} | {""})  # "" counts the texts
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([counts[0][t] for t in names], pa.int64()),
             pa.array([counts[1][t] for t in names], pa.int64())], names=["term", "clean", "toxic"])

    sums = examples.select("text", "label").mapInArrow(run, "term string, clean bigint, toxic bigint") \
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where(f"term = '' or clean + toxic >= {settings.least_texts}")
    sums = stored(sums)
    texts = sums.where("term = ''").first()
    if texts is None or not texts["clean"] or not texts["toxic"]:
        return []
    clean, toxic = float(texts["clean"]), float(texts["toxic"])
    n, has = clean + toxic, F.col("clean") + F.col("toxic")
    off = F.col("toxic") * (clean - F.col("clean")) - F.col("clean") * (toxic - F.col("toxic"))
    chi2 = n * off * off / (clean * toxic * has * (n - has))
    least = max(settings.least_chi2, settings.least_effect * n)
    best = sums.where((F.col("term") != "") & (has < n)).withColumn("chi2", chi2).where(F.col("chi2") >= least) \
        .orderBy(F.desc("chi2"), "term")
    return [r["term"] for r in best.collect()]


def count_terms(df: DataFrame, text: str, terms: list[str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append ``terms``, how often each telling term comes in the text, by its number."""
    number = {t: i for i, t in enumerate(terms)}

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        known: dict[str, list[int]] = {}
        rows = []
        for value in batch.column(0):
            found: list[int] = []
            for word in _WORD.findall((value.as_py() or "").lower()):
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = [number[t] for t in terms_of(word) if t in number]
                if hits:
                    found += hits
            rows.append(list(Counter(found).items()))
        return [pa.array(rows, pa.map_(pa.int32(), pa.int32()))]

    return add_columns(df, [text], "terms map<int,int>", run, drop)


class ExampleIndex:
    """Labelled examples by term, in blocks. Equal vectors are one entry with all their labels."""

    def __init__(self, examples: list[tuple[dict[int, int], int]], idf: np.ndarray, neighbours: int):
        self.idf, self.neighbours = idf, neighbours
        votes: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
        for terms, label in examples:
            votes[tuple(sorted(terms.items()))][label] += 1
        self.none = votes.pop((), [0, 0])
        self.entries = sorted(votes)  # neighbours share terms, so that bounds are tight
        self.labels = np.array([votes[e] for e in self.entries], dtype=np.float64).reshape(-1, 2)
        self.number = {e: i for i, e in enumerate(self.entries)}
        n_blocks = -(-len(self.entries) // BLOCK)
        self.highest = np.zeros((len(idf), n_blocks))
        postings = defaultdict(list)
        for i, entry in enumerate(self.entries):
            for term, weight in self.weigh(entry):
                postings[term, i // BLOCK].append((i % BLOCK, weight))
                self.highest[term, i // BLOCK] = max(self.highest[term, i // BLOCK], weight)
        self.postings = {k: tuple(map(np.array, zip(*v, strict=True))) for k, v in postings.items()}
        self.total = self.labels.sum(axis=0) + self.none
        self.steps = self._calibrate()

    def weigh(self, entry: tuple) -> list[tuple[int, float]]:
        weights = [(t, (1 + np.log(n)) * self.idf[t]) for t, n in entry]
        norm = np.sqrt(sum(w * w for _, w in weights))
        return [(t, w / norm) for t, w in weights]

    def nearest(self, entry: tuple) -> list[tuple[float, int]]:
        """The entries of highest cosine above 0, exactly, with ties by number."""
        query = self.weigh(entry)
        bounds = sum(w * self.highest[t] for t, w in query)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == self.neighbours and bounds[block] < best[-1][0] - 1e-12:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in query:
                if (term, block) in self.postings:
                    at, weights = self.postings[term, block]
                    cosines[at] += weight * weights
            found = [(float(cosines[i]), block * BLOCK + int(i)) for i in np.flatnonzero(cosines)]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:self.neighbours]
        return best

    def votes(self, entry: tuple, held_out: int | None = None) -> tuple[float, list[tuple[float, int]]]:
        """Share of toxic votes, each weighted by closeness, and the entries that voted.

        ``held_out`` takes one vote of that label away from the entry's own.
        """
        found = self.nearest(entry)
        share = self.total[1] / self.total.sum()
        toxic, every = share, 1.0  # one vote by the overall share steadies few votes
        for cosine, i in found:
            clean_votes, toxic_votes = self.labels[i]
            if held_out is not None and self.entries[i] == entry:
                clean_votes, toxic_votes = clean_votes - (held_out == 0), toxic_votes - (held_out == 1)
            closeness = 1 / (1.02 - min(cosine, 1.0))
            toxic += closeness * toxic_votes
            every += closeness * (clean_votes + toxic_votes)
        return toxic / every, found

    def _calibrate(self) -> tuple[np.ndarray, np.ndarray]:
        """Rising steps from the share of votes to the share of toxic examples (isotonic regression)."""
        seen = sorted((self.votes(entry, label)[0], label, self.labels[i, label])
                      for i, entry in enumerate(self.entries) for label in (0, 1) if self.labels[i, label])
        steps: list[list[float]] = []
        for share, label, count in seen:
            steps.append([share, label * count, count])
            while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
                _, toxic, count = steps.pop()
                steps[-1][1] += toxic
                steps[-1][2] += count
        return np.array([s[0] for s in steps]), np.array([(s[1] + 0.05) / (s[2] + 0.5) for s in steps])

    def score(self, entry: tuple) -> tuple[float, list[tuple[float, int]]]:
        if not entry or not len(self.steps[0]):
            return (self.none[1] + 0.05) / (sum(self.none) + 0.5), []
        share, found = self.votes(entry)
        at = max(0, int(np.searchsorted(self.steps[0], share, side="right")) - 1)
        return float(np.clip(self.steps[1][at], 0, 1)), found


def score_texts(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                settings: Settings = Settings()) -> DataFrame:
    """``key``, score (0 to 1) and evidence for every row of ``df``.

    ``labels`` has ``key`` and ``label`` (0 or 1); rows with a null are ignored.
    At most ``settings.examples`` of them, drawn by a hash of the key, are learned
    from; term frequencies over texts come from all rows. ``evidence`` lists the telling terms of
    the nearest examples with their cosines and labels. A text without telling
    terms (also a null or empty one) gets the share of toxic examples without any.
    """
    spark = df.sparkSession
    drawn = labels.where(F.col(key).isNotNull() & F.col("label").isin(0, 1)) \
        .select(F.col(key).alias("id"), F.col("label").cast("int").alias("label"))
    drawn = stored(drawn.orderBy(F.xxhash64("id"), "id", "label").limit(settings.examples))
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    examples = texts.join(small_side(drawn), "id").select("text", "label")
    terms = telling_terms(examples.dropDuplicates(["text", "label"]), settings)
    counted = stored(count_terms(texts, "text", terms, drop=("text",)))

    present = counted.select(F.explode(F.map_keys("terms")).alias("term")).groupBy("term").count().collect()
    idf = np.zeros(len(terms))
    n = counted.count()
    for row in present:  # one row per telling term at most
        idf[row["term"]] = np.log((1 + n) / row["count"])
    known = [(r["terms"], r["label"]) for r in counted.join(small_side(drawn), "id").collect()]
    shared = spark.sparkContext.broadcast(ExampleIndex(known, idf, settings.neighbours))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        index, done, scores, evidence = shared.value, {}, [], []
        for row in batch.column(0).to_pylist():
            entry = tuple(sorted(row))
            if entry not in done:
                score, found = index.score(entry)
                done[entry] = score, [
                    {"terms": [terms[t] for t, _ in index.entries[i]], "cosine": cosine,
                     "toxic": int(index.labels[i, 1]), "clean": int(index.labels[i, 0])}
                    for cosine, i in found[:3]]
            scores.append(done[entry][0])
            evidence.append(done[entry][1])
        kind = pa.list_(pa.struct([("terms", pa.list_(pa.string())), ("cosine", pa.float64()),
                                   ("toxic", pa.int64()), ("clean", pa.int64())]))
        return [pa.array(scores, pa.float64()), pa.array(evidence, kind)]

    return add_columns(counted, ["terms"], "score double, evidence array<struct<terms:array<string>,"
                       "cosine:double,toxic:bigint,clean:bigint>>", run, drop=("terms",)).withColumnRenamed("id", key)
