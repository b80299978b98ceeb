"""Grouping of spelling variants: rare words that are one edit away from a far more frequent one.

All words that can be near each other share half of their letters, so they are
dealt into packs by such halves. Within a pack, one bitset per position and
letter tells which words have that letter there. A word is matched with the
whole pack at once: for each of its letters, the sets of words that agree so
far without an error, or with one replaced, additional or missing letter, follow
from the previous sets and the bitsets of the same and the neighbouring position.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import SLICE_ROWS, release_memory, stored

#: Latin letters, and the number of them from which on a word counts.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 6
#: Words of a pack on average, and words with one half in common from which on a pack is divided.
PACK, DIVIDED = 4_096, 32_768
#: 64-bit words of the bitsets that are worked on at once.
CELLS = 1 << 17


def count_words(df: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, A-Z lower-cased; null texts have none."""
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                counts: Counter[str] = Counter()
                for value in batch.column(0).slice(at, SLICE_ROWS):
                    counts.update(word.findall((value.as_py() or "").encode().lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                                  pa.array(counts.values(), pa.int64())], names=["word", "n"])
                del counts
                release_memory()

    return df.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(queries: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all (query, word) that differ by exactly one replaced, added or missing letter."""
    letters = {c: i for i, c in enumerate(sorted(set("".join(words))), 1)}
    lengths = np.array([len(w) for w in words])
    width = -(-len(words) // 64)
    longest = int(lengths.max(initial=0))
    # One row of bits per position and letter; letter 0 is one that no word has.
    bits = np.zeros((longest + 2, len(letters) + 1, width * 64), dtype=bool)
    for length in np.unique(lengths).tolist():
        of_length = np.flatnonzero(lengths == length)
        codes = np.array([[letters[c] for c in words[i]] for i in of_length])
        bits[np.arange(length), codes, of_length[:, None]] = True

    def packed(rows: np.ndarray) -> np.ndarray:
        return np.packbits(rows, axis=-1, bitorder="little").view(np.uint64)

    index = packed(bits)
    of_length = {n: packed(np.pad(lengths == n, (0, width * 64 - len(words)))) for n in range(longest + 2)}
    none = np.zeros(width, dtype=np.uint64)
    by_length: dict[int, list[int]] = {}
    for i, query in enumerate(queries):
        by_length.setdefault(len(query), []).append(i)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = max(1, CELLS // max(width, 1))
    for length, members in by_length.items():
        if length > longest + 1:
            continue
        for begin in range(0, len(members), step):
            rows = np.array(members[begin:begin + step])
            codes = np.array([[letters.get(c, 0) for c in queries[i]] for i in rows])
            equal = np.full((len(rows), width), ~np.uint64(0))
            replaced, longer, shorter = (np.zeros_like(equal) for _ in range(3))
            for at in range(length):
                here = index[at][codes[:, at]]
                replaced &= here
                replaced |= equal & ~here
                longer |= equal
                longer &= index[at + 1][codes[:, at]]
                if at:
                    shorter &= index[at - 1][codes[:, at]]
                shorter |= equal
                equal &= here
            near = replaced & of_length.get(length, none) | (longer | equal) & of_length.get(length + 1, none) \
                | shorter & of_length.get(length - 1, none)
            row, cell = near.nonzero()
            hit, bit = np.unpackbits(near[row, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").nonzero()
            found.append((rows[row[hit]], cell[hit] * 64 + bit))
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate([q for q, _ in found]), np.concatenate([w for _, w in found])


def _halves(words: DataFrame, least_length: int) -> DataFrame:
    """Each word under the halves that a near word must share with it.

    Of two near words, the shorter has ``size`` letters, and the two agree either in
    their first or in their last size / 2 letters.
    """
    sized = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1))) \
        .where(F.col("size") >= least_length)
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.substring("word", F.lit(1), half)
    last = F.substring("word", F.length("word") - half + 1, half)
    both = F.array(F.struct(F.lit(False).alias("last"), first.alias("half")),
                   F.struct(F.lit(True).alias("last"), last.alias("half")))
    return sized.select("word", "n", "size", F.xxhash64(first).alias("first"), F.inline(both)) \
        .select("word", "n", "size", "first", "last", F.xxhash64("size", "last", "half").alias("key"))


def _packs(entries: DataFrame) -> DataFrame:
    """Deal entries into packs of whole keys; very frequent keys get a pack for each two of their slices."""
    sizes = entries.groupBy("key").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    slices = sizes.where(F.col("count") > DIVIDED).select("key", F.ceil(F.col("count") / DIVIDED).alias("slices"))
    own = F.pmod(F.xxhash64("word"), "slices")
    each = F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)

    def pack(number, indexed, asked):
        return F.struct(number.alias("pack"), indexed.alias("indexed"), asked.alias("asked"))

    yes, no = F.lit(True), F.lit(False)
    usual = F.array(pack(F.pmod(F.xxhash64("key"), F.lit(total // PACK + 1)), yes, yes))
    divided = F.concat(F.transform(each, lambda i: pack(F.xxhash64("key", own, i), yes, i == own)),
                       F.transform(F.filter(each, lambda i: i != own), lambda i: pack(F.xxhash64("key", i, own), no, yes)))
    return entries.join(slices, "key", "left") \
        .select(*entries.columns, F.inline(F.when(F.col("slices").isNull(), usual).otherwise(divided)))


def _match_pack(pack: pd.DataFrame) -> pd.DataFrame:
    """Number of near words for each word of a pack, and the most frequent one."""
    index, asked = pack[pack["indexed"]].reset_index(drop=True), pack[pack["asked"]].reset_index(drop=True)
    query, word = near_pairs(asked["word"].tolist(), index["word"].tolist())
    one, other = asked.iloc[query].reset_index(drop=True), index.iloc[word].reset_index(drop=True)
    # Each pair counts once: for the size of its shorter word, by the first half if that is equal.
    once = (one["key"] == other["key"]) & (one["size"] == np.minimum(one["word"].str.len(), other["word"].str.len())) \
        & ~(one["last"] & (one["first"] == other["first"]))
    pairs = pd.DataFrame({"word": one["word"], "near": other["word"], "near_n": other["n"]})[once]
    pairs = pairs.sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", sort=False)
    return pairs.agg(near=("near", "first"), near_n=("near_n", "first"), n_near=("near", "size")).reset_index()


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word``, ``near`` (its most frequent near word, ties by code point), ``near_n`` and ``n_near``."""
    found = _packs(_halves(words, least_length)).groupBy("pack").applyInPandas(
        _match_pack, "word string, near string, near_n bigint, n_near bigint")
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"), F.col("near_n").alias("near_n")))
    return found.groupBy("word").agg(best.alias("best"), F.sum("n_near").alias("n_near")) \
        .select("word", "best.near", "best.near_n", "n_near")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each (word, form).

    Every round doubles the length of the steps. A form is more frequent than its
    word by a factor, so chains are short and have no circles.
    """
    steps, jumped = stored(forms.select("word", F.col("form").alias("root"))), 1
    while jumped:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("jumped")))
        steps, jumped = further.drop("jumped"), further.where("jumped").count()
    return steps


def group_variants(df: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = 5,
                   factor: int = 5) -> DataFrame:
    """One row for each word that occurs at least ``least_count`` times in all texts.

    ``form`` is its most frequent near word, if that is ``factor`` times as frequent, else
    null; ``root`` is where forms lead in the end. ``n``, ``n_near`` and ``form_n`` count
    the word, its near words and the form. Null and empty texts add nothing, repeated rows
    count each time, and an empty table has no words.
    """
    words = stored(count_words(df, text, least_length).where(F.col("n") >= least_count))
    near = near_words(words, least_length)
    taken = F.col("near_n") >= factor * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(taken, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("near_n")).alias("form_n")))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
