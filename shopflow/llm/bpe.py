"""Byte-level BPE encoding and decoding by replaying merges over a block's words.

Texts are cut into words by the vocabulary's split pattern. Each block of texts
keeps one list of its different words and an inverted index from token pair to
the places where the pair stands. Merges are applied in rank order at all places
at once; only the neighbours of a merged pair get a new entry in the index. Short
words have few merges each, so they lie side by side in a table instead, and every
word replays its own next merge in the same step. The ids equal those of encoding every word on its own, so blocks of any size
give the same result and no word count has to be shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text per block, and different words kept for the next block. They bound
#: a task's memory, not the result.
BLOCK_CHARS = 1_500_000
KEPT_WORDS = 150_000
#: Words of at most so many bytes are merged side by side.
SHORT_WORD = 24
#: Texts that are handed over at once.
TEXTS = 1_500


class Vocabulary:
    """Token bytes by id, and the merge that each pair of ids allows."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    merged.append(rank)
        order = np.argsort(np.array(keys, dtype=np.int64))
        self.pair_keys = np.array(keys, dtype=np.int64)[order]
        self.pair_ranks = np.array(merged, dtype=np.int64)[order]
        # The lowest merge that a token takes part in: where it is below the token's own
        # rank, a merge can make an earlier one possible.
        lowest = np.full(self.size, self.size, dtype=np.int64)
        np.minimum.at(lowest, self.pair_keys // self.size, self.pair_ranks)
        np.minimum.at(lowest, self.pair_keys % self.size, self.pair_ranks)
        self.in_order = lowest > np.arange(self.size)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines)
            return cls({base64.b64decode(p[0]): int(p[1]) for p in pairs if p}, pattern)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into; -1 where it does not merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)


def merge_short_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and their number for each word."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    width, none = int(lengths.max(initial=1)) + 1, vocabulary.size
    done = np.full((len(words), width), -1, dtype=np.int64)  # a word's ids, then at least one -1
    done[np.arange(width) < lengths[:, None]] = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]

    def ranks_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(left.shape, none)
        pairs = (left >= 0) & (right >= 0)
        found = vocabulary.ranks_of(left[pairs], right[pairs])
        ranks[pairs] = np.where(found < 0, none, found)
        return ranks

    word, token = np.arange(len(words)), done
    rank = np.full(done.shape, none)  # of each place's pair with the next one
    rank[:, :-1] = ranks_of(token[:, :-1], token[:, 1:])
    while len(word):
        at = rank.argmin(axis=1)  # the first of the lowest merges
        lowest = rank[np.arange(len(word)), at]
        more = lowest < none
        ended = word[~more]
        done[ended, :token.shape[1]] = token[~more]
        done[ended, token.shape[1]:] = -1
        word, at, lowest = word[more], at[more], lowest[more]
        row = np.arange(len(word))
        stays = np.repeat(more[:, None], token.shape[1], axis=1)
        stays[np.flatnonzero(more), at + 1] = False  # taken up by the token before it
        shape = len(word), token.shape[1] - 1
        token, rank = token[stays].reshape(shape), rank[stays].reshape(shape)
        token[row, at] = lowest
        rank[row, at] = ranks_of(lowest, token[row, at + 1])
        row, at = row[at > 0], at[at > 0]
        rank[row, at - 1] = ranks_of(token[row, at - 1], token[row, at])
    alive = done >= 0
    return done[alive], alive.sum(axis=1)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and where each word's ids start."""
    short = np.fromiter((len(w) <= SHORT_WORD for w in words), dtype=bool, count=len(words))
    few, each = merge_short_words([w for w in words if len(w) <= SHORT_WORD], vocabulary)
    many, begin = replay_merges([w for w in words if len(w) > SHORT_WORD], vocabulary)
    counts = np.empty(len(words), dtype=np.int64)
    counts[short], counts[~short] = each, np.diff(begin)
    ids = np.empty(len(few) + len(many), dtype=np.int64)
    of_short = np.repeat(short, counts)
    ids[of_short], ids[~of_short] = few, many
    return ids, np.r_[0, np.cumsum(counts)]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and where each word's ids start."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths)
    token = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    n = len(token)
    word = np.repeat(np.arange(len(words)), lengths)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    after[ends[lengths > 0] - 1] = -1
    before[(ends - lengths)[lengths > 0]] = -1
    pair = np.full(n, -1, dtype=np.int64)  # the merge open at a place, with what follows it
    merging = np.zeros(n, dtype=bool)
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    queue: list[int] = []

    def index(at: np.ndarray) -> None:
        at = at[after[at] >= 0]
        ranks = vocabulary.ranks_of(token[at], token[after[at]])
        pair[at] = ranks
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, begin, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)], strict=True):
            if rank not in places:
                heapq.heappush(queue, rank)
            places[rank].append(at[begin:end])

    index(np.arange(n))
    while queue:
        rank = heapq.heappop(queue)
        at = np.concatenate(places.pop(rank))
        at = np.sort(at[pair[at] == rank])
        if not len(at):
            continue
        # In a run such as "aaaa" every other pair overlaps the one before it.
        follows = np.r_[False, after[at[:-1]] == at[1:]]
        if follows.any():
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(follows, 0, number))) % 2 == 0]
        if not vocabulary.in_order[rank]:
            # This merge can open one of a lower rank, which then comes first in its word.
            first = np.r_[True, word[at[1:]] != word[at[:-1]]]
            if not first.all():
                places[rank].append(at[~first])
                heapq.heappush(queue, rank)
                at = at[first]
        gone = after[at]
        token[at], token[gone] = rank, -1
        after[at] = after[gone]
        pair[gone] = pair[at] = -1
        right = after[at]
        before[right[right >= 0]] = at[right >= 0]
        left = before[at]
        left = left[left >= 0]
        merging[at] = True
        left = left[~merging[left]]  # a left neighbour that merged as well is already listed
        merging[at] = False
        pair[left] = -1
        index(np.concatenate((left, at)))
    alive = token >= 0
    counts = np.bincount(word[alive], minlength=len(words))
    return token[alive], np.r_[0, np.cumsum(counts)]


def encode_texts(texts: Iterator[str | None], vocabulary: Vocabulary) -> Iterator[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers; null encodes as empty."""
    split = regex.compile(vocabulary.pattern).findall
    known: dict[str, int] = defaultdict(count().__next__)  # numbers words as they come
    ids, starts = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)
    block: list[np.ndarray] = []
    size = 0

    def finish() -> Iterator[bytes]:
        nonlocal ids, starts
        new = [w.encode("utf-8") for w in islice(known, len(starts) - 1, None)]
        more, begin = merge_words(new, vocabulary)
        ids = np.concatenate((ids, more.astype("<u4")))
        starts = np.concatenate((starts, starts[-1] + begin[1:]))
        counts = np.diff(starts)
        for numbers in block:
            each = counts[numbers]
            shift = np.repeat(starts[numbers] - (np.cumsum(each) - each), each)
            yield ids[np.arange(len(shift)) + shift].tobytes()

    for text in texts:
        words = split(text or "")
        block.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield from finish()
            block, size = [], 0
            if len(known) > KEPT_WORDS:
                known, ids, starts = defaultdict(count().__next__), ids[:0], starts[:1]
    yield from finish()


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "token_ids",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the token ids of each text, packed as little-endian unsigned 32-bit integers.

    Packed ids are what training readers map into memory. Null and empty texts
    have no ids. Repeated rows and other columns pass unchanged, but a column
    named ``to`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # its size is that of the rank file

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = (x.as_py() for x in batch.column(0))
        return [pa.array(encode_texts(texts, shared.value), type=pa.binary())]

    return add_columns(df, [text], f"`{to}` binary", run, drop, rows=TEXTS)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", to: str = "decoded",
           drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the bytes that packed token ids stand for; null ids decode as empty."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        token = shared.value.__getitem__
        packed = (x.as_py() or b"" for x in batch.column(0))
        return [pa.array((b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in packed),
                         type=pa.binary())]

    return add_columns(df, [ids], f"`{to}` binary", run, drop)


def n_tokens(ids: str = "token_ids"):
    """The number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
