"""URL filtering by a bit-parallel wildcard automaton.

All glob rules are packed into the bits of a few 64-bit words (Shift-And). One
step per character moves every rule at once, and a batch of urls is stepped
together, so the cost does not grow with the number of rules in a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and the beginning of a path."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[bytes]:
        """``?`` stands for any run without a slash, ``*`` for any run."""
        return [self.host.encode() + self.path.encode() + b"\xff*",
                b"\xff?." + self.host.encode() + self.path.encode() + b"\xff*"]


class Automaton:
    """Shift-And masks of glob patterns, packed into 64-bit words.

    In a pattern the bytes ``\\xff?`` and ``\\xff*`` are the wildcards; the byte
    0xff cannot occur in UTF-8 text. A pattern has a bit for its start and one
    for each character; a wildcard keeps the bit before it alive.
    """

    def __init__(self, patterns: list[bytes]):
        bits = sum(len(p.replace(b"\xff?", b"").replace(b"\xff*", b"")) + 1 for p in patterns)
        self.words = max(1, -(-bits // 64))
        self.enter = np.zeros((256, self.words), dtype=np.uint64)  # bits a character may move into
        self.stay = np.zeros((256, self.words), dtype=np.uint64)   # bits it leaves alive
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0

        def bit(i: int) -> tuple[int, np.uint64]:
            return i // 64, np.uint64(1 << (i % 64))

        for pattern in patterns:
            word, mask = bit(at)
            self.start[word] |= mask
            i = 0
            while i < len(pattern):
                if pattern[i] == 0xFF:
                    word, mask = bit(at)
                    self.stay[:, word] |= mask
                    if pattern[i + 1:i + 2] == b"?":
                        self.stay[ord("/"), word] &= ~mask
                    i += 2
                    continue
                at += 1
                word, mask = bit(at)
                self.enter[pattern[i], word] |= mask
                i += 1
            self.ends.append(bit(at))
            at += 1

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Whether each whole text (row) fits each pattern (column)."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        order = np.argsort(-lengths, kind="stable")  # those still running stay in front
        flat = np.frombuffer(b"".join(texts), dtype=np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        one, top = np.uint64(1), np.uint64(63)
        for step, n in enumerate(running.tolist()):
            now, char = state[:n], flat[starts[:n] + step]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top  # a pattern can go on in the next word
            state[:n] = (moved & self.enter[char]) | (now & self.stay[char])
        found = np.zeros((len(texts), len(self.ends)), dtype=bool)
        for i, (word, mask) in enumerate(self.ends):
            found[order, i] = (state[:, word] & mask) != 0
        return found


def canonical(url: str):
    """Host (A-Z lower-cased) and path of a url column, without query or fragment.

    Both are empty for a null url and for one without ``://``.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge(df: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Append host, path, the longest rule that fits and its verdict.

    A url that no rule fits has a null rule and the verdict ``otherwise``. Of
    rules equally long, the first given wins. Columns named like the new ones
    are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = Automaton([glob for rule in ranked for glob in rule.globs()])
    names = np.array([r.name for r in ranked] + [None], dtype=object)
    verdicts = np.array([r.verdict for r in ranked] + [otherwise], dtype=object)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [(h + p).encode() for h, p in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        fits = automaton.matches(texts).reshape(len(texts), len(ranked), 2).any(axis=2)
        fits = np.column_stack((fits, np.ones(len(texts), dtype=bool)))  # the last stands for no rule
        best = fits.argmax(axis=1)
        return [pa.array(names[best], pa.string()), pa.array(verdicts[best], pa.string())]

    host, path = canonical(url)
    parts = df.withColumns({"host": host, "path": path})
    return add_columns(parts, ["host", "path"], "rule string, verdict string", run)
