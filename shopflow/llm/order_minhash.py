"""Document fingerprints that follow the order of a text: order MinHash.

A text is taken as its runs of ``LENGTH`` characters, each numbered by how often
it came before. For every position of the signature another hash orders them;
the lowest ``KEPT`` are put back in the order of the text and hashed as one
tuple. Two signatures agree in about as many positions as the texts have such
tuples in common, so moved passages lower the likeness as well as changed ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import add_columns

LENGTH, KEPT, POSITIONS = 8, 2, 64
#: Hashes worked out at once, which bounds the memory of a long text.
CELLS = 1 << 15

#: Odd factors, one per position: each puts the hashes in another order.
_FACTORS = np.random.default_rng(20).integers(1 << 31, 1 << 32, POSITIONS, dtype=np.uint32) | np.uint32(1)
_LAST = np.uint32(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 32-bit numbers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def numbered_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run with its number among equal runs, and where the run begins.

    A text shorter than a run is one run.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    width = min(LENGTH, len(codes))
    count = len(codes) - width + 1
    runs = np.zeros(count, dtype=np.uint32)
    for i in range(width):
        runs = runs * np.uint32(0x9E3779B1) + codes[i:i + count]
    runs = _mix(runs)
    order = np.sort(runs.astype(np.uint64) << np.uint64(32) | np.arange(count, dtype=np.uint64))
    runs, places = (order >> np.uint64(32)).astype(np.uint32), (order & np.uint64(_LAST)).astype(np.int64)
    index = np.arange(count, dtype=np.uint32)
    first = np.r_[True, runs[1:] != runs[:-1]]
    number = index - np.maximum.accumulate(np.where(first, index, 0))
    return _mix(runs + number * np.uint32(0x9E3779B1)), places


def signature(text: str) -> np.ndarray:
    """``POSITIONS`` 16-bit hashes; all zero for an empty text."""
    if not text:
        return np.zeros(POSITIONS, dtype=np.uint16)
    runs, places = numbered_runs(text)
    kept = min(KEPT, len(runs))
    found = np.empty((POSITIONS, kept), dtype=np.int64)
    step = max(1, CELLS // len(runs))
    for at in range(0, POSITIONS, step):
        ordered = runs * _FACTORS[at:at + step, None]
        rows = np.arange(len(ordered))
        for i in range(kept):
            lowest = ordered.argmin(axis=1)
            found[at:at + step, i] = lowest
            ordered[rows, lowest] = _LAST
    found = np.take_along_axis(found, places[found].argsort(axis=1), axis=1)
    tuples = np.ones(POSITIONS, dtype=np.uint32)
    for i in range(kept):
        tuples = _mix(tuples + runs[found[:, i]])
    return (tuples >> np.uint32(16)).astype(np.uint16)


def add_fingerprints(df: DataFrame, texts: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the fingerprint of each text column, as ``texts`` names them: four hex digits per position.

    A null text counts as empty; equal texts have equal fingerprints. Repeated rows
    and other columns pass unchanged, but a column of a new name is replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([signature(t.as_py() or "").astype(">u2").tobytes().hex() for t in column], pa.string())
                for column in batch.columns]

    return add_columns(df, list(texts), ", ".join(f"`{name}` string" for name in texts.values()), run, drop)


def likeness(one: str, other: str) -> Column:
    """The share of positions in which two fingerprint columns agree."""
    def part(name: str, i: Column) -> Column:
        return F.substring(F.col(name), i * 4 + 1, F.lit(4))

    places = F.sequence(F.lit(0), F.lit(POSITIONS - 1))
    return F.size(F.filter(places, lambda i: part(one, i) == part(other, i))) / POSITIONS
