"""Word shingle sets of texts, computed a block at a time on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text per block: bounds a task's memory, not the result.
BLOCK_BYTES = 2_000_000
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = np.random.default_rng(21).integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words start."""
    solid = np.flatnonzero(~_SPACE[data]).astype(np.int32)
    if not len(solid):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    first = first[solid]
    first[0] = True
    first[1:] |= solid[1:] != solid[:-1] + 1
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(solid))
    place = np.arange(len(solid), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    values = _BYTE[_LOWER[data[solid]]]
    values *= _PLACE[place & 4095]
    far = np.flatnonzero(place > 4095)  # in very long words, every further stretch has factors of its own
    values[far] *= mix((place[far] >> 12).astype(np.uint64)) | np.uint64(1)
    hashes = np.add.reduceat(values, starts) + lengths.astype(np.uint64)
    return mix(hashes), np.searchsorted(solid[starts], offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Words are what white space (space, tab to carriage return) separates, with
    A-Z in lower case. A text with fewer words has one shingle of all of them;
    null, empty and blank texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        at = offsets[first:last + 1]
        words, bounds = _words(data[at[0]:at[-1]], at - at[0])
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            runs += words[i:len(runs) + i] * _PLACE[i]
        runs = mix(runs)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - begin >= width:
                found = np.sort(runs[begin:end - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                short = words[begin:end] * _PLACE[:end - begin]
                yield mix(short.sum(keepdims=True) + np.uint64(end - begin)) if len(short) else short
        first = last
