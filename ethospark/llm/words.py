"""Words and n-grams of many texts at once, as numpy arrays over Arrow buffers.

Texts stay UTF-8: an Arrow string array already holds them as one run of bytes
with offsets, so words are found by byte class and hashed with prefix sums,
without making a Python string for any of them.

A word's hash is polynomial over random 64-bit byte codes. Two different words
get the same hash with a chance near 2**-60, which no count here can notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Byte classes that split words from marks: 0 white space, 1 marks, 2 letters, digits and non-ASCII.
MARKS = np.ones(256, np.uint8)
MARKS[SPACE] = 0
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 2

_RATIO = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the ratio and of its inverse modulo 2**64, ``2**bits`` of each."""
    both = []
    for ratio in (_RATIO, pow(_RATIO, -1, 2**64)):
        powers = np.full(1 << bits, ratio, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def batches(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into runs of about ``size`` bytes.

    Yields the first row, the bytes, and the row offsets into them. Null texts
    are empty. A single longer text is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, n)
        yield row, raw[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               classes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, rows, starts and ends of the words of a run of texts, in order.

    Words are runs of bytes other than ASCII white space; with ``classes`` a
    change of byte class also ends a word. ``lower`` treats A-Z as a-z.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    kind = np.where(SPACE, 0, 1).astype(np.uint8)[data] if classes is None else classes[data]
    cut = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    rows = np.searchsorted(offsets, starts, "right") - 1
    powers, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes(lower)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), rows, starts, ends


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of their first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0], np.zeros(0, np.int64)
    inside = np.flatnonzero(rows[:count] == rows[n - 1:])
    out = hashes[inside]
    for k in range(1, n):
        out = mix(out * np.uint64(_RATIO) + hashes[inside + k])
    return out, inside
