"""Words and word shingles of whole texts as 64-bit hashes, computed with NumPy on Arrow batches.

A text's words are the runs of bytes outside a separator set; A-Z count as a-z. Work proceeds in
blocks of a few hundred kilobytes that end between words, so memory does not grow with a text's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
#: ASCII characters other than letters and digits: words then ignore punctuation.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

_BLOCK = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, _BLOCK + 1), np.uint64(base))
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(batches, rows: int = 512):
    """The rows of Arrow batches in smaller batches, so that a task's memory doesn't depend on Spark's batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the offsets between its texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and for each text the offset of its first word (n + 1 offsets)."""
    data, offsets = text_bytes(texts)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    positions, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    low = 0
    while low < len(data):
        high = _block_end(data, offsets, apart, low)
        starts, found = _hash_block(data[low:high], offsets, low, apart)
        positions.append(starts + low)
        hashes.append(found)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)


def _block_end(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray, low: int) -> int:
    """A position about a block further that lies between two words."""
    size = _BLOCK
    while low + size < len(data):
        cuts = np.flatnonzero(apart[data[low + size // 2:low + size]])
        if len(cuts):
            return low + size // 2 + int(cuts[-1]) + 1
        border = int(offsets[np.searchsorted(offsets, low + size, side="right") - 1])
        if border > low:
            return border
        size *= 2
    return len(data)


def _hash_block(data: np.ndarray, offsets: np.ndarray, low: int, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, low + n, "left")] - low
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _power_tables(n)
    terms = _VALUES[data]
    terms *= up[:n]
    sums = np.cumsum(terms, dtype=np.uint64)
    return starts, mix((sums[ends] - sums[starts] + terms[starts]) * down[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if size == 0:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    out = words[:count].copy()
    for i in range(1, size):
        out *= _ODD
        out += words[i:count + i]
    return mix(out + np.uint64(size))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes
