"""The words of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a run of characters other than the space and the control characters 9 to
13, with A-Z lower-cased. Texts of any length are read whole; the 8-byte arrays
cover one block of bytes at a time, so memory follows the number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)


def _powers(base: int) -> np.ndarray:
    """base**i modulo 2**64 for every place of a block, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < BLOCK:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    return _tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and its n + 1 text boundaries; a null is an empty text."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words end at text boundaries."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = IS_SPACE[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = True, space
    after = np.empty(len(data) + 1, bool)
    after[-1], after[:-1] = True, space
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges] = True
    after[edges] = True
    return np.flatnonzero(~space & before[:-1]), np.flatnonzero(~space & after[1:]) + 1


def hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [first, last), given in ascending order."""
    power, inverse = _power_tables()
    out = np.empty(len(first), np.uint64)
    long = last - first >= BLOCK // 2
    for i in np.flatnonzero(long):
        out[i] = int.from_bytes(hashlib.blake2b(data[first[i]:last[i]].tobytes(), digest_size=8).digest(), "little")
    short = np.flatnonzero(~long) if long.any() else None
    first, last = (first, last) if short is None else (first[short], last[short])
    found, at = np.empty(len(first), np.uint64), 0
    while at < len(first):
        low = first[at]
        end = max(at + 1, int(np.searchsorted(last, low + BLOCK, "right")))
        part = data[low:last[end - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[:len(part)], out=sums[1:])
        a, b = first[at:end] - low, last[at:end] - low
        found[at:end] = (sums[b] - sums[a]) * inverse[a]
        at = end
    if short is None:
        return mix(found)
    out[short] = mix(found)
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the column, and where each text's words begin (n + 1 places)."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    first, last = spans(data, bounds)
    return hash_spans(data, first, last), np.searchsorted(first, bounds)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text each (one row at least)."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
