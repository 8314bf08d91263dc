"""Words of Arrow text columns as 64-bit hashes, computed with array
operations over whole batches.

Every function reads whole texts; a null text has no words. Hashes are equal
for equal words in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but digits and letters.
SYMBOLS = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch of texts, in order."""

    hashes: np.ndarray
    bounds: np.ndarray
    """Text i owns words bounds[i] to bounds[i + 1]."""

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n + 1, 1 << 16)
            self.up = np.full(size, _BASE, np.uint64)
            self.down = np.full(size, _INVERSE, np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up[: n + 1], self.down[: n + 1]


_POWERS = _Powers()


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = _POWERS.upto(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text; a longer
    text stands alone."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        if not len(column):
            continue
        ends = _buffers(column)[1][1:]
        start = 0
        while start < len(column):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def hash_words(column: pa.Array, separators: bytes = BLANKS, lower: bool = False, stem: int = 0) -> Words:
    """Hash the words of each text. `lower` folds A-Z only. With `stem`, hash
    only the first so many bytes of each word."""
    raw, ends = _buffers(column)
    if lower:
        raw = _LOWER[raw]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[raw]
    edges = ends[:-1][np.diff(ends) > 0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    closing = edges[1:] - 1
    last[closing] = inside[closing]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    if stem:
        stops = np.minimum(stops, starts + stem)
    sums = _prefix_sums(raw.astype(np.uint64) + np.uint64(1))
    _, down = _POWERS.upto(len(raw))
    hashes = mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, ends))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of `size` words within one text, with the
    index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = _prefix_sums(words.hashes)
    _, down = _POWERS.upto(len(words.hashes))
    hashes = mix((sums[size:] - sums[:n]) * down[:n])
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    starts = np.flatnonzero(np.arange(n) + size <= room)
    return hashes[starts], starts


def distinct(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of text and hash in ascending order, and how often each occurs."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    return owners[first], hashes[first], np.diff(np.append(first, len(order)))
