"""Words of whole texts as numpy arrays: positions, owners and 64-bit hashes.

Text columns reach Python as Arrow batches. Everything here works on the bytes of a whole batch at
once, so no Python object is made per word. Batches are cut into slices of a bounded number of
bytes first (a single longer text stays whole), which bounds memory however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
SLICE_ROWS = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_211_213).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(members: Iterable[int]) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Everything but space and the control characters tab to carriage return.
NOT_BLANK = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Digits, lower-case letters and every character beyond ASCII (apply after lower-casing).
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that nearby values get unrelated results."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in ascending order; for many keys, sorting beats numpy's hash table."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where an equal key stands earlier in the array."""
    again = np.ones(len(keys), dtype=bool)
    if len(keys):
        order = np.argsort(keys)
        new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
        again[np.minimum.reduceat(order, np.flatnonzero(new))] = False
    return again


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def until(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            k = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, k, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, k, 1 << 64))])
        return cls.up[:n], cls.down[:n]


class Words:
    """All words of an Arrow string array, in order.

    ``data`` holds the (lower-cased) bytes of all texts; word i is ``data[start[i]:end[i]]`` and
    belongs to text ``owner[i]``; ``first[d]:first[d + 1]`` are the words of text d. A null text
    has no words.
    """

    def __init__(self, texts: pa.Array, members: np.ndarray = NOT_BLANK, lower: bool = False):
        texts = texts.cast(pa.large_string())
        texts = pc.fill_null(texts, "") if texts.null_count else texts
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw and len(texts) else np.empty(0, np.uint8)
        offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
        if lower:
            data = _LOWER[data]
        inside = members[data]
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        before[edges] = False
        after[edges - 1] = False
        self.data = data
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self), dtype=np.uint64)
        i = 0
        while i < len(out):
            # Blocks of words that span about 256 KiB keep the helper arrays small.
            j = max(i + 1, int(np.searchsorted(self.end, self.start[i] + (1 << 18))))
            base, stop = self.start[i], self.end[j - 1]
            up, down = _Powers.until(stop - base + 1)
            total = np.zeros(stop - base + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[base:stop]] * up[:-1], out=total[1:])
            start, end = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = mix((total[end] - total[start]) * down[start])
            i = j
        return out


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(total)


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive bytes; empty if there are fewer."""
    out = np.empty(max(0, len(data) - length + 1), dtype=np.uint64)
    for i in range(0, len(out), 1 << 17):
        part = data[i : i + (1 << 17) + length - 1]
        up, down = _Powers.until(len(part))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[part] * up)])
        out[i : i + (1 << 17)] = mix((total[length:] - total[:-length]) * down[: len(part) - length + 1])
    return out


def slices(batches: Iterable[pa.RecordBatch], *columns: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``columns`` hold about ``most`` bytes at a time, in at most SLICE_ROWS rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), dtype=np.int64) for c in columns)
        part = np.cumsum(sizes) // most + np.arange(batch.num_rows) // SLICE_ROWS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
