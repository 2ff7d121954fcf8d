"""Hashes of all windows of a sequence, and what repeats among documents, on whole arrays at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BREAKS = b"\t\n\v\f\r "
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True
# A-Z to a-z, all other bytes to themselves.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# A random number for each byte, so that similar texts do not get similar hashes.
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
UNKNOWN_ID = np.iinfo(np.int64).max  # a NULL id ranks behind all others


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(20, int(size).bit_length()))
    return up[:size], down[:size]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits, in place, so that any part of a hash can serve as a key."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


class Hashes:
    """Hashes of any stretches of a sequence of numbers; equal stretches have equal hashes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` numbers from each position on, as far as there are as many."""
        n = max(len(self.sums) - size, 0)
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n else np.zeros(0, np.uint64)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """The texts of a group of documents as one array of bytes."""

    def __init__(self, table: pa.Table, lower: bool = False):
        texts = table.column("text").combine_chunks().cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.offsets = offsets - offsets[0]
        ids = table.column("doc_id")
        self.doc_ids = ids
        self.ids = ids.fill_null(UNKNOWN_ID).to_numpy().astype(np.int64)

    def __len__(self) -> int:
        return len(self.ids)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, and the number of words before each document and after the last."""
        inside = ~IS_BREAK[self.data]
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        first = self.offsets[:-1][self.offsets[:-1] < len(inside)]
        before[first] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        last = self.offsets[1:][self.offsets[1:] > 0] - 1
        after[last] = False
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = Hashes(BYTE_CODES[self.data]).stretches(starts, ends)
        return hashes, np.searchsorted(starts, self.offsets)


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` from each position on lies within one document."""
    n = int(offsets[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    edges = np.zeros(n + 1, np.int32)
    lengths = np.diff(offsets)
    long = lengths >= size
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - size + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def covered(starts: np.ndarray, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a stretch from one of ``starts`` on."""
    edges = np.zeros(total + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    return np.cumsum(edges[:-1]) > 0


def first_of_each(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, the smallest id of each, and where each stands first."""
    if not len(keys):
        return keys, ids, np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], np.minimum.reduceat(ids[order], first), order[first]


def found_in(keys: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which keys occur in ``ascending``."""
    if not len(ascending):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(ascending, keys), len(ascending) - 1)
    return ascending[at] == keys
