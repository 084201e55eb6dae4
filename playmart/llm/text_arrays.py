"""Words and word windows of whole text columns, computed on Arrow buffers with numpy.

A word is a run of digits, letters a-z and non-ASCII characters after A-Z are
lower-cased. All other ASCII characters separate words. UTF-8 stores non-ASCII
characters in bytes of 128 and up, so words can be found byte by byte, for all
texts of a batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _hash_long(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) of at most max_bytes of text, or of one longer text."""
    offsets = byte_offsets(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def byte_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind) if column.buffers()[1] else np.zeros(1, kind)
    return offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more entry: the end)."""
    offsets = byte_offsets(column)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a text column: a null or empty text has none.

    starts, ends  byte range of each word within the column's bytes
    first         index of each text's first word (one more entry: the number of words)
    """

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = column.fill_null("")
        data, self.offsets = text_bytes(column)
        self.data = _LOWER[data]
        inside = _IS_WORD[self.data]
        padded = np.zeros(len(inside) + 1, dtype=bool)
        padded[1:] = inside
        begins = inside & ~padded[:-1]
        padded[:-1], padded[-1] = inside, False
        stops = inside & ~padded[1:]
        # A word never runs on from one text into the next.
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[edges] = inside[edges]
        edges = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        stops[edges] = inside[edges]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        # A polynomial in the word's bytes: one pass per position, over the words that reach it.
        total = np.zeros(len(self.starts), np.uint64)
        lengths = self.ends - self.starts
        common = int(min(lengths.max(), 24))
        base, power = np.uint64(_BYTE_BASE), np.uint64(1)
        live = np.arange(len(self.starts))
        with np.errstate(over="ignore"):
            for k in range(common):
                live = live[lengths[live] > k] if k else live
                total[live] += (self.data[self.starts[live] + k].astype(np.uint64) + np.uint64(1)) * power
                power = power * base
            for i in np.flatnonzero(lengths > common):
                rest = self.data[self.starts[i] + common : self.ends[i]].tobytes()
                total[i] += np.uint64(_hash_long(rest)) * power
        return mix(total)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words within one text, and each run's first word."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(count, np.uint64)
        base = np.uint64(_WORD_BASE)
        with np.errstate(over="ignore"):
            for k in range(size):
                total = total * base + hashes[k : k + count]
        inside = np.ones(count, dtype=bool)
        for back in range(1, size):  # runs that would cross into the next text
            at = self.first[1:-1] - back
            inside[at[(at >= 0) & (at < count)]] = False
        at = np.flatnonzero(inside)
        return mix(total[at]), at

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of `size` words, and where each text's start.

        A text of fewer words, but not none, has one run: all its words.
        """
        hashes = self.hashes()
        values, at = self.windows(hashes, size)
        counts = np.diff(self.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            whole = np.array(
                [_hash_long(hashes[self.first[i] : self.first[i + 1]].tobytes()) for i in short], dtype=np.uint64
            )
            place = np.searchsorted(at, self.first[short])
            values, at = np.insert(values, place, whole), np.insert(at, place, self.first[short])
        return values, np.searchsorted(at, self.first)
