"""Patched frame-of-reference coding of whole numbers below 2^32.

Numbers are coded in blocks of BLOCK. A block stores its minimum and, for each
number, the difference from it in a fixed number of bits. That width is what
most of the block needs (the PERCENTILE-th percentile); the high bits of larger
differences are kept in a list of exceptions. Every block can be decoded alone.

A block: minimum (4 bytes), width (1), number of exceptions (2), packed
differences (BLOCK * width / 8), places of the exceptions (2 each) and their
high bits (4 each), all little-endian.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
PERCENTILE = 95
HEAD = 7
GROUP = 64  # blocks decoded at a time: what that takes beside the result doesn't grow with it


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value takes; 0 for 0."""
    return np.frexp(values.astype(np.float64))[1]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values of `width` bits as rows of bytes: 64 values fill `width` 64-bit words."""
    values = values.astype(np.uint64).reshape(len(values), -1, 64)
    words = np.zeros((*values.shape[:2], width), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, :, word] |= values[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= values[:, :, i] >> np.uint64(64 - shift)
    return words.astype("<u8").reshape(len(values), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed).view("<u8").reshape(len(packed), -1, width)
    values = np.zeros((*words.shape[:2], 64), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        values[:, :, i] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).reshape(len(packed), BLOCK)


def encode(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Code the values; returns the blocks and the length of each. The last one is filled up with its last value."""
    count = -(-len(values) // BLOCK)
    if not count:
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(values, (0, count * BLOCK - len(values)), mode="edge").astype(np.uint32).reshape(count, BLOCK)
    least = blocks.min(axis=1)
    above = blocks - least[:, None]
    place = BLOCK * PERCENTILE // 100
    widths = _bits(np.partition(above, place, axis=1)[:, place])
    out: list[bytes] = [b""] * count
    for width in np.unique(widths):
        mine = np.flatnonzero(widths == width)
        low = above[mine] & np.uint32((1 << int(width)) - 1)
        high = above[mine].astype(np.uint64) >> np.uint64(width)
        packed = _pack(low, int(width)) if width else np.zeros((len(mine), 0), np.uint8)
        for i, block in enumerate(mine):
            places = np.flatnonzero(high[i])
            head = np.array([least[block]], "<u4").tobytes() + bytes([width]) + np.array([len(places)], "<u2").tobytes()
            out[block] = b"".join(
                [head, packed[i].tobytes(), places.astype("<u2").tobytes(), high[i][places].astype("<u4").tobytes()]
            )
    return b"".join(out), np.array([len(b) for b in out])


def decode(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The values of the blocks that start at `starts` in `data`."""
    data, starts = np.frombuffer(data, dtype=np.uint8), np.asarray(starts, dtype=np.int64)
    out = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    for first in range(0, len(starts), GROUP):
        out[first : first + GROUP] = _decode(data, starts[first : first + GROUP])
    return out.reshape(-1)


def _decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros((len(starts), BLOCK), dtype=np.uint64)
    heads = data[starts[:, None] + np.arange(HEAD)]
    least = np.ascontiguousarray(heads[:, :4]).view("<u4")[:, 0]
    widths, exceptions = heads[:, 4], np.ascontiguousarray(heads[:, 5:7]).view("<u2")[:, 0]
    for width in np.unique(widths):
        mine = np.flatnonzero(widths == width)
        if width:
            size = BLOCK * int(width) // 8
            out[mine] = _unpack(data[starts[mine][:, None] + HEAD + np.arange(size)], int(width))
    for i in np.flatnonzero(exceptions):
        at, n = starts[i] + HEAD + BLOCK * int(widths[i]) // 8, int(exceptions[i])
        places = data[at : at + 2 * n].view("<u2")
        out[i, places] |= data[at + 2 * n : at + 6 * n].view("<u4").astype(np.uint64) << np.uint64(widths[i])
    return out + least[:, None]
