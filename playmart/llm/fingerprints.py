"""Near duplicates by SimHash fingerprints that differ in few bits.

A text's fingerprint sums up its word runs in 64 bits. To find fingerprints that
are close without comparing all, a covering code serves as a set of anchors: the
bits are cut into blocks, each with a perfect code, so that every bit string has
one nearest anchor, within the code's covering radius. Two fingerprints at most
two bits apart have a bit string halfway, at most one bit from each, and its
anchor is within the covering radius plus one of both. So each fingerprint is
sent to every anchor within that reach, and fingerprints are compared per anchor.

At an anchor, fingerprints are looked up by the halfway strings that belong to it.
That finds each link without comparing all pairs, and one link per fingerprint and
halfway string is enough to join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import text_bytes
from playmart.operators.components import connected_components
from playmart.session import ensure_checkpoint_dir, use_small_batches

BITS = 64
SEED = 42
_GOLAY = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the perfect code of 23 bits
_HAMMING = 0x13  # x^4 + x + 1 generates the perfect code of 15 bits
_HASHES = 1 << 16  # word runs handled at a time
_NEAR = 1 << 22  # halfway strings handled at a time


def _block(first: int, length: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's perfect code: each bit's part of the syndrome, and per syndrome the bits to flip to the nearest anchor."""
    degree = generator.bit_length() - 1
    parts, value = [], 1
    for _ in range(length):
        parts.append(value)
        value <<= 1
        value ^= generator if value >> degree else 0
    errors = {0: 0}
    for _ in range(radius):
        for syndrome, error in list(errors.items()):
            for bit, part in enumerate(parts):
                errors.setdefault(syndrome ^ part, error ^ (1 << (first + bit)))
    syndromes = np.zeros(BITS, np.uint16)
    syndromes[first : first + length] = parts
    return syndromes, np.array([errors[s] for s in range(1 << degree)], np.uint64)


# The last three bits are their own anchor: the code of all strings, with radius 0.
_BLOCKS = [_block(0, 23, _GOLAY, 3), _block(23, 23, _GOLAY, 3), _block(46, 15, _HAMMING, 1)]
_FLIPS = np.append(np.uint64(0), np.uint64(1) << np.arange(BITS, dtype=np.uint64))


def _syndrome_table(syndromes: np.ndarray) -> np.ndarray:
    """The syndromes of all values of each of the eight bytes."""
    table = np.zeros((8, 256), np.uint16)
    for byte in range(8):
        for bit in range(8):
            table[byte] ^= np.where(np.arange(256) >> bit & 1, syndromes[8 * byte + bit], 0).astype(np.uint16)
    return table


_TABLES = [_syndrome_table(syndromes) for syndromes, _ in _BLOCKS]


def halfway(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per fingerprint, all strings at most one bit away and the anchor nearest to each."""
    near = prints[:, None] ^ _FLIPS
    anchors = near.copy()
    octets = prints.astype("<u8").view(np.uint8).reshape(-1, 8)
    for (syndromes, errors), table in zip(_BLOCKS, _TABLES):
        whole = np.bitwise_xor.reduce(table[np.arange(8), octets], axis=1)
        anchors ^= errors[whole[:, None] ^ np.append(np.uint16(0), syndromes)]
    return near, anchors


def _fingerprint(data: bytes, words: int) -> int:
    parts = data.lower().split()  # on ASCII white space, and lower-cases A-Z only
    if not parts:
        return 0
    size = min(words, len(parts))
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(parts) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(ends), _HASHES):
        run = slice(first, first + _HASHES)
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[run], ends[run])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def simhash(text: str, words: int = 3) -> F.Column:
    """The column's fingerprints, as a long.

    Each run of `words` consecutive words is hashed (a text of fewer words is one
    run), and a bit is set if it is set in more than half of the hashes. Words are
    split at white space, and A-Z count as lower case. Null and empty texts and
    those without words have the fingerprint zero.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts.fill_null("") if texts.null_count else texts)
        found = [_fingerprint(data[a:b].tobytes(), words) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "bigint")(F.col(text))


def _anchors(prints: pa.Array) -> pa.Array:
    """The anchors within reach of each fingerprint."""
    _, anchors = halfway(np.ascontiguousarray(prints.to_numpy(zero_copy_only=False)).view(np.uint64))
    anchors.sort(axis=1)
    new = np.ones(anchors.shape, bool)
    new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
    offsets = np.append(0, np.cumsum(new.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchors[new].view(np.int64)))


def _meet(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a halfway string of their anchor, each to the first of them."""
    crowded = np.zeros(len(anchors) + 1, bool)
    crowded[1:-1] = anchors[1:] == anchors[:-1]
    crowded = crowded[1:] | crowded[:-1]
    anchors, prints = anchors[crowded], prints[crowded]
    shares = -(-len(prints) * len(_FLIPS) // _NEAR)
    for share in range(shares):
        near, at = [], []
        for first in range(0, len(prints), _NEAR // len(_FLIPS)):
            rows = slice(first, first + _NEAR // len(_FLIPS))
            strings, nearest = halfway(prints[rows])
            row, column = np.nonzero((nearest == anchors[rows, None]) & (strings % np.uint64(shares) == share))
            near.append(strings[row, column])
            at.append(row + first)
        near, at = np.concatenate(near), np.concatenate(at)
        order = np.lexsort((at, near))
        near, at = near[order], at[order]
        starts = np.flatnonzero(np.append(True, near[1:] != near[:-1]))
        leader = np.repeat(at[starts], np.diff(np.append(starts, len(near))))
        pairs = np.unique(np.stack([prints[at], prints[leader]], axis=1)[at != leader], axis=0).view(np.int64)
        yield pa.RecordBatch.from_pydict({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order of their anchor; one anchor may run over several batches."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        anchors, prints = (batch[name].to_numpy().view(np.uint64) for name in ("anchor", "print"))
        last = int(np.argmax(anchors == anchors[-1]))
        if last or (held and held[-1][0][-1] != anchors[0]):
            held.append((anchors[:last], prints[:last]))
            yield from _meet(*(np.concatenate(column) for column in zip(*held)))
            held = []
        held.append((anchors[last:], prints[last:]))
    if held:
        yield from _meet(*(np.concatenate(column) for column in zip(*held)))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links `a`, `b` that join all fingerprints at most two bits apart.

    `prints` has one column of longs. Two fingerprints within two bits are linked
    to each other or both to a third one within two bits of either. Nulls have no links.
    """
    name = prints.columns[0]
    return (
        prints.select(F.col(name).alias("print")).where("print is not null").distinct()
        .select("print", F.explode(F.arrow_udf(_anchors, "array<bigint>")("print")).alias("anchor"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "a bigint, b bigint")
    )


def fingerprint_components(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """Each row's `key`, `fingerprint` (16 hexadecimal digits) and `component_id`.

    Texts whose fingerprints differ in at most two bits are linked, and a
    component is named by the smallest key that its links reach. Texts without
    words all have the fingerprint zero and are linked like others. Repeated rows
    are returned as often as they occur; null keys name a component only if it has
    no others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), simhash(text, words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("key").alias("least"))
    found = connected_components(close_fingerprints(prints.select("print")).checkpoint())
    known = prints.join(found, prints["print"] == found["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(named, "component").select("print", "component_id")
    return rows.join(known, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
