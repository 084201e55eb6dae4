"""Removal of passages that documents share, on chunks of lines.

Texts are cut into lines, and lines after each sentence. A rolling hash over the
hashes of the last two lines chooses where a chunk ends, so a shared passage is
cut alike wherever it stands, but for its edges: there a chunk may hold lines of
the text around it. Equal chunks are therefore put together first, and then the
single lines of the different chunks, without the white space around them. Both
are grouped on their bytes, so equal hashes alone never remove anything.

A long line without sentences is cut between words, where the bytes before the
gap say so. A passage inside such a line is found from its first such gap to its
last, so a few words may stay at its edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import mix, slices, text_bytes
from playmart.session import stored, use_small_batches

_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20
_LONG_LINE = 256
_WHITE = " \t\r\n"
_DARK, _STOP = np.ones(256, dtype=bool), np.zeros(256, dtype=bool)
_DARK[list(_WHITE.encode())] = False
_STOP[list(b".!?")] = True
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _up_to(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64, kept for the next texts."""
    for base, known in _powers.items():
        if len(known) < n:
            steps = np.full(max(n, _SLICE_BYTES + 1), np.uint64(base))
            steps[0] = 1
            _powers[base] = np.cumprod(steps)
    return [known[:n] for known in _powers.values()]


def _merged(size: int, *places: np.ndarray) -> np.ndarray:
    """All given places from 0 to size, each once and in order."""
    marks = np.zeros(size + 1, dtype=bool)
    for some in places:
        marks[some] = True
    return np.flatnonzero(marks)


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines and sentences end, within the bytes of all texts; every text's end is one."""
    ends = data == 10
    ends[:-1] |= _STOP[data[:-1]] & (data[1:] == 32)
    return _merged(len(data), np.flatnonzero(ends) + 1, offsets[1:])


def _gaps(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where long lines are cut: at about each eighth gap between words, chosen by the 8 bytes before it."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
    long = ends - starts > _LONG_LINE
    starts, ends = starts[long], ends[long]
    dark = np.flatnonzero(_DARK[data]) if len(ends) else ends
    if not len(dark):
        return dark
    first, last = np.searchsorted(dark, starts), np.searchsorted(dark, ends) - 1
    some = first <= last
    first, last = dark[first[some]], dark[last[some]]
    long = last - first >= _LONG_LINE
    first, last = first[long], last[long]
    gaps = np.flatnonzero(data == 32)
    line = np.searchsorted(first, gaps, side="right") - 1
    gaps, line = gaps[line >= 0], line[line >= 0]
    gaps = gaps[(gaps - 8 >= first[line]) & (gaps < last[line])]
    before = np.zeros(len(gaps), np.uint64)
    for back in range(1, 9):
        before = (before << np.uint64(8)) | data[gaps - back]
    return gaps[mix(before) % np.uint64(8) == 0]


def _lists(data: np.ndarray, edges: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each text as the list of its parts between edges."""
    values = pa.Array.from_buffers(
        pa.string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(edges, offsets).astype(np.int32)), values)


def _lines(texts: pa.Array) -> pa.Array:
    """Each text as the list of its lines, which joined give the text."""
    parts = []
    for a, b in slices(texts, _SLICE_BYTES):
        column = texts.slice(a, b - a)
        data, offsets = text_bytes(column.fill_null("") if column.null_count else column)
        ends = _line_ends(data, offsets)
        ends = ends[ends > 0]
        parts.append(_lists(data, _merged(len(data), ends, _gaps(data, ends), offsets), offsets))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def _chunks(texts: pa.Array) -> pa.Array:
    """Each text as the list of its chunks, which joined give the text."""
    parts = []
    for a, b in slices(texts, _SLICE_BYTES):
        column = texts.slice(a, b - a)
        column = column.fill_null("") if column.null_count else column
        data, offsets = text_bytes(column)
        ends = _line_ends(data, offsets)
        ends = ends[ends > 0]
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        with np.errstate(over="ignore"):
            # A polynomial of each line's bytes, from running sums over all of them.
            forth, back = _up_to(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * forth[:-1], out=sums[1:])
            lines = mix((sums[ends] - sums[starts]) * back[starts])
            before = np.zeros_like(lines)
            before[1:] = lines[:-1]
            before[np.searchsorted(starts, offsets[:-1][np.diff(offsets) > 0])] = 0  # a text's first line follows none
            rolling = mix(lines * np.uint64(31) + before)
        edges = _merged(len(data), ends[rolling % np.uint64(3) != 0], offsets)
        parts.append(_lists(data, edges, offsets))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))


def _bare_lines(texts: pa.Array) -> pa.Array:
    """The lines of each text without the white space around them."""
    lines = _lines(texts)
    return pa.ListArray.from_arrays(lines.offsets, pc.ascii_trim(lines.values, characters=_WHITE))


def _between(before: str, removed: str, after: str) -> str:
    """The white space to leave where a passage was, so that the texts around it stay apart."""
    if not before or not after or before[-1] in _WHITE or after[0] in _WHITE:
        return ""
    bare = removed.strip(_WHITE)
    start = removed.index(bare)
    return max(removed[start + len(bare) :], removed[:start], key=lambda gap: (gap.count("\n"), len(gap)))


def _without(least_words: int):
    def clean(raw: bytes, edges: list[int], places: list[int]) -> str:
        kept, upto, run, count = "", 0, [], len(edges) - 1
        part = lambda first, end: raw[edges[first] : edges[end]].decode()
        for place in [*sorted(places), count + 1]:
            if run:
                end = run[-1] + 1
                while end < min(place, count) and not part(end, end + 1).strip(_WHITE):
                    end += 1
                if place != end:
                    # Lines are cut at white space, so their words can be counted together.
                    if len(part(run[0], end).split()) >= least_words:
                        kept += part(upto, run[0])
                        kept += _between(kept, part(run[0], end), part(end, min(end + 1, count)))
                        upto = end
                    run = []
            run.append(place)
        return kept + part(upto, count)

    def without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        """The text without runs of repeated lines of at least least_words words; blank lines don't end a run."""
        lines = _lines(texts)
        data, edges = text_bytes(lines.values)
        data, bounds, out = data.tobytes(), lines.offsets.to_pylist(), []
        places, of = repeated.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *pc.list_value_length(repeated).to_pylist()])
        for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
            mine = edges[first : last + 1].tolist()
            out.append(clean(data, mine, places[of[i] : of[i + 1]].tolist()))
        return pa.array(out, pa.string())

    return F.arrow_udf(without, "string")


def remove_shared_passages(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_words: int = 20
) -> DataFrame:
    """The rows of `docs`, their texts without passages that another document keeps.

    A line that occurs in several documents stays in one of them, the same for
    all lines of a passage that the same documents share. A run of repeated
    lines is removed if it has at least `least_words` words, so common short
    lines stay. Repetition inside one document is left alone, and rows equal in
    key and text count as one document. Null and empty texts stay as they are.
    The lines are compared at once, and their hashes kept in a work folder.
    """
    use_small_batches(docs.sparkSession)
    document = F.xxhash64(F.col(key), F.col(text)).alias("document")
    chunks, lines = F.arrow_udf(_chunks, "array<string>"), F.arrow_udf(_bare_lines, "array<string>")
    # Finding the lines moves all texts twice. That is off the disks before anything else is moved.
    different = stored(
        docs.select(document, F.explode(chunks(F.col(text))).alias("chunk"))
        .groupBy("chunk")
        .agg(F.min("document").alias("first"), F.max("document").alias("last"))
        .select("first", "last", F.explode(lines(F.col("chunk"))).alias("line"))
        .groupBy("line")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(F.xxhash64("line").alias("digest"), F.when(F.col("first") < F.col("last"), F.col("first")).alias("keeper")),
        "different-lines",
    )
    shared = (
        different.groupBy("digest")
        .agg(F.count("*").alias("different"), F.min("keeper").alias("keeper"))
        .where("different = 1 and keeper is not null")
        .select("digest", "keeper")
    )
    repeated = (
        docs.select(document, F.posexplode(lines(F.col(text))).alias("place", "line"))
        .where("line <> ''")
        .select("document", "place", F.xxhash64("line").alias("digest"))
        .join(shared, "digest")
        .where("document <> keeper")
        .groupBy("document")
        .agg(F.collect_set("place").alias("places"))
    )
    rows = docs.select(document, F.struct(*docs.columns).alias("row")).join(repeated, "document", "left")
    touched, whole = F.col("places").isNotNull(), F.col("row")[text]
    clean = _without(least_words)(F.when(touched, whole), F.coalesce("places", F.array().cast("array<int>")))
    columns = {name: F.col("row")[name] for name in docs.columns} | {text: F.when(touched, clean).otherwise(whole)}
    return rows.select(*(column.alias(name) for name, column in columns.items()))
