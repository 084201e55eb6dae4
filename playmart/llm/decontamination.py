"""Benchmark decontamination: find and remove test-set passages in training texts.

Every benchmark text is cut into windows of consecutive words. The windows'
hashes are broadcast and looked up for every word position of every training
text; a hit is then verified on the words themselves. A benchmark of more than
`block_windows` windows is matched in several passes, so that what each task
holds stays bounded.

Words are those of `text_arrays`: lower-cased, without ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import Words, slices
from playmart.session import ensure_checkpoint_dir, use_small_batches

HITS = "struct<n_words:bigint,n_hit:bigint,runs:array<struct<first:int,last:int>>,items:array<string>>"
_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class WindowSet:
    """Benchmark windows: hashes to search by, and the words to verify a hit with."""

    def __init__(self, windows: list[tuple[str, list[str]]]):
        self.items = {text.encode(): items for text, items in windows}
        words = Words(pa.array([text for text, _ in windows], pa.string()))
        hashes, sizes = words.hashes(), np.diff(words.first)
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        for size in np.unique(sizes):
            values, at = words.windows(hashes, int(size))
            whole = np.isin(at, words.first[:-1][sizes == size])
            keys = np.unique(values[whole])
            # A table of the hashes' low bits passes over almost all positions at once.
            bits = max(16, int(np.log2(len(keys))) + 6)
            table = np.zeros(1 << bits, dtype=bool)
            table[keys & np.uint64((1 << bits) - 1)] = True
            self.by_size[int(size)] = (keys, table, (1 << bits) - 1)

    def search(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of each occurrence of a window."""
        hashes = words.hashes()
        for size, (keys, table, mask) in self.by_size.items():
            values, at = words.windows(hashes, size)
            likely = np.flatnonzero(table[values & np.uint64(mask)])
            found = np.minimum(np.searchsorted(keys, values[likely]), len(keys) - 1)
            for i in at[likely[keys[found] == values[likely]]]:
                text = b" ".join(
                    words.data[a:b].tobytes()
                    for a, b in zip(words.starts[i : i + size], words.ends[i : i + size])
                )
                if text in self.items:
                    yield int(i), size, self.items[text]


def _runs(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _scan(column: pa.Array, earlier: pa.Array, windows: WindowSet) -> pa.Array:
    out = []
    for a, b in slices(column):
        words = Words(column.slice(a, b - a))
        hit, items = np.zeros(len(words.starts), dtype=bool), {}
        for row, before in enumerate(earlier.slice(a, b - a).to_pylist()):
            for run in before["runs"] if before else ():
                hit[words.first[row] + run["first"] : words.first[row] + run["last"] + 1] = True
            if before and before["items"]:
                items[row] = set(before["items"])
        for i, size, ids in windows.search(words):
            hit[i : i + size] = True
            items.setdefault(int(np.searchsorted(words.first, i, side="right")) - 1, set()).update(ids)
        total = np.concatenate([[0], np.cumsum(hit)])
        n_hit = total[words.first[1:]] - total[words.first[:-1]]
        for row, n in enumerate(np.diff(words.first)):
            runs = _runs(hit[words.first[row] : words.first[row + 1]]) if n_hit[row] else []
            out.append((int(n), int(n_hit[row]), runs, sorted(items.get(row, ()))))
    columns = zip(*out) if out else ([], [], [], [])
    arrays = [pa.array(list(x), field.type) for x, field in zip(columns, _HITS)]
    return pa.StructArray.from_arrays(arrays, fields=list(_HITS))


def _without_runs(texts: pa.Array, found: pa.Array) -> pa.Array:
    out = []
    for text, hits in zip(texts, found.to_pylist()):
        if not text.is_valid:
            out.append(None)
            continue
        words, kept, at = Words(pa.array([text.as_py()], pa.string())), [], 0
        raw = text.as_py().encode()
        for run in hits["runs"]:
            kept.append(raw[at : words.starts[run["first"]]])
            at = words.ends[run["last"]]
        out.append(b"\n".join([*kept, raw[at:]]).decode())
    return pa.array(out, pa.string())


def _scan_for(shared: Broadcast, cut: bool):
    @F.arrow_udf(HITS[:-1] + ",rest:string>" if cut else HITS)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = _scan(texts, earlier, shared.value)
        if not cut:
            return found
        hit = pc.greater(found.field("n_hit"), 0)
        rest = _without_runs(pc.if_else(hit, texts, pa.scalar(None, texts.type)), found)
        return pa.StructArray.from_arrays([*found.flatten(), rest], names=[*(field.name for field in _HITS), "rest"])

    # Otherwise Spark copies the call into each filter on its result, and every copy takes a Python worker.
    return scan.asNondeterministic()


def _window_texts(size: int):
    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in slices(texts):
            words = Words(texts.slice(a, b - a))
            spelled = [words.data[x:y].tobytes().decode() for x, y in zip(words.starts, words.ends)]
            for first, last in zip(words.first[:-1], words.first[1:]):
                ends = range(min(first + size, last), last + 1) if last > first else ()
                out.append([" ".join(spelled[max(first, e - size) : e]) for e in ends])
        return pa.array(out, pa.list_(pa.string()))

    return windows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_windows: int = 250_000,
    result: str = "contamination",
    cut: bool = False,
) -> DataFrame:
    """Add what each text shares with the benchmark, as a struct column.

    An item's windows are all runs of `window` consecutive words; an item of
    fewer words is one window. The struct holds `n_words`; `n_hit`, the words
    inside any occurrence of a window; `runs`, their ranges as word positions
    from 0; and `items`, the ids (as text, sorted) of the items that occur. With
    `cut` it also holds `rest`, the text with a line break in place of each range,
    or null if there are no hits.

    A null or empty text has no words and no hits. An item without words is
    never found; one without an id marks words but isn't listed. Repeated rows
    are each scanned. A column already named `result` is replaced.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    windows = (
        benchmark.select(
            F.col(item_id).cast("string").alias("item"),
            F.explode(_window_texts(window)(F.col(item_text))).alias("window"),
        )
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )
    blocks = max(1, -(-windows.count() // block_windows))
    if blocks > 1:
        ensure_checkpoint_dir(spark)
    docs = docs.withColumn(result, F.lit(None).cast(HITS))
    for block in range(blocks):
        mine = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(WindowSet([(r[0], list(r[1])) for r in mine.collect()]))
        docs = docs.withColumn(result, _scan_for(shared, cut and block == blocks - 1)(F.col(text), F.col(result)))
        if blocks > 1:
            docs = docs.checkpoint()
    return docs


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", keep_share: float = 0.5, **options
) -> DataFrame:
    """Cut benchmark passages out of the texts; the columns stay those of `docs`.

    A line break takes a passage's place. A text of which less than
    `keep_share` of the words would remain is dropped as a whole. Clean texts,
    null and empty ones included, stay as they are. `options` are those of
    `find_contamination`.
    """
    result = options.setdefault("result", "_contamination")
    found = find_contamination(docs, benchmark, text=text, cut=True, **options)
    n_words, n_hit = F.col(f"{result}.n_words"), F.col(f"{result}.n_hit")
    kept = found.where((n_hit == 0) | (n_words - n_hit >= keep_share * n_words))
    return kept.withColumn(text, F.when(n_hit > 0, F.col(f"{result}.rest")).otherwise(F.col(text))).select(*docs.columns)
