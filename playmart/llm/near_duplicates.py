"""Similarity self-join of texts on the Jaccard similarity of their word runs.

Candidates come from MinHash banding. In each of several trees, every text has
a signature of the same number of minhashes; texts that agree on all of them
lie in one node. That number follows from the threshold alone: it is the largest,
up to DEPTH, at which a pair at the threshold meets in some tree with the target
probability. Each node's texts are then compared exactly.

Equal texts are compared once, whatever their number. Nodes of more than
`block` texts are compared block by block, each pair of blocks on its own.
What a node gives back are counts and one link per text, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import Words, mix, slices
from playmart.operators.components import connected_components
from playmart.session import ensure_checkpoint_dir, use_small_batches

DEPTH = 12
_SEED = 0x5EED


def matched_depth(trees: int, threshold: float, recall: float) -> int:
    """The longest prefix on which a pair at the threshold agrees in some tree often enough."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def _prefixes(texts: pa.Array, size: int, trees: int, depth: int) -> pa.Array:
    """Per text, the hash of its signature's prefix in each tree; null for a text without words."""
    seeds = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64) + np.uint64(_SEED)) | np.uint64(1)
    parts = []
    for a, b in slices(texts):
        values, first = Words(texts.slice(a, b - a)).shingles(size)
        some = np.flatnonzero(np.diff(first))
        nodes = np.zeros((b - a, trees), dtype=np.uint64)
        if len(some):
            with np.errstate(over="ignore"):
                for tree in range(trees):
                    for level in range(depth):
                        k = 2 * (tree * depth + level)
                        order = values * seeds[k]
                        order ^= order >> np.uint64(31)
                        order *= seeds[k + 1]
                        least = np.minimum.reduceat(order, first[some])
                        nodes[some, tree] = mix(nodes[some, tree] * np.uint64(31) + least)
        worded = np.diff(first) > 0
        offsets = np.concatenate([[0], np.cumsum(worded * trees)]).astype(np.int32)
        parts.append(
            pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(nodes[worded].reshape(-1).view(np.int64)), mask=pa.array(~worded)
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _prefixes_for(size: int, trees: int, depth: int):
    def prefixes(texts: pa.Array) -> pa.Array:
        return _prefixes(texts, size, trees, depth)

    return F.arrow_udf(prefixes, "array<bigint>")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets have in common."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.diag(np.array(sizes, dtype=np.float32))
    upto = int(column.max()) + 1 if len(column) else 0
    for first in range(0, upto, 4096):  # a bounded piece of the member table at a time
        mine = (column >= first) & (column < first + 4096)
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[row[mine], column[mine] - first] = 1
        part = table @ table.T
        np.fill_diagonal(part, 0)
        shared += part
    return shared


def _links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    shared = _shared(sets)
    # A similarity of exactly the threshold counts, whatever its rounding.
    linked = shared >= (threshold - 1e-9) * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, False)
    return linked


def _leaders(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's connected component."""
    label = np.arange(len(linked))
    while True:
        best = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        best = best[best]
        if (best == label).all():
            return label
        label = best


def _compare_groups(table: pa.Table, size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each run of rows with the same `part`."""
    part = table["part"].to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
    texts = table["text"].combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    sets: list[np.ndarray] = []
    for a, b in slices(texts):
        values, first = Words(texts.slice(a, b - a)).shingles(size)
        sets += [np.unique(values[x:y]) for x, y in zip(first[:-1], first[1:])]
    copies, tree, side = (table[c].to_numpy() for c in ("copies", "tree", "side"))
    nodes = table["nodes"].combine_chunks()
    nodes = nodes.chunk(0) if isinstance(nodes, pa.ChunkedArray) else nodes
    nodes = nodes.flatten().to_numpy().reshape(len(part), -1)
    rows, links, leaders = [], [], []
    for a, b in zip(edges[:-1], edges[1:]):
        linked = _links(sets[a:b], threshold)
        if side[a] >= 0:  # two blocks: only pairs across them
            linked &= side[a:b, None] != side[None, a:b]
        for earlier in range(tree[a]):  # pairs that met in an earlier tree are compared there
            linked &= nodes[a:b, earlier, None] != nodes[None, a:b, earlier]
        some = np.flatnonzero(linked.any(axis=1))
        rows.append(a + some)
        links.append((linked @ copies[a:b])[some])
        leaders.append(a + _leaders(linked)[some])
    keys = table["text_key"].combine_chunks()
    take = lambda at: keys.take(pa.array(np.concatenate(at)))
    out = [take(rows), pa.array(np.concatenate(links).astype(np.int64)), take(leaders)]
    out = [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in out]
    yield from pa.table(out, names=["text_key", "links", "leader"]).to_batches()


def _compare(size: int, threshold: float):
    """Rows arrive in order of `part`; one part may run over several batches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            part = batch["part"].to_numpy()
            last = int(np.searchsorted(part, part[-1]))
            if last or (held and held[-1]["part"][-1].as_py() != part[0]):
                yield from _compare_groups(pa.Table.from_batches([*held, batch.slice(0, last)]), size, threshold)
                held = []
            held.append(batch.slice(last))
        if held:
            yield from _compare_groups(pa.Table.from_batches(held), size, threshold)

    return compare


def _digest(text: Column) -> Column:
    return F.unhex(F.coalesce(F.md5(text), F.lit("")))


def similar_texts(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    trees: int = 24,
    block: int = 512,
) -> DataFrame:
    """One row per row of `docs`: `key`, `text_key`, `class_id`, `n_links`, `is_first`.

    Two texts are linked if the sets of their runs of `words` consecutive words
    have a Jaccard similarity of `threshold` or more; a text of fewer words has
    one run. `n_links` counts the other rows with a linked or equal text.
    Rows connected by links form a class, named by its smallest key; `text_key`
    is a digest of the text, and `is_first` marks the row with the smallest key
    (of equal keys, the smallest digest). A link at the threshold is found with probability
    `recall`, a closer one with more; what is found is exact.

    A null text or one without words is linked to nothing and is a class of its
    own. Repeated rows are copies of each other, and are marked alike. Null keys
    name a class only if it has no others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    depth = matched_depth(trees, threshold, recall)
    text_key = _digest(F.col(text))
    rows = docs.select(
        F.col(key).alias("key"), text_key.alias("text_key"), _prefixes_for(words, trees, depth)(F.col(text)).alias("nodes")
    ).checkpoint()
    texts = (
        rows.where("nodes is not null")
        .groupBy("text_key", "nodes")
        .agg(F.count("*").alias("copies"), F.min("key").alias("first_key"))
    )

    # Nodes in which different texts meet. Of nodes with the same texts, the first tree's is enough.
    members = texts.select("text_key", F.posexplode("nodes").alias("tree", "node"))
    shared = (
        members.groupBy("node")
        .agg(
            F.count("*").alias("n"),
            F.min("tree").alias("tree"),
            *(F.bit_xor(F.xxhash64(F.lit(i), "text_key")).alias(f"x{i}") for i in (0, 1)),
        )
        .where("n > 1")
        .groupBy("n", "x0", "x1")
        .agg(F.min(F.struct("tree", "node")).alias("first"))
        .select("n", "first.*")
    )
    blocks = F.ceil(F.col("n") / block).cast("int")
    placed = (
        members.select("text_key", "node")
        .join(shared, "node")
        .withColumn("own", F.pmod(F.xxhash64("text_key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("part", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))
        .select("text_key", "tree", "side", "part")
        .join(texts.select("text_key", "copies", "nodes"), "text_key")
        .checkpoint()
    )
    wanted = (
        docs.select(text_key.alias("text_key"), F.col(text).alias("text"))
        .join(placed.select("text_key").distinct(), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
    )
    found = (
        placed.join(wanted, "text_key")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_compare(words, threshold), "text_key binary, links bigint, leader binary")
        .checkpoint()
    )

    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("text_key", "leader")).withColumnRenamed("node", "text_key")
    known = (
        texts.join(links, "text_key", "left")
        .join(classes, "text_key", "left")
        .select(
            "text_key",
            "first_key",
            F.coalesce("component", "text_key").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    first = F.min(F.struct(F.col("first_key").isNull().alias("unnamed"), "first_key", "text_key"))
    known = known.join(known.groupBy("component").agg(first.alias("first")), "component").select(
        "text_key", "n_links", "first.first_key", F.col("first.text_key").alias("first_text")
    )
    alone = F.col("n_links").isNull()
    return rows.join(known, "text_key", "left").select(
        F.col("key").alias(key),
        "text_key",
        F.when(alone, F.col("key")).otherwise(F.col("first_key")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | (F.col("key").eqNullSafe(F.col("first_key")) & (F.col("text_key") == F.col("first_text")))).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of `docs` with one row left of each class of `similar_texts`.

    That is the row with the smallest key, or one of those rows if it is
    repeated. Texts without words all stay. `options` are those of `similar_texts`.
    """
    found = similar_texts(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), key="key", **options)
    kept = (
        found.where("is_first")
        .groupBy("key", "text_key")
        .agg(((F.count("*") > 1) & (F.max("n_links") > 0)).alias("repeated"))
        .checkpoint()
    )
    here = docs[key].eqNullSafe(kept["key"]) & (_digest(docs[text]) == kept["text_key"])
    once = docs.join(kept.where("not repeated"), here, "left_semi")
    if kept.where("repeated").isEmpty():
        return once
    return once.union(docs.join(kept.where("repeated"), here, "left_semi").dropDuplicates([key, text]))
