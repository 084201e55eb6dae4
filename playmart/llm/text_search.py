"""Exact top-k search by BM25 over an index kept in shards.

A shard holds, for each word, the texts with it. The weights of its most common
words, which make up most of the entries, also stand in a table of all texts, with
the highest weight in each block of texts. The other words are added up entry by
entry. With what the common words reach at most in a text's block, this tells which
texts can be among the k best so far, and only those are scored in full (block-max
WAND). Many queries are handled at once, so a query costs little beyond its sums.
Word and text counts are those of the whole corpus, so the best texts of all shards
can be merged into the exact result.

A task searches several shards with one batch of queries, and what it has found
in one lets it leave out more in the next. Shards and batches lie in files of
bounded parts in a shared folder.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.folders import open_folder
from playmart.llm.text_arrays import Words, slices
from playmart.session import new_work_dir, use_small_batches

K1, B = 1.2, 0.75
BLOCK = 16
SHARD_BYTES = 16 << 20
SHARDS_PER_TASK = 8
# Common words are in more than one of so many texts; their table has a bounded number of cells.
COMMON = 16
TABLE_CELLS = 1 << 22
# Texts and entries that are added up at a time.
STEP = 1 << 20
# Single texts are looked up if fewer than one of so many are possible; else the whole table is multiplied.
FEW = 128
# Sums in another order differ in their last digits: scores that agree in so many decimals are equal.
DECIMALS = 6
FOUND = "query_id bigint, doc_id bigint, score double"


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different words: (text, word hash, times), and the texts' lengths."""
    found, sizes = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], [np.zeros(0, np.int64)]
    for a, b in slices(texts):
        words = Words(texts.slice(a, b - a))
        hashes, length = words.hashes(), np.diff(words.first)
        text = np.repeat(np.arange(a, b), length)
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
        found.append((text[new], hashes[new], np.diff(np.append(new, len(text)))))
        sizes.append(length)
    return (*(np.concatenate(x) for x in zip(*found)), np.concatenate(sizes))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least SHARD_BYTES, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _pack(keys: pa.Array, texts: pa.Array) -> tuple[bytes, int]:
    """A shard as a NumPy archive, and its number of words."""
    text, hashes, times, lengths = _count_words(texts)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    # Texts with the same most frequent word stand together, so that blocks differ from each other.
    top = np.full(len(keys), -1)
    by_times = np.argsort(times, kind="stable")
    top[text[by_times]] = word[by_times]
    order = np.lexsort((lengths, top))
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    text = place[text]
    by_word = np.lexsort((text, word))
    small = lambda values: values.astype(np.min_scalar_type(int(values.max(initial=0))))
    file = io.BytesIO()
    np.savez(
        file, keys=keys.fill_null(0).to_numpy()[order], has_key=keys.is_valid().to_numpy(zero_copy_only=False)[order],
        lengths=lengths[order], vocabulary=vocabulary, n_texts=np.bincount(word, minlength=len(vocabulary)),
        text=small(text[by_word]), times=small(times[by_word]),
    )
    return file.getvalue(), int(lengths.sum())


def _index(folder: str):
    """Write a task's texts as shards to one file, and list them."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, start = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.shards", 0
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in _gathered(batches):
                for a, b in slices(batch["text"], SHARD_BYTES):
                    data, words = _pack(batch["key"].slice(a, b - a), batch["text"].slice(a, b - a))
                    out.write(data)
                    yield pa.RecordBatch.from_pydict(
                        {"file": [name], "start": [start], "length": [len(data)], "n": [b - a], "words": [words]}
                    )
                    start += len(data)

    return index


def _read(folder: str, shard: dict) -> np.lib.npyio.NpzFile:
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{shard['file']}") as file:
        file.seek(shard["start"])
        return np.load(io.BytesIO(file.read(shard["length"])))


def _frequencies(folder: str):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                parts = _read(folder, shard)
                yield pa.RecordBatch.from_pydict({"word": parts["vocabulary"].view(np.int64), "n": parts["n_texts"]})

    return frequencies


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, hashes, _, _ = _count_words(batch["text"])
        yield pa.RecordBatch.from_pydict({"query_id": batch["key"].take(pa.array(text)), "word": hashes.view(np.int64)})


class Shard:
    """An index shard, ready to be searched."""

    def __init__(self, parts, mean_length: float):
        self.keys, self.has_key, self.vocabulary = parts["keys"], parts["has_key"], parts["vocabulary"]
        self.text, self.sizes = parts["text"].astype(np.int64), parts["n_texts"]
        self.starts = np.cumsum(self.sizes) - self.sizes
        times, length = parts["times"].astype(np.float64), parts["lengths"] / max(mean_length, 1e-9)
        self.weight = times * (K1 + 1) / (times + (K1 * (1 - B + B * length))[self.text])
        # The most common words' weights as a table of all texts, with the highest weight in each block of texts.
        n = len(self.keys)
        common = np.flatnonzero(self.sizes > n / COMMON)
        common = common[np.argsort(-self.sizes[common], kind="stable")][: TABLE_CELLS // max(n, 1)]
        self.column = np.full(len(self.vocabulary), -1)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((n, len(common)))
        entries = _ranges(self.starts[common], self.sizes[common])
        self.table[self.text[entries], np.repeat(np.arange(len(common)), self.sizes[common])] = self.weight[entries]
        self.block_top = np.maximum.reduceat(self.table, np.arange(0, n, BLOCK)) if n else self.table

    def search(
        self, first: np.ndarray, words: np.ndarray, rarity: np.ndarray, k: int, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, positions and scores of texts, among them each query's k best that score its `least` or more.

        The words of query i are those from first[i] to first[i + 1]."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
            here = np.flatnonzero(self.vocabulary[at] == words)
            query, at, rarity = np.repeat(np.arange(len(first) - 1), np.diff(first))[here], at[here], rarity[here]
            rare = self.column[at] < 0
            # As many queries at a time as have a bounded number of texts and entries to add up.
            work = len(self.keys) + np.bincount(query[rare], self.sizes[at[rare]], minlength=len(first) - 1)
            starts = _changes(np.cumsum(work) // STEP)
            for a, b in zip(starts, np.append(starts[1:], len(work))):
                mine = slice(*np.searchsorted(query, (a, b)))
                asked, text, score = self._search(query[mine] - a, at[mine], rarity[mine], k, least[a:b])
                found.append((asked + a, text, score))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _search(self, query: np.ndarray, at: np.ndarray, rarity: np.ndarray, k: int, least: np.ndarray):
        n, column = len(self.keys), self.column[at]
        common, rare = column >= 0, column < 0
        sizes = self.sizes[at[rare]]
        entries = _ranges(self.starts[at[rare]], sizes)
        place = np.repeat(query[rare] * n, sizes) + self.text[entries]
        scores = np.bincount(place, self.weight[entries] * np.repeat(rarity[rare], sizes), minlength=len(least) * n)
        scores = scores.astype(np.float64, copy=False).reshape(len(least), n)  # whole numbers if there is no entry
        asked = np.zeros((len(least), self.table.shape[1]))
        asked[query[common], column[common]] = rarity[common]
        # Only texts whose block allows a score high enough are scored in full.
        bound = np.repeat(asked @ self.block_top.T, BLOCK, axis=1)[:, :n]
        possible = scores + bound >= least[:, None]
        if np.count_nonzero(possible) * FEW < possible.size:
            who, text = np.nonzero(possible)
            score = scores[who, text] + np.einsum("ij,ij->i", asked[who], self.table[text])
        else:
            scores += asked @ self.table.T
            if n > k:
                least = np.maximum(least, np.partition(scores, n - k, axis=1)[:, n - k] - 10.0**-DECIMALS)
            who, text = np.nonzero(scores >= least[:, None])
            score = scores[who, text]
        good = (score > 0) & (score >= least[who])
        return who[good], text[good], score[good]


def _search(index: str, queries: str, mean_length: float, k: int):
    def search_shards(shards: list[dict], first: np.ndarray, words: np.ndarray, rarity: np.ndarray) -> list[np.ndarray]:
        """The k best texts of some shards for each query: query, score, has_key, key."""
        best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool), np.zeros(0, np.int64)]
        least = np.zeros(len(first) - 1)
        for parts in shards:
            shard = Shard(_read(index, parts), mean_length)
            query, texts, score = shard.search(first, words, rarity, k, least)
            new = [query, score, shard.has_key[texts], shard.keys[texts]]
            query, score, has_key, key = (np.concatenate(x) for x in zip(best, new))
            order = np.lexsort((key, has_key, -score.round(DECIMALS), query))
            starts = _changes(query[order])
            rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
            best = [x[order[rank < k]] for x in (query, score, has_key, key)]
            last = order[rank == k - 1]
            least[query[last]] = score[last] * (1 - 1e-9) - 10.0**-DECIMALS
        return best

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(queries)
        for batch in batches:
            for task in batch.to_pylist():
                part = f"{path}/batch={task['batch']}"
                if system.get_file_info(part).type == FileType.NotFound:  # no query fell into this batch
                    continue
                asked = pq.read_table(
                    part, columns=["query_id", "word", "rarity"], filesystem=system, partitioning=None
                ).sort_by([("query_id", "ascending"), ("word", "ascending")])
                ids, first = np.unique(asked["query_id"].to_numpy(), return_index=True)
                words = np.ascontiguousarray(asked["word"].to_numpy()).view(np.uint64)
                query, score, has_key, key = search_shards(
                    task["shards"], np.append(first, len(words)), words, asked["rarity"].to_numpy()
                )
                yield pa.RecordBatch.from_pydict({"query_id": ids[query], "doc_id": pa.array(key, mask=~has_key), "score": score})

    return search


def search(
    docs: DataFrame, queries: DataFrame, *, k: int = 10, key: str = "doc_id", text: str = "text", batch_words: int = 1 << 20
) -> DataFrame:
    """The k texts of `docs` that match each text of `queries` best: `query_id`, `rank`, `doc_id`, `score`.

    Both tables have the columns `key` (a whole number) and `text`. A query is
    the set of its words; texts that share none are not returned, so a null or
    empty query finds nothing. Scores equal to six decimals are ranked by key.
    Queries without a key are left out, and queries with the same key are one. A
    repeated row of `docs` is found as often as it occurs. Queries are searched
    in batches of about `batch_words` words.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    named = [F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")]
    folder = new_work_dir(spark, "search")
    system, path = open_folder(f"{folder}/shards")
    system.create_dir(path, recursive=True)
    docs.select(*named).mapInArrow(
        _index(f"{folder}/shards"), "file string, start bigint, length bigint, n bigint, words bigint"
    ).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    shards, n, words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    tasks = -(-shards // SHARDS_PER_TASK) or 1
    times = (
        index.select("file", "start", "length").repartition(tasks)
        .mapInArrow(_frequencies(f"{folder}/shards"), "word bigint, n bigint")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )
    rarity = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    (
        queries.select(*named).where("key is not null")
        .mapInArrow(_query_words, "query_id bigint, word bigint")
        .distinct()
        .join(times.hint("merge"), "word")  # both grow with the corpus
        .select("query_id", "word", rarity.alias("rarity"))
        .write.parquet(f"{folder}/asked")
    )
    asked = spark.read.parquet(f"{folder}/asked")
    batches = -(-asked.count() // batch_words)
    number = F.pmod(F.xxhash64("query_id"), F.lit(max(batches, 1)))
    asked = asked.withColumn("batch", number)
    asked.repartition("batch", F.pmod("word", F.lit(8))).write.partitionBy("batch").parquet(f"{folder}/batches")
    found = (
        index.groupBy(F.pmod(F.xxhash64("file", "start"), F.lit(tasks)))
        .agg(F.collect_list(F.struct("file", "start", "length")).alias("shards"))
        .select("shards", F.explode(F.sequence(F.lit(0), F.lit(max(batches, 1) - 1))).alias("batch"))
        .repartition(tasks * max(batches, 1))
        .mapInArrow(_search(f"{folder}/shards", f"{folder}/batches", words / max(n, 1), k), FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DECIMALS)), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )
