"""Hard negatives: vectors with another label that score nearly as high as an anchor's positives.

All vectors are written to Parquet files in the order of their label and of a
Hilbert curve through their space, so a row group holds vectors that lie close to
each other. The files' own statistics give each row group's least and greatest
value per dimension. From these, interval arithmetic bounds the scores that an
anchor can reach in a row group, and only row groups are read that can hold one of
its positives, or a negative in the window below one of its positives' scores.

Anchors are handled in batches, each against a few files at a time. What leaves a
task are the best few of every window.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.folders import open_folder
from playmart.session import new_work_dir

CURVE_BITS = 4
FILE_ROWS = 8192
GROUP_ROWS = 1024
BATCH_ROWS = 256
FILES_PER_TASK = 8
_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each point's place on a Hilbert curve, as bytes that sort like it.

    `points` holds whole numbers below 2^bits, a row for each point.
    """
    x = np.array(points.T, np.uint32)
    for level in reversed(range(1, bits)):  # undo the turns of the coarser cubes
        half, below = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in x:
            swap = np.where(axis & half, 0, (x[0] ^ axis) & below).astype(np.uint32)
            x[0] ^= np.where(axis & half, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint32)
    for level in range(1, bits):
        turn ^= np.where(x[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= turn
    levels = [x.T >> np.uint32(level) & np.uint32(1) for level in reversed(range(bits))]
    return np.packbits(np.concatenate(levels, axis=1).astype(bool), axis=1)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def _curve(least: int, greatest: int, width: int):
    def place(vectors: pa.Array) -> pa.Array:
        points = _matrix(vectors, width).astype(np.float64)
        points = (points - least) * ((1 << CURVE_BITS) / (greatest - least + 1))
        keys = hilbert_keys(np.clip(points, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
        return pa.array([key.tobytes() for key in keys], pa.binary())

    return F.arrow_udf(place, "binary")


def _write(folder: str, width: int):
    """Write each task's rows to a file of its own, and name it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        held: list[pa.Table] = []

        def put(least: int) -> None:
            nonlocal writer
            rows = pa.concat_tables(held)
            upto = len(rows) // least * least
            if upto:
                writer = writer or pq.ParquetWriter(f"{path}/{name}", rows.schema, filesystem=system)
                writer.write_table(rows.slice(0, upto), row_group_size=GROUP_ROWS)
            held[:] = [rows.slice(upto)]

        for batch in batches:
            matrix = _matrix(batch["vector"], width)
            held.append(
                pa.table({"id": batch["id"], "label": batch["label"]} | {f"v{i}": matrix[:, i].copy() for i in range(width)})
            )
            put(GROUP_ROWS)
        if held:
            put(1)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "place": [TaskContext.get().partitionId()]})

    return write


def _values(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors, in order of the ids."""
    table = table.sort_by("id")
    ids, labels, *values = (column.to_numpy() for column in table.columns)
    return ids, labels, np.stack(values, axis=1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of a with all of b, exact as long as they fit in 64 bits."""
    most = np.abs(a).max(axis=0, initial=0).astype(float) @ np.abs(b).max(axis=0, initial=0).astype(float)
    if most < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class _File:
    """A file of vectors, read one row group at a time."""

    def __init__(self, path: str, system):
        self.file = pq.ParquetFile(system.open_input_file(path))
        meta = self.file.metadata
        bounds = [
            [(s.min, s.max) for s in (meta.row_group(g).column(c).statistics for c in range(1, meta.num_columns))]
            for g in range(meta.num_row_groups)
        ]
        bounds = np.array(bounds, np.int64)
        self.labels, self.least, self.most = bounds[:, 0], bounds[:, 1:, 0], bounds[:, 1:, 1]

    def reach(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest scores possible for each anchor in each row group."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return _scores(up, self.least) + _scores(down, self.most), _scores(up, self.most) + _scores(down, self.least)


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's k highest values; of equal ones, the first."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > least, scores == least
    chosen = above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= k - above.sum(axis=1)[:, None]))
    return np.nonzero(chosen)[1].reshape(len(scores), k)


class Windows:
    """The k best vectors whose scores with an anchor lie in a window, for many windows."""

    def __init__(self, anchors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.vectors = anchors
        self.owner, self.low, self.high, self.k, self.same_label = owner, low, high, k, same_label
        self.score = np.full((len(owner), k), _NONE)
        self.id = np.zeros((len(owner), k), np.int64)
        self.groups_read = 0

    def search(self, file: _File) -> None:
        lowest, highest = file.reach(self.vectors)
        for group in np.argsort(-highest.max(axis=0)):
            first, last = file.labels[group]
            label = self.labels[self.owner]
            possible = (first <= label) & (label <= last) if self.same_label else (first != label) | (last != label)
            least = np.maximum(self.low, self.score[:, -1])
            possible &= (highest[self.owner, group] >= least) & (lowest[self.owner, group] <= self.high)
            windows = np.flatnonzero(possible)
            if len(windows):
                self.groups_read += 1
                self._add(windows, least[windows], *_values(file.file.read_row_group(int(group))))

    def _add(self, windows: np.ndarray, least: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, row = np.unique(self.owner[windows], return_inverse=True)
        scores = _scores(self.vectors[anchors], vectors)
        usable = (self.labels[anchors, None] == labels) == self.same_label
        scores[~usable | (self.ids[anchors, None] == ids)] = _NONE
        scores = scores[row]
        scores[(scores < least[:, None]) | (scores > self.high[windows, None])] = _NONE
        some = np.flatnonzero((scores > _NONE).any(axis=1))
        windows, scores = windows[some], scores[some]
        columns = _top(scores, self.k)
        score = np.concatenate([self.score[windows], np.take_along_axis(scores, columns, axis=1)], axis=1)
        found = np.concatenate([self.id[windows], ids[columns]], axis=1)
        order = np.lexsort((found, ~score), axis=1)[:, : self.k]
        self.score[windows] = np.take_along_axis(score, order, axis=1)
        self.id[windows] = np.take_along_axis(found, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, id and score of all that was found."""
        window, column = np.nonzero(self.score > _NONE)
        return window, self.id[window, column], self.score[window, column]


def _anchors(system, path: str, task: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tables = [pq.read_table(f"{path}/anchors/{name}", filesystem=system, partitioning=None) for name in task["anchors"]]
    return _values(pa.concat_tables(tables))


def _positives(folder: str, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for task in (task for batch in batches for task in batch.to_pylist()):
            anchors = _anchors(system, path, task)
            n = len(anchors[0])
            windows = Windows(anchors, np.arange(n), np.full(n, _NONE + 1), np.full(n, _MOST), k, same_label=True)
            for name in task["files"]:
                windows.search(_File(f"{path}/vectors/{name}", system))
            window, found, score = windows.found()
            yield pa.RecordBatch.from_pydict(
                {"batch": [task["batch"]] * len(found), "anchor_id": anchors[0][window], "positive_id": found, "positive_score": score}
            )

    return search


def _negatives(folder: str, k: int, percent: tuple[int, int]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for task in (task for batch in batches for task in batch.to_pylist()):
            anchors = _anchors(system, path, task)
            asked = {name: np.array([p[name] for p in task["positives"]], np.int64) for name in task["positives"][0]}
            whole, rest = np.divmod(asked["positive_score"], 100)
            low, high = percent[0] * whole - (-percent[0] * rest // 100), percent[1] * whole + percent[1] * rest // 100
            windows = Windows(anchors, np.searchsorted(anchors[0], asked["anchor_id"]), low, high, k, same_label=False)
            for name in task["files"]:
                windows.search(_File(f"{path}/vectors/{name}", system))
            window, found, score = windows.found()
            columns = {name: values[window] for name, values in asked.items()}
            yield pa.RecordBatch.from_pydict(columns | {"negative_id": found, "negative_score": score})

    return search


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Hard negatives for each row of `vectors` that the condition `anchors` selects.

    An anchor's positives are the `positives` other rows of its label with the
    highest scores; for each, the `negatives` best rows of other labels are taken
    whose score lies within `percent` of the positive's. A score is the inner
    product of the vectors after each component times `scale` is rounded down.
    Equal scores are ranked by key.

    Columns: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`,
    `negative_score`. An anchor without positives or a positive without negatives
    has no rows. Rows take no part if key, label, vector or a component is null, or
    a component isn't finite. A shorter vector counts as filled up with zeros. Of
    anchors with one key, one counts; other repeated rows each take a place. Keys
    and labels are whole numbers.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "negatives")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (
        vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False)))
        .where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite))
        .select(
            F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.col("_anchor").alias("anchor"),
        )
    )
    n, asked, least, greatest, width = rows.agg(
        F.count("*"), F.count_if("anchor"), F.coalesce(F.min(F.array_min("vector")), F.lit(0)),
        F.coalesce(F.max(F.array_max("vector")), F.lit(0)), F.greatest(F.max(F.size("vector")), F.lit(1)),
    ).first()
    rows = rows.withColumn("curve", _curve(least, greatest, width or 1)("vector"))

    def store(rows: DataFrame, name: str, parts: int) -> DataFrame:
        system, path = open_folder(f"{folder}/{name}")
        system.create_dir(path, recursive=True)
        order = ["label", "curve", "id"]
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "label", "vector").mapInArrow(
            _write(f"{folder}/{name}", width or 1), "file string, place bigint"
        ).write.parquet(f"{folder}/{name}-list")
        return spark.read.parquet(f"{folder}/{name}-list")

    n_batches, tasks = -(-asked // BATCH_ROWS) or 1, -(-n // (FILE_ROWS * FILES_PER_TASK)) or 1
    stored = store(rows, "vectors", -(-n // FILE_ROWS) or 1)
    batches = store(rows.where("anchor").dropDuplicates(["id"]), "anchors", n_batches)
    files = stored.groupBy(F.pmod(F.xxhash64("file"), F.lit(tasks))).agg(F.collect_list("file").alias("files")).select("files")
    end = (batches.agg(F.max("place")).first()[0] or 0) + 1
    batches = batches.groupBy(F.floor(F.col("place") * n_batches / end).alias("batch")).agg(F.collect_list("file").alias("anchors"))
    parts = tasks * n_batches

    # The anchors are the queries: each batch of them meets all files, a few at a time.
    found = (
        files.crossJoin(batches)
        .repartition(parts)
        .mapInArrow(_positives(folder, positives), "batch bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    windows = ["anchor_id", "place", "positive_id", "positive_score"]
    asked_for = found.groupBy("batch").agg(F.collect_list(F.struct(*windows)).alias("positives"))
    batches.join(asked_for, "batch").write.parquet(f"{folder}/positives")
    found = (
        files.crossJoin(spark.read.parquet(f"{folder}/positives"))
        .repartition(parts)
        .mapInArrow(
            _negatives(folder, negatives, percent),
            "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
        )
    )
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
