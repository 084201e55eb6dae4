"""Token ids of a corpus in binary files, in the order of the documents' keys.

Each task writes one file: the coded ids of its documents end to end (see
`patched_frames`), then an index with the documents' keys and lengths and the
start of every block, so that a reader can fetch any document's ids alone.
A table beside the files lists those of finished tasks, so that what a failed
or repeated task left is never read.

A file: MAGIC; blocks; index; index length (8 bytes, little-endian); MAGIC.
The index is a NumPy archive of `keys`, `has_key`, `lengths` (documents) and
`sizes` (blocks, in bytes).
"""

from __future__ import annotations

import io
import json
import os
import uuid
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm import patched_frames as frames
from playmart.llm.folders import open_folder
from playmart.llm.text_arrays import slices, text_bytes
from playmart.session import use_small_batches

MAGIC = b"TOKIDS01"
INDEX = "_files"

# Pieces that a worker remembers before it forgets those met least.
# Fewer take less memory and more encoding.
REMEMBERED = 250_000

LATIN_END = 0x100  # letters before it stay single characters in lower case

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# An apostrophe may belong to the letters before it.
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[33:127] = ~_LETTER[33:127]
_PUNCTUATION[[39, *range(48, 58)]] = False


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to Latin letters, up to U+023F.

    Not those of \u0130: in lower case it ends in a combining dot, which tokenizers join with punctuation.
    """
    letters = _LETTER[data]
    leads = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC8))
    if len(leads):
        pairs = data[leads].astype(np.int32) << 8 | data[leads + 1]
        leads = leads[~np.isin(pairs, [0xC397, 0xC3B7, 0xC4B0])]  # the first two are signs
        letters[leads] = letters[leads + 1] = True
    return letters


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of texts given as bytes end to end, and where each text's pieces start (one more entry: the end).

    A tokenizer which drops white space and cuts letters from punctuation encodes a piece alone
    as it does in a text: white space ends it, and so does ASCII punctuation after Latin letters.
    """
    dark = ~_WHITE[data]
    begins = dark.copy()
    begins[1:] &= ~dark[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = dark[edges]
    upto = np.concatenate([[0], np.cumsum(dark)])[offsets]
    data, begins = data[dark], begins[dark]
    words = np.flatnonzero(begins)
    others = np.append(np.flatnonzero(~_letters(data)), len(data))
    cuts = others[np.searchsorted(others, words)]  # the first byte of each word, or of a later one, that isn't a letter's
    cuts = cuts[cuts < np.append(words[1:], len(data))]
    begins[cuts[_PUNCTUATION[data[cuts]]]] = True
    bounds = np.append(np.flatnonzero(begins), len(data))
    pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
    return pieces, np.searchsorted(bounds, upto)


class Encoder:
    """Ids as the tokenizers library gives them, without added special tokens.

    With `by_word`, each different piece (see `_pieces`) is encoded once and its
    ids are remembered. That is right for tokenizers that drop white space and
    never join letters with punctuation.
    """

    def __init__(self, definition: str, by_word: bool, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word, self.remembered = by_word, remembered
        parts = json.loads(definition)
        self.special = [token["content"] for token in parts["added_tokens"]]
        # If case makes no difference, A-Z are lower-cased first: fewer different pieces.
        self.lowers = self.tokenizer.encode("Ab cD").ids == self.tokenizer.encode("ab cd").ids
        # Words of Latin letters go straight to the merges if the tokenizer cuts a text of them into just these words.
        letters = [chr(c) for c in range(LATIN_END) if chr(c).isalpha()]
        self.direct = by_word and not any(token.isalpha() for token in self.special) and (
            len(self._cut(letters)) == len(letters) and len(self._cut(["".join(letters)])) == 1
            and self._cut([ascii_lowercase]) == [ascii_lowercase]
        )
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.met = np.zeros(0, np.int64)  # how often each known piece was met, halved whenever pieces are forgotten

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, data: np.ndarray) -> np.ndarray:
        """The texts' bytes, A-Z in lower case unless they hold special tokens or would then."""
        lower = _LOWER[data] if self.lowers else data
        special = any(token.encode() in raw for raw in (data.tobytes(), lower.tobytes()) for token in self.special)
        return data if special else lower

    def _cut(self, words: list[str]) -> list[str]:
        """The parts into which the tokenizer cuts a text of these words, as its merges take them."""
        text, before, cut = " ".join(words), self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = before.normalize_str(text) if before else text
        return [part for part, _ in cut.pre_tokenize_str(text)] if cut else [text]

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        words = [p for p in pieces if p.isalpha() and ord(max(p)) < LATIN_END] if self.direct else []
        parts = {p: p for p in words if p.isascii() and p.islower()}
        words = [p for p in words if p not in parts]
        parts.update(zip(words, self._cut(words) if words else [], strict=True))
        merge = self.tokenizer.model.tokenize
        encoded = {p: [token.id for token in merge(part)] for p, part in parts.items()}
        rest = [p for p in pieces if p not in encoded]
        encoded.update(zip(rest, self._ids(rest)))
        return pa.array([encoded[p] for p in pieces], self.ids.type)

    def _forget(self) -> None:
        """Drop the pieces met least, so that those of common words stay."""
        self.met //= 2
        kept = pa.array(self.met > 0)
        self.known, self.ids, self.met = self.known.filter(kept), self.ids.filter(kept), self.met[self.met > 0]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column end to end, and where each text's start (one more entry: the end)."""
        texts = texts.fill_null("") if texts.null_count else texts
        if self.by_word:
            if len(self.known) > self.remembered:
                self._forget()
            data, offsets = text_bytes(texts)
            pieces, first = _pieces(self._plain(data), offsets)
            places = pc.index_in(pieces, value_set=self.known)
            if places.null_count:
                new = pieces.filter(places.is_null()).unique()
                found = pc.add(pc.index_in(pieces, value_set=new), len(self.known))
                places = pc.coalesce(places, found)
                self.known = pa.concat_arrays([self.known, new])
                self.ids = pa.concat_arrays([self.ids, self._encode_pieces(new.to_pylist())])
            places = places.to_numpy()
            self.met = np.pad(self.met, (0, len(self.known) - len(self.met)))
            self.met += np.bincount(places, minlength=len(self.known))
            ids = self.ids.take(pa.array(places))
        else:
            ids, first = pa.array(self._ids(texts.to_pylist()), self.ids.type), np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[first].astype(np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        ids, bounds = self.encode_column(pa.array(texts, pa.string()))
        return [part.astype("<u4").tobytes() for part in np.split(ids, bounds[1:-1])] if texts else []


_encoders: dict[tuple[str, bool, int], Encoder] = {}


def _encoder(*settings) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if settings not in _encoders:  # a worker serves many tasks
        _encoders.clear()
        _encoders[settings] = Encoder(*settings)
    return _encoders[settings]


def _write(definition: Broadcast, by_word: bool, remembered: int, end_id: int | None, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        encoder = _encoder(definition.value, by_word, remembered)
        system, path = open_folder(folder)
        keys, sizes, lengths, rest = [], [], [], np.zeros(0, np.uint32)
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(MAGIC)
            for batch in batches:
                keys.append(batch["key"])
                for a, b in slices(batch["text"], 1 << 20):
                    ids, bounds = encoder.encode_column(batch["text"].slice(a, b - a))
                    if end_id is not None:
                        ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                    lengths.append(np.diff(bounds))
                    rest = np.concatenate([rest, ids])
                    full = len(rest) // frames.BLOCK * frames.BLOCK
                    data, size = frames.encode(rest[:full])
                    out.write(data)
                    sizes.append(size)
                    rest = rest[full:]
            pa.default_memory_pool().release_unused()
            data, size = frames.encode(rest)
            out.write(data)
            keys = pa.concat_arrays(keys) if keys else pa.array([], pa.int64())
            lengths = np.concatenate([np.zeros(0, np.int64), *lengths])
            index = io.BytesIO()
            np.savez_compressed(
                index, keys=keys.fill_null(0).to_numpy(), has_key=keys.is_valid().to_numpy(zero_copy_only=False),
                lengths=lengths, sizes=np.concatenate([*sizes, size]),
            )
            out.write(index.getvalue() + len(index.getvalue()).to_bytes(8, "little") + MAGIC)
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(keys)], "n_ids": [int(lengths.sum())]})

    return write


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int | None = None,
    by_word: bool = False,
    remembered: int = REMEMBERED,
) -> None:
    """Encode every text and write the ids to a new folder, in ascending order of `key`.

    `key` is a whole number; rows without one come first, rows with the same key
    in the order of their texts' hashes. `end_id` is added after every document.
    A null or empty text has no ids but that. `by_word`: see `Encoder`;
    `remembered`: see REMEMBERED.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    use_small_batches(docs.sparkSession)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    (
        docs.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(F.col(text)).alias("tie"), F.col(text).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("key", "text")
        .mapInArrow(_write(definition, by_word, remembered, end_id, folder), "part bigint, file string, n_docs bigint, n_ids bigint")
        .write.parquet(f"{folder}/{INDEX}")
    )


def _documents(file, start: int, batch_ids: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, whose first id is the corpus's `start`-th, with about batch_ids ids at a time."""
    size = file.size()
    file.seek(size - 16)
    tail = file.read(16)
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    index = np.load(io.BytesIO(file.read(length)))
    upto = np.concatenate([[0], np.cumsum(index["lengths"])])
    blocks = len(MAGIC) + np.concatenate([[0], np.cumsum(index["sizes"])])
    first = 0
    while first < len(upto) - 1:
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + batch_ids, side="right")) - 1)
        a, b = upto[first] // frames.BLOCK, -(-upto[last] // frames.BLOCK)
        file.seek(int(blocks[a]))
        ids = frames.decode(file.read(int(blocks[b] - blocks[a])), blocks[a:b] - blocks[a])
        ids = ids[upto[first] - a * frames.BLOCK : upto[last] - a * frames.BLOCK]
        ends = (4 * (upto[first : last + 1] - upto[first])).astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {
                "key": pa.array(index["keys"][first:last], mask=~index["has_key"][first:last]),
                "start": pa.array(start + upto[first:last]),
                "ids": pa.Array.from_buffers(
                    pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4", copy=False))]
                ),
            }
        )
        first = last


def read_token_files(spark: SparkSession, folder: str, *, key: str = "doc_id", batch_ids: int = 1 << 20) -> DataFrame:
    """One row per document: `key`; `start`, the number of ids before it; `ids`.

    `ids` are little-endian 32-bit numbers: `numpy.frombuffer(ids, "<u4")`.
    """
    files = spark.read.parquet(f"{folder}/{INDEX}").where("n_docs > 0")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as file:
                    yield from _documents(file, row["start"], batch_ids)

    found = files.repartition(max(1, files.count())).mapInArrow(read, "key bigint, start bigint, ids binary")
    return found.withColumnRenamed("key", key)
