import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playmart.llm import patched_frames
from playmart.llm.token_counts import token_count
from playmart.llm.token_files import Encoder, read_token_files, write_token_files

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def texts():
    r = random.Random(1)
    made = [
        "".join(r.choice("a' \n\t  éE日s1²_-<|>.,\x1ć\U0001f600Σ") for _ in range(40))
        for _ in range(500)
    ]
    special = ["<|endoftext|>", " a<|endoftext|> b  \n\n c<|startoftext|>.", "foo,<|ENDOFTEXT|>", "it's  ''s x'street.'s"]
    return [None, "", *special, *made, "the same words, over and over. " * 4000]


def library_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    rows = docs.select("text", token_count(docs, BYTE).alias("n")).collect()
    library = Tokenizer.from_file(BYTE)
    assert [r.n for r in rows] == [len(library.encode(r.text or "", add_special_tokens=False)) for r in rows]


def test_other_kinds_of_tokenizers_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(Exception, match="byte-level"):
        docs.select(token_count(docs, WORD)).collect()


@pytest.mark.parametrize(
    "values",
    [[], [0], [7] * 3000, [2**32 - 1] * 5, [*range(5000)], [3, 2**31] * 700, [5] * 1023 + [2**32 - 1] + [0]],
)
def test_blocks_give_back_their_values(values):
    data, sizes = patched_frames.encode(np.array(values, dtype=np.uint32))
    starts = np.cumsum(sizes) - sizes
    assert patched_frames.decode(data, starts)[: len(values)].tolist() == values
    if len(sizes) > 1:  # any block alone
        block = patched_frames.decode(data, starts[1:2])[: len(values) - 1024]
        assert block.tolist() == values[1024:2048]


def test_decoding_takes_little_memory_beside_its_result():
    data, sizes = patched_frames.encode(np.arange(1 << 20, dtype=np.uint32) * 7919 % 50_000)
    tracemalloc.start()
    found = patched_frames.decode(data, np.cumsum(sizes) - sizes)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * found.nbytes


@pytest.mark.parametrize("by_word, path", [(True, WORD), (False, BYTE)])
def test_files_hold_the_ids_in_order_of_the_keys(spark, tmp_path, by_word, path):
    keyed = [(None if i == 9 else (i * 7919) % 1009, t) for i, t in enumerate(texts())] + [(3, "again"), (3, "again")]
    docs = spark.createDataFrame(keyed, "doc_id long, text string").repartition(7)
    folder = str(tmp_path / "ids")
    write_token_files(docs, path, folder, end_id=2, by_word=by_word)
    rows = sorted(read_token_files(spark, folder, batch_ids=3000).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(rows) == len(keyed)
    upto = 0
    for row in rows:
        assert row.start == upto
        upto += len(row.ids) // 4
    found = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    wanted = library_ids(path, [t for _, t in keyed])
    assert found == sorted((str(k), [*ids, 2]) for (k, _), ids in zip(keyed, wanted))


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, WORD, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_every_letter_before_a_letter_a_blank_and_punctuation():
    letters = [chr(c) for c in range(0x32000) if chr(c).isalpha()]
    texts = ["".join(f"{c}b {c} A{c}, {c}." for c in letters[i : i + 50]) for i in range(0, len(letters), 50)]
    with open(WORD, encoding="utf-8") as file:
        found = Encoder(file.read(), by_word=True).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == library_ids(WORD, texts)


def test_common_pieces_stay_known_when_others_are_forgotten():
    r = random.Random(2)
    made = [" ".join(["often", *("".join(r.choices("abcdeÉ'.", k=6)) for _ in range(30)), "often."]) for _ in range(40)]
    with open(WORD, encoding="utf-8") as file:
        encoder = Encoder(file.read(), by_word=True, remembered=50)
    for text, wanted in zip(made, library_ids(WORD, made)):
        ids, starts = encoder.encode_column(pa.array([None, text, text]).slice(1))
        assert ids.tolist() == wanted * 2 and starts.tolist() == [0, len(wanted), 2 * len(wanted)]
    assert "often" in encoder.known.to_pylist() and len(encoder.known) < 200
