import random
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm.line_dedup import _chunks, _lines, remove_shared_passages
from playmart.session import stored


def made_up(r, n):
    """Lines of random words."""
    line = lambda: " ".join("".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(r.randint(5, 12))) + "."
    return [line() for _ in range(n)]


def test_lines_end_at_line_breaks_and_after_sentences():
    texts = ["", "One. Two!\nThree?  4.5", None, "a.", " b", "\n. c", ""]
    cut = [[], ["One.", " Two!\n", "Three?", "  4.5"], [], ["a."], [" b"], ["\n", ".", " c"], []]
    assert _lines(pa.array(texts)).to_pylist() == cut


def test_chunks_join_to_the_text_and_resist_shifts():
    r = random.Random(0)
    passage = made_up(r, 30)
    texts = ["\n".join([*made_up(r, i), *passage, *made_up(r, 3)]) for i in range(6)] + [None, "", "é", "a. b! c?", "\n\n"]
    found = _chunks(pa.array(texts)).to_pylist()
    assert ["".join(c) for c in found] == [t or "" for t in texts]
    common = set.intersection(*map(set, found[:6]))
    assert len("".join(common)) > 0.8 * len("\n".join(passage))
    assert 1.2 < sum(t.count("\n") for t in texts[:6]) / sum(map(len, found[:6])) < 2


def test_shared_passages_stay_once(spark):
    r = random.Random(1)
    passages = ["\n".join(made_up(r, 12)), " ".join(made_up(r, 12))]
    short = made_up(r, 1)[0]
    rows = []
    for i in range(60):
        own = [made_up(r, 6), made_up(r, 6)]
        middle = [passages[i % 2]] if i < 40 else [short]
        rows.append((i, "\n".join([*own[0], *middle, *own[1]])))
    rows += [(100, None), (101, ""), (None, "no id here"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as chunk", "1 as place", "2 as document", "3 as row", "4 as _places")
    clean = remove_shared_passages(docs)
    assert clean.columns == docs.columns
    found = sorted(((x.doc_id, x.text) for x in clean.collect()), key=str)
    assert [k for k, _ in found] == [k for k, _ in sorted(rows, key=str)]
    for passage in passages:
        assert 1 <= sum(passage in (t or "") for _, t in found) <= 2  # twice only if the repeated row keeps it
    before = dict(rows)
    for key, text in found:
        if key is None or key >= 40:  # nothing but a short common line is shared
            assert text == before[key]
        else:
            own = before[key].replace(passages[key % 2], "").split("\n\n")
            assert text.startswith(own[0]) and text.endswith(own[1])


def words(r, n):
    """Random words, made up for the test."""
    return ["".join(r.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


@pytest.mark.parametrize("between", ["\n", " ", "\n\n"])
def test_short_passages_go_up_to_their_edges(spark, between):
    r = random.Random(2)
    rows, passages = [], {}
    for n_lines in (1, 2, 3, 5):
        for n_documents in (2, 2, 2, 2, 20):
            size = r.randint(50, 60) // n_lines + 1
            passage = [" ".join(words(r, size)) + "." for _ in range(n_lines)]
            for _ in range(n_documents):
                own = made_up(r, 4), made_up(r, 4)
                passages[len(rows)] = (passage, own)
                rows.append((len(rows), between.join([*own[0], *passage, *own[1]])))
    clean = dict(remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    kept = {}
    for key, (passage, own) in passages.items():
        left = [line for line in passage if line in clean[key]]
        assert len(left) in (0, len(passage))
        kept[passage[0]] = kept.get(passage[0], 0) + bool(left)
        if not left:
            assert clean[key].split() == " ".join([*own[0], *own[1]]).split()
    assert set(kept.values()) == {1}


def test_passages_inside_long_lines_without_sentences(spark):
    r = random.Random(3)
    passage = words(r, 60)
    rows = [(i, " ".join([*words(r, 40 + i), *passage, *words(r, 50)])) for i in range(10)]
    assert ["".join(x) for x in _lines(pa.array([t for _, t in rows])).to_pylist()] == [t for _, t in rows]
    clean = dict(remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    left = sorted(len(set(passage) & set(clean[i].split())) for i, _ in rows)
    assert left[-1] == 60 and left[-2] < 40
    assert all(set(t.split()) - set(passage) <= set(clean[i].split()) for i, t in rows)


def test_no_documents(spark):
    assert remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(
    "row, left",
    [
        ("Own words. {}\nMore of them.", "Own words.\nMore of them."),
        ("Own words. {} More of them.", "Own words. More of them."),
        ("Own words.\n{}\nMore of them.", "Own words.\nMore of them."),
        ("Own words.\n\n{}\n\nMore of them.", "Own words.\n\nMore of them."),
        ("{}\nMore of them.", "More of them."),
    ],
)
def test_texts_around_a_removed_passage_stay_apart(spark, row, left):
    passage = " ".join(words(random.Random(4), 60)) + "."
    rows = [(i, row.format(passage).replace("words", f"words{i}").replace("them", f"them{i}")) for i in range(2)]
    clean = dict(remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    changed = [i for i, text in rows if clean[i] != text]
    assert len(changed) == 1
    assert clean[changed[0]] == left.replace("words", f"words{changed[0]}").replace("them", f"them{changed[0]}")


def test_shuffled_texts_leave_the_disks_once_lines_are_compared(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    on_disk = lambda: {p.name for folder in folders for p in Path(folder).rglob("shuffle_*.data")}
    before = on_disk()
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.monotonic() + 20
    while on_disk() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not on_disk() - before
    assert sum(row["count"] for row in counts.collect()) == 1000
