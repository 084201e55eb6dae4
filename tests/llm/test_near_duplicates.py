import random

import pytest

from playmart.llm.near_duplicates import drop_near_duplicates, matched_depth, similar_texts
from tests.llm.test_text_arrays import WORD, lower


def documents():
    """Random texts, copies with a few words changed in turn, and odd rows."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    rows = []
    for group in range(12):
        words = [r.choice(vocabulary) for _ in range(r.choice([8, 60, 120]))]
        for _ in range(r.choice([1, 2, 12])):
            rows.append(" ".join(words))
            words = list(words)
            words[r.randrange(len(words))] = r.choice(vocabulary)
    odd = [None, None, "", "", "...", "One two", "one, TWO", "one two three", "word"]
    return [(i, t) for i, t in enumerate([*rows, *odd])] + [(3, rows[3]), (None, rows[0]), (None, "alone for itself here now")]


def runs(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def links(rows, threshold=0.8):
    sets = [runs(t) for _, t in rows]
    return [
        {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b)}
        for i, a in enumerate(sets)
    ]


def components(found):
    label = list(range(len(found)))
    while True:
        new = [min([label[i], *(label[j] for j in found[i])]) for i in range(len(found))]
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("block", [512, 3])
def test_links_and_classes_equal_a_comparison_of_all_pairs(spark, block):
    rows = documents()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as text_key", "0 as node")
    found = similar_texts(frame, recall=0.9999, trees=60, block=block).collect()
    wanted = links(rows)
    label = components(wanted)
    names = {}
    for (key, _), l in zip(rows, label):
        names[l] = min((k for k in (names.get(l), key) if k is not None), default=None)
    expected = sorted(((k, names[l], len(w)) for (k, _), l, w in zip(rows, label, wanted)), key=str)
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in found), key=str) == expected


def test_one_row_of_each_class_stays(spark):
    rows = documents()
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as key", "'x' as text_key")
    kept = drop_near_duplicates(frame, recall=0.9999, trees=60)
    assert kept.columns == frame.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    label = components(links(rows))
    assert len(kept) == len(set(label))
    assert set(kept) <= set(rows)


def test_empty_table_and_depth(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(frame).count() == 0 and drop_near_duplicates(frame).count() == 0
    assert matched_depth(24, 0.8, 0.995) == 7
    assert 1 - (1 - 0.8**7) ** 24 >= 0.995 > 1 - (1 - 0.8**8) ** 24
