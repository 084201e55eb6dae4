import random
import re

import numpy as np
import pyarrow as pa

from playmart.llm.text_arrays import Words, slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    random.seed(3)
    made = ["".join(random.choice("abZ é日\n.,1\x00😀") for _ in range(random.randrange(60))) for _ in range(400)]
    return [None, "", "a", " ", *made, "x" * 70 + " " + "é" * 40, ""]


def test_words_equal_those_of_the_pattern():
    column = pa.array(texts())
    words = Words(column)
    spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    found = [spelled[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    assert found == [WORD.findall(lower(t)) for t in column.to_pylist()]


def test_runs_of_words_hash_alike_only_if_equal():
    column = pa.array(texts())
    words = Words(column)
    values, first = words.shingles(3)
    by_hash = {}
    for i, text in enumerate(column.to_pylist()):
        found = WORD.findall(lower(text))
        runs = [tuple(found[j : j + 3]) for j in range(max(1, len(found) - 2))] if found else []
        assert first[i + 1] - first[i] == len(runs)
        for run, value in zip(runs, values[first[i] : first[i + 1]]):
            assert by_hash.setdefault(value, run) == run
    assert len(by_hash) == len(set(by_hash.values()))


def test_slices_cover_all_rows_and_are_bounded():
    column = pa.array(["ab"] * 10 + ["x" * 50, None, "", "y"])
    parts = list(slices(column, 8))
    assert [i for a, b in parts for i in range(a, b)] == list(range(14))
    assert all(b - a == 1 or len("".join(filter(None, column[a:b].to_pylist()))) <= 8 for a, b in parts)
    assert list(slices(column.slice(3, 0))) == []
    sliced = Words(column.slice(9, 3))
    assert np.diff(sliced.first).tolist() == [1, 1, 0]
