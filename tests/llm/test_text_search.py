import io
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import text_search
from playmart.llm.text_search import B, K1, search
from tests.llm.test_text_arrays import WORD, lower


def documents():
    r = random.Random(4)
    words = ["w" + str(int(r.paretovariate(0.6))) for _ in range(4000)]
    rows = [(i, " ".join(r.choice(words) for _ in range(r.choice([1, 5, 30, 90])))) for i in range(700)]
    return rows + [(800, None), (801, ""), (802, "only here"), (803, "only here"), (None, "only w1 here"), (5, rows[5][1])]


def scores(rows, query):
    """BM25 of every row that shares a word with the query."""
    texts = [Counter(WORD.findall(lower(t))) for _, t in rows]
    mean = sum(map(Counter.total, texts)) / len(rows)
    total = Counter()
    for word in set(WORD.findall(lower(query))):
        n = sum(word in t for t in texts)
        for i, t in enumerate(texts):
            if word in t:
                length = K1 * (1 - B + B * t.total() / mean)
                total[i] += math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * t[word] * (K1 + 1) / (t[word] + length)
    return total


@pytest.mark.parametrize("batch_words", [1 << 20, 50])
def test_results_equal_scoring_every_text(spark, batch_words):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "1 as key", "2 as n")
    queries = docs.where("doc_id % 100 = 0 or doc_id > 800 or doc_id is null")
    found = {}
    for r in search(docs, queries, k=7, batch_words=batch_words).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    assert set(found) == {0, 100, 200, 300, 400, 500, 600, 802, 803}
    for query, mine in found.items():
        wanted = scores(rows, dict(rows)[query])
        best = sorted(wanted.items(), key=lambda x: -x[1])[:7]
        mine.sort()
        assert [r for r, _, _ in mine] == list(range(1, len(best) + 1))
        assert [s for _, _, s in mine] == pytest.approx([s for _, s in best])
        by_key = {}
        for i, s in wanted.items():
            by_key.setdefault(rows[i][0], []).append(s)
        assert all(any(s == pytest.approx(x) for x in by_key[d]) for _, d, s in mine)


def test_empty_tables(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string")
    assert search(docs.limit(0), docs).count() == 0
    assert search(docs, docs.limit(0)).count() == 0


def test_queries_of_common_words_only(spark):
    rows = [(i, "every text says " + "this " * (i % 3)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    wanted = scores(rows, rows[2][1])
    found = search(docs, docs.where("doc_id = 2"), k=5).orderBy("rank").collect()
    assert [r.score for r in found] == pytest.approx(sorted(wanted.values(), reverse=True)[:5])
    assert [r.doc_id for r in found] == [2, 5, 8, 11, 14]


def test_many_queries_are_searched_at_once(monkeypatch):
    texts = pa.array([text for _, text in documents()])
    data, words = text_search._pack(pa.array(range(len(texts))), texts)
    shard = text_search.Shard(np.load(io.BytesIO(data)), words / len(texts))
    text, hashes, _, _ = text_search._count_words(texts)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    steps, step = [], shard._search
    monkeypatch.setattr(shard, "_search", lambda *args: steps.append(1) or step(*args))
    query, found, score = shard.search(first, hashes, np.ones(len(hashes)), 3, np.zeros(len(texts)))
    assert len(steps) < 10
    # A least score leaves out only texts that score less.
    least = np.full(len(texts), np.median(score))
    some = shard.search(first, hashes, np.ones(len(hashes)), 3, least)
    high = score >= least[0]
    assert set(zip(*(x.tolist() for x in some[:2]))) == set(zip(query[high].tolist(), found[high].tolist()))
