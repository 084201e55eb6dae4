import pytest

from playmart.llm.decontamination import find_contamination, remove_contamination
from tests.llm.test_text_arrays import WORD, lower

ITEMS = [
    (1, "One two three, four FIVE six."),
    (2, "alpha beta"),
    (3, None),
    (4, " ... "),
    (5, "two three four five"),
    (None, "gamma delta epsilon"),
    (1, "one more text of item one"),
]
DOCS = [
    (1, "He said: one TWO three four five six seven"),
    (2, "alpha. Beta! alpha beta, alpha"),
    (3, None),
    (4, ""),
    (5, "nothing here at all"),
    (6, "gamma delta epsilon zeta"),
    (7, "two three four five " * 3 + "x" * 5000),
    (7, "two three four five " * 3 + "x" * 5000),
    (None, "xx two three four five yy"),
]


def expected(text, size):
    """The contamination of a text, window by window."""
    words, hit, items = WORD.findall(lower(text)), set(), set()
    for item, item_text in ITEMS:
        item_words = WORD.findall(lower(item_text))
        n = min(size, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                items |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block_windows", [250_000, 4])
def test_hits_equal_a_search_window_by_window(spark, block_windows):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'mine' as contamination", "1 as item")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_contamination(docs, items, window=4, block_windows=block_windows).collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        found = row.contamination
        assert (found.n_words, found.n_hit, found["items"]) == expected(row.text, 4)


def test_passages_are_cut_out_and_clean_texts_stay(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = remove_contamination(docs, items, window=4, keep_share=0.25)
    assert left.columns == ["doc_id", "text"]
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[5] == DOCS[4][1] and texts[4] == "" and texts[3] is None
    assert texts[1] == "He said: \n seven"
    assert 2 not in texts and 7 not in texts  # too little of them would remain
    assert all(not find[1] for find in (expected(t, 4) for t in texts.values()))


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert remove_contamination(docs, items.limit(0)).count() == len(DOCS)


@pytest.mark.parametrize("block_windows", [250_000, 4])
def test_texts_are_scanned_and_cut_in_one_python_call(spark, block_windows):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = remove_contamination(docs, items, window=4, keep_share=0.25, block_windows=block_windows)
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == (block_windows > 4)
    assert {r.doc_id: r.text for r in left.collect()}[1] == "He said: \n seven"
