import os

import corpus_pipeline
from playmart.llm.near_duplicates import similar_texts


def test_stages_run_on_tables_with_odd_rows(spark, data_root, odd_dir):
    small = os.path.join(data_root, "sf0.01")
    for folder in (small, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, counts = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
            counts.append(docs.count())
            if name != corpus_pipeline.STAGES[-1][0]:
                assert docs.columns == columns
            if name == "drop_near_duplicates":
                assert similar_texts(docs).where("n_links > 0").isEmpty()
        assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[4] == counts[5]


def test_run_gives_the_place_of_every_document(spark, small_dir):
    rows = sorted(corpus_pipeline.run(spark, small_dir).collect(), key=lambda r: r.start)
    assert rows and [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_stages_keep_clashing_columns_and_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "*", "1 as _score", "2 as _copy", "3 as mix", "4 as key", "5 as text_key"
    )
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, small_dir).checkpoint()
            assert rows.columns == docs.columns
            assert rows.where("_score <> 1 or _copy <> 2 or mix <> 3 or key <> 4 or text_key <> 5").isEmpty()
        assert corpus_pipeline.STAGES[-1][1](spark, rows, small_dir).count() == rows.count()
