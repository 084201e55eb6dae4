import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import quality


def made_up(good, n, seed):
    """Invented texts: sentences, or shouted, repeated and symbol-laden junk."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("aeiounrstlmd") for _ in range(r.randint(2, 9)))
    kinds = [lambda w: w.upper() + "!!", lambda w: f"{w} {w} {w}", lambda w: w + "###"]
    out = []
    for _ in range(n):
        words = [word() for _ in range(r.randint(15, 80))]
        out.append(" ".join(words).capitalize() + "." if good else " ".join(map(r.choice(kinds), words)))
    return out


def test_learns_from_trusted_and_unlabelled_texts_alone(spark):
    docs = [(i, t) for i, t in enumerate(made_up(True, 700, 1) + made_up(False, 300, 2))]
    frame = spark.createDataFrame([*docs, (None, None), (5000, ""), (5001, None)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 600, 2)] + [(None,)], "doc_id long")
    model = quality.train_quality(frame, trusted)
    assert 0.5 < model.prior < 0.9
    rows = frame.select("doc_id", quality.quality_score(frame, model).alias("score")).collect()
    assert len(rows) == 1003 and all(0 <= r.score <= 1 for r in rows)
    fresh = quality.features(pa.array(made_up(True, 200, 3) + made_up(False, 200, 4)))
    right = (model.score(fresh) >= 0.5) == np.repeat([True, False], 200)
    assert right.mean() > 0.95
    again = quality.train_quality(frame.repartition(3), trusted)
    assert again.prior == pytest.approx(model.prior, abs=0.1)


def test_prior_is_the_share_of_good_texts():
    r = np.random.default_rng(0)
    good, all_texts = r.normal(3, 1, 4000), np.concatenate([r.normal(3, 1, 2800), r.normal(-3, 1, 1200)])
    assert quality.estimate_prior(good, all_texts) == pytest.approx(0.7, abs=0.05)


def test_prior_is_estimated_from_all_texts(spark, monkeypatch):
    docs = made_up(True, 1400, 5) + made_up(False, 600, 6)
    frame = spark.createDataFrame([*enumerate(docs), (None, None)], "doc_id long, text string")
    seen = []
    estimate = quality.prior_of_histogram
    monkeypatch.setattr(quality, "prior_of_histogram", lambda good, counts: seen.append(counts) or estimate(good, counts))
    model = quality.train_quality(frame, frame.where("doc_id < 1400").select("doc_id"), max_rows=300)
    assert [counts.sum() for counts in seen] == [2001]
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_without_training_texts_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = quality.train_quality(docs.limit(0), docs.select("doc_id"))
    assert docs.select(quality.quality_score(docs, model)).first()[0] == 0.5
