"""A text-quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: nothing is labelled bad. Unlabelled texts are a
mixture of good ones, in a share estimated from the data (the class prior), and
bad ones. The risk on bad texts is therefore the risk on unlabelled texts less
the good ones' part of it. A flexible model can push that difference below zero
by overfitting, so it is kept non-negative while a small network is fitted.

A text is described by its form alone, not its topic or language: which kinds
of characters follow each other, how words repeat, and how long it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import Words, slices, text_bytes
from playmart.session import use_small_batches

# Kinds of characters, by their ASCII members; kind 0 is any other character.
KINDS = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?",
    "'\"", "-_/\\", "()[]{}<>", "|", ":;", "#$%&*+=@^~`",
]
_KIND = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(KINDS, 1):
    _KIND[list(_members.encode())] = _number
_KIND[128:] = len(KINDS) + 1  # part of a non-ASCII character
_N = len(KINDS) + 2
FEATURES = _N * _N + 6


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES numbers per text; all zero for a null or empty text."""
    parts = [np.zeros((0, FEATURES), dtype=np.float32)]
    for a, b in slices(texts, 1 << 20):
        column = texts.slice(a, b - a)
        column = column.fill_null("") if column.null_count else column
        data, offsets = text_bytes(column)
        sizes = np.diff(offsets)
        text_of = np.repeat(np.arange(b - a), sizes)
        kind = _KIND[data]
        pair = text_of[1:] * (_N * _N) + kind[:-1] * _N + kind[1:]
        pairs = np.bincount(pair[text_of[1:] == text_of[:-1]], minlength=(b - a) * _N * _N)
        out = np.zeros((b - a, FEATURES), dtype=np.float32)
        out[:, : _N * _N] = np.sqrt(pairs.reshape(b - a, -1) / np.maximum(sizes - 1, 1)[:, None])

        words = Words(column)
        hashes, counts = words.hashes(), np.diff(words.first)
        word_text = np.repeat(np.arange(b - a), counts)
        per_word = 1 / np.maximum(counts, 1)
        for back in (1, 2, 3):
            same = (hashes[back:] == hashes[:-back]) & (word_text[back:] == word_text[:-back])
            out[:, -back] = np.bincount(word_text[back:][same], minlength=b - a) * per_word
        out[:, -4] = np.bincount(word_text, words.ends - words.starts, minlength=b - a) * per_word / 10
        out[:, -5] = np.log1p(sizes) / 10
        out[:, -6] = np.log1p(counts) / 10
        parts.append(out)
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    prior: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of being good, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def thresholds(good: np.ndarray) -> np.ndarray:
    """Scores that all good texts pass, then ever fewer, down to a twentieth."""
    return np.unique(np.quantile(good, np.linspace(0, 0.95, 96)))


def histogram(scores: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many scores lie below the first cut, from each cut to the next, and from the last on."""
    return np.bincount(np.searchsorted(cuts, scores, side="right"), minlength=len(cuts) + 1)


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores of both."""
    return prior_of_histogram(good, histogram(unlabelled, thresholds(good)))


def prior_of_histogram(good: np.ndarray, counts: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from their `histogram` at the `thresholds` of `good`.

    Above a threshold that bad texts don't reach, the unlabelled pass in
    proportion to the good texts among them. The best such threshold gives the
    smallest ratio; an allowance for chance keeps it from resting on few texts.
    """
    of_good = (good[None, :] >= thresholds(good)[:, None]).mean(axis=1)
    of_all = counts[::-1].cumsum()[-2::-1] / counts.sum()
    chance = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / counts.sum())
    best = np.argmin((of_all + chance) / of_good)
    return float(np.clip(of_all[best] / of_good[best], 0.01, 0.99))


def fit(
    good: np.ndarray,
    unlabelled: np.ndarray,
    *,
    prior: float | None = None,
    count: Callable[[QualityModel, np.ndarray], np.ndarray] | None = None,
    hidden: int = 24,
    steps: int = 1500,
    batch: int = 512,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to features of trusted good and of unlabelled texts.

    Without a given prior, a first fit to every other text, at a prior of one
    half, ranks the good texts left out, and the prior is estimated from their
    scores and those of unlabelled texts. `count` gives the `histogram` of the
    latter for a model and cuts; without it, they are the unlabelled texts left
    out. With fewer than two texts of either sort the model scores every text
    one half.
    """
    if len(good) < 2 or len(unlabelled) < 2:
        n, zero = FEATURES, np.zeros(1, dtype=np.float32)
        return QualityModel(zero, zero + 1, np.zeros((n, 1), np.float32), zero, zero, zero, prior or 0.5)
    if prior is None:
        first = fit(good[::2], unlabelled[::2], prior=0.5, hidden=hidden, steps=steps // 3, batch=batch, seed=seed)
        ranked = first.margin(good[1::2])
        counts = count(first, thresholds(ranked)) if count else histogram(first.margin(unlabelled[1::2]), thresholds(ranked))
        prior = prior_of_histogram(ranked, counts)
    random = np.random.default_rng(seed)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    model = QualityModel(
        centre, scale,
        (random.normal(size=(FEATURES, hidden)) / np.sqrt(FEATURES)).astype(np.float32), np.zeros(hidden, np.float32),
        (random.normal(size=hidden) / np.sqrt(hidden)).astype(np.float32), np.zeros(1, np.float32), prior,
    )
    weights = [model.hidden, model.hidden_bias, model.out, model.out_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p = good[random.integers(len(good), size=batch)]
        u = unlabelled[random.integers(len(unlabelled), size=batch)]
        x = np.clip((np.concatenate([p, u]) - centre) / scale, -8, 8)
        inner = np.maximum(x @ model.hidden + model.hidden_bias, 0)
        score = 1 / (1 + np.exp(-np.clip(inner @ model.out + model.out_bias, -30, 30)))
        # Logistic loss; its slope is score - 1 for a text taken as good and score for one taken as bad.
        as_bad = -np.log(np.maximum(1 - score, 1e-12))
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate([prior * (score[:batch] - 1), np.zeros(batch)])
        bad_slope = np.concatenate([-prior * score[:batch], score[batch:]])
        # A negative risk on bad texts is overfitting: step back from it instead of on.
        slope = (slope + bad_slope if bad_risk >= 0 else -bad_slope) / batch
        back = slope[:, None] * model.out * (inner > 0)
        grads = [x.T @ back, back.sum(axis=0), inner.T @ slope, slope.sum(keepdims=True)]
        rate = 3e-3 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, grads, mean, square):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _features_of(texts: pa.Array) -> pa.Array:
    x = features(texts)
    return pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), FEATURES).cast(pa.list_(pa.float32()))


def _collect_features(texts: DataFrame, text: str) -> np.ndarray:
    found = texts.select(F.arrow_udf(_features_of, "array<float>")(F.col(text)).alias("x")).toArrow()["x"]
    return np.concatenate([np.zeros(0, np.float32), *(x.flatten().to_numpy() for x in found.chunks)]).reshape(-1, FEATURES)


def _count_margins(docs: DataFrame, text: str) -> Callable[[QualityModel, np.ndarray], np.ndarray]:
    """Counts the texts of all `docs` by their margins under a model."""

    def count(model: QualityModel, cuts: np.ndarray) -> np.ndarray:
        shared = docs.sparkSession.sparkContext.broadcast((model, cuts))

        def bins(texts: pa.Array) -> pa.Array:
            model, cuts = shared.value
            return pa.array(np.searchsorted(cuts, model.margin(features(texts)), side="right").astype(np.int32))

        counts = np.zeros(len(cuts) + 1, np.int64)
        for place, n in docs.groupBy(F.arrow_udf(bins, "int")(F.col(text)).alias("bin")).agg(F.count("*")).collect():
            counts[place] = n
        return counts

    return count


def train_quality(
    docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text", max_rows: int = 20_000, **options
) -> QualityModel:
    """Fit the classifier: texts of `docs` whose key is in `trusted` are good, all others unlabelled.

    `trusted` has the one column `key`. At most `max_rows` trusted texts, and
    about as many texts of all `docs`, are used for fitting; both are chosen by
    hash, so that another run gives the same model. The share of good texts is
    estimated from all `docs`. `options` are those of `fit`.
    """
    use_small_batches(docs.sparkSession)
    chosen = trusted.select(F.col(key).alias("_trusted")).orderBy(F.xxhash64("_trusted")).limit(max_rows)
    good = docs.join(F.broadcast(chosen), F.col(key) == F.col("_trusted"), "left_semi")
    share = min(1.0, max_rows / max(1, docs.count()))
    sample = F.pmod(F.xxhash64(F.lit(1), F.col(key), F.col(text)), F.lit(1 << 30)) < int(share * (1 << 30))
    return fit(
        _collect_features(good, text), _collect_features(docs.where(sample), text), **{"count": _count_margins(docs, text)} | options
    )


def _score_with(model: Broadcast):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.score(features(texts)).astype(np.float64))

    return F.arrow_udf(score, "double")


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Column with the probability that a text is good.

    A null or empty text has no form to judge and gets the model's score for that.
    """
    use_small_batches(docs.sparkSession)
    return _score_with(docs.sparkSession.sparkContext.broadcast(model))(F.col(text))
