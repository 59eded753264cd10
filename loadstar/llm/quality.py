"""Quality scores by positive-unlabelled learning.

Trusted good texts and unlabelled web text train a logistic model.  Its loss is the
non-negative unbiased risk: the risk of calling unlabelled text good, less the share
that good texts have in it by the class prior, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.llm.text_rows import add_columns

#: Documents whose features are fetched for training: of all, and of those trusted as good.
SAMPLE_ROWS = 20_000
TRUSTED_ROWS = 5_000
#: A document with at least this score is called good.
GOOD_SCORE = 0.3
FOLDS = 5
STEPS = 1500
PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


class QualityModel(NamedTuple):
    """A logistic model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row's text is good."""
        values = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(values @ self.weights[:-1] + self.weights[-1], -30, 30)))


def text_features(text: str | None) -> np.ndarray:
    """Shares of symbols, capitals, digits and repetition in a whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    counts = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    size, total = max(1, len(data)), max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = data.split(b"\n")
    symbols = counts[PUNCTUATION]
    return np.concatenate([np.sqrt(symbols / total), [
        np.sqrt(symbols.sum() / size), counts[65:91].sum() / size, counts[48:58].sum() / size,
        repeats / total, len(set(words)) / total ** 0.8, len(set(lines)) / len(lines),
        len(data) / total / 10, np.log1p(total) / 10, not words]])


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def chosen(rows: int, of: int) -> Column:
    """Whether a document is in a random sample of about ``rows`` of ``of``."""
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40))
    return place < int(min(1.0, rows / max(1, of)) * (1 << 40))


def sampled_features(documents: DataFrame, labels: DataFrame, sample_rows: int) -> Iterator[tuple[bool, bool, bytes]]:
    """(trusted as good, drawn from all, features) of documents open to learning.

    Trusted texts are drawn on their own as well: where few documents are labelled, a
    sample of all would hold none.
    """
    trusted = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("quality").alias("_quality")).where("_quality = 1")
    good = trusted.where(chosen(TRUSTED_ROWS, trusted.count())).select("doc_id", F.lit(True).alias("_good"))
    sample = documents.select("doc_id", "text", chosen(sample_rows, documents.count()).alias("_drawn")).where(
        ~held_out(F.col("doc_id"))).join(F.broadcast(good), "doc_id", "left").where("_drawn or _good").select(
        F.coalesce("_good", F.lit(False)).alias("_good"), "_drawn", "text")
    return add_columns(sample, ["_good", "_drawn"], ["text"], "_features binary",
                       lambda texts: ((text_features(text).tobytes(),) for text in texts)).toLocalIterator()


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by Adam steps.

    Where the estimated risk on bad texts falls below zero, the step goes against
    it instead, which stops the model from calling all unlabelled text bad.  The fewer
    good texts there are, the smaller the weights are kept.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (np.c_[np.clip((x - mean) / scale, -8, 8), np.ones(len(x))] for x in (good, unlabelled))
    weights, first, second = np.zeros((3, good.shape[1]))
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    for step in range(1, STEPS + 1):
        on_good, on_unlabelled = chance(good), chance(unlabelled)
        pull = prior * (on_good - 1) @ good / len(good)
        push = on_unlabelled @ unlabelled / len(unlabelled) - prior * on_good @ good / len(good)
        bad_risk = (-np.log1p(-np.minimum(on_unlabelled, 1 - 1e-9)).mean()
                    + prior * np.log1p(-np.minimum(on_good, 1 - 1e-9)).mean())
        gradient = (pull + push if bad_risk >= 0 else -push) + (1e-4 + 0.1 / len(good)) * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights = weights - 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, weights)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimated share of good texts among the unlabelled ones, from how both are ranked.

    Above any score stand at least the good ones among the unlabelled: their share there,
    divided by that of trusted texts, is never below the prior and comes closest to it
    where bad texts are rarest.  As the least of many estimates comes out too low, half a
    standard error is added to each.
    """
    ranking = fit(good, unlabelled, 0.5)
    trusted, others = np.sort(ranking.scores(good)), np.sort(ranking.scores(unlabelled))
    limits = np.quantile(trusted, np.linspace(0, 0.5, 51))
    above = [1 - np.searchsorted(scores, limits) / len(scores) for scores in (trusted, others)]
    error = sum(np.sqrt(share * (1 - share) / len(scores)) for share, scores in zip(above, (trusted, others)))
    return float(min(1.0, ((above[1] + error / 2) / above[0]).min()))


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on about ``sample_rows`` documents and ``TRUSTED_ROWS`` trusted ones.

    Uses only the good labels of documents outside the held-out fold; the texts drawn from
    all documents count as unlabelled, and the share of good ones among them is estimated.  Conflicting labels of a document aren't trusted.  Without
    any trusted text every score is 1: nothing speaks against a document.
    """
    rows = list(sampled_features(documents, labels, sample_rows))
    trusted = np.array([row[0] for row in rows], bool)
    if not trusted.any():
        width = len(text_features(""))
        return QualityModel(np.zeros(width), np.ones(width), np.append(np.zeros(width), 30.0))
    features = np.array([np.frombuffer(row[2]) for row in rows])
    drawn = np.array([row[1] for row in rows], bool)
    good, unlabelled = features[trusted], features[drawn] if drawn.any() else features
    return fit(good, unlabelled, class_prior(good, unlabelled))


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``score`` (1: good) and ``predicted`` (1 if it reaches ``GOOD_SCORE``).

    Scores depend on the whole text alone; null and empty texts get that of a text without words.
    """
    scored = add_columns(
        documents, keep, ["text"], "score double",
        lambda texts: ((float(score),) for score in model.scores(np.array([text_features(text) for text in texts]))))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
