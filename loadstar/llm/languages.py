"""Identifies languages with a string kernel.

Two texts are as alike as the share of byte n-grams of one to four bytes that both
hold, however often (a blended-spectrum presence kernel).  Every text is compared with
some landmark texts only (Nyström's method), and kernel ridge regression learns one
function per language against the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.llm.text_rows import add_columns

#: Texts that the model learns from, and those among them that serve as landmarks; equally many per language.
TRAINING_ROWS = 3_000
LANDMARKS = 256
#: N-grams are told apart by a hash of so many bits.
HASH_BITS = 15
LONGEST = 4
#: Bytes of a text taken at a time.
WINDOW = 1 << 20
RIDGE = 1e-3
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, and the weight of each n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray


def ngrams(text: str | None) -> np.ndarray:
    """Which n-grams a whole text holds, letter case aside."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), "u1")
    present = np.zeros(1 << HASH_BITS, bool)
    for start in range(0, len(data), WINDOW):
        part = data[start:start + WINDOW + LONGEST - 1].astype("u4")
        grams = np.zeros(len(part), "u4")
        for length in range(1, min(LONGEST, len(part)) + 1):
            grams = grams[:len(part) - length + 1] * np.uint32(257) + part[length - 1:] + np.uint32(1)
            present[grams * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)] = True
    return present


def unit_rows(present: np.ndarray) -> np.ndarray:
    """Presence rows scaled so that the product of two of them is their kernel."""
    rows = present.astype("f4")
    return rows / np.sqrt(np.maximum(1, rows.sum(1, keepdims=True)))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def training_texts(documents: DataFrame, rows: int) -> list[tuple[str, bytes]]:
    """(lang, packed n-grams) of a random sample with about equally many texts per language."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    counts = {row[0]: row[1] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(item) for lang, count in counts.items()
                           for item in (lang, min(1.0, rows / len(counts) / count))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 40)) / float(1 << 40)
    drawn = add_columns(known.where(place < share[F.col("lang")]), ["lang"], ["text"], "grams binary",
                        lambda texts: ((np.packbits(ngrams(text)).tobytes(),) for text in texts))
    return sorted((row[0], bytes(row[1])) for row in drawn.collect())


def fit(labels: list[str], texts: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, over landmark texts."""
    names, number = np.unique(labels, return_inverse=True)
    order = np.random.default_rng(5).permutation(len(texts))
    # The landmarks take turns by language.
    turn = np.empty(len(texts), "i8")
    for language in range(len(names)):
        own = order[number[order] == language]
        turn[own] = np.arange(len(own))
    landmarks = unit_rows(np.unpackbits(texts[np.argsort(turn, kind="stable")[:LANDMARKS]], axis=1))
    kernel = np.concatenate([unit_rows(np.unpackbits(texts[i:i + 256], axis=1)) @ landmarks.T
                             for i in range(0, len(texts), 256)]).astype("f8")
    among = (landmarks @ landmarks.T).astype("f8")
    goal = np.where(number[:, None] == np.arange(len(names)), 1.0, -1.0)
    mean, offset = kernel.mean(0), goal.mean(0)
    centred = kernel - mean
    solved = np.linalg.lstsq(centred.T @ centred + RIDGE * len(texts) * (among + 1e-6 * np.eye(len(among))),
                             centred.T @ (goal - offset), rcond=None)[0]
    # A kernel row times these is a product of n-grams, landmarks and weights: the last two are multiplied once.
    return LanguageModel(names.tolist(), (landmarks.T @ solved).astype("f4"), offset - mean @ solved)


def train_language_model(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` texts whose ``lang`` is known, the held-out fold left aside.

    Texts without a letter teach nothing.  Without any text to learn from, the model
    knows no language.
    """
    drawn = training_texts(documents, rows)
    if not drawn:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), "f4"), np.zeros(0))
    return fit([row[0] for row in drawn], np.array([np.frombuffer(row[1], "u1") for row in drawn]))


def predict_languages(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score`` (0 to 1) by the whole text alone.

    Texts that are null or have no letter, and all texts if the model knows no language,
    get ``und`` and the score 0.  Of equal scores the first language in order wins.
    """
    def compute(texts: list[str | None]) -> list[tuple]:
        values = unit_rows(np.array([ngrams(text) for text in texts])) @ model.weights + model.offset
        scores = np.clip((values + 1) / 2, 0, 1)
        return [(model.languages[row.argmax()], float(score.max()))
                if model.languages and any(map(str.isalpha, text or "")) else (UNKNOWN, 0.0)
                for text, row, score in zip(texts, values, scores)]

    return add_columns(documents, keep, ["text"], "lang_pred string, score double", compute)
