"""The randomness tests of the secret scan against NumPy, and how their cut moves.

All strings here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from loadstar.llm import secret_scan


def tail(z):
    return 1 / (1 + np.exp(1.5976 * z + 0.070566 * z ** 3))


def chance(text: str, encoding: str) -> float:
    """The three tests of one string, each from its textbook formula."""
    size, alphabet = secret_scan.SIZES[encoding], secret_scan.ENCODINGS[encoding][1]
    codes = np.array([alphabet.index(symbol) for symbol in text], float)
    n = len(codes)
    counts = np.array([text.count(symbol) for symbol in set(text)])
    chi, spread = (counts ** 2).sum() * size / n - n, 2 / (9 * (size - 1))
    uniform = tail((np.cbrt(max(chi, 0) / (size - 1)) - (1 - spread)) / np.sqrt(spread))
    high = codes >= size / 2
    expected = 2 * high.sum() * (~high).sum() / n + 1
    deviation = np.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 0.01))
    order = 2 * tail(abs(1 + (high[1:] != high[:-1]).sum() - expected) / deviation)
    centred = codes - codes.mean()
    serial = 2 * tail(abs((centred[1:] * centred[:-1]).sum()) / max((centred ** 2).sum(), 0.01) * np.sqrt(n))
    return min(1.0, 3 * min(uniform, order, serial))


def test_statistics_equal_their_formulas(spark):
    random.seed(6)
    rows = [("".join(random.choices(secret_scan.ENCODINGS[encoding][1][:letters], k=length)), encoding)
            for encoding, size in secret_scan.SIZES.items() for letters in (1, 4, size) for length in (20, 33, 200)]
    found = spark.createDataFrame(rows, "text string, encoding string").select(
        "text", "encoding", secret_scan.randomness(F.col("text"), F.col("encoding")).alias("chance")).collect()
    assert np.allclose([row.chance for row in found], [chance(row.text, row.encoding) for row in found])


def test_one_more_string_never_makes_the_cut_jump():
    rng = np.random.default_rng(3)
    last = {}
    for words in (0.0, 0.5, 0.95, 1.0):
        chances = np.where(rng.random(2000) < words, rng.exponential(0.03, 2000).clip(0, 1), rng.random(2000))
        cuts = [secret_scan.cut_by_counts(n, [(chances[:n] >= cut).sum() for cut in secret_scan.CUTS]) for n in range(2000)]
        assert cuts[0] == secret_scan.DEFAULT_CUT and np.abs(np.diff(cuts)).max() < 0.02
        last[words] = cuts[-1]
    # The more words there are, the higher the cut.
    assert last[0.0] < 0.01 < last[0.5] < last[0.95] < 0.5
