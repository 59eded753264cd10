"""Finds secrets in whole texts: known shapes, and strings too random to be words.

Long runs of letters and digits are tested for randomness within their inferred
encoding: uniform use of the alphabet (chi-squared), number of runs above and below
its middle, and serial correlation.  How sure a test can be depends on length, so the
threshold is set per encoding and length band, at a chosen rate of false discoveries.
DataFrame functions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.session import checkpoint_root

#: Known shapes by kind, in the order in which equal starts are listed.  A match of ``assign``
#: counts if its value has 6 or more characters; the others have their least length in the pattern.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHAPES = {
    "assign": ASSIGN,
    "access": r"(?-i)AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
LEAST_VALUE = 6
#: Runs tested for randomness.
RANDOM = "random"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Encodings, the first that fits a run being inferred: pattern and alphabet in the order of values.
#: Shorter runs of one case have too few letters to tell words from an even use of 26.
ENCODINGS = {
    "one-case": ("^([a-z]{32,}|[A-Z]{32,})$", "abcdefghijklmnopqrstuvwxyz"),
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "letters": ("^[^0-9]*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_="),
    "base64": ("^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
}
#: Values per encoding: base64 has two spellings of the last two, and padding.
SIZES = {"one-case": 26, "hex": 16, "base32": 32, "letters": 54, "base64": 64}
#: Share of words among the strings called random, at most.
FALSE_DISCOVERIES = 0.05
CUTS = [0.001, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5]
#: The cut of a group without strings, and how many of its own strings weigh as much as that.
DEFAULT_CUT, DEFAULT_WEIGHT = 0.05, 50


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once: a lambda argument instead of a repeated expression."""
    return F.transform(F.array(value), use)[0]


def places(text: Column, pattern: str) -> Column:
    """start, end and value of every match, leftmost first and without overlap.

    The lengths of the matches and of the text between them add up to the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        return F.when(step["value"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value")))).alias("spans")))

    return F.when(text.rlike(pattern), F.aggregate(steps, nothing, add)["spans"]).otherwise(nothing["spans"])


def known_shapes(text: Column) -> Column:
    """Spans (start, rank, end, kind) of all known shapes, sorted by start, then kind."""
    spans = []
    for rank, (kind, pattern) in enumerate(SHAPES.items()):
        found = places(text, pattern)
        if kind == "assign":
            found = F.filter(found, lambda span: F.length(F.regexp_extract(span["value"], pattern, 2)) >= LEAST_VALUE)
        spans.append(as_spans(found, rank, kind))
    return F.array_sort(F.concat(*spans))


def as_spans(found: Column, rank: int, kind: str) -> Column:
    """Places as spans of a kind; ``rank`` orders kinds that start together."""
    return F.transform(found, lambda place: F.struct(
        place["start"].alias("start"), F.lit(rank).alias("rank"), place["end"].alias("end"), F.lit(kind).alias("kind")))


def tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness(value: Column, encoding: Column) -> Column:
    """Chance that a random string of the encoding looks less random than ``value``: small for words.

    The smallest of three test results, times three.
    """
    alphabet = F.coalesce(*[F.when(encoding == name, F.lit(symbols)) for name, (_, symbols) in ENCODINGS.items()])
    size = F.coalesce(*[F.when(encoding == name, F.lit(float(values))) for name, values in SIZES.items()])
    plain = F.when(encoding.isin("hex", "one-case"), F.lower(value)).otherwise(value)

    def tests(x: Column) -> Column:
        n = F.size(x["codes"]).cast("double")
        chi = F.aggregate(F.array_distinct(x["symbols"]), F.lit(0.0), lambda total, symbol: total + F.pow(
            F.length(x["plain"]) - F.length(F.replace(x["plain"], symbol, F.lit(""))), F.lit(2.0))) * size / n - n
        spread = 2 / (9 * (size - 1))
        uniform = tail((F.pow(F.greatest(chi, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
        pairs = F.arrays_zip(F.slice(x["codes"], F.lit(1), F.size(x["codes"]) - 1).alias("a"),
                             F.slice(x["codes"], F.lit(2), F.size(x["codes"]) - 1).alias("b"))
        middle, mean = size / 2, F.aggregate(x["codes"], F.lit(0.0), lambda total, code: total + code) / n
        high = F.size(F.filter(x["codes"], lambda code: code >= middle)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= middle) != (p["b"] >= middle)))
        expected = 2 * high * (n - high) / n + 1
        deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        order = 2 * tail(F.abs(runs - expected) / deviation)
        variance = F.aggregate(x["codes"], F.lit(0.0), lambda total, code: total + (code - mean) * (code - mean))
        serial = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - mean) * (p["b"] - mean))
        correlation = 2 * tail(F.abs(serial) / F.greatest(variance, F.lit(0.01)) * F.sqrt(n))
        return F.least(3 * F.least(uniform, order, correlation), F.lit(1.0))

    symbols = F.split(plain, "")
    return bound(F.struct(plain.alias("plain"), symbols.alias("symbols"), F.transform(
        symbols, lambda symbol: F.instr(alphabet, symbol) - 1.0).alias("codes")), tests)


def tested_runs(text: Column, known: Column) -> Column:
    """Runs outside the known shapes (start, end) with a hash of their value, group and randomness.

    A group is an encoding and length band; runs without a digit, mostly long words, have groups of their own.
    """
    runs = F.filter(places(text, RUN), lambda run: ~F.exists(
        known, lambda span: (span["start"] < run["end"]) & (run["start"] < span["end"])))

    def tested(run: Column) -> Column:
        encoding = F.coalesce(*[F.when(run["value"].rlike(pattern), F.lit(name)) for name, (pattern, _) in ENCODINGS.items()])
        band = F.floor(F.log2(F.length(run["value"]).cast("double"))).cast("string")
        digits = F.when(~run["value"].rlike("[0-9]"), F.lit("no digit"))
        return F.struct(run["start"].alias("start"), run["end"].alias("end"), F.xxhash64(run["value"]).alias("value"),
                        F.concat_ws(":", encoding, band, digits).alias("group"), randomness(run["value"], encoding).alias("chance"))

    return F.transform(runs, tested)


def cut_by_counts(distinct: int, above: list[int]) -> float:
    """Least chance at which a run of a group counts as random, from its strings at or above each of ``CUTS``.

    Random strings spread their chances evenly over 0 to 1, words crowd near 0.  So the
    strings above one half tell how many random ones there are, and the rest above a cut
    are words.  The cut rises as long as these exceed ``FALSE_DISCOVERIES`` by more than
    two standard errors, in full from four on.  The group's strings then
    weigh against the default cut, so one string more never moves the cut by much.
    """
    counts, cuts = np.array(above, float), np.array(CUTS)
    excess = counts - 2 * counts[-1] * (1 - cuts) - FALSE_DISCOVERIES * counts
    too_low = np.clip(excess / (2 * np.sqrt(counts + 1)) - 1, 0, 1)
    # A step counts at least as much as those above it.
    too_low = np.maximum.accumulate(too_low[::-1])[::-1]
    own = cuts[0] + (np.diff(cuts) * too_low[:-1]).sum()
    return float((DEFAULT_WEIGHT * DEFAULT_CUT + distinct * own) / (DEFAULT_WEIGHT + distinct))


def cuts_by_group(scanned: DataFrame) -> dict[str, float]:
    """The cut of each encoding and length band.

    Each distinct string counts once: copies of a text are no further evidence.  There are
    few encodings and a length band per power of two: some dozens of rows at most.
    """
    runs = scanned.select(F.explode("_runs").alias("run")).select("run.group", "run.value", "run.chance").distinct()
    counts = runs.groupBy("group").agg(F.count("*").alias("distinct"), *[
        F.count(F.when(F.col("chance") >= cut, 1)).alias(str(i)) for i, cut in enumerate(CUTS)])
    return {row["group"]: cut_by_counts(row["distinct"], list(row[2:])) for row in counts.collect()}


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id, ``known`` and ``spans``: the known shapes, and these with the random strings.

    Spans are (start, rank, end, kind) in code points, end exclusive, sorted by start,
    then kind.  A null text counts as empty; repeated rows give repeated results.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select("doc_id", text.alias("_text"), known_shapes(text).alias("known"))
    scanned = scanned.select("doc_id", "known", tested_runs(F.col("_text"), F.col("known")).alias("_runs")).checkpoint()
    cuts = cuts_by_group(scanned)
    random = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    if cuts:
        least = F.create_map(*[F.lit(item) for pair in cuts.items() for item in pair])
        random = as_spans(F.filter("_runs", lambda run: run["chance"] >= F.coalesce(
            F.try_element_at(least, run["group"]), F.lit(2.0))), len(SHAPES), RANDOM)
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", random)).alias("spans"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by known kind, a digest of the known spans, and all spans as text."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    kinds = F.transform("known", lambda span: span["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in SHAPES]
    return found.select("doc_id", *counts, F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
