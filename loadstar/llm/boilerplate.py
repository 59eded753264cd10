"""Removes boilerplate: lines that stand on many distinct sites.

A HyperLogLog sketch of the sites is merged per line hash, so a line on a third of
all pages costs one small sketch per task.  Only lines whose estimate is too near
the threshold to trust are counted exactly.  One document keeps each such line, so nothing
leaves the corpus altogether.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.session import checkpoint_root

#: Sketch size (log2 of its registers) and three times its relative standard error.
SKETCH_BITS = 10
SKETCH_ERROR = 0.1
LINE = ["_line", "_line2"]


def site_lines(documents: DataFrame) -> DataFrame:
    """One narrow row per non-blank line: its document, place, site and 128-bit hash."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("_text"), F.xxhash64("source").alias("_site"),
        F.col("source").isNull().alias("_nowhere"), F.posexplode(F.split("text", "\n")).alias("_place", "_words"))
    trimmed = F.trim("_words")
    return lines.where(trimmed != "").select(
        "doc_id", "_text", "_place",
        F.when(~F.col("_nowhere"), F.col("_site")).alias("_site"),
        F.xxhash64(trimmed).alias("_line"), F.xxhash64(F.lit(1), trimmed).alias("_line2"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` distinct sites, and the ``_home`` that keeps each.

    A line's home is the text with the smallest doc_id among all that hold it.
    """
    home = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_text"))
    spread = (lines.groupBy(*LINE).agg(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS)).alias("_sites"), home.alias("_home"))
              .select(*LINE, "_home", F.hll_sketch_estimate("_sites").alias("_estimate"))
              .where(F.col("_estimate") >= min_sites * (1 - SKETCH_ERROR)).checkpoint())
    near = spread.where(F.col("_estimate") <= min_sites * (1 + SKETCH_ERROR)).select(*LINE, "_home")
    # Distinct before the join: a line on very many pages reaches it once per site.
    sites = lines.where("_site is not null").select(*LINE, "_site").distinct()
    counted = sites.join(near, LINE).groupBy(*LINE, "_home").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_sites)
    return spread.where(F.col("_estimate") > min_sites * (1 + SKETCH_ERROR)).select(*LINE, "_home").union(
        counted.select(*LINE, "_home"))


def remove_boilerplate(documents: DataFrame, min_sites: int = 10) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text``, and ``n_removed``, the lines cut.

    A line counts once per site (``source``), compared without surrounding spaces;
    blank lines and rows without a source lend no line spread.  A boilerplate line stays in
    the text with the smallest doc_id that holds it (rows without one come last), so an
    article that many sites print survives once.  A text
    with nothing but widespread lines is a copy of a copied page rather than a page
    with boilerplate: it stays whole, for near-duplicate removal to judge.
    Null and empty texts stay as they are, and rows are neither dropped nor merged;
    repeated rows are treated alike.  An ``n_removed`` column of the input is replaced.
    """
    checkpoint_root(documents.sparkSession)
    lines = site_lines(documents).checkpoint()
    at_home = F.col("doc_id").eqNullSafe(F.col("_home.doc_id")) & (F.col("_text") == F.col("_home._text"))
    cut = (lines.join(widespread_lines(lines, min_sites), LINE).where(~at_home).groupBy("doc_id", "_text")
           .agg(F.collect_set("_place").alias("_places"))
           .select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_cut_text"), "_places"))
    rows = documents.select(F.struct("*").alias("_row"))
    joined = rows.join(cut, rows["_row.doc_id"].eqNullSafe(cut["_doc"])
                       & (F.xxhash64("_row.text") == cut["_cut_text"]), "left")
    text = F.col("_row.text")
    # The one-element array binds the split lines to a name, so that they are split once.
    kept = F.transform(F.array(F.split(text, "\n")), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "_places"),
        lambda place: all_lines[place]), "\n"))[0]
    applies = F.coalesce(F.col("_kept").rlike(r"\S"), F.lit(False))
    return joined.select("_row", "_places", kept.alias("_kept")).select(
        *[F.when(applies, F.col("_kept")).otherwise(text).alias(name) if name == "text" else F.col("_row")[name].alias(name)
          for name in documents.columns if name != "n_removed"],
        F.when(applies, F.size("_places")).otherwise(0).cast("long").alias("n_removed"))
