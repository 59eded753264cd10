"""Turns raw documents into training tokens, stage by stage.

Good documents stay, lose their boilerplate, are reduced to one per group of
near-duplicates, and go if they hold benchmark items; the rest is tokenised.  Each
stage's result is written to the shared checkpoint folder and read back by the next,
so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm import boilerplate, byte_bpe, decontamination, near_duplicates, quality
from loadstar.llm.queries import tokenizer_file
from loadstar.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs.select(F.struct("*").alias("_row"), "text"), model, ["_row"]).where(
        "predicted = 1").select("_row.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sites share; ``n_chars`` follows the text."""
    cut = boilerplate.remove_boilerplate(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; a repeated row stays once."""
    copies = near_duplicates.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs.select(F.struct("*").alias("_row"), "text"),
                                       spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["_row"])
    return leaks.where(F.size("leaked_items") == 0).select("_row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed little-endian unsigned 32-bit), and whether they decode to the text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, ["doc_id", "text"]), ranks, ["doc_id", "text", "token_ids"])
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
