"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os
import secrets

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm import (boilerplate, byte_bpe, cell_clusters, chat, decontamination, languages, licenses,
                          near_duplicates, permutation_index, pseudonyms, quality, secret_scan, vector_codes)
from loadstar.llm.text_rows import read_table
from loadstar.llm.vector_blocks import stored

#: Setting that holds the key of pseudonyms.
PSEUDONYM_KEY = "loadstar.pseudonyms.key"


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and expressions of every document, with the freedom of reuse they leave."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that it shares with many sites."""
    return boilerplate.remove_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "text", "n_removed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates (four-word shingles, similarity 0.8) each document is in."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from good examples and unlabelled text."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.train_quality_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(documents, model, ["doc_id"]).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    found = decontamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                       spark.read.parquet(f"{tables_dir}/benchmark.parquet"), ["doc_id"])
    return found.withColumn("contaminated", F.size("leaked_items") > 0)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and reads back their turns and trained text."""
    return chat.conversation_digests(chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known shapes and random strings."""
    return secret_scan.secret_digests(secret_scan.find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    Without a key in the settings a secret one is drawn: the pseudonyms then stay linked
    within this result only, and nobody can reverse them.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    return pseudonyms.replace_personal_data(read_table(spark, tables_dir, "documents"), key.encode(), ["doc_id"])


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def integers_digest(values: np.ndarray) -> str:
    """SHA-256 of integers written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as one code per part, with its error and that of all vectors of its label."""
    coded, books = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"), ["vec_id", "label"])
    coded = stored(coded, "vector_codes")
    # Written down, so that Spark knows its size and broadcasts it only if it is small.
    errors = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(errors, coded["label"].eqNullSafe(errors["_label"])).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(integers_digest(books)).alias("codebooks_sha256"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with the inertia of its cluster and of all."""
    found, centroids = cell_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), ["vec_id"])
    found = stored(found, "vector_clusters")
    sums = {row[0]: row[1] for row in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), integers_digest(centroid)) for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents whose language is known."""
    documents = read_table(spark, tables_dir, "documents")
    model = languages.train_language_model(documents)
    return languages.predict_languages(documents, model, ["doc_id"]).select(
        "doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
