"""Vector collections and nearest-neighbour search.

A collection is a table ``(doc_id, text, embedding array<float>)`` saved with
its model name and width.  Search is exact squared-Euclidean k-NN:

* queries are cut into blocks that pass through the driver one at a time and
  are broadcast to the vectors, which stay where they lie; each block's nearest
  rows are written to the shared folder and its broadcast is released before
  the next, so neither side has to fit on one machine;
* inside a task NumPy scores the block with matrix products, keeps a safe
  candidate set per query, and recomputes those candidates' distances exactly
  (float64, summed in order), so only k rows per query per block leave the task;
* a final per-query top-k over those few rows gives the answer, ties broken by
  doc_id.  Spark trims that window to k rows per query before its shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, LongType,
                               StringType, StructField, StructType)

from loadstar.session import materialize
from loadstar.sinks import filesystem

DEFAULT_WIDTH = 768
COLLECTION_SCHEMA = StructType([
    StructField("doc_id", StringType()), StructField("text", StringType()),
    StructField("embedding", ArrayType(FloatType())),
])


class WidthMismatch(ValueError):
    """A vector's length differs from the collection's width."""


class CollectionNotFound(LookupError):
    """Loading a collection that was never saved."""


# ----------------------------------------------------------------- storage

def as_float32(embedding) -> F.Column:
    return F.col(embedding).cast(ArrayType(FloatType())) if isinstance(embedding, str) else embedding.cast(
        ArrayType(FloatType()))


def check_width(vectors: DataFrame, width: int, column: str = "embedding") -> None:
    """Raise WidthMismatch when any vector's length differs from ``width``."""
    bad = vectors.filter(F.size(column) != width).limit(1).count()
    if bad:
        raise WidthMismatch(f"vector length differs from the collection width {width}")


def vector_add(collection: DataFrame, added: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Append entries as float32 vectors of the collection's width, without deduplication.

    Fails, adding nothing, if any added vector has another length.
    """
    added = added.select("doc_id", "text", as_float32("embedding").alias("embedding"))
    check_width(added, width)
    return collection.select("doc_id", "text", as_float32("embedding").alias("embedding")).unionByName(added)


def save_collection(spark: SparkSession, root: str, name: str, vectors: DataFrame,
                    model: str, width: int) -> str:
    """Save a collection under ``name``, replacing an earlier save atomically.

    Each save is a new numbered folder with the rows and a one-row description
    (model, width); loading takes the latest complete one.
    """
    base = f"{root}/{name}"
    numbers = [int(c[1:]) for c in filesystem.child_dirs(spark, base) if c[:1] == "v" and c[1:].isdigit()]
    path = f"{base}/v{max(numbers, default=0) + 1:06d}"
    vectors.select("doc_id", "text", as_float32("embedding").alias("embedding")).write.parquet(f"{path}/rows")
    spark.createDataFrame([(model, int(width))], "model string, width int").coalesce(1).write.parquet(f"{path}/meta")
    return path


def load_collection(spark: SparkSession, root: str, name: str, width: int | None = None,
                    model: str | None = None) -> DataFrame:
    """Load the latest save of a collection; error if never saved or the width/model differ."""
    base = f"{root}/{name}"
    versions = [c for c in filesystem.child_dirs(spark, base) if c[:1] == "v" and c[1:].isdigit()]
    versions = [v for v in versions if filesystem.committed(spark, f"{base}/{v}/meta")]
    if not versions:
        raise CollectionNotFound(f"no saved collection named {name!r}")
    path = f"{base}/{max(versions)}"
    meta = spark.read.parquet(f"{path}/meta").collect()[0]
    if width is not None and meta["width"] != width:
        raise WidthMismatch(f"collection {name!r} has width {meta['width']}, expected {width}")
    if model is not None and meta["model"] != model:
        raise ValueError(f"collection {name!r} was built by {meta['model']}, not {model}")
    return spark.read.schema(COLLECTION_SCHEMA).parquet(f"{path}/rows")


def collection_model(spark: SparkSession, root: str, name: str) -> tuple[str, int]:
    base = f"{root}/{name}"
    versions = [c for c in filesystem.child_dirs(spark, base)
                if c[:1] == "v" and filesystem.committed(spark, f"{base}/{c}/meta")]
    if not versions:
        raise CollectionNotFound(f"no saved collection named {name!r}")
    meta = spark.read.parquet(f"{base}/{max(versions)}/meta").collect()[0]
    return meta["model"], meta["width"]


# ----------------------------------------------------------------- exact k-NN

_CANDIDATE_SCHEMA = StructType([
    StructField("query_id", LongType()), StructField("doc_id", StringType()),
    StructField("distance", DoubleType()),
])


def _block_top_k(k: int, chunk_rows: int = 2048, digits: int | None = None):
    """Per task: the k nearest vectors of a vector block for every query of a query block.

    With ``digits`` distances are rounded before they are ranked.

    The block is scored in chunks of ``chunk_rows`` vectors, keeping a running
    exact top-k per query, so memory stays bounded whatever the block size.  Of an
    Arrow block only one chunk at a time becomes NumPy arrays.
    """
    def score(queries: pd.DataFrame, vectors: pd.DataFrame | pa.RecordBatch) -> pd.DataFrame:
        if queries.empty or len(vectors) == 0:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "doc_id": pd.Series([], dtype="object"),
                                 "distance": pd.Series([], dtype="float64")})
        q = np.stack(queries["q_embedding"].to_numpy()).astype(np.float64)
        q_ids = queries["query_id"].to_numpy()
        qn = np.einsum("ij,ij->i", q, q)
        best: list[list[tuple[float, str]]] = [[] for _ in range(q.shape[0])]
        for start in range(0, len(vectors), chunk_rows):
            part = vectors[start:start + chunk_rows]
            v = np.stack(np.asarray(part["embedding"]), dtype=np.float64)
            doc_ids = np.asarray(part["doc_id"])
            vn = np.einsum("ij,ij->i", v, v)
            # Fast scores |q|^2 + |v|^2 - 2 q.v pick candidates; exact distances
            # (float64 differences summed in order) rank them.
            approx = qn[:, None] + vn[None, :] - 2.0 * (q @ v.T)
            keep = min(k, v.shape[0])
            for row in range(q.shape[0]):
                scores = approx[row]
                kth = np.partition(scores, keep - 1)[keep - 1] if keep < scores.shape[0] else scores.max()
                # The fast score's rounding is far below this margin, so every
                # true top-k entry of the chunk stays among the candidates.
                margin = 1e-9 * (qn[row] + vn.max() + 1.0) + (0 if digits is None else 10.0 ** -digits)
                cand = np.nonzero(scores <= kth + margin)[0]
                diff = v[cand] - q[row]
                exact = np.cumsum(diff * diff, axis=1)[:, -1]
                exact = exact if digits is None else exact.round(digits)
                merged = best[row] + list(zip(exact.tolist(), doc_ids[cand].tolist()))
                best[row] = sorted(merged)[:k]
        return pd.DataFrame({
            "query_id": np.concatenate([np.full(len(b), q_ids[i], dtype=np.int64) for i, b in enumerate(best)]),
            "doc_id": np.array([d for b in best for _, d in b], dtype=object),
            "distance": np.array([x for b in best for x, _ in b], dtype=np.float64)})
    return score


def _as_batch(found: pd.DataFrame) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(found, preserve_index=False, schema=pa.schema(
        [("query_id", pa.int64()), ("doc_id", pa.string()), ("distance", pa.float64())]))


def _by_list(batch: pa.RecordBatch):
    """The rows of each inverted list in a batch, with the list's number."""
    numbers = np.asarray(batch["list_id"])
    for number in np.unique(numbers):
        yield number, batch.take(pa.array(np.nonzero(numbers == number)[0]))


#: Queries sent to the workers at a time.
QUERY_BLOCK_ROWS = 2048
#: Queries that a worker scores at a time.
SCORED_QUERIES = 256


def nearest_in_place(queries: DataFrame, vectors: DataFrame, k: int, probed=None,
                     digits: int | None = None) -> DataFrame:
    """Candidates (query_id, doc_id, distance) from vectors that stay where they lie.

    Blocks of at most about ``QUERY_BLOCK_ROWS`` queries are broadcast, each a
    pass over the vectors in which every Arrow batch yields at most ``k`` per
    query.  A block's candidates are stored before the next block is fetched, so
    only one is held at a time.  ``probed`` gives the lists that each query of a block searches (one
    row of list numbers per query); without it all vectors are compared.
    """
    spark = queries.sparkSession
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
    score, found = _block_top_k(k, digits=digits), []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toPandas()
        if part.empty:
            continue
        sent = spark.sparkContext.broadcast((part, None if probed is None else probed(part)))

        def search(batches, sent=sent):
            part, lists = sent.value
            for batch in batches:
                for number, rows in [(None, batch)] if lists is None else _by_list(batch):
                    asked = part if lists is None else part[(lists == number).any(axis=1)]
                    for start in range(0, len(asked), SCORED_QUERIES):
                        yield _as_batch(score(asked[start:start + SCORED_QUERIES], rows))

        found.append(materialize(vectors.mapInArrow(search, _CANDIDATE_SCHEMA)))
        sent.destroy()
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], _CANDIDATE_SCHEMA)


def knn_l2(queries: DataFrame, collection: DataFrame, k: int = 25, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Exact k nearest collection entries per query by squared Euclidean distance.

    ``queries``: query_id, embedding.  ``collection``: doc_id, text, embedding.
    Returns query_id, rank, doc_id, distance, text: min(k, n) rows per query,
    nearest first, ties by doc_id.  A query of another width is an error.
    """
    check_width(queries, width)
    q = queries.select(F.col("query_id").cast("long"), as_float32("embedding").alias("q_embedding"))
    v = collection.select("doc_id", as_float32("embedding").alias("embedding"))
    return top_k_per_query(nearest_in_place(q, v, k), collection, k)


def top_k_per_query(candidates: DataFrame, collection: DataFrame, k: int) -> DataFrame:
    """Final top-k of per-block candidates (query_id, doc_id, distance), with texts."""
    order = Window.partitionBy("query_id").orderBy(F.col("distance").asc(), F.col("doc_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    texts = collection.select("doc_id", "text")
    return ranked.join(texts, "doc_id").select(
        "query_id", F.col("rank").cast("int"), "doc_id", "distance", "text")


# ------------------------------------------------------------ approximate k-NN

def knn_l2_approx(queries: DataFrame, collection: DataFrame, k: int = 25, width: int = DEFAULT_WIDTH,
                  n_lists: int | None = None, target_recall: float = 0.95, sample_queries: int = 32,
                  seed: int = 7) -> DataFrame:
    """Approximate k-NN with an inverted-file index (k-means lists, probe the nearest lists).

    The collection is clustered with Spark ML k-means; each vector joins its
    nearest list and each query probes its nearest lists, with exact distances
    computed only inside probed lists, wherever their vectors lie.  The true
    neighbours of a fixed sample of queries tell how many lists to probe: as many as
    reach the lists of a share ``target_recall`` of them.  A query probes further
    lists where these hold fewer than min(k, n) entries.  Distances are the true
    squared distances.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = queries.sparkSession
    check_width(queries, width)
    n_vectors = collection.count()
    q = queries.select(F.col("query_id").cast("long"), as_float32("embedding").alias("q_embedding"))
    sample = q.orderBy(F.xxhash64("query_id"), "query_id").limit(sample_queries).toPandas()
    if n_vectors == 0 or sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, doc_id string, distance double, text string")
    n_lists = n_lists or max(1, min(4096, int(math.sqrt(n_vectors))))
    vectors = collection.select("doc_id", as_float32("embedding").alias("embedding"))
    featured = vectors.withColumn("features", array_to_vector("embedding"))
    model = KMeans(k=n_lists, seed=seed, maxIter=5, initMode="random", predictionCol="list_id").fit(featured)
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    listed = materialize(model.transform(featured).select("doc_id", "embedding", "list_id"))
    sizes = np.zeros(len(centers), dtype=np.int64)
    for row in listed.groupBy("list_id").count().collect():
        sizes[row["list_id"]] = row["count"]

    def lists_by_distance(part: pd.DataFrame) -> np.ndarray:
        points = np.stack(part["q_embedding"].to_numpy()).astype(np.float64)
        distance = np.einsum("ij,ij->i", centers, centers) - 2.0 * (points @ centers.T)
        return np.argsort(distance, axis=1, kind="stable")

    score = _block_top_k(k)
    near = listed.select("doc_id", "embedding").mapInArrow(
        lambda batches: (_as_batch(score(sample, batch)) for batch in batches), _CANDIDATE_SCHEMA)
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "doc_id"))), 1, k)
    truth = near.groupBy("query_id").agg(F.explode(best).alias("hit")).select("query_id", "hit.doc_id")
    place = {(query, number): i for query, order in zip(sample["query_id"], lists_by_distance(sample))
             for i, number in enumerate(order, 1)}
    reached = [place[row["query_id"], row["list_id"]]
               for row in truth.join(listed.select("doc_id", "list_id"), "doc_id").collect()]
    n_probe = int(np.quantile(reached, target_recall, method="higher"))

    def probed(part: pd.DataFrame) -> np.ndarray:
        order = lists_by_distance(part)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        return np.where((np.arange(len(centers)) < n_probe) | (held < min(k, n_vectors)), order, -1)

    return top_k_per_query(nearest_in_place(q, listed, k, probed), collection, k)


def duplicate_vectors(collection: DataFrame) -> DataFrame:
    """Groups of two or more entries with equal vectors (same length, every float equal).

    A 64-bit hash of the vector narrows the candidates first, so only entries
    that share a hash with another are shuffled with their full vector.
    """
    hashed = collection.select("doc_id", "text", "embedding",
                               F.xxhash64("embedding").alias("_h"), F.size("embedding").alias("_n"))
    shared = hashed.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2)
    candidates = hashed.join(shared.select("_h", "_n"), ["_h", "_n"], "left_semi")
    groups = candidates.groupBy("embedding").agg(
        F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        (F.count_distinct("text") == 1).alias("same_text"))
    return groups.filter(F.col("n_rows") >= 2).select("first_doc_id", "n_rows", "doc_ids", "same_text")


# Reference SQL (DuckDB) stating what the queries above return.
KNN_L2_SQL = """
WITH q AS (SELECT question_id, embedding AS e FROM questions WHERE embedding IS NOT NULL),
d AS (SELECT q.question_id, v.doc_id, v.text,
             list_sum(list_transform(range(1, len(q.e) + 1),
                                     lambda i: (CAST(q.e[i] AS DOUBLE) - CAST(v.embedding[i] AS DOUBLE)) ** 2)) AS distance
      FROM q, schema_vectors v)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, distance, text FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, doc_id) AS rank FROM d)
WHERE rank <= 25
"""

DUPLICATE_VECTORS_SQL = """
SELECT min(doc_id) AS first_doc_id, CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(doc_id)) AS doc_ids,
       count(DISTINCT text) = 1 AS same_text
FROM schema_vectors GROUP BY embedding HAVING count(*) >= 2
"""

VECTOR_SAVE_LOAD_SQL = "SELECT doc_id, text, embedding FROM schema_vectors"

VECTOR_ADD_SQL = """
SELECT doc_id, text, embedding FROM schema_vectors
UNION ALL
SELECT 'question:' || CAST(question_id AS VARCHAR), question, CAST(embedding AS FLOAT[])
FROM questions WHERE embedding IS NOT NULL AND question IS NOT NULL
"""
