"""Approximate nearest neighbours by a permutation index.

Every vector is represented by its nearest pivots in order of distance.  Inverted
files list, per pivot, the vectors that rank it and at which place.  They are stored
once, next to the vectors, in blocks.  A query reads the files of its own nearest
pivots, about a tenth of all, which yields Spearman's footrule distance between the
two orders; near orders are reranked by the true distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstar.llm.text_rows import arrow_schema
from loadstar.llm.vector_blocks import BLOCK_ROWS, stored
from loadstar.session import new_work_dir

PIVOTS = 512
#: Nearest pivots by which a vector is represented.
RANKED = 48
#: Vectors on which the footrule limit is fitted, and the share of true neighbours it must admit there.
SAMPLE_VECTORS = 4_000
ADMITTED = 0.95
#: Queries sent to the workers at a time.
QUERY_BLOCK = 8_192
FOUND = "query_id long, vec_id long, score double"


class Pivots(NamedTuple):
    """Pivot vectors, and the least closeness of two orders worth reranking."""

    vectors: np.ndarray
    least_closeness: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        distance = (self.vectors ** 2).sum(1) - 2 * vectors @ self.vectors.T
        return np.argsort(distance, axis=1, kind="stable")[:, :min(RANKED, len(self.vectors))]


class InvertedFiles(NamedTuple):
    """Of each pivot: the vectors of a block that rank it, and at which place.

    The postings of pivot p are those from ``start[p]`` to ``start[p + 1]``.
    """

    start: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    def closeness(self, ranked: np.ndarray, count: int) -> np.ndarray:
        """How near the order of each of the block's ``count`` vectors is to a query's.

        The footrule distance, in which a pivot that isn't ranked counts as placed
        last, is a constant less twice this sum over the pivots that both rank.
        """
        total = np.zeros(count, "i4")
        for place, pivot in enumerate(ranked):
            part = slice(self.start[pivot], self.start[pivot + 1])
            total[self.rows[part]] += len(ranked) - np.maximum(self.places[part], place)
        return total


def post(ranked: np.ndarray, pivots: int) -> InvertedFiles:
    """The inverted files of vectors with these nearest pivots."""
    order = np.argsort(ranked, axis=None, kind="stable")
    rows, places = np.divmod(order, ranked.shape[1])
    start = np.searchsorted(ranked.ravel()[order], np.arange(pivots + 1))
    return InvertedFiles(start.astype("i4"), rows.astype("i4"), places.astype("i4"))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, zero and non-finite vectors and rows without id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest distances, ties to the smaller id."""
    if len(distance) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        return near[np.lexsort((ids[near], distance[near]))[:k]]
    return np.lexsort((ids, distance))


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(((vectors - query) ** 2).sum(1))


def fit_pivots(vectors: DataFrame, k: int) -> Pivots:
    """Draw pivots and fit the footrule limit on a sample of about ``SAMPLE_VECTORS`` vectors.

    The limit admits ``ADMITTED`` of the true ``k`` nearest neighbours within the
    sample.  In the whole table neighbours are nearer still, so recall holds as it grows.
    """
    share = min(1.0, SAMPLE_VECTORS / max(1, vectors.count()))
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).collect()
    usual = Counter(len(row.embedding) for row in rows).most_common(1)
    rows = [row for row in rows if len(row.embedding) == usual[0][0]]
    rows.sort(key=lambda row: row.vec_id)
    sample = np.array([row.embedding for row in rows], "f8").reshape(len(rows), usual[0][0] if usual else 0)
    distinct = np.unique(sample, axis=0)
    chosen = np.random.default_rng(7).permutation(len(distinct))[:PIVOTS]
    pivots = Pivots(distinct[chosen], 0)
    if len(sample) <= k:
        return pivots
    ranked, ids = pivots.ranked(sample), np.arange(len(sample))
    files = post(ranked, len(pivots.vectors))
    closeness = [files.closeness(ranked[q], len(sample))[nearest(distances(sample, sample[q]), ids, k + 1)]
                 for q in range(0, len(sample), max(1, len(sample) // 400))]
    return pivots._replace(least_closeness=int(np.quantile(np.concatenate(closeness), 1 - ADMITTED)))


def build_index(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """Store all vectors in blocks with their inverted files: one row per block, arrays as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                data = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                arrays = (part.column(0).to_numpy(), data, *post(pivots.ranked(data), len(pivots.vectors)))
                yield pa.RecordBatch.from_arrays([pa.array([array.tobytes()], pa.binary()) for array in arrays], names=names)

    names = ["ids", "vectors", *InvertedFiles._fields]
    return stored(vectors.mapInArrow(run, ", ".join(f"{name} binary" for name in names)), "permutation_index")


def search_index(index: DataFrame, pivots: Pivots, queries: list, k: int, folder: str) -> None:
    """Add the ``k`` nearest vectors of each of a block of queries to the table in ``folder``.

    The queries go to every block of the index, and leave the workers afterwards.
    """
    ids = np.array([row.vec_id for row in queries], "i8")
    points = np.array([row.embedding for row in queries], "f8")
    sent = index.sparkSession.sparkContext.broadcast((ids, points, pivots.ranked(points)))
    least = pivots.least_closeness
    schema = arrow_schema(index, [], FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, points, orders = sent.value
        for batch in batches:
            for row in zip(*batch.columns):
                own, data, *postings = (np.frombuffer(value.as_buffer(), kind) for value, kind in zip(
                    row, ("i8", "f8", "i4", "i4", "i4")))
                data, files = data.reshape(len(own), -1), InvertedFiles(*postings)
                found = []
                for query, point, order in zip(query_ids, points, orders):
                    closeness = files.closeness(order, len(own))
                    closeness[own == query] = -1
                    # Below the limit only where a block would otherwise yield fewer than k.
                    limit = min(least, np.partition(closeness, -k)[-k] if len(own) > k else 0)
                    rows = np.flatnonzero(closeness >= max(0, limit))
                    distance = distances(data[rows], point)
                    best = nearest(distance, own[rows], k)
                    found.append((np.full(len(best), query), own[rows[best]], distance[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], schema=schema)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    index.mapInArrow(run, StructType.fromDDL(FOUND)).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).write.mode("append").parquet(folder)
    sent.destroy()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` nearest vectors found.

    ``vectors`` and ``queries`` have vec_id and embedding; a query's own vec_id is no
    candidate.  Nearness is Euclidean, ties go to the smaller vec_id.  Null, zero and
    non-finite vectors and those of another length than most take no part.  With ``k``
    candidates or fewer, all are returned.  A repeated row of ``vectors`` is a candidate
    as often as it is there, one of ``queries`` is searched once.  Queries go to the
    workers in blocks of a bounded size, one after another.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries).distinct()
    pivots = fit_pivots(vectors, k)
    length = pivots.vectors.shape[1]
    vectors, queries = (table.where(F.size("embedding") == length) for table in (vectors, queries))
    blocks = ceil(queries.count() / QUERY_BLOCK)
    columns = ["query_id", "rank", "vec_id", "score"]
    if not blocks:
        return spark.createDataFrame([], f"{FOUND}, rank int").select(columns)
    index, folder = build_index(vectors, pivots), new_work_dir(spark, "neighbours")
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)) == block).collect()
        if part:
            search_index(index, pivots, part, k, folder)
    return spark.read.schema(f"{FOUND}, rank int").parquet(folder).select(columns)
