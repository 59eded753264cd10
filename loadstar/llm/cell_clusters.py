"""Clusters vectors around centroids over a vector-approximation file.

Every component is stored as the number of its cell, one byte, next to the full
vectors.  Lookup tables give an interval for the distance of a vector to each
centroid; only where the intervals of several centroids overlap are full vectors
fetched and compared.  Rounds exchange the sums of the vectors that changed cluster.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.vector_blocks import as_integers, finite_vectors, per_vector, store_blocks, sums_by_group

CLUSTERS = 8
ROUNDS = 10
#: Cells per component (eight bits).
CELLS = 256
COLUMNS = ["_marks", "_cells", "_vectors"]


class Block(NamedTuple):
    """The edges of each component's cells, the cells by component, and the full vectors."""

    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray


def approximate(vectors: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """A block as bytes.  Cells hold equally many of the block's values; the outer edges are its extremes."""
    marks = np.quantile(vectors, np.linspace(0, 1, CELLS + 1), axis=0, method="nearest").astype("i4")
    cells = np.array([np.searchsorted(edges[1:-1], values, "right") for edges, values in zip(marks.T, vectors.T)], "u1")
    return marks.tobytes(), cells.tobytes(), vectors.astype("i4").tobytes()


def read_block(marks: bytes, cells: bytes, vectors: bytes, width: int) -> Block:
    """The block that ``approximate`` wrote."""
    return Block(np.frombuffer(marks, "i4").reshape(-1, width), np.frombuffer(cells, "u1").reshape(width, -1),
                 np.frombuffer(vectors, "i4").reshape(-1, width))


def intervals(block: Block, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of every vector to every centroid, by its cells alone.

    All are less the distance to the centroids' middle.  This leaves their order as it
    is and makes the intervals much narrower: what remains changes evenly within a cell,
    so its edges bound it.
    """
    marks = block.marks[:, :, None].astype("i8")
    edges = (marks - centroids.T) ** 2 - (marks - centroids.mean(0).astype("i8")[:, None]) ** 2
    least, greatest = np.minimum(edges[:-1], edges[1:]), np.maximum(edges[:-1], edges[1:])
    return tuple(sum(table[cells, i] for i, cells in enumerate(block.cells)) for table in (least, greatest))


def distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    return ((vectors.astype("i8") - centroid) ** 2).sum(-1)


def nearest_centroids(block: Block, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of every vector, ties to the smaller number."""
    least, greatest = intervals(block, centroids)
    possible = least <= greatest.min(1)[:, None]
    owner = possible.argmax(1)
    open_rows = np.flatnonzero(possible.sum(1) > 1)
    fetched = block.vectors[open_rows]
    exact = np.stack([distances(fetched, centroid) for centroid in centroids], 1)
    owner[open_rows] = exact.argmin(1)
    return owner


def cluster_vectors(vectors: DataFrame, keep: list[str], clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    width: int = 64, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """The ``keep`` columns with ``cluster`` and ``distance`` (squared); and the centroids.

    Works on ``floor(1024 * x)`` of each component, exactly.  Centroids start as the vectors
    whose ``seed:vec_id`` has the smallest SHA-256 digests (null ids last, ties by vector)
    and take the floor of the mean of the vectors nearest to them, ``rounds`` times; one
    without vectors stays.  Vectors of another length than ``width`` or with null or
    non-finite components are left out.  Repeated rows get equal results.  With fewer
    vectors than ``clusters`` there are as many centroids; an empty table gives no rows.
    """
    usable = finite_vectors(vectors).where(F.size("embedding") == width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = usable.orderBy(digest.asc_nulls_last(), "embedding").select("embedding").limit(clusters).collect()
    if not first:
        empty = usable.select(*keep, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty.limit(0), np.zeros((0, width), "i8")
    centroids, before = as_integers(np.array([row[0] for row in first])), None
    blocks = store_blocks(usable, keep, COLUMNS, approximate)
    counts, totals = np.zeros(len(centroids), "i8"), np.zeros((len(centroids), width), "i8")
    for _ in range(rounds):
        def add(counts: np.ndarray, totals: np.ndarray, *data: bytes, now: np.ndarray = centroids,
                before: np.ndarray | None = before) -> None:
            block = read_block(*data, width)
            owner = nearest_centroids(block, now)
            old = np.full(len(owner), -1) if before is None else nearest_centroids(block, before)
            changed = np.flatnonzero(owner != old)
            moved = block.vectors[changed]
            for cluster in range(len(now)):
                came, left = owner[changed] == cluster, old[changed] == cluster
                counts[cluster] += came.sum() - left.sum()
                totals[cluster] += moved[came].sum(0, dtype="i8") - moved[left].sum(0, dtype="i8")

        more, moved = sums_by_group(blocks, COLUMNS, len(centroids), width, add)
        counts, totals, before = counts + more, totals + moved, centroids
        centroids = np.where(counts[:, None] > 0, totals // np.maximum(counts, 1)[:, None], centroids)
        if (centroids == before).all():
            break

    def final(*data: bytes) -> tuple[np.ndarray, np.ndarray]:
        block = read_block(*data, width)
        owner = nearest_centroids(block, centroids)
        return owner.astype("i4"), distances(block.vectors, centroids[owner])

    return per_vector(blocks, keep, COLUMNS, "cluster int, distance long", final), centroids
