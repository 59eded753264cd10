"""Compresses vectors to one code per part, by k-means over metric trees.

Vectors are cut into equal parts, each position with a codebook of its own.  Blocks of
vectors are turned into metric trees once (see ``metric_trees``); every round passes
over the trees, and only the sums that each entry owns leave a task.
"""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm import metric_trees
from loadstar.llm.vector_blocks import as_integers, finite_vectors, per_vector, store_blocks, sums_by_group

PARTS = 4
#: Entries per codebook: a code is one byte per part.
ENTRIES = 256
ROUNDS = 4


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal consecutive parts: one table of parts per position."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def usual_length(vectors: DataFrame, parts: int) -> DataFrame:
    """The vectors of the most frequent length that can be cut into ``parts``, the shorter one if two are as frequent."""
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where(F.col("n") % parts == 0)
    most = lengths.orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (most[0] if most else 0))


def compress_vectors(vectors: DataFrame, keep: list[str], parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The ``keep`` columns with ``codes`` (one byte per part) and ``error``; and the codebooks.

    Works on ``floor(1024 * x)`` of each component, exactly.  Codebooks start as the parts
    of the vectors with the smallest vec_id (null ones last, ties by vector) and take the
    floor of the mean of the parts nearest to them, ``rounds`` times; an entry without
    parts stays.  ``error`` is the squared distance to the coded vector.  Rows whose
    vector is null, empty or holds null or non-finite components are left out, as are
    those of another length than most.  Repeated rows get equal codes.  With fewer
    vectors than ``entries`` the codebooks are as short; without any they are empty.
    """
    usable = usual_length(finite_vectors(vectors), parts)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    if not first:
        empty = usable.select(*keep, F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty.limit(0), np.zeros((parts, 0, 0), "i8")
    books = np.ascontiguousarray(cut(as_integers(np.array([row[0] for row in first])), parts))

    def trees(block: np.ndarray) -> tuple[bytes]:
        return (pickle.dumps([metric_trees.build_tree(part) for part in cut(block, parts)]),)

    blocks = store_blocks(usable, keep, ["_trees"], trees)
    size, width = books.shape[1:]
    for _ in range(rounds):
        def add(counts: np.ndarray, totals: np.ndarray, data: bytes, books: np.ndarray = books) -> None:
            for part, tree in enumerate(pickle.loads(data)):
                own = slice(part * size, (part + 1) * size)
                metric_trees.add_owned(tree, books[part], counts[own], totals[own])

        counts, totals = sums_by_group(blocks, ["_trees"], parts * size, width, add)
        used = counts > 0
        moved = books.reshape(-1, width).copy()
        moved[used] = totals[used] // counts[used, None]
        books = moved.reshape(parts, size, width)

    def encode(data: bytes) -> tuple[list[bytes], np.ndarray]:
        codes, error = [], 0
        for tree, book in zip(pickle.loads(data), books):
            owner = np.empty(len(tree.places), "i8")
            points = np.empty(tree.points.shape, "i8")
            owner[tree.places], points[tree.places] = metric_trees.assign(tree, book)[0], tree.points
            codes.append(owner.astype("u1"))
            error = error + ((points - book[owner]) ** 2).sum(1)
        return [row.tobytes() for row in np.stack(codes, 1)], error

    return per_vector(blocks, keep, ["_trees"], "codes binary, error long", encode), books
