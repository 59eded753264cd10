"""Vectors as integers, stored in blocks that later passes read again and again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from loadstar.llm.text_rows import arrow_schema
from loadstar.session import new_work_dir

#: Vectors in one block: a task holds one at a time.
BLOCK_ROWS = 4096
SCALE = 1024
#: Integers below this in size keep squared distances exact in 64 bits.
LARGEST = 1 << 26


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor empty and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))


def as_integers(values: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` of every component."""
    scaled = np.floor(values.astype("f8") * SCALE)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE} in size")
    return scaled.astype("i8")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    path = new_work_dir(df.sparkSession, purpose)
    # Small row groups: a reader holds a whole group of these long rows.
    df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.parquet(path)


def store_blocks(vectors: DataFrame, keep: list[str], names: list[str],
                 make: Callable[[np.ndarray], tuple[bytes, ...]]) -> DataFrame:
    """One row per block: the ``keep`` columns as arrays, and what ``make`` computes of its integer vectors.

    All vectors must have the same length.
    """
    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in vectors.select(*keep).schema.fields]
                        + [StructField(name, BinaryType()) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], "i4"), column) for column in part.columns[:-1]]
                data = part.columns[-1].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                made = [pa.array([value], pa.binary()) for value in make(as_integers(data))]
                yield pa.RecordBatch.from_arrays(lists + made, names=schema.names)

    return stored(vectors.select(*keep, "embedding").mapInArrow(run, schema), "vector_blocks")


def per_vector(blocks: DataFrame, keep: list[str], names: list[str], added: str,
               compute: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """One row per vector again: the ``keep`` columns and the ``added`` ones, computed block by block."""
    fields = [StructField(name, blocks.schema[name].dataType.elementType) for name in keep]
    out = StructType(fields + StructType.fromDDL(added).fields)
    schema = arrow_schema(blocks.sparkSession.createDataFrame([], out), out.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                kept = [part.column(i).flatten() for i in range(len(keep))]
                made = compute(*(part.column(len(keep) + i)[0].as_py() for i in range(len(names))))
                columns = kept + [pa.array(values) for values in made]
                yield pa.RecordBatch.from_arrays(
                    [column.cast(field.type) for column, field in zip(columns, schema)], schema=schema)

    return blocks.select(*keep, *names).mapInArrow(run, out)


def sums_by_group(blocks: DataFrame, names: list[str], groups: int, width: int,
                  add: Callable[..., None]) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of vectors per group over all blocks.

    ``add`` gets a task's counts and totals to add one block to, so that every task
    sends at most ``groups`` rows.
    """
    ddl = "group int, n long, total array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(groups, "i8"), np.zeros((groups, width), "i8")
        for batch in batches:
            for row in range(batch.num_rows):
                add(counts, totals, *(column[row].as_py() for column in batch.columns))
        found = np.flatnonzero((counts != 0) | totals.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype("i4")), pa.array(counts[found]), pa.array(list(totals[found]), pa.list_(pa.int64()))],
            names=["group", "n", "total"])

    partial = blocks.select(*names).mapInArrow(run, ddl)
    rows = partial.groupBy("group").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
    counts, totals = np.zeros(groups, "i8"), np.zeros((groups, width), "i8")
    for row in rows:
        counts[row[0]], totals[row[0]] = row[1], row[2:]
    return counts, totals
