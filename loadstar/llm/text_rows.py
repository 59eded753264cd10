"""Per-row text work in Arrow batches, with bounded memory per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstar.sources.landing import spread

SLICE_ROWS = 256


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, dealt over the session's cores if it arrives in fewer splits."""
    return spread(spark.read.parquet(f"{tables_dir}/{name}.parquet"))


def arrow_schema(df: DataFrame, columns: list[str], added: str = "") -> pa.Schema:
    """Arrow types of some columns of ``df`` and of ``added`` columns given as DDL."""
    fields = list(df.select(*columns).schema.fields)
    return to_arrow_schema(StructType(fields + (StructType.fromDDL(added).fields if added else [])))


def add_columns(df: DataFrame, keep: list[str], inputs: list[str], added: str,
                compute: Callable[..., Iterable[tuple]]) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by the ``added`` ones, one output row per row.

    ``compute`` gets one list per ``inputs`` column, for a slice of at most
    ``SLICE_ROWS`` rows, and returns one tuple per row.  Slices keep the
    decoded texts of a worker small whatever the size of an Arrow batch.
    """
    columns = list(dict.fromkeys(keep + inputs))
    schema = arrow_schema(df, keep, added)
    types = [schema.field(len(keep) + i).type for i in range(len(schema) - len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = list(compute(*(part.column(columns.index(c)).to_pylist() for c in inputs)))
                made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
                kept = [part.column(columns.index(c)).cast(schema.field(i).type) for i, c in enumerate(keep)]
                yield pa.RecordBatch.from_arrays(kept + made, schema=schema)

    out = StructType(df.select(*keep).schema.fields + StructType.fromDDL(added).fields)
    return df.select(*columns).mapInArrow(run, out)
