"""Reading a Parquet table as a stream of files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadstar.sinks import filesystem


def table_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table: a folder of files, or one file.

    A file stream watches a folder, so a single-file table is read from its
    folder with a filter on the file's name.  ``files_per_batch`` limits a
    micro-batch; without it a batch takes all files that are there.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider is chosen.

    Deduplication state grows with the keys seen; the default provider keeps
    it all on the JVM heap.  Applies to queries started afterwards.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_PROVIDER) in ("", _DEFAULT_PROVIDER):
        spark.conf.set(key, ROCKSDB_PROVIDER)
