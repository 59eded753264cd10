"""Keep a text-only customer target current while CSV records arrive as a stream.

Every micro-batch of raw records is split against the (static) file headers,
rejects are set aside with their reasons, and the accepted records become
changes stamped by (file arrival time, file path, record number).  The batch is
reduced per key and column to its latest change (a partial aggregate, so a hot
key is combined before the shuffle) and appended as the change log generation
of that batch id.  A retried batch rewrites the same generation and the
checkpoint records progress, so a restart neither loses nor repeats records.

The target is the column-wise latest change per key over the starting target
and all change generations: the same rule as applying the records in stamp
order, whatever the micro-batch sizes or arrival order.  Each micro-batch costs
work in proportion to the batch, not to the target; reading folds the log (and
can be compacted into a new starting target at any time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.clock import micros
from loadstar.operators.merge import _value_of
from loadstar.sources.landing import Landing, readable_files, split_records, spread
from loadstar.sinks import filesystem

KEY = "id"


def merge_column_orders(first: Sequence[str], headers: Sequence[Sequence[str]]) -> list[str]:
    """One column order from several headers.

    Start from ``first``; a name not yet placed goes right before the next name
    of its header that is already placed, else right after the previous one,
    else at the end.
    """
    order = list(first)
    for header in headers:
        for i, name in enumerate(header):
            if name in order:
                continue
            after = [n for n in header[i + 1:] if n in order]
            before = [n for n in header[:i] if n in order]
            if after:
                order.insert(order.index(after[0]), name)
            elif before:
                order.insert(order.index(before[-1]) + 1, name)
            else:
                order.append(name)
    return order


def feed_columns(landing: Landing, target: DataFrame, key: str = KEY) -> list[str]:
    """Columns of the target and of the readable files that carry the key."""
    # Distinct headers only (few, however many files), in order of first arrival.
    distinct_headers = (readable_files(landing.files).filter(F.array_contains("names", key))
                        .groupBy("names").agg(F.min(F.struct("arrived_at", "file_path")).alias("_first"))
                        .orderBy("_first"))
    headers = [list(r["names"]) for r in distinct_headers.select("names").collect()]
    return merge_column_orders(target.columns, headers)


def split_batch(records: DataFrame, files: DataFrame, key: str = KEY, broadcast: bool | None = None) -> DataFrame:
    """A batch of raw records split by their files' headers, with arrival, key and reject reason."""
    split = split_records(records, files, broadcast).filter(F.array_contains("names", key))
    arrivals = files.select("file_path", micros(F.col("arrived_at")).alias("_arrived"))
    split = split.join(arrivals, "file_path").withColumn("_key", _value_of(key))
    reason = F.when(F.col("too_many"), "TOO_MANY_FIELDS").when(F.col("_key").isNull(), "NULL_KEY")
    return split.withColumn("reject_reason", reason)


def batch_rejects(split: DataFrame) -> DataFrame:
    """Rejected records of a split batch with their reasons."""
    return split.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "record_no", "reject_reason", "record").dropDuplicates(["file_path", "record_no"])


def batch_changes(split: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """The key plus one ``struct(s, v)`` per value column: the latest value in a split batch.

    A column that no record of the batch has is NULL.
    """
    stamp = F.struct(F.col("_arrived").alias("a"), F.col("file_path").alias("f"), F.col("record_no").alias("r"))
    accepted = split.filter(F.col("reject_reason").isNull())
    values = [c for c in columns if c != key]
    changes = accepted.select(
        F.col("_key").alias(key),
        *[F.when(F.array_contains("names", c), F.struct(stamp.alias("s"), _value_of(c).alias("v"))).alias(f"_c_{c}")
          for c in values])
    return changes.groupBy(key).agg(*[F.max(f"_c_{c}").alias(f"_c_{c}") for c in values])


def start_feed(spark: SparkSession, record_stream: DataFrame, landing: Landing, columns: Sequence[str],
               root: str, checkpoint: str, available_now: bool = True):
    """Start the streaming load; change and reject generations go under ``root``."""
    files = landing.files
    broadcast = landing.broadcast_headers

    def commit(batch: DataFrame, batch_id: int) -> None:
        # Kept while both results are written, so that each record is read and split once.
        split = split_batch(spread(batch), files, broadcast=broadcast).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch_changes(split, columns).write.mode("overwrite").parquet(f"{root}/changes/b{batch_id:09d}")
            batch_rejects(split).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{root}/rejects/b{batch_id:09d}")
        finally:
            split.unpersist()

    writer = record_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _state(spark: SparkSession, target: DataFrame, columns: Sequence[str], root: str,
           key: str = KEY) -> tuple[DataFrame, int]:
    """Per key and column the latest (stamp, value), and the last batch id folded in."""
    values = [c for c in columns if c != key]
    stamp_type = "struct<a:bigint,f:string,r:bigint>"
    base = target.select(
        key, *[(F.struct(F.lit(None).cast(stamp_type).alias("s"), F.col(c).cast("string").alias("v"))
                if c in target.columns else F.lit(None).cast(f"struct<s:{stamp_type},v:string>")).alias(f"_c_{c}")
               for c in values])
    compacted = filesystem.numbered_folders(spark, f"{root}/compacted", "c")
    last = -1
    if compacted:
        last, _, path = compacted[-1]
        base = spark.read.schema(base.schema).parquet(path)
    newer = [batch for batch in filesystem.numbered_folders(spark, f"{root}/changes", "b") if batch[0] > last]
    if newer:
        base = base.unionByName(spark.read.schema(base.schema).parquet(*[path for _, _, path in newer]))
        last = newer[-1][0]
    merged = base.groupBy(key).agg(*[F.max(f"_c_{c}").alias(f"_c_{c}") for c in values])
    return merged, last


def current_target(spark: SparkSession, target: DataFrame, columns: Sequence[str], root: str,
                   key: str = KEY) -> DataFrame:
    """The target as of the committed change generations: latest change per key and column."""
    values = [c for c in columns if c != key]
    merged, _ = _state(spark, target, columns, root, key)
    return merged.select(key, *[F.col(f"_c_{c}.v").alias(c) for c in values])


def compact(spark: SparkSession, target: DataFrame, columns: Sequence[str], root: str, key: str = KEY) -> None:
    """Fold the committed change generations into one snapshot that keeps the stamps.

    Later reads start from the newest snapshot and fold only newer batches, so
    read cost stays bounded however long the stream runs.  Safe while the
    stream runs: a snapshot only covers batches that had committed.
    """
    merged, last = _state(spark, target, columns, root, key)
    if last >= 0:
        merged.write.mode("overwrite").parquet(f"{root}/compacted/c{last:09d}")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame | None:
    parts = [f"{root}/rejects/{d}" for d in filesystem.child_dirs(spark, f"{root}/rejects")
             if filesystem.committed(spark, f"{root}/rejects/{d}")]
    return spark.read.parquet(*parts) if parts else None
