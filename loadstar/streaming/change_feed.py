"""Keep a copy of a table current from its stream of inserts, updates and deletes.

A change has the row's columns, ``kind`` (INSERT, UPDATE or DELETE) and ``changed_at``.  Each
micro-batch is reduced to the latest change per key and stored under its batch id, so a
retried batch replaces itself.  The copy is the latest change per key over all batches.
Deletes are kept as changes, so an insert that arrives after a later delete doesn't
bring the row back, and neither arrival order nor repeats make a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.text import text_projection
from loadstar.sinks import filesystem

CHANGE = ["changed_at", "kind"]


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The latest change of each key; at equal times an insert is the earlier one."""
    order = F.struct("changed_at", (F.col("kind") != "INSERT").alias("later"), F.struct(*changes.columns).alias("row"))
    return changes.groupBy(key).agg(F.max(order).alias("_last")).select("_last.row.*")


def start_changes(changes: DataFrame, key: str, root: str, checkpoint: str):
    """Start applying a stream of changes to the copy under ``root``; it ends when all that has arrived is applied."""
    def store(batch: DataFrame, batch_id: int) -> None:
        latest_changes(batch, key).write.mode("overwrite").parquet(f"{root}/changes/b{batch_id:09d}")

    return (changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
            .trigger(availableNow=True).start())


def _stored(spark: SparkSession, root: str) -> tuple[list[str], int]:
    """Folders whose changes make up the copy, and the last batch among them (-1 without any)."""
    folded = filesystem.numbered_folders(spark, f"{root}/folded", "f")[-1:]
    after = folded[0][0] if folded else -1
    batches = [batch for batch in filesystem.numbered_folders(spark, f"{root}/changes", "b") if batch[0] > after]
    used = folded + batches
    return [path for _, _, path in used], used[-1][0] if used else -1


def fold_changes(spark: SparkSession, key: str, root: str) -> None:
    """Fold the stored batches into one, so that reading the copy stays cheap however long the stream runs."""
    paths, last = _stored(spark, root)
    if len(paths) > 1:
        latest_changes(spark.read.parquet(*paths), key).write.mode("overwrite").parquet(f"{root}/folded/f{last:09d}")


def current_copy(spark: SparkSession, key: str, root: str) -> DataFrame | None:
    """The copy as text, one row per key that wasn't deleted; None before the first batch."""
    paths, _ = _stored(spark, root)
    if not paths:
        return None
    return text_projection(latest_changes(spark.read.parquet(*paths), key).filter("kind != 'DELETE'").drop(*CHANGE))
