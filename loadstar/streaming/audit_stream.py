"""Audit-log counters kept current while audit rows arrive as a stream.

Rows may arrive in any grouping and up to days late, and a run may be logged
twice, so both queries deduplicate by ``run_id`` in state (no watermark: no row
may be dropped as late) and aggregate in complete mode.  Each micro-batch's
complete result is written through ``foreachBatch`` as the table's generation
numbered by the batch id; a retried batch rewrites the same generation, and the
checkpoint records progress, so a restart neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstar.sinks.warehouse import Warehouse

FAILED = "FAILED"
SUCCESS = "SUCCESS"


def status_counts(audit_stream: DataFrame) -> DataFrame:
    """Streaming failed/success run counters, each run_id counted once."""
    runs = audit_stream.select("run_id", "status").dropDuplicates(["run_id"])
    return runs.agg(
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed_runs"),
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("success_runs"))


def hourly_totals(audit_stream: DataFrame) -> DataFrame:
    """Streaming runs per one-hour window of pipeline_start (late rows kept)."""
    runs = audit_stream.select("run_id", "status", "pipeline_start").dropDuplicates(["run_id"])
    hourly = runs.groupBy(F.window(F.col("pipeline_start"), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("n_failed"),
        F.count_if(F.col("status") == SUCCESS).cast("bigint").alias("n_success"))
    return hourly.select(F.col("w.start").alias("hour_start"),
                         "n_runs", "n_failed", "n_success")


def write_complete(result: DataFrame, warehouse: Warehouse, name: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep ``name`` equal to the latest complete result of a streaming aggregate."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace_at(name, batch_id + 1, batch)

    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(commit))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
