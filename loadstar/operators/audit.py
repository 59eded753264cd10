"""Queries over the audit log of load runs.

The log is append-only and a run may be logged twice (identical rows), so every
query treats rows equal in ``run_id`` as one run.  Where a query only counts,
it counts distinct run ids instead of first removing the copies, which keeps
the work a single partial/final aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.clock import ntz_literal, seconds_between

FAILED = "FAILED"
SUCCESS = "SUCCESS"


def distinct_runs(audit: DataFrame) -> DataFrame:
    """One row per run_id (copies of a run are identical, so any one is kept)."""
    return audit.dropDuplicates(["run_id"])


def run_status_counts(audit: DataFrame) -> DataFrame:
    """All-time failed and successful runs (status compared exactly)."""
    return audit.agg(
        F.count_distinct(F.when(F.col("status") == FAILED, F.col("run_id"))).cast("bigint").alias("failed_runs"),
        F.count_distinct(F.when(F.col("status") == SUCCESS, F.col("run_id"))).cast("bigint").alias("success_runs"),
    )


def recent_runs(audit: DataFrame, n: int = 20) -> DataFrame:
    """The n runs that started last (NULL start first, ties by run_id), with rank.

    A top-n: Spark plans it as TakeOrderedAndProject, keeping n rows per task.
    """
    ordered = distinct_runs(audit).select(
        "run_id", "source_table", "status", "pipeline_start", "pipeline_end"
    ).orderBy(F.col("pipeline_start").desc_nulls_first(), F.col("run_id").asc()).limit(n)
    ranked = ordered.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("pipeline_start").desc_nulls_first(), "run_id")))
    return ranked.select(F.col("rank").cast("int"), "run_id", "source_table", "status",
                         "pipeline_start", "pipeline_end")


def runs_by_source_status(audit: DataFrame) -> DataFrame:
    """Runs per (source_table, status) as stored; NULL is its own group."""
    return audit.groupBy("source_table", "status").agg(
        F.count_distinct("run_id").cast("bigint").alias("n_runs"))


def latest_run_per_source(audit: DataFrame) -> DataFrame:
    """Each source table's most recent run (latest start, ties by the greatest run_id)."""
    latest = F.max(F.struct("pipeline_start", "run_id", "status", "pipeline_end", "error_message"))
    return (audit.filter(F.col("source_table").isNotNull())
            .groupBy("source_table").agg(latest.alias("_l"))
            .select("source_table", "_l.run_id", "_l.status", "_l.pipeline_start",
                    "_l.pipeline_end", "_l.error_message"))


def daily_run_totals(audit: DataFrame) -> DataFrame:
    """Runs, failures and rows inserted/updated/rejected per calendar day of the start."""
    runs = distinct_runs(audit)
    return runs.groupBy(F.to_date("pipeline_start").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("n_failed"),
        F.coalesce(F.sum("insert_count"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum("update_count"), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum("reject_count"), F.lit(0)).cast("bigint").alias("rejected"),
    )


def run_duration_stats(audit: DataFrame) -> DataFrame:
    """Duration statistics of successful runs per source table, bad clocks set aside."""
    runs = distinct_runs(audit.filter((F.col("status") == SUCCESS) & F.col("source_table").isNotNull()))
    bad = F.col("pipeline_end").isNull() | (F.col("pipeline_end") < F.col("pipeline_start"))
    seconds = seconds_between(F.col("pipeline_start"), F.col("pipeline_end"))
    good_seconds = F.when(~bad, seconds)
    return runs.groupBy("source_table").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_if(bad).cast("bigint").alias("n_bad_clock"),
        F.min(good_seconds).cast("double").alias("min_s"),
        F.avg(good_seconds).cast("double").alias("avg_s"),
        F.max(good_seconds).cast("double").alias("max_s"),
    )


def failure_reasons(audit: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their error."""
    runs = distinct_runs(audit.filter(F.col("status") == FAILED))
    reason = F.regexp_replace(F.substring_index(F.col("error_message"), "\n", 1), r"^\s+|\s+$", "")
    return runs.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_distinct("source_table").cast("bigint").alias("n_sources"),
        F.max("pipeline_start").alias("last_seen"),
    )


def repeated_audit_rows(audit: DataFrame) -> DataFrame:
    """Runs logged more than once, with the number of their rows."""
    return (audit.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
            .filter(F.col("n_rows") >= 2))


def orphan_runs(audit: DataFrame, configs: DataFrame) -> DataFrame:
    """Runs without a config id (NO_CONFIG_ID) or naming an unknown config (UNKNOWN_CONFIG)."""
    runs = distinct_runs(audit).select("run_id", "config_id", "source_table")
    known = configs.select(F.col("id").alias("_known")).distinct()
    joined = runs.join(known, runs["config_id"] == known["_known"], "left")
    reason = (F.when(F.col("config_id").isNull(), "NO_CONFIG_ID")
              .when(F.col("_known").isNull(), "UNKNOWN_CONFIG"))
    return joined.select("run_id", "config_id", "source_table", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


def never_run_configs(configs: DataFrame, audit: DataFrame) -> DataFrame:
    """Active configs with no audit row at all."""
    ran = audit.select(F.col("config_id")).filter(F.col("config_id").isNotNull()).distinct()
    active = configs.filter(F.col("is_active"))
    return active.join(ran, active["id"] == ran["config_id"], "left_anti").select(
        F.col("id").alias("config_id"), "source_system", "source_table")


def stale_active_sources(configs: DataFrame, audit: DataFrame,
                         as_of: dt.datetime = dt.datetime(2026, 12, 1),
                         max_age_days: int = 7) -> DataFrame:
    """Active configs whose last successful run (at or before as_of) is missing or too old."""
    as_of_lit = ntz_literal(as_of)
    last = (audit.filter((F.col("status") == SUCCESS) & (F.col("pipeline_start") <= as_of_lit)
                         & F.col("config_id").isNotNull())
            .groupBy("config_id").agg(F.max("pipeline_start").alias("last_success")))
    active = configs.filter(F.col("is_active")).select(F.col("id").alias("config_id"), "source_table")
    limit = as_of_lit - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    return (active.join(last, "config_id", "left")
            .filter(F.col("last_success").isNull() | (F.col("last_success") < limit))
            .select("config_id", "source_table", "last_success"))


def last_run_status(audit: DataFrame) -> DataFrame:
    """Per config id: the status of its latest run (latest start, ties by greatest run_id)."""
    latest = F.max(F.struct("pipeline_start", "run_id", "status"))
    return (audit.filter(F.col("config_id").isNotNull()).groupBy("config_id")
            .agg(latest.alias("_l")).select("config_id", F.col("_l.status").alias("last_status")))


def load_throughput(audit: DataFrame) -> DataFrame:
    """Rows loaded per second per source table, over successful runs with sound clocks.

    rows_loaded sums inserts and updates; seconds sums the run durations
    (pipeline_end minus pipeline_start, runs with a missing or earlier end left
    out); rows_per_second is their ratio (NULL when no time was recorded).
    """
    runs = distinct_runs(audit.filter((F.col("status") == SUCCESS) & F.col("source_table").isNotNull()
                                      & F.col("pipeline_end").isNotNull()
                                      & (F.col("pipeline_end") >= F.col("pipeline_start"))))
    seconds = seconds_between(F.col("pipeline_start"), F.col("pipeline_end"))
    rows = F.coalesce(F.col("insert_count"), F.lit(0)) + F.coalesce(F.col("update_count"), F.lit(0))
    totals = runs.groupBy("source_table").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"), F.sum(rows).cast("bigint").alias("rows_loaded"),
        F.sum(seconds).cast("double").alias("seconds"))
    return totals.withColumn("rows_per_second", F.when(F.col("seconds") > 0, F.col("rows_loaded") / F.col("seconds")))


def reject_rate_by_source(audit: DataFrame) -> DataFrame:
    """Share of records rejected per source table, over successful runs."""
    runs = distinct_runs(audit.filter((F.col("status") == SUCCESS) & F.col("source_table").isNotNull()))
    total = (F.coalesce(F.col("insert_count"), F.lit(0)) + F.coalesce(F.col("update_count"), F.lit(0))
             + F.coalesce(F.col("reject_count"), F.lit(0)))
    sums = runs.groupBy("source_table").agg(
        F.sum(F.coalesce(F.col("reject_count"), F.lit(0))).cast("bigint").alias("rejected"),
        F.sum(total).cast("bigint").alias("records"))
    return sums.withColumn("reject_rate", F.when(F.col("records") > 0, F.col("rejected") / F.col("records")))


# Reference SQL (DuckDB) stating what the queries above return; the tests
# compare each query with it over the same tables.
_RUNS = "(SELECT DISTINCT ON (run_id) * FROM audit_runs ORDER BY run_id)"

RUN_STATUS_COUNTS_SQL = """
SELECT CAST(count(DISTINCT CASE WHEN status = 'FAILED' THEN run_id END) AS BIGINT) AS failed_runs,
       CAST(count(DISTINCT CASE WHEN status = 'SUCCESS' THEN run_id END) AS BIGINT) AS success_runs
FROM audit_runs
"""

RECENT_RUNS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pipeline_start DESC NULLS FIRST, run_id) AS INTEGER) AS rank,
         run_id, source_table, status, pipeline_start, pipeline_end
  FROM {_RUNS}) WHERE rank <= 20
"""

RUNS_BY_SOURCE_STATUS_SQL = """
SELECT source_table, status, CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs
FROM audit_runs GROUP BY source_table, status
"""

LATEST_RUN_PER_SOURCE_SQL = f"""
SELECT source_table, run_id, status, pipeline_start, pipeline_end, error_message FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY pipeline_start DESC, run_id DESC) AS rn
  FROM {_RUNS} WHERE source_table IS NOT NULL) WHERE rn = 1
"""

DAILY_RUN_TOTALS_SQL = f"""
SELECT CAST(pipeline_start AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS n_failed,
       CAST(coalesce(sum(insert_count), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(update_count), 0) AS BIGINT) AS updated,
       CAST(coalesce(sum(reject_count), 0) AS BIGINT) AS rejected
FROM {_RUNS} GROUP BY 1
"""

RUN_DURATION_STATS_SQL = f"""
WITH d AS (
  SELECT source_table, (pipeline_end IS NULL OR pipeline_end < pipeline_start) AS bad,
         CASE WHEN NOT (pipeline_end IS NULL OR pipeline_end < pipeline_start)
              THEN (epoch_us(pipeline_end) - epoch_us(pipeline_start)) / 1000000.0 END AS s
  FROM {_RUNS} WHERE status = 'SUCCESS' AND source_table IS NOT NULL)
SELECT source_table, CAST(count(*) AS BIGINT) AS n_runs, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS n_bad_clock,
       CAST(min(s) AS DOUBLE) AS min_s, CAST(avg(s) AS DOUBLE) AS avg_s, CAST(max(s) AS DOUBLE) AS max_s
FROM d GROUP BY source_table
"""

FAILURE_REASONS_SQL = f"""
SELECT regexp_replace(split_part(error_message, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS reason,
       CAST(count(*) AS BIGINT) AS n_runs, CAST(count(DISTINCT source_table) AS BIGINT) AS n_sources,
       max(pipeline_start) AS last_seen
FROM {_RUNS} WHERE status = 'FAILED' GROUP BY 1
"""

REPEATED_AUDIT_ROWS_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS n_rows FROM audit_runs GROUP BY run_id HAVING count(*) >= 2
"""

ORPHAN_RUNS_SQL = f"""
SELECT run_id, config_id, source_table,
       CASE WHEN config_id IS NULL THEN 'NO_CONFIG_ID' ELSE 'UNKNOWN_CONFIG' END AS reason
FROM {_RUNS} WHERE config_id IS NULL OR config_id NOT IN (SELECT id FROM load_configs)
"""

NEVER_RUN_CONFIGS_SQL = """
SELECT id AS config_id, source_system, source_table FROM load_configs
WHERE is_active AND id NOT IN (SELECT config_id FROM audit_runs WHERE config_id IS NOT NULL)
"""

STALE_ACTIVE_SOURCES_SQL = """
WITH last AS (
  SELECT config_id, max(pipeline_start) AS last_success FROM audit_runs
  WHERE status = 'SUCCESS' AND pipeline_start <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY config_id)
SELECT c.id AS config_id, c.source_table, l.last_success
FROM load_configs c LEFT JOIN last l ON l.config_id = c.id
WHERE c.is_active AND (l.last_success IS NULL
                       OR l.last_success < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY)
"""

LOAD_THROUGHPUT_SQL = f"""
WITH r AS (
  SELECT source_table, coalesce(insert_count, 0) + coalesce(update_count, 0) AS n,
         (epoch_us(pipeline_end) - epoch_us(pipeline_start)) / 1000000.0 AS s
  FROM {_RUNS} WHERE status = 'SUCCESS' AND source_table IS NOT NULL AND pipeline_end IS NOT NULL
                 AND pipeline_end >= pipeline_start),
t AS (SELECT source_table, CAST(count(*) AS BIGINT) AS n_runs, CAST(sum(n) AS BIGINT) AS rows_loaded,
             CAST(sum(s) AS DOUBLE) AS seconds FROM r GROUP BY source_table)
SELECT *, CASE WHEN seconds > 0 THEN rows_loaded / seconds END AS rows_per_second FROM t
"""

REJECT_RATE_BY_SOURCE_SQL = f"""
WITH t AS (
  SELECT source_table, CAST(sum(coalesce(reject_count, 0)) AS BIGINT) AS rejected,
         CAST(sum(coalesce(insert_count, 0) + coalesce(update_count, 0) + coalesce(reject_count, 0)) AS BIGINT)
           AS records
  FROM {_RUNS} WHERE status = 'SUCCESS' AND source_table IS NOT NULL GROUP BY source_table)
SELECT *, CASE WHEN records > 0 THEN rejected / records END AS reject_rate FROM t
"""
