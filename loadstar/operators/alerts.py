"""Outages of loads: found once, told once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadstar.operators.audit import SUCCESS, distinct_runs
from loadstar.operators.timeline import with_last_known
from loadstar.session import materialize
from loadstar.sinks.warehouse import Warehouse

ALERTS = "outage_alerts"


def outages(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of one config: when each began, its runs, its last error and when it ended.

    Runs of a config follow each other by start time, ties by run_id; a run logged twice
    counts once, and any status but SUCCESS is a failure.
    """
    order = ["pipeline_start", "run_id"]
    known = distinct_runs(runs.filter(F.col("config_id").isNotNull())).select(
        "config_id", *order, "error_message", F.coalesce(F.col("status") == SUCCESS, F.lit(False)).alias("_good"))
    success = F.when(F.col("_good"), F.struct(*order))
    known = with_last_known(known, "config_id", order, success, "_before")
    known = with_last_known(known, "config_id", order, success, "_after", backwards=True)
    last_error = F.max(F.when(F.col("error_message").isNotNull(), F.struct(*order, "error_message")))
    # Failures between the same two successes are one outage.
    return known.filter(~F.col("_good")).groupBy("config_id", "_before", "_after").agg(
        F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("n_runs"),
        last_error["error_message"].alias("error_message")).select(
        "config_id", F.col("_first.run_id").alias("first_run_id"), F.col("_first.pipeline_start").alias("failed_at"),
        "n_runs", "error_message", F.col("_after.pipeline_start").alias("recovered_at"))


def send_alerts(warehouse: Warehouse, found: DataFrame, send: Callable[[Row], None]) -> int:
    """Send what hasn't been told yet of some outages, and return how many alerts that were.

    Each outage gives an alert of the kind OUTAGE and, once it ended, one of the kind
    RECOVERED.  ``send`` gets each as a row, on the executors.  What was sent is then
    logged in the warehouse, so a repeated job sends nothing again; only a job that
    breaks off between sending and logging does.
    """
    kinds = F.array_compact(F.array(F.lit("OUTAGE"), F.when(F.col("recovered_at").isNotNull(), F.lit("RECOVERED"))))
    alerts = found.withColumn("kind", F.explode(kinds))
    if warehouse.exists(ALERTS):
        alerts = alerts.join(warehouse.read(ALERTS).select("first_run_id", "kind"), ["first_run_id", "kind"], "left_anti")
    alerts = materialize(alerts)
    alerts.foreach(send)
    warehouse.append(ALERTS, alerts)
    return alerts.count()


# Reference SQL (DuckDB) stating which outages there are.
OUTAGE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) config_id, run_id, pipeline_start AS began, error_message,
                  coalesce(status = 'SUCCESS', false) AS good
           FROM audit_runs WHERE config_id IS NOT NULL),
g AS (SELECT *, count_if(good) OVER (PARTITION BY config_id ORDER BY began, run_id) AS series,
             min(CASE WHEN good THEN began END) OVER (PARTITION BY config_id ORDER BY began, run_id
                                                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
      FROM r)
SELECT config_id, first(run_id ORDER BY began, run_id) AS first_run_id, min(began) AS failed_at,
       CAST(count(*) AS BIGINT) AS n_runs,
       last(error_message ORDER BY began, run_id) FILTER (error_message IS NOT NULL) AS error_message, any_value(ended) AS recovered_at
FROM g WHERE NOT good GROUP BY config_id, series
"""
