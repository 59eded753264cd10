"""Plan checks: the load, drift and audit jobs stay on the JVM and push filters to the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadstar.operators.merge import load_records
from loadstar.plans import jobs
from loadstar.sources.landing import Landing

JVM_ONLY = ["csv_scan", "csv_schema", "reject_rows", "last_write_wins", "upsert", "load_counts",
            "batch_effect_preview", "top_repeated_keys", "duplicate_batch_keys", "schema_baseline",
            "schema_diff", "catalog_drift", "run_status_counts", "daily_run_totals", "recent_runs",
            "failure_reasons", "config_key_columns", "text_projection", "replay_file_sequence"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert operator not in plan, name


def test_file_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(jobs.csv_scan(spark, sf0001))
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path," in plan


def test_repeated_keys_combine_before_the_shuffle(spark, sf0001):
    plan = plan_of(jobs.last_write_wins(spark, sf0001))
    assert "partial_max" in plan


def test_records_of_the_loaded_files_are_found_without_a_shuffle(spark):
    # Made-up files and records for the test.
    files = spark.createDataFrame([("a", "id,v", None), ("b", "id,v", None)], "file_path string, header string, arrived_at timestamp_ntz")
    records = spark.createDataFrame([("a", 1, "1,x"), ("b", 1, "2,y")], "file_path string, record_no bigint, record string")
    loads = spark.createDataFrame([("a", ["id"])], "file_path string, _keys array<string>")
    found = load_records(Landing(files, records), F.broadcast(loads))
    assert [tuple(r.fields) for r in found.collect()] == [("1", "x")]
    # The records are the first scan of the plan; nothing above it shuffles them.
    above, _, below = plan_of(found).partition("Scan ExistingRDD")
    assert "record_no" in below.splitlines()[0]
    assert "Exchange hashpartitioning" not in above
