"""The load runner: outcomes, audit rows, history captures and atomic targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadstar.plans import jobs, runner
from loadstar.sources.landing import Landing
from loadstar.sources.relational import SourceCatalog
from loadstar.sinks.warehouse import Warehouse


def test_run_loads_outcomes(spark, sf001):
    env = jobs.environment(spark, sf001, "test-run")
    configs = jobs.table(spark, sf001, "load_configs")
    out = {r["config_id"]: r for r in runner.run_loads(env, configs).collect()}
    active = {r["id"] for r in configs.filter("is_active").collect()}
    assert set(out) == active
    for r in out.values():
        assert (r["error_message"] is None) == (r["status"] == "SUCCESS")
        if r["status"] == "FAILED":
            assert (r["insert_count"], r["update_count"], r["reject_count"]) == (0, 0, 0)
    # The full dump loads exactly as the single-file upsert and its counts say.
    counts = jobs.load_counts(spark, sf001).collect()[0]
    first = out[1]
    assert first["status"] == "SUCCESS"
    assert (first["insert_count"], first["update_count"], first["reject_count"]) == tuple(counts)
    audit_rows = env.warehouse.read(runner.AUDIT)
    assert audit_rows.count() == jobs.table(spark, sf001, "audit_runs").count() + len(active)
    appended = audit_rows.join(jobs.table(spark, sf001, "audit_runs").select("run_id"), "run_id", "left_anti")
    assert appended.count() == len(active)
    assert appended.filter(F.col("pipeline_end") < F.col("pipeline_start")).count() == 0
    assert appended.select("run_id").distinct().count() == len(active)


def _env(spark, scratch, files, records, history_rows):
    wh = Warehouse(spark, scratch)
    wh.append(runner.HISTORY, spark.createDataFrame(history_rows, ", ".join(
        f"{c} {t}" for c, t in [("source_system", "string"), ("source_table", "string"), ("column_name", "string"),
                                ("ordinal_position", "int"), ("data_type", "string"), ("action_type", "string"),
                                ("old_column_name", "string"), ("new_column_name", "string"), ("version", "bigint"),
                                ("recorded_at", "timestamp_ntz")])))
    land = Landing(spark.createDataFrame(files, "file_path string, header string, arrived_at timestamp_ntz"),
                   spark.createDataFrame(records, "file_path string, record_no bigint, record string"))
    catalog = spark.createDataFrame([], "table_schema string, table_name string, column_name string, "
                                        "ordinal_position int, data_type string, column_type string, "
                                        "is_nullable string, captured_at timestamp_ntz")
    return runner.LoadEnvironment(spark, wh, land, SourceCatalog(), catalog)


CONFIG_SCHEMA = ("id bigint, source_system string, source_database string, source_schema string, "
                 "source_table string, file_path string, target_system string, target_database string, "
                 "target_schema string, target_table string, primary_key string, load_type string, is_active boolean")


def test_good_drifted_and_missing(spark, scratch):
    # Made-up files, records and configs for the test.
    t0 = dt.datetime(2026, 1, 1)
    history = [("CSV", "drifted", c, i + 1, "int64", "ADD", None, None, 1, t0) for i, c in enumerate(["id", "v"])]
    files = [("good.csv", "id,v", t0), ("drift.csv", "id,v,extra", t0)]
    records = [("good.csv", 1, "1,a"), ("good.csv", 2, "2,b"), ("good.csv", 3, "1,c"), ("good.csv", 4, ",z"),
               ("drift.csv", 1, "1,2,3")]
    env = _env(spark, scratch, files, records, history)
    configs = spark.createDataFrame([
        (1, "CSV", None, None, "good", "good.csv", "POSTGRES", None, None, "t", "id", "FULL", True),
        (2, "csv", None, None, "drifted", "drift.csv", "POSTGRES", None, None, "t", "id", "FULL", True),
        (3, "CSV", None, None, "gone", "missing.csv", "POSTGRES", None, None, "t", "id", "FULL", True),
        (4, " CSV", None, None, "good", "good.csv", "POSTGRES", None, None, "t", "id", "FULL", True),
        (5, "CSV", None, None, "good", "good.csv", "POSTGRES", None, None, "t", " ID ", "FULL", True),
    ], CONFIG_SCHEMA)
    out = {r["config_id"]: r for r in runner.run_loads(env, configs).collect()}
    assert [out[i]["status"] for i in range(1, 6)] == ["SUCCESS", "FAILED", "FAILED", "FAILED", "SUCCESS"]
    assert (out[1]["insert_count"], out[1]["update_count"], out[1]["reject_count"]) == (2, 1, 1)
    # The second load of the same file inserts nothing: the first one already did.
    assert (out[5]["insert_count"], out[5]["update_count"], out[5]["reject_count"]) == (0, 3, 1)
    assert "drift" in out[2]["error_message"].lower()
    target = sorted(tuple(r) for r in env.warehouse.read("etl_db.etl_data.t").collect())
    assert target == [("1", "c"), ("2", "b")]
    captured = env.warehouse.read(runner.HISTORY).filter("source_table = 'good'").count()
    assert captured == 2
    assert env.warehouse.read(runner.AUDIT).count() == 5
    assert env.warehouse.read(runner.REJECTS).count() == 2


def test_replay_counts_are_sequential(spark, sf001):
    rows = jobs.replay_file_sequence(spark, sf001).orderBy("source_table", "seq").collect()
    total = {}
    for r in rows:
        total[r["source_table"]] = total.get(r["source_table"], 0) + r["insert_count"]
        assert r["n_target_rows"] == total[r["source_table"]]


def test_a_second_attempt_stores_no_reject_twice(spark, scratch, monkeypatch):
    # Made-up files: the joint write of both fails, so each is loaded again on its own.
    t0 = dt.datetime(2026, 1, 1)
    env = _env(spark, scratch, [("a", "id,v", t0), ("b", "id,v", t0)], [("a", 1, ",x"), ("a", 2, "1,y"), ("b", 1, ",z")], [
        ("CSV", "none", "id", 1, "int64", "ADD", None, None, 1, t0)])
    configs = spark.createDataFrame([(i, "CSV", None, None, path, path, "POSTGRES", None, None, "t", "id", "FULL", True)
                                     for i, path in enumerate("ab", 1)], CONFIG_SCHEMA)
    replace, failures = Warehouse.replace, ["once"]

    def unsteady(warehouse, name, df):
        if name.endswith(".t") and failures:
            raise OSError(failures.pop())
        return replace(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "replace", unsteady)
    assert [r["status"] for r in runner.run_loads(env, configs).collect()] == ["SUCCESS"] * 2
    assert sorted(r.file_path for r in env.warehouse.read(runner.REJECTS).collect()) == ["a", "b"]
