"""Labels, times and baselines that must not depend on the session or on missing names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadstar import session
from loadstar.functions.csv_text import dtype_label
from loadstar.plans import jobs, runner


@pytest.fixture()
def new_york(spark):
    """A session whose clock skips 02:00 to 03:00 on 8 March 2026."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("values, label", [
    (["1", "99999999999999999999"], "object"), (["1", "99999999999999999999", None], "float64"),
    (["1", "2"], "int64"), (["1", "2.5"], "float64"), ([None], "float64")])
def test_integer_labels(spark, values, label):
    assert spark.createDataFrame([(v,) for v in values], "v string").agg(dtype_label(F.col("v"))).first()[0] == label


def test_feeds_without_a_source_table_are_replayed_and_recorded(spark, odd):
    nameless = jobs.replay_file_sequence(spark, odd).where("source_table is null")
    records = spark.read.parquet(f"{odd}/csv_records.parquet")
    filled = nameless.join(records.select("file_path").distinct(), "file_path").collect()
    assert filled and all(r.insert_count + r.update_count + r.reject_count > 0 for r in filled)


def test_a_question_without_embedding_gets_an_error(spark, sf001):
    asked = spark.read.parquet(f"{sf001}/questions.parquet").where("question is not null")
    rows = jobs.ask(spark, sf001).select("question_id", "answer", "error").collect()
    assert sorted(r.question_id for r in rows) == sorted(r.question_id for r in asked.select("question_id").collect())
    assert all((r.answer is None) != (r.error is None) for r in rows)


def test_work_folder_must_be_shared_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="checkpoint"):
        session.checkpoint_root(Session())


def test_any_error_fails_only_its_own_config(spark, sf001, monkeypatch):
    """One relational source breaks with an unforeseen error; all other loads go on."""
    def broken(env, cfg):
        raise ZeroDivisionError("made up for the test")

    expected = {r.config_id: r for r in jobs.run_loads(spark, sf001).collect()}
    monkeypatch.setattr(runner, "_relational_changes", broken)
    got = {r.config_id: r for r in jobs.run_loads(spark, sf001).collect()}
    relational = {i for i, r in expected.items() if r.source_system == "MYSQL" and r.status == "SUCCESS"}
    assert relational
    for i, row in expected.items():
        assert got[i].status == ("FAILED" if i in relational else row.status)
