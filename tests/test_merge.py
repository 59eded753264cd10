"""Keyed loading: upsert, counts and preview against a sequential dict model."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstar.operators import merge
from loadstar.plans import jobs
from loadstar.sources.landing import Landing
from tests import brute
from tests.compare import spark_rows

FULL_DUMP = "/landing/customers/full/customers_full_dump.csv"


def model_upsert(target: dict, batch: dict) -> dict:
    out = {k: dict(v) for k, v in target.items()}
    for k, row in batch.items():
        out.setdefault(k, {}).update(row)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_upsert_counts_and_preview(spark, tables):
    ref = brute.Landing(tables)
    names = ref.readable()[FULL_DUMP]
    target_pd = pd.read_parquet(f"{tables}/target_customers.parquet")
    target = {r["id"]: {c: r[c] for c in target_pd.columns} for _, r in target_pd.iterrows()}
    parsed = [r for r in ref.parsed() if r["file_path"] == FULL_DUMP]
    batch = {}
    for r in sorted((r for r in parsed if r["reason"] is None), key=lambda r: r["record_no"]):
        batch[r["values"]["id"]] = dict(r["values"])
    merged = model_upsert(target, batch)
    columns = list(target_pd.columns) + [n for n in names if n not in target_pd.columns]
    expected = sorted((tuple(row.get(c) for c in columns) for row in merged.values()), key=repr)
    cols, rows = spark_rows(jobs.upsert(spark, tables))
    assert cols == columns
    assert rows == expected

    accepted = {(r["record_no"]) for r in parsed if r["reason"] is None}
    rejected = {(r["record_no"]) for r in parsed if r["reason"] is not None}
    inserts = len([k for k in batch if k not in target])
    counts = jobs.load_counts(spark, tables).collect()[0]
    assert (counts["insert_count"], counts["update_count"], counts["reject_count"]) == (
        inserts, len(accepted) - inserts, len(rejected))

    preview = {r["id"]: (r["action"], r["n_records"]) for r in jobs.batch_effect_preview(spark, tables).collect()}
    n_records = {}
    for r in parsed:
        if r["reason"] is None:
            n_records[r["values"]["id"]] = n_records.get(r["values"]["id"], 0) + 1
    for k in set(target) | set(batch):
        if k not in target:
            want = "INSERTED"
        elif k not in batch:
            want = "UNTOUCHED"
        else:
            want = "CHANGED" if any(batch[k].get(c) != target[k].get(c) for c in batch[k]) else "UNCHANGED"
        assert preview[k] == (want, n_records.get(k, 0)), k


def _landing(spark, rows):
    files = spark.createDataFrame([("f", "id,v", None)], "file_path string, header string, arrived_at timestamp")
    recs = spark.createDataFrame(rows, "file_path string, record_no bigint, record string")
    return Landing(files, recs)


def test_hand_written_upsert(spark):
    # Made-up rows for the test. Target (1,a) (2,b) (5,e); batch (2,NULL) (3,c) (NULL,x) (3,d) (1,a).
    target = spark.createDataFrame([("1", "a"), ("2", "b"), ("5", "e")], "id string, v string")
    land = _landing(spark, [("f", 1, "2,"), ("f", 2, "3,c"), ("f", 3, ",x"), ("f", 4, "3,d"), ("f", 5, "1,a")])
    batch = merge.last_write_wins(land, "f", keep_record_no=False)
    result = sorted(tuple(r) for r in merge.upsert(target, batch).collect())
    assert result == [("1", "a"), ("2", None), ("3", "d"), ("5", "e")]
    counts = merge.load_counts(land, "f", target).collect()[0]
    assert tuple(counts) == (1, 3, 1)
    again = merge.load_counts(land, "f", merge.upsert(target, batch)).collect()[0]
    assert tuple(again) == (0, 4, 1)
    twice = sorted(tuple(r) for r in merge.upsert(merge.upsert(target, batch), batch).collect())
    assert twice == result


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "007", "7", " 7"]), st.sampled_from(["a", "b", ""])),
                min_size=1, max_size=12),
       st.integers(min_value=1, max_value=4))
def test_upsert_equals_sequential_model(spark, records, partitions):
    # Generated keys and values, made up for the test.
    target = {"1": {"id": "1", "v": "t"}, "9": {"id": "9", "v": "u"}}
    rows = [("f", i + 1, f"{k},{v}") for i, (k, v) in enumerate(records)]
    land = _landing(spark, rows)
    land = Landing(land.files, land.records.repartition(partitions))
    batch = {}
    for k, v in records:
        batch[k] = {"id": k, "v": v or None}
    expected = sorted((r["id"], r["v"]) for r in model_upsert(target, batch).values())
    t = spark.createDataFrame([("1", "t"), ("9", "u")], "id string, v string")
    got = sorted(tuple(r) for r in merge.upsert(t, merge.last_write_wins(land, "f", keep_record_no=False)).collect())
    assert got == expected


def test_jdbc_merge_statements():
    from loadstar.sinks.jdbc_merge import merge_statements
    sql = merge_statements("etl_data.customers", "stage", ["id", "name", "notes"], ["id"], ["id", "name"])
    assert sql[0] == 'ALTER TABLE etl_data.customers ADD COLUMN "notes" TEXT'
    assert 'ON CONFLICT ("id") DO UPDATE SET "name" = EXCLUDED."name", "notes" = EXCLUDED."notes"' in sql[1]
    assert sql[2] == "DROP TABLE stage"


def test_merge_keeps_target_rows_that_share_a_key(spark):
    from pyspark.sql import functions as F
    target = spark.createDataFrame([("1", "a@x", "zed"), ("1", "b@x", "amy"), ("2", "c@x", "bob")],
                                   "id string, email string, name string")
    changes = spark.createDataFrame(
        [("1", 1, ["id", "name"], ["1", "old"]), ("1", 2, ["id", "name"], ["1", "new"]), ("3", 1, ["id", "name"], ["3", None])],
        "id string, stamp long, names array<string>, fields array<string>").withColumnRenamed("stamp", "_stamp")
    rows = merge.merge_latest(target, changes, ["id"], ["email", "name"]).orderBy("id", F.col("email")).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "a@x", "new", 1, True), ("1", "b@x", "new", 1, True), ("2", "c@x", "bob", None, True), ("3", None, None, 1, False)]


def test_columns_that_come_together_share_one_stamp(spark):
    # Made-up changes: "c" comes in one of the two headers only.
    short, long = ["id", "a", "b"], ["id", "a", "b", "c"]
    changes = spark.createDataFrame(
        [("1", 1, long, ["1", "a1", "b1", "c1"]), ("1", 2, short, ["1", None, "b2"]), ("2", 3, short, ["2", "a3", "b3"])],
        "id string, _stamp long, names array<string>, fields array<string>")
    target = spark.createDataFrame([("2", "old", "kept")], "id string, a string, c string")
    for stored in (None, target):
        merged = merge.merge_latest(stored, changes, ["id"], ["a", "b", "c"], [short, long])
        assert merged._jdf.queryExecution().optimizedPlan().toString().count("max(") == 2
        assert [tuple(r)[:5] for r in merged.orderBy("id").collect()] == [
            ("1", None, "b2", "c1", 1), ("2", "a3", "b3", "kept" if stored else None, 3)]
