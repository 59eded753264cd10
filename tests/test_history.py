"""Past states of customers against a loop over the files, and against the streamed target."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from loadstar.operators import history
from loadstar.operators.history import customer_history
from loadstar.plans import jobs
from loadstar.sources.landing import Landing
from tests import brute
from tests.compare import spark_rows


def replayed(tables_dir: str) -> list[tuple]:
    """The history by applying one file after another to a dictionary."""
    landing = brute.Landing(tables_dir)
    batches: dict[str, dict] = {}
    for record in sorted(landing.parsed(), key=lambda r: r["record_no"]):
        if record["reason"] is None:
            batches.setdefault(record["file_path"], {})[record["values"]["id"]] = record["values"]
    target = pd.read_parquet(f"{tables_dir}/target_customers.parquet")
    states: dict[str, list] = {}
    for row in target.to_dict("records"):
        values = {c: None if pd.isna(row.get(c)) else row[c] for c in jobs.CUSTOMER_VALUES if c in row}
        states[row["id"]] = [(None, None, values)]
    for path in sorted(batches, key=lambda p: (landing.headers[p][2], p)):
        for key, values in batches[path].items():
            past = states.setdefault(key, [])
            now = {**(past[-1][2] if past else {}), **{c: v for c, v in values.items() if c in jobs.CUSTOMER_VALUES}}
            if not past or any(now.get(c) != past[-1][2].get(c) for c in jobs.CUSTOMER_VALUES):
                past.append((landing.headers[path][2].to_pydatetime(), path, now))
    rows = []
    for key, past in states.items():
        ends = [state[0] for state in past[1:]] + [None]
        rows += [(key, i + 1, start, end, path, *[values.get(c) for c in jobs.CUSTOMER_VALUES])
                 for i, ((start, path, values), end) in enumerate(zip(past, ends))]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_equals_replay_and_ends_in_the_streamed_target(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    history = jobs.customer_history(spark, tables_dir)
    assert history.columns == ["id", "version", "valid_from", "valid_to", "file_path", *jobs.CUSTOMER_VALUES]
    assert spark_rows(history)[1] == replayed(tables_dir)
    last = history.filter("valid_to is null").select("id", *jobs.CUSTOMER_VALUES)
    streamed = jobs.stream_feed_upsert(spark, tables_dir).select(
        "id", *[c for c in jobs.CUSTOMER_VALUES if c in jobs.stream_feed_upsert(spark, tables_dir).columns])
    assert spark_rows(last.select(streamed.columns))[1] == spark_rows(streamed)[1]


def test_states_within_and_across_days(spark):
    def at(day, hour):
        return dt.datetime(2026, 1, day, hour)

    files = [("a", "id,name,age", at(1, 8)), ("b", "id,age", at(1, 9)), ("c", "id,name", at(1, 9)),
             ("d", "id,age", at(3, 1)), ("e", "id,name,age", at(3, 1)), ("f", "name,age", at(4, 1))]
    records = [("a", 1, "x,Ann,1"), ("a", 2, "x,Ann,2"), ("b", 1, "x,2"), ("c", 1, "x,Bo"), ("d", 1, "x,NA"),
               ("e", 1, "x,Bo,"), ("e", 2, "y,,"), ("f", 1, "x,9"), ("e", 2, "y,,"), ("e", 3, ",no key,1")]
    landing = Landing(spark.createDataFrame(files, "file_path string, header string, arrived_at timestamp_ntz"),
                      spark.createDataFrame(records, "file_path string, record_no long, record string"))
    target = spark.createDataFrame([("x", "Ann", None), ("z", None, None)], "id string, name string, phone string")
    got = customer_history(landing, target, ["name", "age", "phone"])
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == [
        ("x", 1, None, at(1, 8), None, "Ann", None, None), ("x", 2, at(1, 8), at(1, 9), "a", "Ann", "2", None),
        ("x", 3, at(1, 9), at(3, 1), "c", "Bo", "2", None), ("x", 4, at(3, 1), None, "d", "Bo", None, None),
        ("y", 1, at(3, 1), None, "e", None, None, None), ("z", 1, None, None, None, None, None, None)]
    assert customer_history(landing, target.limit(0), ["name"]).filter("id = 'z'").count() == 0


def test_deliveries_are_shuffled_once_for_both_uses(spark, sf0001, monkeypatch):
    store, plans = history.materialize, []

    def planned(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(history, "materialize", planned)
    customer_history(jobs.landing(spark, sf0001), jobs.table(spark, sf0001, "target_customers"), jobs.CUSTOMER_VALUES)
    assert "ReusedExchange" in plans[1]
